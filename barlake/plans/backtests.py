"""Backtest jobs over stored strategy signals and over strategies computed from bars.

Each job takes a Spark session and the folder holding the lake tables and
returns a lazy DataFrame.  SQL constants beside a job state the same result in
plain SQL over the tables; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null, ratio_or_one, series_window
from barlake.operators import backtest as bt
from barlake.operators.bars import latest_bars, resample_last
from barlake.operators.indicators import rsi, sma
from barlake.operators.strategies import (
    apply_strategy, rsi_trend_signals, time_slice, trix_wave_signals)
from barlake.sources.tables import read_table

K = bt.STRATEGY_KEYS


def strategy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored signal rows, one per strategy and time, cash for unknown signals."""
    return bt.collapse_signals(read_table(spark, root, "signal_rows"))


def equity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio value per bar for every stored strategy."""
    curve = bt.equity_curve(strategy_rows(spark, root), K)
    return curve.select(*K, "datetime", "close", "signal", "value", "ret")


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Initial balance, final balance and total return (percent) per strategy."""
    return bt.backtest_summary(bt.equity_curve(strategy_rows(spark, root), K), K)


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """Running peak and drawdown of every strategy's equity curve."""
    dd = bt.drawdown(bt.equity_curve(strategy_rows(spark, root), K), K)
    return dd.select(*K, "datetime", "value", "peak", "drawdown")


def risk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sharpe, Sortino, win ratio, maximum drawdown and cumulative return per strategy."""
    return bt.risk_metrics(bt.equity_curve(strategy_rows(spark, root), K), K)


def daily_equity(spark: SparkSession, root: str) -> DataFrame:
    """Last close and value of each calendar day per strategy, empty days as nulls."""
    return bt.daily_equity(bt.equity_curve(strategy_rows(spark, root), K), K)


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change in position between consecutive signal rows of each strategy."""
    rows = bt.collapse_signals(read_table(spark, root, "signal_rows"),
                               drop_null_close=False, cash_other=False)
    return bt.position_changes(rows, K).select(*K, "datetime", "signal", "change")


def trade_orders(spark: SparkSession, root: str, cash: float = 1000.0) -> DataFrame:
    """Buy and sell orders of every long/cash strategy, all-in from ``cash``."""
    return bt.trade_orders(strategy_rows(spark, root), K, cash)


def evaluate_strategies(spark: SparkSession, root: str, start: str = "2024-01-01",
                        end: str = "2024-09-01") -> DataFrame:
    """The evaluation job: backtest every published strategy over ``[start, end]``
    (dates, both inclusive) and score it with risk metrics, in one plan."""
    rows = strategy_rows(spark, root)
    rows = rows.filter((F.to_date("datetime") >= F.lit(start).cast("date"))
                       & (F.to_date("datetime") <= F.lit(end).cast("date")))
    curve = bt.equity_curve(rows, K)
    # the model type of each strategy's latest row
    return bt.performance_report(curve, K,
                                 extra={"model_type": F.max_by("model_type", "datetime")})


def export_evaluation(spark: SparkSession, root: str, out: str, start: str = "2024-01-01",
                      end: str = "2024-09-01") -> DataFrame:
    """Write each strategy's tagged signals as CSV with a header, and the metrics
    table as Parquet, under ``out``; returns the metrics."""
    rows = strategy_rows(spark, root)
    rows = rows.filter((F.to_date("datetime") >= F.lit(start).cast("date"))
                       & (F.to_date("datetime") <= F.lit(end).cast("date")))
    (rows.select("datetime", "close", "signal", "username", "model_type", "model_name",
                 "model_version", "symbol", "frecuency", "base_currency")
     .repartition(*K).sortWithinPartitions(*K, "datetime")
     .write.mode("overwrite").partitionBy("username", "model_name", "model_version")
     .option("header", True).csv(f"{out.rstrip('/')}/signals"))
    metrics = evaluate_strategies(spark, root, start, end)
    metrics.write.mode("overwrite").parquet(f"{out.rstrip('/')}/metrics")
    return spark.read.parquet(f"{out.rstrip('/')}/metrics")


def rsi_strategy(bars: DataFrame, model=None) -> DataFrame:
    """RSI trend signals of silver bars, with the strategy's own defaults."""
    return rsi_trend_signals(resample_last(bars, 900))


def trix_strategy(bars: DataFrame, model=None) -> DataFrame:
    """TRIX wave signals of silver bars, with the strategy's own defaults."""
    return trix_wave_signals(latest_bars(bars, "15min"))


#: The platform's own strategies: what to run on the bars, and the saved model it needs.
PLATFORM_STRATEGIES = {"RSI": (rsi_strategy, None), "TRIX": (trix_strategy, None)}
PLATFORM_SYMBOLS = ("XBTUSD", "ETHUSD", "LINKUSD", "XDGUSD")
RUN_KEYS = ["username", "model_type", "model_name", "model_version", "symbol", "frecuency",
            "base_currency"]


def run_strategies(spark: SparkSession, root: str, start: str = "2024-01-01",
                   end: str = "2024-09-01", username: str = "platform",
                   strategies: dict | None = None, symbols=PLATFORM_SYMBOLS) -> DataFrame:
    """Run strategies over the silver bars of ``[start, end)`` and track their value.

    ``strategies`` maps a name to a function of (bars, model) and its model.
    Every signal row carries the tags of its strategy.
    """
    bars = read_table(spark, root, "silver_bars").where(
        (F.col("frequency") == "15min") & F.col("symbol").isin(*symbols))
    tags = {"username": username, "model_type": "SCRIPTING", "model_version": "1",
            "frecuency": "15min", "base_currency": "USD"}
    curve = None
    for name, (strategy, model) in (strategies or PLATFORM_STRATEGIES).items():
        signals = apply_strategy(bars, strategy, model, start, end).select(
            "symbol", "datetime", "close", "signal")
        own = bt.equity_curve(signals, ["symbol"]).withColumns(
            {k: F.lit(v) for k, v in (tags | {"model_name": name}).items()})
        curve = own if curve is None else curve.unionByName(own)
    return curve.select(*RUN_KEYS, "datetime", "close", "signal", "value")


def export_strategy_run(spark: SparkSession, root: str, out: str, **options) -> DataFrame:
    """Run strategies; write their tagged signals as CSV with a header and their risk
    metrics as Parquet to new folders under ``out``; returns the metrics."""
    run = run_strategies(spark, root, **options)
    (run.drop("value").withColumn("strategy", F.col("model_name")).write.partitionBy("strategy")
     .option("header", True).csv(f"{out.rstrip('/')}/signals"))
    w = series_window(RUN_KEYS)
    returns = run.withColumn("ret", F.try_divide("value", F.lag("value").over(w)) - 1)
    bt.risk_metrics(returns, RUN_KEYS).write.parquet(f"{out.rstrip('/')}/metrics")
    return spark.read.parquet(f"{out.rstrip('/')}/metrics")


REPORT_COLUMNS = ["symbol", "initial_balance", "final_balance", "total_return_pct", "sharpe",
                  "sortino", "win_ratio_pct", "max_drawdown_pct", "cumulative_return_pct"]


def rsi_signals_from_silver(spark: SparkSession, root: str, start=None, end=None,
                            short: int = 50, long: int = 200) -> DataFrame:
    """RSI trend signals on 15-minute silver bars resampled to their last values."""
    silver = read_table(spark, root, "silver_bars").filter(F.col("frequency") == "15min")
    bars = time_slice(resample_last(silver, 900), start, end)
    return rsi_trend_signals(bars, short=short, long=long)


def rsi_strategy_report(spark: SparkSession, root: str, short: int = 50,
                        long: int = 200) -> DataFrame:
    """How the RSI trend strategy performed on each symbol: signals, equity curve and
    risk metrics in one plan."""
    signals = rsi_signals_from_silver(spark, root, short=short, long=long)
    curve = bt.equity_curve(signals, ["symbol"], zero_close_is_flat=False)
    return bt.performance_report(curve, ["symbol"]).select(*REPORT_COLUMNS)


def trix_strategy_report(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Performance of the TRIX wave strategy per symbol."""
    bars = latest_bars(read_table(spark, root, "silver_bars"), "15min")
    signals = trix_wave_signals(bars, n)
    curve = bt.equity_curve(signals, ["symbol"], zero_close_is_flat=False)
    return bt.performance_report(curve, ["symbol"]).select(*REPORT_COLUMNS)


def audit_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Published closes of every strategy against silver, and its return at either price.

    Rows without a silver bar of the same symbol, frequency and time are
    counted; both returns leave them out.
    """
    signals = read_table(spark, root, "signal_rows").withColumn("close", nan_to_null("close"))
    bars = latest_bars(read_table(spark, root, "silver_bars").withColumn(
        "close", nan_to_null("close")), None, ["symbol", "frequency"])
    real = bars.where("close IS NOT NULL").select(
        "symbol", F.col("frequency").alias("frecuency"), "datetime", F.col("close").alias("real"))
    rows = (bt.collapse_signals(signals).select(*K, "datetime", "close", "signal")
            .join(real, ["symbol", "frecuency", "datetime"], "left")
            .withColumn("matched", F.col("real").isNotNull()))
    # Matched rows form a series of their own, so that each compounds from the matched row before.
    series = [*K, "matched"]
    claimed = bt.equity_curve(rows, series).drop("ret").withColumnsRenamed(
        {"value": "claimed", "close": "published", "real": "close"})
    both = bt.equity_curve(claimed, series)
    changed = F.abs(F.col("published") - F.col("close")) > F.abs(F.col("close")) * 1e-9

    def return_pct(value: str) -> F.Column:
        last = F.max_by(value, F.when(F.col("matched"), F.col("datetime")))
        return F.lit(100.0) * (last / F.lit(bt.INITIAL_BALANCE) - 1)

    return both.groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("matched")).alias("missing_bars"),
        F.count_if(F.col("matched") & changed).alias("changed_closes"),
        return_pct("claimed").alias("claimed_return_pct"),
        return_pct("value").alias("silver_return_pct"))


def tune_rsi_strategy(spark: SparkSession, root: str, shorts=(20, 50), longs=(100, 200),
                      buys=(20, 30), sells=(70, 80), train: float = 0.7) -> DataFrame:
    """Returns of the RSI trend strategy for every choice of parameters, per symbol.

    The first ``train`` of a symbol's bars choose the parameters; the others
    test them.  Indicators are computed once; a choice only changes how a row's
    signal is read from them.
    """
    bars = resample_last(read_table(spark, root, "silver_bars").where("frequency = '15min'"), 900)
    x = rsi(bars.select("symbol", "datetime", "close"), "close", 2)
    for n in (*shorts, *longs):
        x = sma(x, "close", n, out=f"sma{n}")
    w = series_window(["symbol"])
    cut = F.floor(F.lit(train) * F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    at = F.row_number().over(w)
    before = {c: F.lag(c).over(w) for c in ("rsi", "close", *(f"sma{n}" for n in (*shorts, *longs)))}
    x = x.select("symbol", "datetime", F.col("close").alias("now"), (at <= cut).alias("train"),
                 # A part's value starts anew on its first row.
                 ((at == 1) | (at == cut + 1)).alias("first"),
                 *[c.alias(name) for name, c in before.items()])
    choices = F.array(*[
        F.struct(F.lit(s).alias("short"), F.lit(lo).alias("long"), F.lit(b).alias("buy"),
                 F.lit(se).alias("sell"), F.col(f"sma{s}").alias("s"), F.col(f"sma{lo}").alias("l"))
        for s in shorts for lo in longs for b in buys for se in sells])
    x = x.select("symbol", "now", "train", "first", "rsi", "close", F.inline(choices))
    factor = (F.when(F.col("first"), 1.0)
              .when((F.col("rsi") < F.col("buy")) & (F.col("s") > F.col("l")),
                    ratio_or_one("now", "close"))
              .when((F.col("rsi") > F.col("sell")) & (F.col("s") < F.col("l")),
                    ratio_or_one("close", "now")).otherwise(1.0))
    keys = ["short", "long", "buy", "sell"]
    in_train = F.col("train")
    found = x.withColumn("factor", factor).groupBy("symbol", *keys).agg(
        (F.lit(100.0) * (F.product(F.when(in_train, F.col("factor"))) - 1)).alias("train_return_pct"),
        (F.lit(100.0) * (F.product(F.when(~in_train, F.col("factor"))) - 1)).alias("test_return_pct"))
    best = Window.partitionBy("symbol").orderBy(F.col("train_return_pct").desc_nulls_last(), *keys)
    return found.withColumn("chosen", F.row_number().over(best) == 1)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results, over tables named as in the lake.
# ---------------------------------------------------------------------------

_SIGNALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency, datetime
      ORDER BY close DESC NULLS LAST, signal DESC NULLS LAST) AS rn
  FROM signal_rows),
s AS (
  SELECT username, model_name, model_version, symbol, frecuency, datetime, close, model_type,
         CASE WHEN signal IN (1, -1) THEN signal ELSE 0 END AS signal
  FROM ranked WHERE rn = 1 AND close IS NOT NULL),
f AS (
  SELECT *, lag(close) OVER w AS pc, lag(signal) OVER w AS ps
  FROM s WINDOW w AS (PARTITION BY username, model_name, model_version, symbol, frecuency
                      ORDER BY datetime)),
g AS (
  SELECT *, CASE WHEN ps = 1 AND close <> 0 AND pc <> 0 THEN close / pc
                 WHEN ps = -1 AND close <> 0 AND pc <> 0 THEN pc / close
                 ELSE 1.0 END AS factor
  FROM f),
v AS (
  SELECT *, 10000.0 * product(factor) OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency ORDER BY datetime
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM g),
curve AS (
  SELECT *, CASE WHEN row_number() OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency ORDER BY datetime) > 1
      THEN factor - 1 END AS ret,
      max(value) OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency ORDER BY datetime
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM v)
"""

EQUITY_CURVES_SQL = _SIGNALS_SQL + """
SELECT username, model_name, model_version, symbol, frecuency, datetime, close, signal, value, ret
FROM curve
"""

BACKTEST_SUMMARY_SQL = _SIGNALS_SQL + """
SELECT username, model_name, model_version, symbol, frecuency, CAST(10000.0 AS DOUBLE) AS initial_balance,
       arg_max(value, datetime) AS final_balance,
       100 * (arg_max(value, datetime) / 10000.0 - 1) AS total_return_pct
FROM curve GROUP BY ALL
"""

DRAWDOWNS_SQL = _SIGNALS_SQL + """
SELECT username, model_name, model_version, symbol, frecuency, datetime, value, peak,
       value / peak - 1 AS drawdown
FROM curve
"""

_METRICS_SELECT = """
  (avg(ret) - 0.01 / 252) / nullif(stddev_samp(ret), 0) * sqrt(252) AS sharpe,
  (avg(ret) - 0.01 / 252) / nullif(stddev_samp(CASE WHEN ret < 0 THEN ret END), 0) * sqrt(252)
      AS sortino,
  100.0 * count(*) FILTER (WHERE ret > 0) / nullif(count(ret), 0) AS win_ratio_pct,
  100.0 * min(value / peak - 1) AS max_drawdown_pct,
  100.0 * (arg_max(value, datetime) / arg_min(value, datetime) - 1) AS cumulative_return_pct
"""

RISK_METRICS_SQL = _SIGNALS_SQL + f"""
SELECT username, model_name, model_version, symbol, frecuency, {_METRICS_SELECT}
FROM curve GROUP BY ALL
"""

DAILY_EQUITY_SQL = _SIGNALS_SQL + """
, per_day AS (
  SELECT username, model_name, model_version, symbol, frecuency, CAST(datetime AS DATE) AS date,
         arg_max(close, datetime) AS close, arg_max(value, datetime) AS value
  FROM curve GROUP BY ALL),
span AS (
  SELECT username, model_name, model_version, symbol, frecuency, min(date) AS a, max(date) AS b
  FROM per_day GROUP BY ALL),
cal AS (
  SELECT username, model_name, model_version, symbol, frecuency,
         CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date
  FROM span)
SELECT c.username, c.model_name, c.model_version, c.symbol, c.frecuency, c.date, p.close, p.value
FROM cal c LEFT JOIN per_day p USING (username, model_name, model_version, symbol, frecuency, date)
"""

POSITION_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency, datetime
      ORDER BY close DESC NULLS LAST, signal DESC NULLS LAST) AS rn
  FROM signal_rows)
SELECT username, model_name, model_version, symbol, frecuency, datetime, signal,
       signal - lag(signal) OVER (PARTITION BY username, model_name, model_version, symbol,
                                  frecuency ORDER BY datetime) AS change
FROM ranked WHERE rn = 1
"""

EVALUATE_STRATEGIES_SQL = _SIGNALS_SQL.replace(
    "FROM ranked WHERE rn = 1 AND close IS NOT NULL",
    "FROM ranked WHERE rn = 1 AND close IS NOT NULL "
    "AND CAST(datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-01'") + f"""
SELECT username, model_name, model_version, symbol, frecuency,
       arg_max(model_type, datetime) AS model_type,
       CAST(10000.0 AS DOUBLE) AS initial_balance, arg_max(value, datetime) AS final_balance,
       100 * (arg_max(value, datetime) / 10000.0 - 1) AS total_return_pct,
       {_METRICS_SELECT}
FROM curve GROUP BY ALL
"""


TRADE_ORDERS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY username, model_name, model_version, symbol, frecuency, datetime
      ORDER BY close DESC NULLS LAST, signal DESC NULLS LAST) AS rn
  FROM signal_rows),
s AS (SELECT username, model_name, model_version, symbol, frecuency, datetime, close,
             coalesce(signal = 1, false) AS now
      FROM ranked WHERE rn = 1 AND close IS NOT NULL),
o AS (SELECT *, coalesce(lag(now) OVER w, false) AS before
      FROM s WINDOW w AS (PARTITION BY username, model_name, model_version, symbol, frecuency
                          ORDER BY datetime)),
ord AS (SELECT * FROM o WHERE now <> before),
g AS (SELECT *, CASE WHEN NOT now THEN close / lag(close) OVER w END AS growth
      FROM ord WINDOW w AS (PARTITION BY username, model_name, model_version, symbol, frecuency
                            ORDER BY datetime)),
wl AS (SELECT *, 1000.0 * product(coalesce(growth, 1.0)) OVER (
           PARTITION BY username, model_name, model_version, symbol, frecuency ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
       FROM g)
SELECT username, model_name, model_version, symbol, frecuency, datetime,
       CASE WHEN now THEN 'buy' ELSE 'sell' END AS side, close,
       CASE WHEN now THEN wealth / close ELSE 0.0 END AS units,
       CASE WHEN now THEN 0.0 ELSE wealth END AS cash
FROM wl
"""


def _strategy_report_sql(signal_ctes: str) -> str:
    """Per-symbol report over a WITH body whose last CTE is ``sig(symbol, datetime,
    close, signal)``; undefined price ratios count as 1."""
    return signal_ctes + """,
f AS (SELECT *, lag(close) OVER w AS pc, lag(signal) OVER w AS ps,
             row_number() OVER w AS i
      FROM sig WINDOW w AS (PARTITION BY symbol ORDER BY datetime)),
g AS (SELECT *, CASE WHEN ps = 1 THEN coalesce(close / nullif(pc, 0), 1.0)
                     WHEN ps = -1 THEN coalesce(pc / nullif(close, 0), 1.0)
                     ELSE 1.0 END AS factor FROM f),
v AS (SELECT *, 10000.0 * product(factor) OVER (PARTITION BY symbol ORDER BY datetime
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM g),
curve AS (SELECT *, CASE WHEN i > 1 THEN factor - 1 END AS ret,
                 max(value) OVER (PARTITION BY symbol ORDER BY datetime
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM v)
SELECT symbol, CAST(10000.0 AS DOUBLE) AS initial_balance, arg_max(value, datetime) AS final_balance,
       100 * (arg_max(value, datetime) / 10000.0 - 1) AS total_return_pct,
""" + _METRICS_SELECT + """
FROM curve GROUP BY symbol
"""


def _rsi_signal_ctes() -> str:
    from barlake.plans.statements import RESAMPLE_LAST
    return """
WITH bars AS (""" + RESAMPLE_LAST + """),
x AS (
  SELECT symbol, datetime, close,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS s,
         CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS l,
         coalesce(close - lag(close) OVER w, 0) AS chg, row_number() OVER w AS i
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY datetime),
         w50 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY datetime
                  ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
gl AS (
  SELECT *, avg(greatest(chg, 0)) OVER w2 AS gain, avg(greatest(-chg, 0)) OVER w2 AS loss
  FROM x WINDOW w2 AS (PARTITION BY symbol ORDER BY datetime
                       ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)),
r AS (
  SELECT *, CASE WHEN i < 2 THEN 50.0 WHEN gain = 0 AND loss = 0 THEN 50.0
                 WHEN loss = 0 THEN 100.0 ELSE 100 - 100 / (1 + gain / loss) END AS rsi
  FROM gl),
sig AS (
  SELECT symbol, datetime, close,
         CASE WHEN rsi < 30 AND s > l THEN 1 WHEN rsi > 80 AND s < l THEN -1 ELSE 0 END AS signal
  FROM r)"""


RSI_STRATEGY_REPORT_SQL = _strategy_report_sql(_rsi_signal_ctes())


def _trix_signal_ctes() -> str:
    from barlake.plans.statements import TRIX_WAVE
    return TRIX_WAVE.rstrip() + """,
sig AS (SELECT symbol, datetime, close, signal FROM wave WHERE i > 1)"""


TRIX_STRATEGY_REPORT_SQL = _strategy_report_sql(_trix_signal_ctes())

AUDIT_STRATEGIES_SQL = """
WITH s AS (
  SELECT username, model_name, model_version, symbol, frecuency, datetime, close,
         CASE WHEN signal IN (1, -1) THEN signal ELSE 0 END AS signal
  FROM (SELECT *, row_number() OVER (
          PARTITION BY username, model_name, model_version, symbol, frecuency, datetime
          ORDER BY close DESC, signal DESC NULLS LAST) AS rn
        FROM signal_rows WHERE close IS NOT NULL AND NOT isnan(close)) WHERE rn = 1),
b AS (
  SELECT symbol, frequency, datetime, close AS bar FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, frequency, datetime ORDER BY audit_time DESC,
        nullif(close, 'NaN'::DOUBLE) DESC NULLS LAST) AS rn FROM silver_bars)
  WHERE rn = 1 AND close IS NOT NULL AND NOT isnan(close)),
j AS (
  SELECT s.*, b.bar, b.bar IS NOT NULL AS matched
  FROM s LEFT JOIN b ON b.symbol = s.symbol AND b.frequency = s.frecuency AND b.datetime = s.datetime),
l AS (
  SELECT *, lag(close) OVER w AS pc, lag(bar) OVER w AS pb, lag(signal) OVER w AS ps
  FROM j WINDOW w AS (PARTITION BY username, model_name, model_version, symbol, frecuency, matched
                      ORDER BY datetime)),
f AS (
  SELECT *,
    CASE WHEN ps = 1 AND close <> 0 AND pc <> 0 THEN close / pc
         WHEN ps = -1 AND close <> 0 AND pc <> 0 THEN pc / close ELSE 1.0 END AS cf,
    CASE WHEN ps = 1 AND bar <> 0 AND pb <> 0 THEN bar / pb
         WHEN ps = -1 AND bar <> 0 AND pb <> 0 THEN pb / bar ELSE 1.0 END AS bf
  FROM l)
SELECT username, model_name, model_version, symbol, frecuency, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT matched) AS missing_bars,
       count(*) FILTER (WHERE matched AND abs(close - bar) > 1e-9 * abs(bar)) AS changed_closes,
       100 * (product(cf) FILTER (WHERE matched) - 1) AS claimed_return_pct,
       100 * (product(bf) FILTER (WHERE matched) - 1) AS silver_return_pct
FROM f GROUP BY username, model_name, model_version, symbol, frecuency
"""
