"""Indicator, return and signal jobs over stored silver bars.

Unless a job says otherwise it works on the 15-minute bars with one row per
(symbol, datetime): the latest promotion wins, then the larger close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.columns import safe_div, series_window
from barlake.functions.normal import normal_ppf
from barlake.operators import indicators as ind
from barlake.operators import strategies as st
from barlake.operators.bars import daily_last, latest_bars
from barlake.plans.backtests import rsi_signals_from_silver
from barlake.plans import statements as st_sql
from barlake.sources.tables import read_table


def bars_15min(spark: SparkSession, root: str) -> DataFrame:
    """15-minute silver bars, one per symbol and time."""
    return latest_bars(read_table(spark, root, "silver_bars"), "15min")


def bars_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily silver bars, one per symbol and time."""
    return latest_bars(read_table(spark, root, "silver_bars"), "1day")


def sma_indicator(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Simple moving average of the close over the last ``n`` bars per symbol."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.sma(bars, "close", n)


def ema_indicator(spark: SparkSession, root: str, span: int = 14) -> DataFrame:
    """Exponential moving average of the close per symbol."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.ema(bars, "close", span)


def rsi_indicator(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """RSI with simple ``n``-bar means of rises and falls per symbol."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.rsi(bars, "close", n)


def trix_indicator(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """TRIX and its signal line per symbol."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.trix(bars, "close", n).select("symbol", "datetime", "close", "trix", "signal")


def turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Local peaks and troughs of the close per symbol."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.turning_points(bars)


def crossovers(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Where TRIX crosses its signal line, per symbol."""
    return ind.crossover(trix_indicator(spark, root, n), "trix", "signal")


def returns(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar change and percent change of the close for every 15-minute series."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    return ind.diff_returns(bars)


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Defined 15-minute returns: close / previous close - 1, skipping first bars and
    zero previous closes."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    prev = F.lag("close").over(series_window(["symbol"]))
    return (bars.withColumn("ret", safe_div(F.col("close"), prev) - F.lit(1.0))
            .filter(F.col("ret").isNotNull()))


def next_bar_label(spark: SparkSession, root: str, horizon: int = 1) -> DataFrame:
    """Each bar labelled with the close ``horizon`` bars later; the last bars are dropped."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    w = series_window(["symbol"])
    return (bars.withColumn("label", F.lead("close", horizon).over(w))
            .withColumn("_has", F.lead("datetime", horizon).over(w).isNotNull())
            .filter("_has").drop("_has"))


def top_moves(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` largest absolute 15-minute returns of each symbol."""
    w = series_window(["symbol"], [F.abs(F.col("ret")).desc(), F.col("datetime").asc()])
    return (bar_returns(spark, root).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("symbol", F.col("rank").cast("int").alias("rank"), "datetime", "ret"))


def qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Sorted 15-minute returns against standard normal quantiles per symbol."""
    rets = bar_returns(spark, root)
    w = series_window(["symbol"], ["ret", "datetime"])
    ranked = (rets.withColumn("rank", F.row_number().over(w).cast("long"))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))
    return ranked.select("symbol", "rank", F.col("ret").alias("value"),
                         normal_ppf(F.col("rank") / (F.col("_n") + F.lit(1))).alias("theoretical"))


def return_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of 15-minute returns per symbol over ``bins`` equal-width bins,
    empty bins included."""
    rets = bar_returns(spark, root)
    rng = rets.groupBy("symbol").agg(F.min("ret").alias("_mn"), F.max("ret").alias("_mx"))
    width = (F.col("_mx") - F.col("_mn")) / F.lit(float(bins))
    binned = (rets.join(rng, "symbol")
              .withColumn("bin", F.when(F.col("_mx") == F.col("_mn"), F.lit(1)).otherwise(
                  F.least(F.floor((F.col("ret") - F.col("_mn")) / width) + 1, F.lit(bins)))
                  .cast("int"))
              .groupBy("symbol", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("symbol", "_mn", "_mx",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["symbol", "bin"], "left")
            .select("symbol", "bin",
                    (F.col("_mn") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("_mn") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics per symbol of the previous-close forecast of each 15-minute bar."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    pairs = (bars.withColumn("yhat", F.lag("close").over(series_window(["symbol"])))
             .filter(F.col("yhat").isNotNull())
             .select("symbol", F.col("close").alias("y"), "yhat"))
    from barlake.operators.models import error_metrics
    return error_metrics(pairs, "y", "yhat", ["symbol"])


def compare_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Actual 15-minute closes beside a prediction joined by series and time.

    The stand-in prediction for every bar of a date is the last close of the
    previous date.
    """
    bars = bars_15min(spark, root).select("symbol", "datetime", "close")
    last = (daily_last(bars).select("symbol", F.date_add("date", 1).alias("date"),
                                     F.col("close").alias("predicted")))
    from barlake.operators.models import compare_forecast as pair
    actual = bars.withColumn("date", F.to_date("datetime"))
    predicted = actual.select("symbol", "datetime", "date").join(last, ["symbol", "date"], "inner")
    return pair(actual.select("symbol", "datetime", F.col("close").alias("actual")),
                predicted.select("symbol", "datetime", "predicted"), ["symbol", "datetime"])


def apply_row_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every 15-minute bar with the two starter row models."""
    bars = bars_15min(spark, root)
    scored = st.apply_row_models(bars, {"model_a": st.sample_linear_model,
                                        "model_b": st.sample_max_model})
    return scored.select("symbol", "datetime", "model_a", "model_b")


def rsi_trend_signals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """RSI mean-reversion entries filtered by a moving-average trend."""
    return rsi_signals_from_silver(spark, root, start, end)


def trix_wave_signals(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """TRIX-cross at turning point entries and exits, held in between."""
    return st.trix_wave_signals(bars_15min(spark, root), n)


def forecast_direction_signals(spark: SparkSession, root: str) -> DataFrame:
    """Long when the forecast (stand-in: the daily close) rises, else cash."""
    daily = bars_daily(spark, root).select("symbol", "datetime", F.col("close").alias("prediction"))
    return st.forecast_direction_signals(daily)


def stop_take_signals(spark: SparkSession, root: str, stop: float = 0.05,
                      take: float = 0.10) -> DataFrame:
    """Stop-loss / take-profit signals on forecasts (stand-in: 15-minute closes)."""
    bars = bars_15min(spark, root).select("symbol", "datetime", F.col("close").alias("prediction"))
    return st.stop_take_signals(bars, "prediction", stop, take)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results.
# ---------------------------------------------------------------------------

SMA_INDICATOR_SQL = st_sql.BARS_15MIN + """
SELECT symbol, datetime, close,
       CASE WHEN count(close) OVER w = 50 THEN avg(close) OVER w END AS sma
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime
                       ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

RSI_INDICATOR_SQL = st_sql.BARS_15MIN + """
, c AS (
  SELECT symbol, datetime, close,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY datetime), 0) AS chg,
         row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i
  FROM bars),
g AS (
  SELECT *, avg(greatest(chg, 0)) OVER w AS gain, avg(greatest(-chg, 0)) OVER w AS loss
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 1 PRECEDING AND CURRENT ROW))
SELECT symbol, datetime, close,
       CASE WHEN i < 2 THEN 50.0 WHEN gain = 0 AND loss = 0 THEN 50.0 WHEN loss = 0 THEN 100.0
            ELSE 100 - 100 / (1 + gain / loss) END AS rsi
FROM g
"""

EMA_INDICATOR_SQL = "WITH RECURSIVE " + st_sql.BARS_15MIN.strip()[len("WITH "):] + """
, b AS (SELECT symbol, datetime, close,
               row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i FROM bars),
r AS (
  SELECT symbol, datetime, close, i, close AS e FROM b WHERE i = 1
  UNION ALL
  SELECT b.symbol, b.datetime, b.close, b.i, (2.0 / 15) * b.close + (1 - 2.0 / 15) * r.e
  FROM r JOIN b ON b.symbol = r.symbol AND b.i = r.i + 1)
SELECT symbol, datetime, close, CASE WHEN i >= 14 THEN e END AS ema FROM r
"""

# Three EMA passes in one recursion: pass 2 starts at the first output of pass
# 1 (row 14, 1-based) and pass 3 at the first output of pass 2 (row 27).
TRIX_INDICATOR_SQL = st_sql.TRIX_CHAIN + """
SELECT symbol, datetime, close, trix, signal FROM trix
"""

CROSSOVERS_SQL = st_sql.CROSS + """
SELECT symbol, datetime, close, trix, signal, "cross" FROM cr
"""

TRIX_WAVE_SIGNALS_SQL = st_sql.TRIX_WAVE + """
SELECT symbol, datetime, close, signal FROM wave WHERE i > 1
"""

TURNING_POINTS_SQL = st_sql.BARS_15MIN + """
SELECT symbol, datetime, close,
  CASE WHEN close > lag(close) OVER w AND close > lead(close) OVER w THEN 'Peak'
       WHEN close < lag(close) OVER w AND close < lead(close) OVER w THEN 'Trough' END AS point
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
"""

RETURNS_SQL = st_sql.BARS_15MIN + """
SELECT symbol, datetime, close, close - lag(close) OVER w AS diff,
       close / nullif(lag(close) OVER w, 0) - 1 AS pct_change
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
"""

_RETS_SQL = st_sql.BARS_15MIN + """
, rets AS (
  SELECT symbol, datetime, close / nullif(lag(close) OVER w, 0) - 1 AS ret
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)),
r AS (SELECT * FROM rets WHERE ret IS NOT NULL)
"""

NEXT_BAR_LABEL_SQL = st_sql.BARS_15MIN + """
SELECT symbol, datetime, close, label FROM (
  SELECT symbol, datetime, close, lead(close) OVER w AS label, lead(datetime) OVER w AS nd
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)) WHERE nd IS NOT NULL
"""

TOP_MOVES_SQL = _RETS_SQL + """
SELECT symbol, CAST(rk AS INTEGER) AS rank, datetime, ret FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY abs(ret) DESC, datetime) AS rk
  FROM r) WHERE rk <= 3
"""

RETURN_HISTOGRAM_SQL = _RETS_SQL + """
, rng AS (SELECT symbol, min(ret) AS mn, max(ret) AS mx FROM r GROUP BY symbol),
binned AS (
  SELECT r.symbol, CAST(CASE WHEN mx = mn THEN 1
                 ELSE least(floor((ret - mn) / ((mx - mn) / 50.0)) + 1, 50) END AS INTEGER) AS bin,
         count(*) AS cnt
  FROM r JOIN rng USING (symbol) GROUP BY ALL),
grid AS (SELECT symbol, mn, mx, CAST(unnest(generate_series(1, 50)) AS INTEGER) AS bin FROM rng)
SELECT g.symbol, g.bin, mn + (g.bin - 1) * ((mx - mn) / 50.0) AS lower,
       mn + g.bin * ((mx - mn) / 50.0) AS upper, coalesce(cnt, 0) AS count
FROM grid g LEFT JOIN binned b USING (symbol, bin)
"""

REGRESSION_METRICS_SQL = st_sql.BARS_15MIN + """
, p AS (
  SELECT symbol, close AS y, lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS yhat
  FROM bars),
e AS (SELECT symbol, y, yhat, y - yhat AS e FROM p WHERE yhat IS NOT NULL)
SELECT symbol, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       1 - sum(e * e) / nullif(sum((y - (SELECT avg(y) FROM e e2 WHERE e2.symbol = e.symbol))
                                  * (y - (SELECT avg(y) FROM e e2 WHERE e2.symbol = e.symbol))), 0)
         AS r2,
       100 * sum(abs(e)) / nullif(sum(abs(y)), 0) AS wape,
       avg(abs(e)) AS mae,
       100 * avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) END) AS mape
FROM e GROUP BY symbol
"""

COMPARE_FORECAST_SQL = st_sql.BARS_15MIN + """
, dl AS (
  SELECT symbol, CAST(datetime AS DATE) AS date, arg_max(close, datetime) AS close
  FROM bars GROUP BY ALL)
SELECT b.symbol, b.datetime, b.close AS actual, dl.close AS predicted,
       b.close - dl.close AS difference
FROM bars b LEFT JOIN dl ON dl.symbol = b.symbol
  AND dl.date = CAST(b.datetime AS DATE) - INTERVAL 1 DAY
"""

APPLY_ROW_MODEL_SQL = st_sql.BARS_15MIN + """
SELECT symbol, datetime, 2 * close + 3 AS model_a,
       CASE WHEN open IS NOT NULL AND high IS NOT NULL
            THEN low + greatest(3 * open, high + 2) END AS model_b
FROM bars
"""

FORECAST_DIRECTION_SIGNALS_SQL = """
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, datetime
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '1day') WHERE rn = 1)
SELECT symbol, datetime, prediction, signal FROM (
  SELECT symbol, datetime, close AS prediction,
         CASE WHEN close > lag(close) OVER w THEN 1 ELSE 0 END AS signal,
         row_number() OVER w AS i
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime)) WHERE i > 1
"""

STOP_TAKE_SIGNALS_SQL = "WITH RECURSIVE " + st_sql.BARS_15MIN.strip()[len("WITH "):] + """
, b AS (SELECT symbol, datetime, close AS prediction,
               row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i FROM bars),
r AS (
  SELECT symbol, datetime, prediction, i, 0 AS signal, false AS is_open,
         CAST(NULL AS DOUBLE) AS entry, prediction AS p
  FROM b WHERE i = 1
  UNION ALL
  SELECT b.symbol, b.datetime, b.prediction, b.i,
    CASE WHEN b.prediction IS NULL OR r.p IS NULL THEN 0
         WHEN NOT r.is_open THEN CASE WHEN b.prediction > r.p THEN 1 ELSE 0 END
         WHEN r.p <= r.entry * (1 - 0.05) OR r.p >= r.entry * (1 + 0.10) THEN 0
         ELSE 1 END,
    CASE WHEN b.prediction IS NULL OR r.p IS NULL THEN r.is_open
         WHEN NOT r.is_open THEN b.prediction > r.p
         WHEN r.p <= r.entry * (1 - 0.05) OR r.p >= r.entry * (1 + 0.10) THEN false
         ELSE true END,
    CASE WHEN b.prediction IS NULL OR r.p IS NULL THEN r.entry
         WHEN NOT r.is_open THEN CASE WHEN b.prediction > r.p THEN r.p END
         WHEN r.p <= r.entry * (1 - 0.05) OR r.p >= r.entry * (1 + 0.10) THEN NULL
         ELSE r.entry END,
    coalesce(b.prediction, r.p)
  FROM r JOIN b ON b.symbol = r.symbol AND b.i = r.i + 1)
SELECT symbol, datetime, prediction, CAST(signal AS INTEGER) AS signal FROM r
"""


def _rsi_trend_sql() -> str:
    from barlake.plans.backtests import _rsi_signal_ctes
    return _rsi_signal_ctes() + "\nSELECT symbol, datetime, close, signal FROM sig"


RSI_TREND_SIGNALS_SQL = _rsi_trend_sql()
