"""Series jobs over silver bars: de-duplication, resampling, grids, alignment and panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import nan_to_null, series_window
from barlake.operators import bars as bar_ops
from barlake.operators import models as model_ops
from barlake.operators import series as ser
from barlake.plans.indicators import bars_15min, bars_daily
from barlake.schemas import SILVER_COLUMNS
from barlake.plans import statements as st_sql
from barlake.sources.tables import read_table

INDICES = ["EuroStoxx50", "DAX", "IBEX35", "Nasdaq", "DowJones", "Nikkei225", "SP500"]
PANEL_TARGET = "XBTUSD"
PANEL_PREDICTORS = ["SP500", "Nasdaq", "GCUSD", "USDEUR"]
#: The modelled coins and the series that predict each of them.
COIN_PREDICTORS = {
    "XBTUSD": ["SP500", "Nikkei225", "IBEX35", "Nasdaq", "DAX"],
    "ETHUSD": ["XBTUSD", "Nikkei225", "Nasdaq", "IBEX35"],
    "LINKUSD": ["XBTUSD", "Nikkei225", "DAX", "IBEX35"],
    "XDGUSD": ["XBTUSD", "Nikkei225", "DAX", "IBEX35"],
}
PIVOT_SYMBOLS = ["XBTUSD", "ETHUSD", "SP500", "Nasdaq", "GCUSD", "USDEUR"]


def silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_bars")


def dedupe_silver_bars(spark: SparkSession, root: str) -> DataFrame:
    """One silver row per series and bar time, keeping the latest promotion."""
    return bar_ops.dedupe_bars(silver(spark, root)).select(*SILVER_COLUMNS)


def dedupe_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per series and bar time keeping the first promotion's values."""
    cols = ["symbol", "frequency", "datetime", "open", "high", "low", "close", "volume", "trades",
            "audit_time"]
    return bar_ops.dedupe_first(silver(spark, root).select(*cols))


def resample_last(spark: SparkSession, root: str, interval_seconds: int = 900) -> DataFrame:
    """15-minute bars resampled per symbol to each column's last non-null value."""
    src = silver(spark, root).filter(F.col("frequency") == "15min")
    out = bar_ops.resample_last(src, interval_seconds)
    return out.select("symbol", "datetime", "open", "high", "low", "close", "volume", "trades")


def daily_last(spark: SparkSession, root: str) -> DataFrame:
    """The latest 15-minute bar of each symbol and calendar day."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "open", "high", "low", "close",
                                          "volume")
    return bar_ops.daily_last(bars).select("symbol", "date", "datetime", "open", "high", "low",
                                           "close", "volume")


def pivot_closes(spark: SparkSession, root: str, symbols=PIVOT_SYMBOLS) -> DataFrame:
    """Daily closes of chosen symbols from long to wide, one column per symbol."""
    daily = silver(spark, root).filter(F.col("frequency") == "1day")
    return ser.pivot_closes(daily, symbols)


def regularize_series(spark: SparkSession, root: str) -> DataFrame:
    """Every 15-minute series on a full grid from its first to its last bar."""
    bars = bars_15min(spark, root).select("symbol", "datetime", "open", "high", "low", "close",
                                          "volume")
    return ser.regularize(bars, 900).select("symbol", "datetime", "open", "high", "low", "close",
                                            "volume", "present")


def fill_gaps(spark: SparkSession, root: str, order: str = "forward_backward") -> DataFrame:
    """Closes of regularized 15-minute series filled forward, backward or both."""
    grid = regularize_series(spark, root).select("symbol", "datetime", "close")
    grid = grid.withColumn("filled", F.col("close").isNull())
    return ser.fill_gaps(grid, ["close"], order).select("symbol", "datetime", "close", "filled")


def align_closes(spark: SparkSession, root: str, target: str = PANEL_TARGET,
                 indices=INDICES) -> DataFrame:
    """Index closes beside a crypto's 15-minute closes on the crypto's timeline."""
    return ser.align(bars_15min(spark, root), target, indices)


def align_filled(spark: SparkSession, root: str, target: str = PANEL_TARGET, indices=INDICES,
                 order: str = "forward_backward") -> DataFrame:
    """Aligned index closes filled forward then backward along the target's rows.

    The default order back-fills, which uses later quotes; ``order`` can be
    set to fill forward only for a causal panel.
    """
    aligned = align_closes(spark, root, target, indices).withColumn("_t", F.lit(target))
    cols = [f"{s}_close" for s in indices]
    return ser.fill_gaps(aligned, cols, order, keys=["_t"]).drop("_t")


def daily_panel(spark: SparkSession, root: str, target: str = PANEL_TARGET,
                predictors=PANEL_PREDICTORS, start=None, end=None) -> DataFrame:
    """The daily model input: target close as label beside back-filled predictor closes."""
    return ser.daily_panel(bars_daily(spark, root), target, predictors, start, end)


def coin_panels(spark: SparkSession, root: str, panels: dict | None = None,
                newest: bool = False) -> DataFrame:
    """Model panels of several coins: the next close beside the filled closes of predictors.

    A coin's newest bar has no next close; it is left out unless ``newest`` is set.

    ``panels`` maps a coin to its predictors.  Quotes are taken at the coin's
    own times and filled forward, then backward, which uses later quotes.
    """
    panels = panels or COIN_PREDICTORS
    used = [p for own in panels.values() for p in own]
    symbols = list(dict.fromkeys([p for p in used if p in panels] + used))  # coins first
    stored = silver(spark, root).withColumn("close", nan_to_null("close"))
    bars = bar_ops.latest_bars(stored).select("symbol", "datetime", "close")
    quotes = (bars.where(F.col("symbol").isin(symbols)).groupBy("datetime")
              .pivot("symbol", symbols).agg(F.first("close")))
    rows = (bars.where(F.col("symbol").isin(*panels)).withColumnRenamed("symbol", "target")
            .join(quotes, "datetime", "left"))
    names = [f"{s}_close" for s in symbols]
    rows = rows.select("target", "datetime", "close", *[
        F.when(F.col("target").isin([t for t, own in panels.items() if s in own]), F.col(s)).alias(n)
        for s, n in zip(symbols, names)])
    w = series_window(["target"])
    filled = ser.fill_gaps(rows, names, "forward_backward", keys=["target"])
    return (filled.withColumns({"label": F.lead("close").over(w),
                                "_next": F.lead("datetime").over(w)})
            .where(F.col("_next").isNotNull() | newest).select("target", "datetime", "close", "label", *names))


def cadence_report(spark: SparkSession, root: str) -> DataFrame:
    """Spacing check of every stored 15-minute series, repeats included."""
    rows = silver(spark, root).filter(F.col("frequency") == "15min")
    return ser.cadence(rows, 900)


def random_split(spark: SparkSession, root: str, test_size: float = 0.3,
                 seed: int = 42) -> DataFrame:
    """Reproducible random holdout of 15-minute bars, stable under repartitioning."""
    bars = bars_15min(spark, root).select("symbol", "datetime")
    return model_ops.random_split(bars, ["symbol", "datetime"], test_size, seed)


def time_split(spark: SparkSession, root: str, n_train: int = 592, cutoff=None) -> DataFrame:
    """Ordered split of each daily series: the first rows (or rows before a date) train."""
    bars = bars_daily(spark, root).select("symbol", "datetime")
    return model_ops.time_split(bars, ["symbol"], n_train, cutoff)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results.
# ---------------------------------------------------------------------------

_LATEST = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {key}
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars {where}) WHERE rn = 1
"""

DEDUPE_SILVER_BARS_SQL = "SELECT symbol, base_currency, type, datetime, date, time, frequency, " \
    "year, month, day, open, high, low, close, volume, trades, audit_time FROM (" + \
    _LATEST.format(key="symbol, base_currency, frequency, datetime", where="") + ")"

DEDUPE_FIRST_SQL = """
SELECT symbol, frequency, datetime, open, high, low, close, volume, trades, audit_time FROM (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, frequency, datetime
      ORDER BY audit_time, close, volume NULLS FIRST, high, low, open, trades NULLS FIRST) AS rn
  FROM silver_bars) WHERE rn = 1
"""

DAILY_LAST_SQL = "WITH bars AS (" + _LATEST.format(
    key="symbol, datetime", where="WHERE frequency = '15min'") + """)
SELECT symbol, CAST(datetime AS DATE) AS date, max(datetime) AS datetime,
       arg_max(open, datetime) AS open, arg_max(high, datetime) AS high,
       arg_max(low, datetime) AS low, arg_max(close, datetime) AS close,
       arg_max(volume, datetime) AS volume
FROM bars GROUP BY symbol, CAST(datetime AS DATE)
"""

PIVOT_CLOSES_SQL = """
SELECT CAST(datetime AS DATE) AS date,
  avg(close) FILTER (WHERE symbol = 'XBTUSD') AS XBTUSD_close,
  avg(close) FILTER (WHERE symbol = 'ETHUSD') AS ETHUSD_close,
  avg(close) FILTER (WHERE symbol = 'SP500') AS SP500_close,
  avg(close) FILTER (WHERE symbol = 'Nasdaq') AS Nasdaq_close,
  avg(close) FILTER (WHERE symbol = 'GCUSD') AS GCUSD_close,
  avg(close) FILTER (WHERE symbol = 'USDEUR') AS USDEUR_close
FROM silver_bars
WHERE frequency = '1day' AND symbol IN ('XBTUSD', 'ETHUSD', 'SP500', 'Nasdaq', 'GCUSD', 'USDEUR')
GROUP BY 1
"""

_GRID = "WITH bars AS (" + _LATEST.format(
    key="symbol, datetime", where="WHERE frequency = '15min'") + """),
span AS (SELECT symbol, min(datetime) AS a, max(datetime) AS b FROM bars GROUP BY symbol),
grid AS (SELECT symbol, unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS datetime FROM span),
reg AS (
  SELECT g.symbol, g.datetime, b.open, b.high, b.low, b.close, b.volume,
         b.symbol IS NOT NULL AS present
  FROM grid g LEFT JOIN bars b USING (symbol, datetime))
"""

REGULARIZE_SERIES_SQL = _GRID + "SELECT * FROM reg"

FILL_GAPS_SQL = _GRID + """
, f AS (
  SELECT symbol, datetime, close IS NULL AS filled,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY datetime
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
  FROM reg)
SELECT symbol, datetime,
       coalesce(ff, first_value(ff IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY datetime
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close,
       filled
FROM f
"""

_ALIGN = "WITH bars AS (" + _LATEST.format(
    key="symbol, datetime", where="WHERE frequency = '15min'") + """),
t AS (SELECT datetime, close FROM bars WHERE symbol = 'XBTUSD'),
al AS (
  SELECT t.datetime, t.close,
    (SELECT close FROM bars b WHERE b.symbol = 'EuroStoxx50' AND b.datetime = t.datetime)
        AS EuroStoxx50_close,
    (SELECT close FROM bars b WHERE b.symbol = 'DAX' AND b.datetime = t.datetime) AS DAX_close,
    (SELECT close FROM bars b WHERE b.symbol = 'IBEX35' AND b.datetime = t.datetime)
        AS IBEX35_close,
    (SELECT close FROM bars b WHERE b.symbol = 'Nasdaq' AND b.datetime = t.datetime)
        AS Nasdaq_close,
    (SELECT close FROM bars b WHERE b.symbol = 'DowJones' AND b.datetime = t.datetime)
        AS DowJones_close,
    (SELECT close FROM bars b WHERE b.symbol = 'Nikkei225' AND b.datetime = t.datetime)
        AS Nikkei225_close,
    (SELECT close FROM bars b WHERE b.symbol = 'SP500' AND b.datetime = t.datetime)
        AS SP500_close
  FROM t)
"""

ALIGN_CLOSES_SQL = _ALIGN + "SELECT * FROM al"

_FILL_COL = """
  coalesce(last_value({c} IGNORE NULLS) OVER w1,
           first_value({c} IGNORE NULLS) OVER w2) AS {c}"""

ALIGN_FILLED_SQL = _ALIGN + "SELECT datetime, close," + ",".join(
    _FILL_COL.format(c=f"{s}_close") for s in INDICES) + """
FROM al WINDOW w1 AS (ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               w2 AS (ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

_PANEL_COL = """
  (SELECT arg_min(close, datetime) FROM bars b
   WHERE b.symbol = '{p}' AND CAST(b.datetime AS DATE) = (
     SELECT min(CAST(b2.datetime AS DATE)) FROM bars b2
     WHERE b2.symbol = '{p}' AND CAST(b2.datetime AS DATE) >= t.date)) AS {p}_close"""

DAILY_PANEL_SQL = "WITH bars AS (" + _LATEST.format(
    key="symbol, datetime", where="WHERE frequency = '1day'") + """),
t AS (SELECT CAST(datetime AS DATE) AS date, arg_min(close, datetime) AS label
      FROM bars WHERE symbol = 'XBTUSD' GROUP BY 1)
SELECT t.date,""" + ",".join(_PANEL_COL.format(p=p) for p in PANEL_PREDICTORS) + """,
  t.label
FROM t
"""

CADENCE_REPORT_SQL = """
WITH g AS (
  SELECT symbol, datetime,
         epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY symbol ORDER BY datetime))
           AS gap
  FROM silver_bars WHERE frequency = '15min')
SELECT symbol, count(*) AS rows,
       min(datetime) FILTER (WHERE gap = 900000000) AS first_regular,
       count(*) FILTER (WHERE gap IS NOT NULL AND gap <> 900000000) AS irregular_gaps,
       count(*) FILTER (WHERE gap = 0) AS repeated_times,
       CAST(floor(max(gap) / 60000000) AS BIGINT) AS max_gap_minutes
FROM g GROUP BY symbol
"""

TIME_SPLIT_SQL = "WITH bars AS (" + _LATEST.format(
    key="symbol, datetime", where="WHERE frequency = '1day'") + """)
SELECT symbol, datetime,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY datetime) <= 592
            THEN 'train' ELSE 'test' END AS split
FROM bars
"""

RESAMPLE_LAST_SQL = st_sql.RESAMPLE_LAST

COIN_PANELS_SQL = """
WITH bars AS (
  SELECT symbol, datetime, nullif(close, 'NaN'::DOUBLE) AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, datetime ORDER BY audit_time DESC,
        nullif(close, 'NaN'::DOUBLE) DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '15min') WHERE rn = 1),
pairs(target, predictor) AS (VALUES
  ('XBTUSD', 'SP500'), ('XBTUSD', 'Nikkei225'), ('XBTUSD', 'IBEX35'), ('XBTUSD', 'Nasdaq'),
  ('XBTUSD', 'DAX'), ('ETHUSD', 'XBTUSD'), ('ETHUSD', 'Nikkei225'), ('ETHUSD', 'Nasdaq'),
  ('ETHUSD', 'IBEX35'), ('LINKUSD', 'XBTUSD'), ('LINKUSD', 'Nikkei225'), ('LINKUSD', 'DAX'),
  ('LINKUSD', 'IBEX35'), ('XDGUSD', 'XBTUSD'), ('XDGUSD', 'Nikkei225'), ('XDGUSD', 'DAX'),
  ('XDGUSD', 'IBEX35')),
q AS (
  SELECT p.target, p.predictor, t.datetime, t.close, b.close AS quote,
         lead(t.close) OVER w AS label, lead(t.datetime) OVER w AS following
  FROM pairs p JOIN bars t ON t.symbol = p.target
  LEFT JOIN bars b ON b.symbol = p.predictor AND b.datetime = t.datetime
  WINDOW w AS (PARTITION BY p.target, p.predictor ORDER BY t.datetime)),
f AS (
  SELECT *, coalesce(
      last_value(quote IGNORE NULLS) OVER (PARTITION BY target, predictor ORDER BY datetime
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(quote IGNORE NULLS) OVER (PARTITION BY target, predictor ORDER BY datetime
          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
  FROM q)
SELECT target, datetime, any_value(close) AS close, any_value(label) AS label,
       max(filled) FILTER (WHERE predictor = 'XBTUSD') AS XBTUSD_close,
       max(filled) FILTER (WHERE predictor = 'SP500') AS SP500_close,
       max(filled) FILTER (WHERE predictor = 'Nikkei225') AS Nikkei225_close,
       max(filled) FILTER (WHERE predictor = 'IBEX35') AS IBEX35_close,
       max(filled) FILTER (WHERE predictor = 'Nasdaq') AS Nasdaq_close,
       max(filled) FILTER (WHERE predictor = 'DAX') AS DAX_close
FROM f WHERE following IS NOT NULL GROUP BY target, datetime
"""
