"""Profiling, statistical tests and the daily panel regression diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import models as mdl
from barlake.operators import stats
from barlake.plans.indicators import bars_daily
from barlake.plans.series import PANEL_PREDICTORS, daily_panel
from barlake.sources.tables import read_table

PANEL_X = [f"{p}_close" for p in PANEL_PREDICTORS]
PANEL_COLUMNS = [*PANEL_X, "label"]


def profile_series(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every stored silver series and value column."""
    return stats.profile(read_table(spark, root, "silver_bars"))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Series timestamps stored more than once in silver, and whether copies agree."""
    return stats.duplicate_report(read_table(spark, root, "silver_bars"))


def non_finite_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing and non-finite values per silver series and column."""
    return stats.non_finite_counts(read_table(spark, root, "silver_bars"))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between all columns of the daily model panel."""
    return stats.correlation_matrix(daily_panel(spark, root), PANEL_COLUMNS)


def density_grid(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """30 by 30 counts of each predictor's daily close against the target's."""
    return stats.density_grid(daily_panel(spark, root), PANEL_X, "label", bins)


def seasonal_decompose(spark: SparkSession, root: str, period: int = 7) -> DataFrame:
    """Additive decomposition of each symbol's daily close."""
    daily = bars_daily(spark, root).select("symbol", "datetime", "close")
    return stats.seasonal_decompose(daily, "close", period).select(
        "symbol", "datetime", "close", "trend", "seasonal", "residual")


def adf_test(spark: SparkSession, root: str, max_lag=None) -> DataFrame:
    """Augmented Dickey-Fuller test per symbol on daily closes."""
    daily = bars_daily(spark, root).select("symbol", "datetime", "close")
    return stats.adf_test(daily, "close", max_lag=max_lag)


def acf(spark: SparkSession, root: str, nlags: int = 30) -> DataFrame:
    """Autocorrelation of each symbol's daily close with Bartlett bands."""
    daily = bars_daily(spark, root).select("symbol", "datetime", "close")
    return stats.acf(daily, "close", nlags).select("symbol", "lag", "acf", "band")


def pacf(spark: SparkSession, root: str, nlags: int = 30) -> DataFrame:
    """Partial autocorrelation of each symbol's daily close (Yule-Walker)."""
    daily = bars_daily(spark, root).select("symbol", "datetime", "close")
    return stats.pacf(stats.acf(daily, "close", nlags), nlags)


def panel_fit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows of the default daily panel, the regression sample."""
    return daily_panel(spark, root).dropna(subset=PANEL_COLUMNS)


def ols_summary(spark: SparkSession, root: str) -> DataFrame:
    """OLS summary of the daily panel regression of the label on the predictors."""
    return mdl.ols_fit(panel_fit_rows(spark, root), "label", PANEL_X).drop("_all")


def panel_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Residual, leverage and studentized residual of every fitted panel date."""
    rows = panel_fit_rows(spark, root)
    fit = mdl.inverse_gram(rows, "label", PANEL_X).drop("_all")
    return mdl.residuals(rows, "label", PANEL_X, fit)


def studentized_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Internally studentized residuals of the daily panel regression."""
    return panel_residuals(spark, root).select("date", "residual", "leverage", "studentized")


def durbin_watson(spark: SparkSession, root: str) -> DataFrame:
    """Durbin-Watson statistic of the panel residuals in date order."""
    return stats.durbin_watson(panel_residuals(spark, root), "residual", "date")


def jarque_bera(spark: SparkSession, root: str) -> DataFrame:
    """Jarque-Bera normality test of the panel residuals."""
    return stats.jarque_bera(panel_residuals(spark, root), "residual")


def shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    """Shapiro-Wilk W and p-value of the panel residuals."""
    return stats.shapiro_wilk(panel_residuals(spark, root), "residual")


def ks_normal(spark: SparkSession, root: str, standardize: bool = False) -> DataFrame:
    """Kolmogorov-Smirnov distance of the panel residuals from the standard normal."""
    return stats.ks_normal(panel_residuals(spark, root), "residual", standardize)


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results.
# ---------------------------------------------------------------------------

_LONG = """
WITH long AS (
  SELECT symbol, frequency, datetime, "column",
         CASE WHEN isnan(value) THEN NULL ELSE value END AS v, value
  FROM (SELECT symbol, frequency, datetime, open, high, low, close, volume,
               CAST(trades AS DOUBLE) AS trades FROM silver_bars)
  UNPIVOT (value FOR "column" IN (open, high, low, close, volume, trades)))
"""

_LONG_ALL = _LONG.replace(
    'UNPIVOT (value FOR "column" IN', 'UNPIVOT INCLUDE NULLS (value FOR "column" IN')

PROFILE_SERIES_SQL = _LONG_ALL + """
SELECT symbol, frequency, "column", min(datetime) AS first_datetime, count(*) AS rows,
       count(v) AS count, 1 - count(v) / count(*) AS missing_share, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY symbol, frequency, "column"
"""

NON_FINITE_COUNTS_SQL = _LONG_ALL + """
SELECT symbol, frequency, "column", count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(value)) AS nans,
       count(*) FILTER (WHERE isinf(value)) AS infinities
FROM long GROUP BY symbol, frequency, "column"
"""

_SILVER_COLS = ["symbol", "base_currency", "type", "datetime", "date", "time", "frequency",
                "year", "month", "day", "open", "high", "low", "close", "volume", "trades",
                "audit_time"]

DUPLICATE_REPORT_SQL = """
SELECT symbol, frequency, datetime, count(*) AS copies,
       (""" + " AND ".join(
    f"count(DISTINCT coalesce(CAST({c} AS VARCHAR), '<null>')) = 1" for c in _SILVER_COLS) + """)
         AS identical,
       count(DISTINCT audit_time) AS audit_times
FROM silver_bars GROUP BY symbol, frequency, datetime HAVING count(*) > 1
"""

_PANEL = """
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, datetime
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '1day') WHERE rn = 1),
t AS (SELECT CAST(datetime AS DATE) AS date, arg_min(close, datetime) AS label
      FROM bars WHERE symbol = 'XBTUSD' GROUP BY 1),
panel AS (
  SELECT t.date,""" + ",".join(f"""
    (SELECT arg_min(close, datetime) FROM bars b WHERE b.symbol = '{p}'
       AND CAST(b.datetime AS DATE) = (SELECT min(CAST(b2.datetime AS DATE)) FROM bars b2
         WHERE b2.symbol = '{p}' AND CAST(b2.datetime AS DATE) >= t.date)) AS {p}_close"""
                                  for p in PANEL_PREDICTORS) + """,
    t.label
  FROM t)
"""


def _corr_pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {both}) >= 2
        AND stddev_samp({a}) FILTER (WHERE {both}) > 0
        AND stddev_samp({b}) FILTER (WHERE {both}) > 0
       THEN covar_samp({a}, {b}) FILTER (WHERE {both})
            / (stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}))
  END AS corr,
  count(*) FILTER (WHERE {both}) AS n
FROM panel"""


CORRELATION_MATRIX_SQL = _PANEL + "\nUNION ALL".join(
    _corr_pair(a, b) for a in PANEL_COLUMNS for b in PANEL_COLUMNS)


def _density_part(p: str) -> str:
    x = f"{p}"
    return f"""
SELECT '{x}' AS predictor, x_bin, y_bin, count(*) AS count FROM (
  SELECT CAST(CASE WHEN x1 = x0 THEN 1 ELSE least(floor((x - x0) / ((x1 - x0) / 30.0)) + 1, 30)
              END AS INTEGER) AS x_bin,
         CAST(CASE WHEN y1 = y0 THEN 1 ELSE least(floor((y - y0) / ((y1 - y0) / 30.0)) + 1, 30)
              END AS INTEGER) AS y_bin
  FROM (SELECT {x} AS x, label AS y,
               min({x}) OVER () AS x0, max({x}) OVER () AS x1,
               min(label) OVER () AS y0, max(label) OVER () AS y1
        FROM panel WHERE {x} IS NOT NULL AND label IS NOT NULL))
GROUP BY x_bin, y_bin"""


DENSITY_GRID_SQL = _PANEL + "\nUNION ALL".join(_density_part(p) for p in PANEL_X)

SEASONAL_DECOMPOSE_SQL = """
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, datetime
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '1day') WHERE rn = 1),
x AS (
  SELECT symbol, datetime, close,
         row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1 AS i,
         CASE WHEN count(close) OVER w = 7 THEN avg(close) OVER w END AS trend
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime
                         ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
ph AS (SELECT symbol, i % 7 AS phase, avg(close - trend) AS pm FROM x GROUP BY symbol, i % 7),
c AS (SELECT symbol, avg(pm) AS cm FROM ph GROUP BY symbol)
SELECT x.symbol, x.datetime, x.close, x.trend, ph.pm - c.cm AS seasonal,
       x.close - x.trend - (ph.pm - c.cm) AS residual
FROM x JOIN ph ON ph.symbol = x.symbol AND ph.phase = x.i % 7 JOIN c ON c.symbol = x.symbol
"""

ACF_SQL = """
WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, datetime
        ORDER BY audit_time DESC, close DESC, volume DESC NULLS LAST, high DESC, low DESC,
                 open DESC, trades DESC NULLS LAST) AS rn
    FROM silver_bars WHERE frequency = '1day') WHERE rn = 1),
x AS (SELECT symbol, close - avg(close) OVER (PARTITION BY symbol) AS d,
             row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS i,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM bars),
lags AS (SELECT DISTINCT symbol, n, unnest(range(0, least(30, n - 1) + 1)) AS lag FROM x),
c AS (
  SELECT l.symbol, l.lag, l.n,
         (SELECT sum(a.d * b.d) FROM x a JOIN x b ON a.symbol = b.symbol AND a.i = b.i + l.lag
          WHERE a.symbol = l.symbol) AS num,
         (SELECT sum(d * d) FROM x WHERE x.symbol = l.symbol) AS den
  FROM lags l),
a AS (SELECT symbol, lag, n, CASE WHEN den > 0 THEN num / den END AS acf FROM c)
SELECT symbol, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0
       ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER (
            PARTITION BY symbol ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            0)) / n) END AS band
FROM a
"""
