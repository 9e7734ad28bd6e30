"""Strategy signal generators: each returns keys, datetime, a price and ``signal``.

Signals are 1 (long), 0 (cash) or -1 (short).  Column-only strategies stay in
window expressions; the stop/take rule depends on its own path (the entry
price decides the exit), so it runs as a keyed scan in pandas, parallel
across series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.columns import running, series_window
from barlake.operators.indicators import crossover, rsi, sma, trix, turning_points


def time_slice(df: DataFrame, start=None, end=None, closed: str = "left",
               col: str = "datetime") -> DataFrame:
    """Rows with ``start <= t < end`` (``closed='left'``), ``'both'``, ``'right'`` or ``'neither'``."""
    c = F.col(col)
    if start is not None:
        s = F.lit(start).cast(df.schema[col].dataType)
        df = df.filter(c >= s if closed in ("left", "both") else c > s)
    if end is not None:
        e = F.lit(end).cast(df.schema[col].dataType)
        df = df.filter(c <= e if closed in ("right", "both") else c < e)
    return df


def rsi_trend_signals(bars: DataFrame, short: int = 50, long: int = 200, n: int = 2,
                      buy: float = 30, sell: float = 80, keys=("symbol",)) -> DataFrame:
    """1 when RSI < buy in an uptrend (short SMA above long), -1 when RSI > sell in a
    downtrend, else 0 (also while an average warms up).  No position is carried."""
    keys = list(keys)
    x = sma(bars, "close", short, keys, "_s")
    x = sma(x, "close", long, keys, "_l")
    x = rsi(x, "close", n, keys, "_rsi")
    signal = (F.when((F.col("_rsi") < buy) & (F.col("_s") > F.col("_l")), F.lit(1))
              .when((F.col("_rsi") > sell) & (F.col("_s") < F.col("_l")), F.lit(-1))
              .otherwise(F.lit(0)))
    return x.select(*keys, "datetime", "close", signal.alias("signal"))


def trix_wave_signals(bars: DataFrame, n: int = 14, keys=("symbol",),
                      confirm_lag: int = 0) -> DataFrame:
    """Enter on an upward TRIX cross at a trough, exit on a downward cross at a peak.

    The position is the latest event carried forward (1 after an entry, 0
    after an exit or before any event).  Turning points read the next close by
    default; ``confirm_lag=1`` uses the mark one row later, which is causal.
    Each series' first row is left out.
    """
    keys = list(keys)
    x = trix(bars.select(*keys, "datetime", "close"), "close", n, keys)
    x = crossover(x, "trix", "signal", keys, "cross")
    x = turning_points(x, "close", keys, "point")
    w = series_window(keys)
    point = F.lag("point", confirm_lag).over(w) if confirm_lag else F.col("point")
    event = (F.when((F.col("cross") == "up") & (point == "Trough"), F.lit(1))
             .when((F.col("cross") == "down") & (point == "Peak"), F.lit(0)))
    return (x.withColumn("_event", event)
            .withColumn("_pos", F.coalesce(F.last("_event", ignorenulls=True).over(running(w)),
                                           F.lit(0)))
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") > 1)
            .select(*keys, "datetime", "close", F.col("_pos").cast("int").alias("signal")))


def forecast_direction_signals(forecasts: DataFrame, col: str = "prediction",
                               keys=("symbol",)) -> DataFrame:
    """1 when the forecast rises above the previous one, else 0; the first row is dropped."""
    keys = list(keys)
    w = series_window(keys)
    prev = F.lag(col).over(w)
    return (forecasts.withColumn("_prev", prev).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") > 1)
            .withColumn("signal", F.when(F.col(col) > F.col("_prev"), F.lit(1)).otherwise(F.lit(0)))
            .drop("_prev", "_rn"))


def stop_take_steps(pred: np.ndarray, stop: float, take: float, state=None) -> list[tuple]:
    """The stop/take rule over one series in time order.

    ``state`` is ``(open, entry, previous prediction)`` before the first row.
    For every row there is the signal and the state after it, so that a scan
    can resume at any row.
    """
    is_open, entry, prev = state if state is not None else (False, np.nan, np.nan)
    found = []
    for v in pred:
        signal = 0
        if v is not None and not np.isnan(v):
            if np.isnan(prev):
                pass
            elif not is_open:
                if v > prev:
                    is_open, entry, signal = True, prev, 1
            elif prev <= entry * (1 - stop) or prev >= entry * (1 + take):
                is_open, entry = False, np.nan
            else:
                signal = 1
            prev = v
        found.append((signal, is_open, entry, prev))
    return found


def stop_take_path(pred: np.ndarray, stop: float, take: float, state=None):
    """The signals of a series, and the state after its last row."""
    found = stop_take_steps(pred, stop, take, state)
    last = found[-1][1:] if found else state if state is not None else (False, np.nan, np.nan)
    return np.array([x[0] for x in found], dtype="int32"), last


def stop_take_signals(forecasts: DataFrame, col: str = "prediction", stop: float = 0.05,
                      take: float = 0.10, keys=("symbol",)) -> DataFrame:
    """Long/flat signals with a stop-loss and a take-profit on the entry forecast.

    Let ``p`` be the latest earlier non-null prediction.  When flat and the
    prediction exceeds ``p``: go long with ``entry = p``.  When long and
    ``p <= entry*(1-stop)`` or ``p >= entry*(1+take)``: go flat.  A null
    prediction emits 0 and changes nothing; the first row emits 0.
    """
    keys = list(keys)
    fields = [forecasts.schema[k] for k in keys]
    schema = T.StructType([*fields, T.StructField("datetime", T.TimestampType()),
                           T.StructField(col, T.DoubleType()),
                           T.StructField("signal", T.IntegerType())])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("datetime", kind="mergesort")
        sig, _ = stop_take_path(pdf[col].to_numpy(dtype="float64", na_value=np.nan), stop, take)
        pdf = pdf.copy()
        pdf["signal"] = sig
        return pdf[[*keys, "datetime", col, "signal"]]

    return (forecasts.select(*keys, "datetime", F.col(col).cast("double").alias(col))
            .groupBy(*keys).applyInPandas(scan, schema))


def apply_strategy(bars: DataFrame, fn, model=None, start=None, end=None) -> DataFrame:
    """Run a user strategy as a table function and keep its signal columns.

    ``fn(bars, model)`` returns a DataFrame with at least datetime, close and
    signal (and any key columns of ``bars``).  Bars are cut to ``[start, end)``
    first.
    """
    sliced = time_slice(bars, start, end)
    result = fn(sliced, model)
    keep = [c for c in result.columns if c not in ("close", "signal", "datetime")
            and c in bars.columns and c in ("symbol", "frequency", "base_currency")]
    return result.select(*keep, "datetime", "close", F.col("signal").cast("int").alias("signal"))


def apply_row_models(df: DataFrame, models: dict) -> DataFrame:
    """Add one column per user row model; each model maps a row's columns to a value.

    ``models`` maps an output name to a function of a column accessor that
    returns a Column expression, so the models stay JVM-side.
    """
    for name, fn in models.items():
        df = df.withColumn(name, fn(F.col))
    return df


def sample_linear_model(c):
    """Starter template model: ``2x + 3`` on the close."""
    return F.lit(2.0) * c("close") + F.lit(3.0)


def sample_max_model(c):
    """Starter template model: ``x2 + max(3*x0, x1 + 2)`` on (open, high, low)."""
    # greatest() skips nulls, so a missing input is made explicit.
    missing = c("open").isNull() | c("high").isNull()
    return F.when(~missing, c("low") + F.greatest(F.lit(3.0) * c("open"), c("high") + F.lit(2.0)))
