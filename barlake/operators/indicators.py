"""Technical indicators over keyed bar series.

Bounded look-backs (SMA, RSI, lags) are row-frame window expressions over
``Window.partitionBy(keys).orderBy(datetime)``.  The exponential average is a
true recurrence, which Spark has no built-in for; it is evaluated in
time chunks (see :func:`ema`) so that no task ever holds a whole series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.columns import safe_div, series_window, trailing


def sma(df: DataFrame, col: str = "close", n: int = 50, keys=("symbol",),
        out: str = "sma") -> DataFrame:
    """Mean of the current and ``n - 1`` previous rows; null until ``n`` values exist."""
    w = trailing(series_window(list(keys)), n)
    return df.withColumn(out, F.when(F.count(F.col(col)).over(w) == n, F.avg(col).over(w)))


def diff_returns(df: DataFrame, col: str = "close", keys=("symbol",)) -> DataFrame:
    """``diff`` and ``pct_change`` against the previous row (null on the first row
    and where the previous value is zero)."""
    prev = F.lag(col).over(series_window(list(keys)))
    return (df.withColumn("_prev", prev)
            .withColumn("diff", F.col(col) - F.col("_prev"))
            .withColumn("pct_change", safe_div(F.col(col), F.col("_prev")) - F.lit(1.0))
            .drop("_prev"))


def rsi(df: DataFrame, col: str = "close", n: int = 2, keys=("symbol",),
        out: str = "rsi") -> DataFrame:
    """RSI with simple ``n``-row means of rises and falls (no smoothing).

    The first change counts as 0.  Flat windows and series shorter than ``n``
    give 50; windows without falls give 100.
    """
    w = series_window(list(keys))
    wn = trailing(w, n)
    change = F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0))
    gain = F.avg(F.greatest(F.col("_chg"), F.lit(0.0))).over(wn)
    loss = F.avg(F.greatest(-F.col("_chg"), F.lit(0.0))).over(wn)
    full = F.count(F.lit(1)).over(wn) == n
    value = (F.when(~full, F.lit(50.0))
             .when((F.col("_loss") == 0) & (F.col("_gain") == 0), F.lit(50.0))
             .when(F.col("_loss") == 0, F.lit(100.0))
             .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_gain") / F.col("_loss"))))
    return (df.withColumn("_chg", change)
            .withColumn("_gain", gain).withColumn("_loss", loss).withColumn("_full", full)
            .withColumn(out, F.when(F.col("_full"), value).otherwise(F.lit(50.0)))
            .drop("_chg", "_gain", "_loss", "_full"))


def turning_points(df: DataFrame, col: str = "close", keys=("symbol",),
                   out: str = "point") -> DataFrame:
    """'Peak' when strictly above both neighbours, 'Trough' when strictly below.

    Ends and ties are unlabelled.  The mark reads the next row, so it is known
    one row late.
    """
    w = series_window(list(keys))
    prev, nxt, x = F.lag(col).over(w), F.lead(col).over(w), F.col(col)
    return df.withColumn(out, F.when((x > prev) & (x > nxt), F.lit("Peak"))
                         .when((x < prev) & (x < nxt), F.lit("Trough")))


def crossover(df: DataFrame, a: str, b: str, keys=("symbol",), out: str = "cross") -> DataFrame:
    """'up' when ``a < b`` on the previous row and ``a > b`` now; 'down' mirrored.

    Equality or a null among the four values never crosses.
    """
    w = series_window(list(keys))
    pa, pb = F.lag(a).over(w), F.lag(b).over(w)
    return (df.withColumn("_pa", pa).withColumn("_pb", pb)
            .withColumn(out, F.when((F.col("_pa") < F.col("_pb")) & (F.col(a) > F.col(b)),
                                    F.lit("up"))
                        .when((F.col("_pa") > F.col("_pb")) & (F.col(a) < F.col(b)), F.lit("down")))
            .drop("_pa", "_pb"))


# --------------------------------------------------------------------------
# Exponential moving averages
# --------------------------------------------------------------------------

def decay_rows(alpha: float, passes: int = 1) -> int:
    """Rows after which an arbitrary starting value has decayed below ``e**-40``
    (about 4e-18, under double rounding) through ``passes`` chained averages."""
    q = 1.0 - alpha
    if q <= 0.0:
        return passes
    return passes * (int(math.ceil(40.0 / -math.log(q))) + 1)


def running_average(x: np.ndarray, alpha: float) -> np.ndarray:
    """``e = alpha*x + (1-alpha)*e_prev`` from ``e = x`` on, for all rows at once.

    Each step doubles the number of rows that a sum reaches back, until the
    weight of what is further back is below double rounding.
    """
    e = alpha * x
    e[:1] = x[:1]
    reach, weight = 1, 1.0 - alpha
    while reach < len(e) and weight > 1e-20:
        e[reach:] += weight * e[:-reach]
        reach, weight = 2 * reach, weight * weight
    return e


def ema_passes(x: np.ndarray, g: np.ndarray, alpha: float, span: int, passes: int):
    """Chained EMA passes over rows with consecutive global positions ``g``.

    Pass p (from 0) starts at global row ``p * (span - 1)``, seeded with its
    input there (the first pass with the first value), and is defined from
    ``(p + 1) * (span - 1)`` on.  When the rows begin inside a series
    (``g[0] > 0``) the leading rows are an overlap: each pass starts there
    from its own input and the error of that start decays geometrically.
    """
    outs = []
    for p in range(passes):
        start = p * (span - 1)
        first = int(np.searchsorted(g, start))
        e = np.full(len(x), np.nan)
        e[first:] = running_average(x[first:], alpha)
        e[g < start + span - 1] = np.nan
        outs.append(e)
        x = e
    return outs


def ema(df: DataFrame, col: str = "close", span: int = 14, keys=("symbol",), out: str = "ema",
        passes: int = 1, outs=None, chunk_rows: int = 20000, chunk_days: int = 30) -> DataFrame:
    """Exponential moving average ``e = a*x + (1-a)*e_prev`` with ``a = 2/(span+1)``.

    Seeded with the first non-null value and null until ``span`` non-null
    values have been seen; null inputs are skipped and give null.  With
    ``passes > 1`` the average is applied again to its own output (each pass
    starting at the previous pass's first value); ``outs`` names every pass.

    A whole series never has to sit in one task.  Rows are numbered within
    each series from per-(series, time chunk) counts, cut into blocks of
    ``chunk_rows`` rows, and every block also receives the rows just before it
    (enough for a wrong starting value to decay below double rounding).  The
    blocks are evaluated in parallel by a grouped pandas function, so a series
    of any length gives the same values as one sequential pass.
    """
    keys = list(keys)
    alpha = 2.0 / (span + 1.0)
    names = list(outs) if outs else ([out] if passes == 1 else
                                     [f"{out}_{p + 1}" for p in range(passes)])
    overlap = decay_rows(alpha, passes) + passes * span
    block = max(int(chunk_rows), 2 * overlap)
    value = F.col(col).cast("double")
    valid = value.isNotNull() & ~F.isnan(value)
    base = df.withColumn("_x", value)
    good = (base.filter(valid)
            .withColumn("_tc", F.floor(F.unix_seconds("datetime") / F.lit(int(chunk_days) * 86400))))
    counts = good.groupBy(*keys, "_tc").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_tc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    within = Window.partitionBy(*keys, "_tc").orderBy("datetime")
    numbered = (good.join(offsets, [*keys, "_tc"])
                .withColumn("_g", F.col("_off") + F.row_number().over(within) - 1)
                .drop("_off", "_tc"))
    blk = F.floor(F.col("_g") / F.lit(block))
    tail = F.pmod(F.col("_g"), F.lit(block)) >= block - overlap
    targets = F.when(tail, F.array(F.struct(blk.alias("_b"), F.lit(False).alias("_ov")),
                                   F.struct((blk + 1).alias("_b"), F.lit(True).alias("_ov"))))\
        .otherwise(F.array(F.struct(blk.alias("_b"), F.lit(False).alias("_ov"))))
    spread = numbered.withColumn("_t", F.explode(targets)).select("*", "_t._b", "_t._ov").drop("_t")
    passthrough = list(df.columns)
    schema = T.StructType([*df.schema.fields, *[T.StructField(n, T.DoubleType()) for n in names]])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_g", kind="mergesort")
        res = ema_passes(pdf["_x"].to_numpy(dtype="float64"), pdf["_g"].to_numpy(dtype="int64"),
                         alpha, span, passes)
        keep = ~pdf["_ov"].to_numpy(dtype=bool)
        result = pdf.loc[keep, passthrough].copy()
        for name, e in zip(names, res):
            result[name] = e[keep]
        return result

    computed = spread.groupBy(*keys, "_b").applyInPandas(run, schema)
    skipped = base.filter(~valid).select(
        *passthrough, *[F.lit(None).cast("double").alias(n) for n in names])
    return computed.unionByName(skipped)


def trix(df: DataFrame, col: str = "close", n: int = 14, keys=("symbol",),
         chunk_rows: int = 20000) -> DataFrame:
    """TRIX: ``100 * (ema3 / previous ema3 - 1)`` of a triple EMA, and its
    ``n``-row mean as the signal line (null until ``n`` TRIX values exist).

    The three passes run together in one distributed pass (see :func:`ema`).
    """
    keys = list(keys)
    x = ema(df, col, n, keys, passes=3, outs=["_e1", "_e2", "_e3"], chunk_rows=chunk_rows)
    w = series_window(keys)
    x = x.withColumn("trix", F.lit(100.0) * (safe_div(F.col("_e3"), F.lag("_e3").over(w)) - 1))
    wn = trailing(w, n)
    return (x.withColumn("signal", F.when(F.count("trix").over(wn) == n, F.avg("trix").over(wn)))
            .drop("_e1", "_e2", "_e3"))
