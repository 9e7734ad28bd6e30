"""Series shaping: regular grids, gap filling, alignment, pivots and panels.

Every operator is keyed; windows always carry a partition key.  Alignment of
many series onto one timeline is a single grouped pivot (one shuffle on the
time column) instead of a chain of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import running, series_window

FILL_ORDERS = ("forward", "backward", "forward_backward", "backward_forward")


def regularize(bars: DataFrame, step_seconds: int = 900, keys=("symbol",),
               block: int = 96) -> DataFrame:
    """One row per series and step from its first to its last time, bars left-joined.

    Steps are ``first + k * step``.  The grid is generated in blocks of
    ``block`` steps so no single row ever holds a long array.  ``present``
    marks steps that carry a bar.
    """
    keys = list(keys)
    span = bars.groupBy(*keys).agg(F.unix_seconds(F.min("datetime")).alias("_a"),
                                   F.unix_seconds(F.max("datetime")).alias("_b"))
    kmax = F.floor((F.col("_b") - F.col("_a")) / F.lit(step_seconds))
    blocks = span.select(*keys, "_a", kmax.alias("_kmax"),
                         F.explode(F.sequence(F.lit(0).cast("long"),
                                              F.floor(kmax / F.lit(block)))).alias("_blk"))
    steps = blocks.select(
        *keys, "_a",
        F.explode(F.sequence(F.col("_blk") * block,
                             F.least(F.col("_blk") * block + (block - 1), F.col("_kmax"))))
        .alias("_k"))
    grid = steps.select(*keys, F.timestamp_seconds(F.col("_a") + F.col("_k") * step_seconds)
                        .alias("datetime"))
    marked = bars.withColumn("present", F.lit(True))
    return (grid.join(marked, [*keys, "datetime"], "left")
            .withColumn("present", F.coalesce(F.col("present"), F.lit(False))))


def _ffill(df: DataFrame, cols, keys, order="datetime", descending=False) -> DataFrame:
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = running(Window.partitionBy(*keys).orderBy(o))
    for c in cols:
        df = df.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return df


def fill_gaps(df: DataFrame, cols, order: str = "forward_backward", keys=("symbol",),
              time_col: str = "datetime") -> DataFrame:
    """Fill nulls forward (latest earlier value), backward (earliest later value)
    or both in either order; the second fill handles what the first left.

    Backward fill runs as a forward fill over the descending order, which keeps
    the frame incremental.  Backward filling looks ahead in time.
    """
    if order not in FILL_ORDERS:
        raise ValueError(f"order must be one of {FILL_ORDERS}")
    keys = list(keys)
    for step in order.split("_"):
        df = _ffill(df, cols, keys, time_col, descending=(step == "backward"))
    return df


def align(bars: DataFrame, target: str, others, value: str = "close",
          suffix: str = "_close") -> DataFrame:
    """Closes of ``others`` beside the target's on the target's timeline, by exact time.

    One grouped pivot on datetime (a single shuffle); rows where the target
    has no bar are removed, so quotes at other times are never used.
    """
    others = list(others)
    symbols = [target, *others]
    wide = (bars.filter(F.col("symbol").isin(symbols))
            .groupBy("datetime").pivot("symbol", symbols).agg(F.first(value)))
    return (wide.filter(F.col(target).isNotNull())
            .select("datetime", F.col(target).alias(value),
                    *[F.col(s).alias(f"{s}{suffix}") for s in others]))


def pivot_closes(daily: DataFrame, symbols, value: str = "close") -> DataFrame:
    """Long daily rows to one ``<symbol>_close`` column per symbol; duplicate cells
    are averaged."""
    symbols = list(symbols)
    wide = (daily.filter(F.col("symbol").isin(symbols))
            .withColumn("date", F.to_date("datetime"))
            .groupBy("date").pivot("symbol", symbols).agg(F.avg(value)))
    return wide.select("date", *[F.col(s).alias(f"{s}_close") for s in symbols])


def daily_panel(daily: DataFrame, target: str, predictors, start=None, end=None) -> DataFrame:
    """Model input: one row per target date with ``label`` (its close) and each
    predictor's close on the first date on or after that date (a look-ahead
    back-fill over the whole table).

    Each predictor is filled along its own partition: the target's dates are
    interleaved with the predictor's bars and the first later bar is found
    with a running ``last`` over the descending date order.
    """
    predictors = [p for p in predictors if p != target]
    bars = daily.withColumn("date", F.to_date("datetime"))
    tgt = bars.filter(F.col("symbol") == target)
    if start is not None:
        tgt = tgt.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        tgt = tgt.filter(F.col("date") <= F.lit(end).cast("date"))
    tgt_dates = tgt.select("date").distinct()
    pred_names = F.array(*[F.lit(p) for p in predictors])
    asks = tgt_dates.select("date", F.explode(pred_names).alias("pred"),
                            F.lit(None).cast("double").alias("close"),
                            F.lit(None).cast("timestamp").alias("datetime"), F.lit(1).alias("_ask"))
    quotes = (bars.filter(F.col("symbol").isin(predictors))
              .select("date", F.col("symbol").alias("pred"), "close", "datetime",
                      F.lit(0).alias("_ask")))
    # Descending dates; on a shared date the predictor's bars come before the ask.
    w = running(Window.partitionBy("pred").orderBy(F.col("date").desc(), F.col("_ask").asc(),
                                                   F.col("datetime").desc()))
    both = asks.unionByName(quotes)
    filled = (both.withColumn("_v", F.last("close", ignorenulls=True).over(w))
              .filter(F.col("_ask") == 1))
    wide = filled.groupBy("date").pivot("pred", predictors).agg(F.first("_v"))
    label = tgt.groupBy("date").agg(F.first("close").alias("label"))
    return (label.join(wide, "date", "left")
            .select("date", *[F.col(p).alias(f"{p}_close") for p in predictors], "label"))


def cadence(df: DataFrame, step_seconds: int = 900, keys=("symbol",)) -> DataFrame:
    """Spacing check per series: rows, first regular time, irregular gaps,
    repeated times and the largest gap in whole minutes."""
    keys = list(keys)
    w = series_window(keys)
    gap = F.unix_micros(F.col("datetime")) - F.unix_micros(F.lag("datetime").over(w))
    x = df.select(*keys, "datetime").withColumn("_gap", gap)
    step = F.lit(step_seconds * 1_000_000)
    return x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("_gap") == step, F.col("datetime"))).alias("first_regular"),
        F.count_if(F.col("_gap").isNotNull() & (F.col("_gap") != step)).alias("irregular_gaps"),
        F.count_if(F.col("_gap") == 0).alias("repeated_times"),
        F.floor(F.max("_gap") / F.lit(60_000_000)).cast("long").alias("max_gap_minutes"))
