"""Bar construction and de-duplication.

De-duplication is written as a grouped ``max``/``min`` of a struct whose
leading fields are the precedence order.  Spark aggregates partly before the
shuffle, so a hot symbol is reduced early; it sorts for that, because a struct
doesn't fit its hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import epoch_bucket, nan_to_null

# Precedence used to pick the surviving copy of a stored bar: latest
# promotion, then larger close, then larger volume; the remaining columns only
# make the choice total so that results never depend on row order.
BAR_PRECEDENCE = ["audit_time", "close", "volume", "high", "low", "open", "trades"]


def pick_one(df: DataFrame, key, precedence, largest: bool = True) -> DataFrame:
    """One row per ``key``: the row that is greatest (or least) by ``precedence``.

    Null precedence values rank lowest.  Columns not named in ``precedence``
    break remaining ties, so exact copies collapse and the pick is total.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    order = [c for c in precedence if c in rest] + [c for c in rest if c not in precedence]
    agg = F.max if largest else F.min
    picked = df.groupBy(*key).agg(agg(F.struct(*[F.col(c) for c in order])).alias("_pick"))
    return picked.select(*key, *[F.col("_pick")[c].alias(c) for c in rest]).select(*df.columns)


def latest_bars(silver: DataFrame, frequency: str | None = "15min", key=("symbol",)) -> DataFrame:
    """One stored bar per series and time: the latest promotion, then the larger close."""
    df = silver if frequency is None else silver.filter(F.col("frequency") == frequency)
    return pick_one(df, [*key, "datetime"], BAR_PRECEDENCE)


def dedupe_bars(silver: DataFrame,
                key=("symbol", "base_currency", "frequency", "datetime")) -> DataFrame:
    """One silver row per series and bar time, keeping the latest promotion."""
    return pick_one(silver, key, BAR_PRECEDENCE)


def dedupe_first(silver: DataFrame, key=("symbol", "frequency", "datetime")) -> DataFrame:
    """One row per series and bar time: the first promotion (earliest audit_time,
    then smaller close, then smaller volume with null lowest)."""
    return pick_one(silver, key, BAR_PRECEDENCE, largest=False)


def trades_to_bars(trades: DataFrame, interval_seconds: int = 900, keys=("symbol",),
                   time_col: str = "time", id_col: str = "trade_id") -> DataFrame:
    """OHLCV bars from trade ticks on the UTC epoch grid (left-closed, labelled by start).

    A trade counts once per (keys, trade id).  open and close are the first and
    last price by (time, trade id).  Both steps aggregate partly before the
    shuffle and by more than the symbol, so a hot symbol spreads over many tasks.
    """
    keys = list(keys)
    clean = trades.select(*keys, id_col, time_col, nan_to_null(F.col("price")).alias("price"),
                          "volume").filter(F.col("price").isNotNull())
    # Copies of one trade (re-fetched or repeated rows) collapse to one.
    one = pick_one(clean, [*keys, id_col], [time_col, "price", "volume"])
    ordered = F.struct(F.col(time_col), F.col(id_col))
    return (one
            .withColumn("datetime", epoch_bucket(time_col, interval_seconds))
            .groupBy(*keys, "datetime")
            .agg(F.min_by("price", ordered).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", ordered).alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("trades")))


RESAMPLE_COLUMNS = ["open", "high", "low", "close", "volume", "trades"]


def resample_last(bars: DataFrame, interval_seconds: int = 900, keys=("symbol",),
                  columns=RESAMPLE_COLUMNS, subset=None) -> DataFrame:
    """Last non-null value of each column per bucket; the bucket keeps the time
    of its last row; buckets with a null in ``subset`` (default all) are dropped.

    Rows of a bucket are ordered by datetime, then audit_time, then close.
    """
    keys = list(keys)
    order_cols = [c for c in ["datetime", "audit_time", "close", "volume", "high", "low", "open"]
                  if c in bars.columns]
    order = F.struct(*[F.col(c) for c in order_cols])
    aggs = [F.max(F.col("datetime")).alias("datetime")]
    for c in columns:
        valid = F.col(c).isNotNull()
        if dict(bars.dtypes)[c] in ("double", "float"):
            valid = valid & ~F.isnan(F.col(c))
        aggs.append(F.max_by(F.col(c), F.when(valid, order)).alias(c))
    out = (bars.withColumn("_bucket", epoch_bucket("datetime", interval_seconds))
           .groupBy(*keys, "_bucket").agg(*aggs).drop("_bucket"))
    return out.dropna(subset=list(subset or columns))


def daily_last(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """The whole bar with the greatest datetime of each series and UTC date."""
    keys = list(keys)
    rest = [c for c in bars.columns if c not in keys and c not in ("datetime", "date")]
    return (bars.withColumn("date", F.to_date("datetime"))
            .groupBy(*keys, "date")
            .agg(F.max(F.struct("datetime", *rest)).alias("_l"))
            .select(*keys, "date", "_l.*"))
