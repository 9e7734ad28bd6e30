"""Structured Streaming forms of three batch jobs.

* :func:`trade_bars_stream` builds 15-minute trade bars from the trade feed with
  a lateness limit; a bar is written once, when it is final.
* :func:`promote_stream` promotes text bronze as files land and upserts silver
  by bar after every micro-batch.
* :func:`stop_take_stream` keeps stop/take signals current per series, and
  recomputes them from the earliest bar that came late or was corrected.

Each job reads its source with the file stream source and runs with
``trigger(availableNow=True)``: everything available is processed, then the
query stops.  Progress lives under the shared folder named by
``spark.checkpoint.dir``, by the source's path, so a later run takes up new files
only and a restart neither loses nor repeats input.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.columns import silver_parts
from barlake.operators import lake
from barlake.operators.bars import pick_one
from barlake.operators.strategies import stop_take_steps
from barlake.schemas import BRONZE_TEXT, SILVER, SILVER_COLUMNS, TRADE_TICKS
from barlake.session import checkpoint_dir, free, path_exists, stored
from barlake.sources.tables import read_table, table_path
from barlake.sources.versions import read_current, replace_folders

#: Most input of a micro-batch, so that a long backlog is worked off in steps.
BATCH_BYTES = 200 << 30


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for a stream's progress and output, by its source's path."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/barlake-streams/{job}/{tag}"


def _table_stream(spark: SparkSession, root: str, name: str, schema,
                  files_per_batch: int | None = None) -> DataFrame:
    """New files of one table as a stream, be it a single file or a folder of part files."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    # A stream takes a single file only from a pattern; this one matches the table alone.
    return spark.readStream.schema(schema).option(*limit).parquet(table_path(root, name)[:-1] + "[t]")


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def final_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars that :func:`trade_bars_stream` has written so far."""
    out = f"{state_root(spark, 'trade_bars', root)}/bars"
    schema = ("symbol string, datetime timestamp, open double, high double, low double, "
              "close double, volume double, trades long")
    if not path_exists(spark, f"{out}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def trade_bars_stream(spark: SparkSession, root: str, lateness_seconds: int = 3600,
                      interval_seconds: int = 900,
                      files_per_batch: int | None = None) -> DataFrame:
    """15-minute bars from the trade feed read as a stream.

    A trade counts only if it arrives (``received_at``) before its bucket's
    end plus the lateness limit; copies of a trade count once even across
    micro-batches.  Files must land in order of arrival.

    The watermark trails the latest trade time by the lateness limit and one
    bucket: a trade that is on time can't be behind it.  A bucket that it has
    passed is final and is written, once.  The buckets after the last final one
    are still open; the returned rows have them as they stand.
    """
    secs = F.unix_seconds("time")
    bucket = F.timestamp_seconds(secs - F.pmod(secs, F.lit(interval_seconds)))
    delay = interval_seconds + lateness_seconds

    def counted(ticks: DataFrame) -> DataFrame:
        return ticks.where(F.col("price").isNotNull() & ~F.isnan("price")) \
            .where(F.col("received_at") < bucket + F.make_dt_interval(secs=F.lit(delay)))

    def bars(trades: DataFrame) -> DataFrame:
        order = F.struct("time", "trade_id")
        return trades.groupBy("symbol", F.window("time", f"{interval_seconds} seconds")).agg(
            F.min_by("price", order).alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max_by("price", order).alias("close"),
            F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades")).select(
            "symbol", F.col("window.start").alias("datetime"), "open", "high", "low", "close",
            "volume", "trades")

    state = state_root(spark, "trade_bars", root)
    stream = counted(_table_stream(spark, root, "trade_ticks", TRADE_TICKS, files_per_batch)) \
        .withWatermark("time", f"{delay} seconds").dropDuplicatesWithinWatermark(["symbol", "trade_id"])
    _run(bars(stream).writeStream.outputMode("append").format("parquet").option("path", f"{state}/bars"),
         f"{state}/checkpoint")
    final = final_trade_bars(spark, root)
    ticks, last = read_table(spark, root, "trade_ticks"), final.agg(F.max("datetime")).first()[0]
    if last is not None:
        ticks = ticks.where(F.col("time") >= F.lit(last) + F.make_dt_interval(secs=F.lit(interval_seconds)))
    return final.unionByName(bars(pick_one(counted(ticks), ["symbol", "trade_id"], ["received_at"], False)))


def promote_stream(spark: SparkSession, root: str, audit_date=None,
                   silver_path: str | None = None) -> DataFrame:
    """Text-bronze promotion run continuously: each new bronze file is promoted and
    upserted into silver by (symbol, base_currency, frequency, datetime).

    The winner per bar is the greatest load date, then the larger close, then
    the larger high, whichever micro-batch each copy arrived in.  Bars at or
    before the series' silver mark or already in silver_bars are left out.
    After every micro-batch the table at ``silver_path`` holds the winners; only
    its folders of symbols and years with new bars are written anew.
    """
    state = state_root(spark, "promote", root)
    path = silver_path or f"{state}/silver"
    marks = lake.series_marks(read_table(spark, root, "coverage_marks"), "silver")
    silver = read_table(spark, root, "silver_bars")
    audit = audit_date or read_table(spark, root, "bronze_quotes").agg(F.max("load_date")).first()[0]
    schema = T.StructType([*SILVER, T.StructField("load_date", T.DateType())])
    key = ["symbol", "base_currency", "frequency", "datetime"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = lake.newer_than(lake.normalize_text_bars(batch), marks, ["symbol", "frequency"])
        fresh = lake.not_in_silver(fresh, silver)
        loads = pick_one(fresh.select(*key, "type", "open", "high", "low", "close", "volume", "trades",
                                      "load_date"), key, ["load_date", "close", "high", "low", "open", "volume"])
        new = stored(lake.to_silver(loads, F.lit(audit).cast("date")).join(
            loads.select(*key, "load_date"), key).select(schema.names), "promoted-bars")
        folders = new.select("symbol", "year").distinct()
        if not new.isEmpty():
            old = read_current(session, path, schema).join(folders, ["symbol", "year"], "left_semi")
            replace_folders(session, path, pick_one(
                new.unionByName(old.select(schema.names)), key,
                ["load_date", "close", "high", "low", "open", "volume"]), ["symbol", "year"])
        free(new)

    _run(_table_stream(spark, root, "bronze_quotes", BRONZE_TEXT).writeStream.foreachBatch(upsert),
         f"{state}/checkpoint")
    return read_current(spark, path, schema).select(*SILVER_COLUMNS)


SIGNALS = ("symbol string, datetime timestamp, prediction double, audit_time date, signal int, "
           "is_open boolean, entry double, previous double, year int")


def stop_take_stream(spark: SparkSession, root: str, stop: float = 0.05,
                     take: float = 0.10) -> DataFrame:
    """Stop/take signals kept current per series as 15-minute bars stream in.

    Every signal is kept with the position after it.  New bars go on from the
    last position of their series.  A bar that comes late or corrects an earlier
    one changes what follows: signals are computed anew from there on, so they
    always equal those of the batch job.  The stand-in prediction is the close.
    """
    state = state_root(spark, "stop_take", root)
    key = ["symbol", "datetime"]
    schema = T._parse_datatype_string(SIGNALS)
    bar = [*key, "prediction", "audit_time"]

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("datetime")
        first = pdf.iloc[0]
        before = (bool(first["was_open"]), first["old_entry"], first["old_previous"]) \
            if pd.notna(first["was_open"]) else None
        steps = stop_take_steps(pdf["prediction"].to_numpy("float64", na_value=np.nan), stop, take, before)
        pdf[["signal", "is_open", "entry", "previous"]] = pd.DataFrame(steps, index=pdf.index)
        return pdf[schema.names]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        held = read_current(session, f"{state}/signals", schema)
        new = pick_one(batch.where("frequency = '15min'").select(
            *key, F.col("close").alias("prediction"), "audit_time"), key, ["audit_time", "prediction"])
        version = F.struct("audit_time", "prediction")
        known = held.select(*key, version.alias("known"))
        changed = stored(new.join(known, key, "left").where(
            F.col("known").isNull() | (version > F.col("known"))).select(bar), "changed-bars")
        if not changed.isEmpty():
            since = changed.groupBy("symbol").agg(F.min("datetime").alias("since"))
            own = held.join(since, "symbol")
            last = own.where("datetime < since").groupBy("symbol").agg(F.max_by(
                F.struct("is_open", "entry", "previous"), "datetime").alias("last"))
            later = pick_one(own.where("datetime >= since").select(bar).unionByName(changed), key,
                             ["audit_time", "prediction"])
            anew = later.join(last, "symbol", "left").select(
                *bar, silver_parts("datetime")["year"].alias("year"), F.col("last.is_open").alias("was_open"),
                F.col("last.entry").alias("old_entry"), F.col("last.previous").alias("old_previous")) \
                .groupBy("symbol").applyInPandas(scan, schema)
            anew = stored(anew, "changed-signals")
            kept = own.where("datetime < since").join(
                anew.select("symbol", "year").distinct(), ["symbol", "year"], "left_semi")
            replace_folders(session, f"{state}/signals", anew.unionByName(kept.select(schema.names)),
                            ["symbol", "year"])
            free(anew)
        free(changed)

    _run(_table_stream(spark, root, "silver_bars", SILVER).writeStream.foreachBatch(upsert),
         f"{state}/checkpoint")
    return read_current(spark, f"{state}/signals", schema).select(*key, "prediction", "signal")
