"""Writers of the lake layers.

Bronze is append-only and partitioned by load date; silver is partitioned by
symbol and year and written sorted by time within each file; gold (the
coverage catalog) is replaced per stage.  Rewrites in place go through a
staging copy whose row count is checked before it takes the table's place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.session import path_exists


def lake_path(lake: str, stage: str, asset_class: str) -> str:
    return f"{lake.rstrip('/')}/{stage}_t_{asset_class}"


def write_bronze(df: DataFrame, lake: str, asset_class: str) -> bool:
    """Append a batch to ``bronze_t_<class>`` partitioned by ``load_date``.

    Empty batches are skipped (no empty files or partitions are created).
    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    # A load has one date; large ones are spread over many tasks and files.
    (df.hint("rebalance", "load_date").write.mode("append").partitionBy("load_date")
     .parquet(lake_path(lake, "bronze", asset_class)))
    return True


def write_silver(df: DataFrame, lake: str, asset_class: str) -> bool:
    """Append bars to ``silver_t_<class>`` partitioned by symbol and year.

    Rows are clustered by (symbol, year) so each partition folder receives
    few files, and sorted by time inside each file for range pruning.
    """
    if df.isEmpty():
        return False
    settle(df.sparkSession, lake_path(lake, "silver", asset_class))
    (df.repartition("symbol", "year").sortWithinPartitions("symbol", "year", "datetime")
     .write.mode("append").partitionBy("symbol", "year")
     .parquet(lake_path(lake, "silver", asset_class)))
    return True


def write_coverage(df: DataFrame, lake: str, name: str = "gold_t_coverage") -> None:
    """Replace the gold coverage catalog, partitioned by stage."""
    (df.coalesce(1).sortWithinPartitions("stage", "type", "symbol")
     .write.mode("overwrite").partitionBy("stage").parquet(f"{lake.rstrip('/')}/{name}"))


def write_by_year(df: DataFrame, path: str, date_col: str | None = None) -> None:
    """Snappy Parquet; with a date column only the years present are replaced,
    without one the whole snapshot is rewritten."""
    if date_col is None:
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        return
    from pyspark.sql import functions as F
    (df.withColumn("year", F.year(date_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy("year").parquet(path))


def export_csv(df: DataFrame, path: str, partition_by=None) -> None:
    """CSV with a header (signals, backups, load summaries)."""
    w = df.write.mode("overwrite").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def land_payloads(df: DataFrame, path: str) -> None:
    """Keep raw JSON payload rows for later decoding."""
    df.write.mode("append").json(path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    if not path(old).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(old), path(new)):
        raise OSError(f"cannot rename {old} to {new}")


def settle(spark: SparkSession, target: str) -> None:
    """Finish a replacement of ``target`` that was interrupted between its last two steps.

    Call it before reading or writing a table that :func:`replace_staged` replaces.
    """
    if not path_exists(spark, target) and path_exists(spark, f"{target}.next"):
        _rename(spark, f"{target}.next", target)


def replace_staged(spark: SparkSession, df: DataFrame, target: str, staging_root: str,
                   partition_by=()) -> int:
    """Replace the table at ``target`` by ``df``, which may read it; returns the row count.

    The rows are written to a new folder under ``staging_root``, on the file
    system of ``target``, and counted there.  Then folders are renamed: the new
    one to ``<target>.next``, the old one to ``<target>.replaced-<id>``, where it
    stays until it is deleted by hand, and the new one to ``target``.  After a
    crash at any step the old or the new table is whole, and :func:`settle` puts
    it in its place.  This needs a file system that renames folders in one step,
    such as HDFS; most object stores don't.
    """
    target, run = target.rstrip("/"), uuid.uuid4().hex
    staging, waiting = f"{staging_root.rstrip('/')}/staging-{run}", f"{target}.next"
    expected = df.count()
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(staging)
    got = spark.read.parquet(staging).count()
    if got != expected:
        raise RuntimeError(f"staged copy has {got} rows, expected {expected}; target untouched")
    if path_exists(spark, waiting):  # of a run that ended before it touched the table
        _rename(spark, waiting, f"{waiting}-{run}")
    _rename(spark, staging, waiting)
    if path_exists(spark, target):
        _rename(spark, target, f"{target}.replaced-{run}")
    _rename(spark, waiting, target)
    return got
