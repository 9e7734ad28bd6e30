"""Readers of file folders: headerless historic bar CSV files and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.sources.payloads import parse_bar_lines


def read_bar_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder of headerless bar files as (file_name, line_no, line).

    ``line_no`` orders the lines of each file (ids increase with the position
    of a line in its file), which is all the file-precedence rule needs.
    """
    return (spark.read.text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bars from a folder of headerless 7-column bar files (``<SYMBOL>_15.csv`` for
    cryptos, ``<INDEX>_<anything>.csv`` for indices), one row per symbol and time."""
    return parse_bar_lines(read_bar_lines(spark, path))


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType,
                    leading_index: bool = False) -> DataFrame:
    """CSV with a header (silver exports, signal files) bound to a declared schema.

    With ``leading_index`` the files start with an unnamed row-index column,
    which is read and dropped.
    """
    fields = list(schema.fields)
    if leading_index:
        fields = [T.StructField("_index", T.LongType()), *fields]
    df = (spark.read.option("header", True).option("mode", "PERMISSIVE")
          .schema(T.StructType(fields)).csv(path))
    return df.drop("_index") if leading_index else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema; missing columns become null and
    values that do not convert become null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
