"""Partitioned tables whose folders are replaced safely.

New folders are written beside the old ones.  An index names the version of
every folder that counts; it is written last, so a crash at any step leaves the
old table whole, and readers never see half a change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.session import path_exists


def _newest_index(spark: SparkSession, path: str) -> str | None:
    """The name of the last index that was written to its end."""
    if not path_exists(spark, f"{path}/index"):
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/index")
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return max((n for n in (f.getPath().getName() for f in found)
                if path_exists(spark, f"{path}/index/{n}/_SUCCESS")), default=None)


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that count of the table at ``path``; none if there is no table yet."""
    name = _newest_index(spark, path)
    if name is None:
        return spark.createDataFrame([], schema)
    index = spark.read.parquet(f"{path}/index/{name}")
    files = spark.read.schema(T.StructType([*schema, T.StructField("version", T.StringType())])) \
        .parquet(f"{path}/data")
    return files.join(index, index.columns).select(schema.names)


def replace_folders(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> None:
    """Put ``rows`` in place of all folders, one for each value of ``keys``, that they belong to."""
    version, name = uuid.uuid4().hex, _newest_index(spark, path)
    rows.repartition(*keys).sortWithinPartitions(*keys, "datetime").write.partitionBy(*keys) \
        .parquet(f"{path}/data/version={version}")
    kinds = T.StructType([rows.schema[k] for k in keys])
    # One row for each folder.
    index = spark.read.schema(kinds).parquet(f"{path}/data/version={version}").distinct() \
        .withColumn("version", F.lit(version))
    if name:
        old = spark.read.parquet(f"{path}/index/{name}")
        index = index.unionByName(old.join(index, keys, "left_anti"))
    number = int(name.split("-")[0]) + 1 if name else 0
    index.coalesce(1).write.parquet(f"{path}/index/{number:012d}-{version}")
