"""Scans of the lake tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table under ``root`` with its declared schema.

    Declaring the schema avoids a footer-inference pass and binds columns by
    name, so filters and projections applied later reach the Parquet scan.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_lake_table(spark: SparkSession, lake: str, stage: str, asset_class: str,
                    schema=None) -> DataFrame:
    """Scan ``{stage}_t_{asset_class}`` of a lake folder with partition discovery.

    Partition columns (``load_date``, ``symbol``, ``year``) come back typed
    from the ``k=v`` folder names.
    """
    reader = spark.read.option("basePath", f"{lake.rstrip('/')}/{stage}_t_{asset_class}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{lake.rstrip('/')}/{stage}_t_{asset_class}")
