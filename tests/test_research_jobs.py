"""The parameter search of the RSI strategy, and the rebuilt silver tables."""

import pytest
from pyspark.sql import functions as F
from barlake.operators.bars import resample_last
from barlake.operators.strategies import rsi_trend_signals
from barlake.plans import lake
from conftest import data_root


def test_rebuilt_silver_replaces_the_tables(spark, scratch_dir):
    root = data_root("sf0.01")
    written = lake.rebuild_silver_job(spark, root, f"{scratch_dir}/lake", f"{scratch_dir}/staging")
    assert written == lake.rebuild_silver(spark, root).count() > 0
    cryptos = spark.read.parquet(f"{scratch_dir}/lake/silver_t_cryptos")
    assert cryptos.where("type <> 'cryptos'").isEmpty() and not cryptos.isEmpty()


def test_daily_run_fills_a_lake(spark, scratch_dir):
    root = data_root("sf0.01")
    lake.daily_lake_job(spark, root, scratch_dir)
    catalog = spark.read.parquet(f"{scratch_dir}/gold_t_coverage")
    gained = lake.daily_lake_run(spark, root)
    assert catalog.count() == gained.count()
    new = {(r.stage, r.type): r.n for r in
           gained.groupBy("stage", "type").agg(F.sum("new_bars").alias("n")).collect()}
    silver = spark.read.parquet(f"{scratch_dir}/silver_t_cryptos")
    assert silver.count() == new["silver", "cryptos"] > 0
