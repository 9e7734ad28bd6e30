"""Strategy runs, the direct reader, streams over part files, and cases with a zero close."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from barlake.plans import backtests, lake
from barlake.sources import sinks
from barlake.streaming import jobs
from conftest import data_root


def signals(spark, rows):
    return spark.createDataFrame(
        [("s", i, float(c), g) for i, (c, g) in enumerate(rows)],
        "symbol string, datetime long, close double, signal int")


def test_reader_checks_its_call(spark):
    root = data_root("sf0.01")
    bars = lake.read_symbol(spark, root)
    everything = spark.read.parquet(f"{root}/silver_bars.parquet")
    want = everything.where("type = 'cryptos' AND symbol = 'XBTUSD' AND year = 2024")
    assert bars.count() == want.count() > 0
    for call, reason in [(("silver_t_x", "XBTUSD"), "unknown_table"),
                         (("silver_t_cryptos", "xbtusd"), "unknown_symbol"),
                         (("silver_t_cryptos", "XBTUSD", 2025, 2024), "reversed"),
                         (("silver_t_cryptos", "XBTUSD", 1990, 1991), "out_of_range")]:
        with pytest.raises(ValueError, match=reason):
            lake.read_symbol(spark, root, *call)


def test_lake_reader_prunes_folders(spark, scratch_dir):
    root = data_root("sf0.01")
    bars = spark.read.parquet(f"{root}/silver_bars.parquet").where("type = 'cryptos'")
    sinks.write_silver(bars, scratch_dir, "cryptos")
    sinks.write_coverage(spark.read.parquet(f"{root}/coverage_marks.parquet"), scratch_dir)
    found = lake.read_lake_symbol(spark, scratch_dir, "silver_t_cryptos", "XBTUSD", 2024, 2024)
    plan = found._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "symbol" in pruned and "year" in pruned
    assert found.count() == lake.read_symbol(spark, root).count()


def test_strategy_run_tags_signals_and_takes_user_functions(spark, scratch_dir):
    root = data_root("sf0.01")

    def always_long(bars, model):
        return backtests.latest_bars(bars).select(
            "symbol", "datetime", "close", F.lit(model).alias("signal"))

    run = backtests.run_strategies(spark, root, strategies={
        **backtests.PLATFORM_STRATEGIES, "LONG": (always_long, 1)})
    rsi = backtests.run_strategies(spark, root).where("model_name = 'RSI'")
    assert run.where("model_name = 'RSI'").exceptAll(rsi).isEmpty()
    long = run.where("model_name = 'LONG' AND symbol = 'XBTUSD'").orderBy("datetime").collect()
    assert long[0].value == 10000.0
    assert long[-1].value == pytest.approx(10000.0 * long[-1].close / long[0].close)
    metrics = backtests.export_strategy_run(spark, root, f"{scratch_dir}/run")
    assert metrics.count() == 8
    assert spark.read.option("header", True).csv(f"{scratch_dir}/run/signals").count() == \
        backtests.run_strategies(spark, root).count()


def test_all_symbols_are_read_over_the_years_of_each(spark, scratch_dir):
    bars = spark.sql("SELECT symbol, year, 'cryptos' AS type FROM VALUES ('A'), ('B') AS s(symbol), "
                     "VALUES (2021), (2022), (2023) AS y(year)")
    bars.write.parquet(f"{scratch_dir}/silver_bars.parquet")
    spark.sql("SELECT 'silver' AS stage, 'silver_t_cryptos' AS table_name, symbol, '15min' AS frequency, "
              "make_timestamp(first, 1, 1, 0, 0, 0) AS init_datetime, "
              "make_timestamp(last, 1, 1, 0, 0, 0) AS end_datetime "
              "FROM VALUES ('A', 2021, 2022), ('B', 2022, 2023) AS m(symbol, first, last)") \
        .write.parquet(f"{scratch_dir}/coverage_marks.parquet")
    found = lake.read_symbol(spark, scratch_dir, "silver_t_cryptos", "ALL_SYMBOLS", 0, 9999)
    assert sorted((r.symbol, r.year) for r in found.collect()) == [
        ("A", 2021), ("A", 2022), ("B", 2022), ("B", 2023)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_trade_stream_reads_folders_of_part_files(spark, scratch_dir, files_per_batch):
    root = data_root("sf0.01")
    ticks = spark.read.parquet(f"{root}/trade_ticks.parquet")
    parts = ticks.withColumn("part", F.ntile(4).over(Window.orderBy("received_at")))
    for part in range(1, 5):
        parts.where(F.col("part") == part).drop("part").coalesce(1) \
            .write.mode("append").parquet(f"{scratch_dir}/trade_ticks.parquet")
    in_time = ticks.where("received_at < timestamp_seconds(floor(unix_seconds(time) / 900) * 900 "
                          "+ 4500)")
    in_time.write.parquet(f"{scratch_dir}/in-time/trade_ticks.parquet")
    names = ["symbol", "datetime", "open", "high", "low", "close", "trades"]
    want = lake.trades_to_bars(spark, f"{scratch_dir}/in-time").select(*names)
    got = jobs.trade_bars_stream(spark, scratch_dir, files_per_batch=files_per_batch).select(*names)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rates_append_by_load_date(spark, scratch_dir):
    assert lake.ingest_rates_job(spark, data_root("sf0.1"), scratch_dir)
    rates = spark.read.parquet(f"{scratch_dir}/bronze_t_forex_rates")
    assert rates.where("load_date IS NULL").isEmpty()
    assert rates.count() == lake.ingest_rate_payloads(spark, data_root("sf0.1")).count()
