"""Streams over several runs: late, corrected and repeated files give the batch jobs' results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake.plans import indicators, lake
from barlake.streaming import jobs
from tests.conftest import data_root


def dealt(df, order, parts=3):
    """``df`` in equal parts by an order."""
    numbered = df.withColumn("part", F.ntile(parts).over(Window.orderBy(*order))).cache()
    return [numbered.where(F.col("part") == i + 1).drop("part") for i in range(parts)]


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_and_corrected_bars_change_later_signals(spark, scratch_dir):
    bars = spark.read.parquet(f"{data_root()}/silver_bars.parquet").where(
        "frequency = '15min' AND symbol IN ('XBTUSD', 'DAX', 'XDGUSD')")
    first, late, last = dealt(bars, [F.xxhash64("symbol", "datetime")])
    # made-up corrections: later promotions of bars of the first run, with other closes
    corrected = first.where("day = 1 AND hour(datetime) = 3").withColumns(
        {"close": F.col("close") * 1.2, "audit_time": F.date_add("audit_time", 9)})
    table = f"{scratch_dir}/silver_bars.parquet"
    for part in (first, late, corrected, last, first):
        part.coalesce(1).write.mode("append").parquet(table)
        found = jobs.stop_take_stream(spark, scratch_dir)
        assert same(found, indicators.stop_take_signals(spark, scratch_dir))
    assert same(jobs.stop_take_stream(spark, scratch_dir), found)


def test_silver_holds_the_winners_after_every_run(spark, scratch_dir):
    for name in ("coverage_marks", "silver_bars"):
        spark.read.parquet(f"{data_root()}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    quotes = spark.read.parquet(f"{data_root()}/bronze_quotes.parquet")
    newest = str(quotes.agg(F.max("load_date")).first()[0])
    for part in dealt(quotes, [F.xxhash64("symbol", "datetime", "load_date")]):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/bronze_quotes.parquet")
        found = jobs.promote_stream(spark, scratch_dir, newest, f"{scratch_dir}/silver")
        assert same(found, lake.promote_text_bronze(spark, scratch_dir, now=newest, hours=10 ** 6,
                                                    audit_date=newest))
    again = jobs.promote_stream(spark, scratch_dir, newest, f"{scratch_dir}/silver")
    assert same(again, found) and not found.isEmpty()


def test_a_trade_bar_is_written_once_when_final(spark, scratch_dir):
    ticks = spark.read.parquet(f"{data_root()}/trade_ticks.parquet")
    final = []
    for part in dealt(ticks, ["received_at"]):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/trade_ticks.parquet")
        found = jobs.trade_bars_stream(spark, scratch_dir)
        final.append(jobs.final_trade_bars(spark, scratch_dir).collect())
        last = max(r.datetime for r in final[-1])
        assert found.where(F.col("datetime") > F.lit(last)).count() == found.count() - len(final[-1]) > 0
    assert set(final[0]) < set(final[1]) < set(final[2])
    assert len(final[2]) == len({(r.symbol, r.datetime) for r in final[2]})
    again = jobs.trade_bars_stream(spark, scratch_dir)
    assert again.count() == found.count()


def test_a_crash_before_the_index_leaves_the_old_table(spark, scratch_dir):
    from barlake.sources.versions import read_current, replace_folders

    rows = spark.createDataFrame([("A", 2023, 1), ("A", 2024, 2), ("B", 2024, 3)],
                                 "symbol string, year int, datetime int")
    path = f"{scratch_dir}/table"
    replace_folders(spark, path, rows, ["symbol", "year"])
    changed = rows.where("symbol = 'A' AND year = 2024").withColumn("datetime", F.lit(9))
    # data of a change whose index was never written to its end
    changed.write.partitionBy("symbol", "year").parquet(f"{path}/data/version=crashed")
    changed.withColumn("version", F.lit("crashed")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/index/000000000001-crashed")
    assert same(read_current(spark, path, rows.schema), rows)
    replace_folders(spark, path, changed, ["symbol", "year"])
    assert sorted(r.datetime for r in read_current(spark, path, rows.schema).collect()) == [1, 3, 9]
    with pytest.raises(Exception):
        replace_folders(spark, path, rows.withColumn("datetime", F.raise_error(F.lit("lost"))), ["symbol", "year"])
    assert sorted(r.datetime for r in read_current(spark, path, rows.schema).collect()) == [1, 3, 9]
