"""Lake jobs end to end on scratch folders: decoders, writes, promotion, purge and streams."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import lake
from barlake.plans import lake as lake_jobs
from barlake.schemas import BRONZE_TEXT, LANDED_PAYLOADS
from barlake.sources import payloads as pl
from barlake.sources import sinks
from barlake.streaming import jobs as streams
from conftest import data_root

T0 = dt.datetime(2024, 1, 1)


def landed(spark, rows):
    return spark.createDataFrame(
        [(i, feed, sym, T0 + dt.timedelta(hours=h), body)
         for i, (feed, sym, h, body) in enumerate(rows)], LANDED_PAYLOADS)


def test_trade_payloads_decode_and_collapse(spark):
    # made-up vendor bodies: a page, the next page repeating a boundary trade,
    # an error body and a truncated one
    page1 = {"error": [], "result": {"PAIR": [["10.5", "2", 1704067200.25, "b", "l", "", 1],
                                             ["11", "1", 1704067201.5, "s", "m", "", 2]],
                                    "last": "1704067201"}}
    page2 = {"error": [], "result": {"PAIR": [["11", "1", 1704067201.5, "s", "m", "", 2],
                                             ["bad", "1", 1704067202, "s", "m", "", 3]]}}
    err = {"error": ["EGeneral:Too many requests"], "result": {}}
    df = landed(spark, [("trades", "XBTUSD", 0, json.dumps(page1)),
                        ("trades", "XBTUSD", 1, json.dumps(page2)),
                        ("trades", "XBTUSD", 2, json.dumps(err)),
                        ("trades", "XBTUSD", 3, json.dumps(page1)[:40])])
    ticks = pl.decode_trades(df).orderBy("trade_id").collect()
    assert [t.trade_id for t in ticks] == [1, 2]
    assert ticks[0].price == 10.5 and ticks[0].time == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)


def test_candles_keep_latest_fetch(spark):
    old = {"error": [], "result": {"P": [[1704067200, "10", "12", "9", "11", "10.4", "7", 3]]}}
    new = {"error": [], "result": {"P": [[1704067200, "10", "13", "9", "12", "10.4", "8", 4]],
                                   "last": 1704067200}}
    df = landed(spark, [("ohlc", "XBTUSD", 0, json.dumps(old)), ("ohlc", "XBTUSD", 5, json.dumps(new))])
    bars = pl.decode_candles(df).collect()
    assert len(bars) == 1 and bars[0].close == 12.0 and bars[0].trades == 4


def test_records_rates_and_arrays(spark):
    intraday = [{"date": "2024-01-01 00:15:00", "open": 1, "high": "2", "low": 1, "close": 2,
                 "volume": 5}, {"date": "2024-01-01 00:30:00", "open": 1}]
    daily = {"symbol": "GCUSD", "historical": [{"date": "2024-01-02", "open": "1.5", "high": 2,
                                                 "low": 1, "close": "1.8", "volume": "x"}]}
    rates = {"response": {"2024-01-01": {"EUR": 0.9, "GBP": "0.8"}}}
    arrays = {"t": [1704067200, 1704068100], "c": [11, None], "o": [10], "h": [12, 13],
              "l": [9, 9], "v": [7, 7], "s": "ok"}
    df = landed(spark, [("records", "USDEUR", 0, json.dumps(intraday)),
                        ("records", "GCUSD", 0, json.dumps(daily)),
                        ("rates", "USD", 0, json.dumps(rates)),
                        ("rates", "USD", 1, json.dumps({"meta": {}, "response": []})),
                        ("arrays", "DAX", 0, json.dumps(arrays)),
                        ("arrays", "DAX", 0, json.dumps({"s": "no_data"}))])
    recs = {(r.symbol, r.frequency): r for r in pl.decode_bar_records(df).collect()}
    assert len(recs) == 2 and recs[("GCUSD", "1day")].volume is None
    assert recs[("USDEUR", "15min")].type == "forex" and recs[("GCUSD", "1day")].type == "commodities"
    assert sorted((r.symbol, r.rate) for r in pl.decode_rates(df).collect()) == \
        [("USDEUR", 0.9), ("USDGBP", 0.8)]
    bars = pl.decode_column_arrays(df).collect()
    assert len(bars) == 1 and bars[0].open == 10.0 and bars[0].close == 11.0


def test_bar_lines_parse_and_prefer_later_file(spark):
    # made-up file lines with blank, truncated and carriage-return lines
    rows = [("XBTUSD_15.csv", 1, "1704067200,1,2,0.5,1.5,nan,3\r"),
            ("XBTUSD_15.csv", 2, ""), ("XBTUSD_15.csv", 3, "1704068100,1,2"),
            ("DAX_a.csv", 1, " 1704067200,10,11,9,10.5,100,"),
            ("DAX_b.csv", 1, "1704067200,10,11,9,10.7,100,")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    out = {r.symbol: r for r in pl.parse_bar_lines(df).collect()}
    assert out["XBTUSD"].volume is None and out["XBTUSD"].origin == "historic"
    assert out["DAX"].close == 10.7 and out["DAX"].origin == "scraping" and out["DAX"].trades is None


def test_empty_bronze_batch_writes_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([], BRONZE_TEXT)
    assert sinks.write_bronze(empty, scratch_dir, "forex") is False
    assert not os.path.exists(sinks.lake_path(scratch_dir, "bronze", "forex"))


def test_text_promotion_is_idempotent(spark, scratch_dir):
    root = data_root("sf0.01")
    bronze = spark.read.parquet(f"{root}/bronze_quotes.parquet").filter(F.col("type") == "forex")
    sinks.write_bronze(bronze, scratch_dir, "forex")
    now = bronze.agg(F.max("load_date")).first()[0]
    first = lake_jobs.promote_text_job(spark, scratch_dir, "forex", str(now), "2024-02-01")
    silver = spark.read.parquet(sinks.lake_path(scratch_dir, "silver", "forex"))
    n1 = silver.count()
    assert n1 > 0 and first.agg(F.sum("rows")).first()[0] == n1
    lake_jobs.promote_text_job(spark, scratch_dir, "forex", str(now), "2024-02-02")
    assert spark.read.parquet(sinks.lake_path(scratch_dir, "silver", "forex")).count() == n1


def test_purge_job_rewrites_through_staging(spark, scratch_dir):
    root = data_root("sf0.01")
    silver = spark.read.parquet(f"{root}/silver_bars.parquet")
    target = os.path.join(scratch_dir, "silver")
    silver.write.partitionBy("symbol", "year").parquet(target)
    a, d = silver.agg(F.max("audit_time")).first()[0], None
    d = silver.filter(F.col("audit_time") == a).agg(F.max("date")).first()[0]
    n = lake_jobs.purge_silver_job(spark, target, os.path.join(scratch_dir, "stage"), a, d)
    expected = lake.purge_batch(silver, a, d).count()
    assert n == expected == spark.read.parquet(target).count()


@pytest.mark.parametrize("step", [0, 1, 2])
def test_interrupted_replacement_leaves_a_whole_table(spark, scratch_dir, monkeypatch, step):
    target = os.path.join(scratch_dir, "bars")
    rows = spark.range(100).withColumn("year", F.col("id") % 3)
    sinks.replace_staged(spark, rows, target, scratch_dir, ["year"])
    rename, calls = sinks._rename, []

    def stops(*args):
        if len(calls) == step:
            raise OSError("made up for this test")
        calls.append(args)
        rename(*args)

    monkeypatch.setattr(sinks, "_rename", stops)
    with pytest.raises(OSError):
        sinks.replace_staged(spark, spark.read.parquet(target).where("id < 40"), target, scratch_dir, ["year"])
    monkeypatch.setattr(sinks, "_rename", rename)
    sinks.settle(spark, target)
    assert spark.read.parquet(target).count() == (40 if step == 2 else 100)
    # A later replacement starts from what is there, whatever the interrupted one left.
    sinks.replace_staged(spark, spark.read.parquet(target).where("id < 20"), target, scratch_dir, ["year"])
    assert spark.read.parquet(target).count() == 20


def test_trade_bar_stream_matches_batch_over_timely_trades(spark):
    root = data_root("sf0.01")
    streamed = streams.trade_bars_stream(spark, root)
    ticks = spark.read.parquet(f"{root}/trade_ticks.parquet")
    bucket_end = F.timestamp_seconds(F.unix_seconds("time") - F.pmod(F.unix_seconds("time"), F.lit(900)) + 900)
    timely = ticks.filter(F.col("received_at") < bucket_end + F.expr("INTERVAL 1 HOUR"))
    from barlake.operators.bars import trades_to_bars
    batch = trades_to_bars(timely)
    cols = ["symbol", "datetime", "open", "high", "low", "close", "trades"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
    again = streams.trade_bars_stream(spark, root)
    assert again.count() == streamed.count()


def test_stop_take_stream_matches_batch(spark):
    from barlake.plans import indicators
    root = data_root("sf0.01")
    streamed = streams.stop_take_stream(spark, root)
    batch = indicators.stop_take_signals(spark, root)
    assert batch.exceptAll(streamed.select(*batch.columns)).count() == 0


def test_bar_csv_folder_and_exports(spark, scratch_dir):
    # made-up historic files: one crypto file and two overlapping index files
    folder = os.path.join(scratch_dir, "bars")
    os.makedirs(folder)
    with open(os.path.join(folder, "XBTUSD_15.csv"), "w") as fh:
        fh.write("1704067200,1,2,0.5,1.5,10,3\n\n1704068100,1.5,2,1,1.8,nan,4\r\n")
    with open(os.path.join(folder, "DAX_a.csv"), "w") as fh:
        fh.write("1704067200,10,11,9,10.5,100,\n")
    with open(os.path.join(folder, "DAX_b.csv"), "w") as fh:
        fh.write("1704067200,10,11,9,10.7,100,\n")
    from barlake.sources.files import conform, read_bar_csv, read_export_csv
    bars = {(r.symbol, r.datetime): r for r in read_bar_csv(spark, folder).collect()}
    assert len(bars) == 3 and bars[("DAX", T0)].close == 10.7
    assert bars[("XBTUSD", T0 + dt.timedelta(minutes=15))].volume is None
    export = os.path.join(scratch_dir, "export.csv")
    with open(export, "w") as fh:
        fh.write(",datetime,close,signal\n0,2024-01-01 00:00:00,10.5,1\n1,2024-01-01 00:15:00,x,0\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("datetime", T.TimestampType()),
                           T.StructField("close", T.DoubleType()),
                           T.StructField("signal", T.IntegerType())])
    rows = read_export_csv(spark, export, schema, leading_index=True).orderBy("datetime").collect()
    assert [r.close for r in rows] == [10.5, None] and rows[0].signal == 1
    assert conform(spark.createDataFrame([("1.5", "a")], "close string, extra string"),
                   schema).first().asDict() == {"datetime": None, "close": 1.5, "signal": None}


def test_promote_stream_equals_batch_over_all_loads(spark):
    root = data_root("sf0.01")
    streamed = streams.promote_stream(spark, root)
    newest = spark.read.parquet(f"{root}/bronze_quotes.parquet").agg(F.max("load_date")).first()[0]
    batch = lake_jobs.promote_text_bronze(spark, root, now=str(newest), hours=10 ** 6,
                                          audit_date=str(newest))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_epoch_promotion_job_is_idempotent(spark, scratch_dir):
    root = data_root("sf0.01")
    bronze = spark.read.parquet(f"{root}/bronze_bars.parquet").filter(F.col("origin") != "scraping")
    sinks.write_bronze(bronze, scratch_dir, "cryptos")
    assert lake_jobs.promote_epoch_job(spark, scratch_dir, "cryptos", "2024-02-01") is True
    path = sinks.lake_path(scratch_dir, "silver", "cryptos")
    n = spark.read.parquet(path).count()
    assert n > 0
    assert lake_jobs.promote_epoch_job(spark, scratch_dir, "cryptos", "2024-02-02") is False
    assert spark.read.parquet(path).count() == n


def test_catalog_and_evaluation_writes(spark, scratch_dir):
    from barlake.plans import backtests, catalog
    root = data_root("sf0.01")
    lake_jobs.refresh_coverage_job(spark, root, scratch_dir)
    gold = spark.read.parquet(os.path.join(scratch_dir, "gold_t_coverage"))
    assert set(r.stage for r in gold.select("stage").distinct().collect()) == {"bronze", "silver"}
    out = os.path.join(scratch_dir, "evaluation")
    metrics = backtests.export_evaluation(spark, root, out)
    assert metrics.count() == backtests.evaluate_strategies(spark, root).count()
    signals = spark.read.option("header", True).csv(os.path.join(out, "signals"))
    assert {"datetime", "close", "signal", "symbol"} <= set(signals.columns)
    rated = os.path.join(scratch_dir, "ratings")
    catalog.write_extended_ratings(spark, root, rated)
    written = spark.read.json(rated)
    counts = {r.metadata_path: r.n_ratings for r in catalog.average_ratings(spark, root).collect()}
    for r in written.select("metadata_path", F.size("ratings").alias("n")).collect():
        assert counts[r.metadata_path] == r.n


def test_bronze_job_appends_new_candles(spark, scratch_dir):
    root = data_root("sf0.01")
    bars = lake_jobs.ingest_candle_payloads(spark, root)
    assert lake_jobs.bronze_job(spark, bars, scratch_dir, "cryptos") is True
    stored = spark.read.parquet(sinks.lake_path(scratch_dir, "bronze", "cryptos"))
    assert stored.count() == bars.count() and "load_date" in stored.columns
