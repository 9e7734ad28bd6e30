"""Worked examples on small hand-built inputs, including odd rows."""

import datetime as dt
import math

from pyspark.sql import functions as F
from barlake.operators import bars as bar_ops
from barlake.operators import catalog as cat
from barlake.operators import indicators as ind
from barlake.operators import lake
from barlake.operators import series as ser
from barlake.operators import strategies as st
from barlake.schemas import SILVER_COLUMNS

T0 = dt.datetime(2024, 1, 1)  # naive times are UTC: the tests run with TZ=UTC


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def series_df(spark, values, symbol="AAA", col="close"):
    rows = [(symbol, ts(15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, datetime timestamp, {col} double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("datetime").collect()]


def test_trades_to_bars_worked_example(spark):
    rows = [(1, "AAA", 10.0, 1.0, ts(0)), (2, "AAA", 12.0, 2.0, ts(5)), (3, "AAA", 9.0, 1.0, ts(14)),
            (4, "AAA", 11.0, 3.0, ts(15)), (5, "AAA", 13.0, 1.0, ts(50)),
            # a re-fetched copy and a trade without a price
            (3, "AAA", 9.0, 1.0, ts(14)), (6, "AAA", float("nan"), 1.0, ts(51))]
    trades = spark.createDataFrame(rows, "trade_id long, symbol string, price double, "
                                         "volume double, time timestamp")
    out = {r["datetime"]: r for r in bar_ops.trades_to_bars(trades).collect()}
    first = out[ts(0)]
    assert (first.open, first.high, first.low, first.close, first.volume, first.trades) == \
        (10.0, 12.0, 9.0, 9.0, 4.0, 3)
    assert out[ts(15)].trades == 1 and out[ts(45)].trades == 1
    assert ts(30) not in out and len(out) == 3


def test_trades_at_one_instant_order_by_id(spark):
    rows = [(2, "AAA", 5.0, 1.0, ts(1)), (1, "AAA", 4.0, 1.0, ts(1))]
    trades = spark.createDataFrame(rows, "trade_id long, symbol string, price double, "
                                         "volume double, time timestamp")
    bar = bar_ops.trades_to_bars(trades).first()
    assert (bar.open, bar.close) == (4.0, 5.0)


def test_fill_gaps_orders(spark):
    df = series_df(spark, [None, 1, None, 3, None])
    fwd = ser.fill_gaps(df, ["close"], "forward_backward")
    bwd = ser.fill_gaps(df, ["close"], "backward_forward")
    assert ordered(fwd, "close") == [1, 1, 1, 3, 3]
    assert ordered(bwd, "close") == [1, 1, 3, 3, 3]


def test_ema_worked_example(spark):
    out = ind.ema(series_df(spark, [1, 2, 3, 4]), "close", 3)
    assert ordered(out, "ema") == [None, None, 2.25, 3.125]


def test_ema_is_independent_of_chunking(spark):
    values = [100 + math.sin(i / 7.0) * 5 + i * 0.01 for i in range(2500)]
    df = series_df(spark, values)
    one = ordered(ind.ema(df, "close", 14, chunk_rows=10 ** 6), "ema")
    many = ordered(ind.ema(df, "close", 14, chunk_rows=1), "ema")
    # the plain sequential recursion
    a, e, want = 2 / 15, values[0], []
    for i, v in enumerate(values):
        e = a * v + (1 - a) * e if i else v
        want.append(e if i >= 13 else None)
    for x, y, z in zip(one, many, want):
        assert (x is None and y is None and z is None) or (
            abs(x - z) < 1e-9 * abs(z) and abs(y - z) < 1e-9 * abs(z))


def test_trix_is_independent_of_chunking(spark):
    values = [100 + math.sin(i / 5.0) * 3 + (i % 11) * 0.2 for i in range(3000)]
    df = series_df(spark, values)
    one = ordered(ind.trix(df, "close", 14, chunk_rows=10 ** 6), "trix")
    many = ordered(ind.trix(df, "close", 14, chunk_rows=1), "trix")
    assert sum(v is not None for v in one) == 3000 - 40
    for x, y in zip(one, many):
        assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_rsi_worked_example(spark):
    out = ind.rsi(series_df(spark, [10, 11, 12, 11, 9, 9, 9]), "close", 2)
    assert ordered(out, "rsi") == [50, 100, 100, 50, 0, 0, 50]


def test_turning_points_worked_example(spark):
    out = ind.turning_points(series_df(spark, [1, 3, 2, 2, 1, 4]))
    assert ordered(out, "point") == [None, "Peak", None, None, "Trough", None]


def test_trix_warm_up_rows(spark):
    values = [100 + (i % 9) - 0.3 * (i % 4) for i in range(80)]
    out = ordered(ind.trix(series_df(spark, values), "close", 14), "trix")
    first = next(i for i, v in enumerate(out) if v is not None)
    assert first == 40
    sig = ordered(ind.trix(series_df(spark, values), "close", 14), "signal")
    assert next(i for i, v in enumerate(sig) if v is not None) == 53


def test_stop_take_worked_example(spark):
    df = series_df(spark, [100, 101, 105, 111, 108, 109, 102, 103], col="prediction")
    out = st.stop_take_signals(df, "prediction", 0.05, 0.10)
    assert ordered(out, "signal") == [0, 1, 1, 1, 0, 1, 1, 0]


def test_stop_take_null_keeps_state(spark):
    df = series_df(spark, [100, 101, None, 105], col="prediction")
    assert ordered(st.stop_take_signals(df, "prediction"), "signal") == [0, 1, 0, 1]


def test_newer_than_marks(spark):
    rows = spark.createDataFrame([("A", ts(15)), ("A", ts(30)), ("B", ts(0))],
                                 "symbol string, datetime timestamp")
    marks = spark.createDataFrame([("A", ts(15))], "symbol string, end_datetime timestamp")
    out = sorted((r.symbol, r.datetime) for r in lake.newer_than(rows, marks, ["symbol"]).collect())
    assert out == [("A", ts(30)), ("B", ts(0))]


def test_plan_backfill_threshold(spark):
    cov = spark.createDataFrame(
        [("bronze", "A", "cryptos", "15min", dt.datetime(2024, 1, 4, 5)),
         ("bronze", "B", "cryptos", "15min", dt.datetime(2024, 1, 3, 5))],
        "stage string, symbol string, type string, frequency string, end_datetime timestamp")
    out = {r.symbol: (r.gap_days, r.feed) for r in lake.plan_backfill(cov, "2024-01-10").collect()}
    assert out == {"A": (6, "ohlc"), "B": (7, "trades")}


def test_resolve_requests(spark):
    cov = spark.createDataFrame(
        [("silver", "silver_t_cryptos", "AAA", dt.datetime(2021, 1, 1),
          dt.datetime(2024, 5, 1))],
        "stage string, table_name string, symbol string, init_datetime timestamp, "
        "end_datetime timestamp")
    req = spark.createDataFrame(
        [(1, "silver_t_cryptos", "ALL_SYMBOLS", 0, 9999), (2, "silver_t_cryptos", "AAA", 2025, 2026),
         (3, "silver_t_x", "AAA", 0, 9999), (4, "silver_t_cryptos", "aaa", 0, 9999),
         (5, "silver_t_cryptos", "AAA", 2023, 2022), (6, "silver_t_cryptos", "AAA", None, 2022)],
        "request_id long, table_name string, symbol string, from_year int, to_year int")
    out = {r.request_id: (r.symbol, r.from_year, r.to_year, r.status)
           for r in lake.resolve_requests(req, cov).collect()}
    assert out[1] == ("AAA", 2021, 2024, "ok")
    assert out[2][3] == "out_of_range"
    assert out[3][3] == "unknown_table" and out[4][3] == "unknown_symbol"
    assert out[5][3] == "reversed" and out[6] == ("AAA", 2021, 2022, "ok")


def test_read_bars_deals_one_symbol_over_several_tasks(spark):
    cov = spark.createDataFrame(
        [("silver", "silver_t_cryptos", "AAA", ts(0), ts(1500))],
        "stage string, table_name string, symbol string, init_datetime timestamp, "
        "end_datetime timestamp")
    req = spark.createDataFrame(
        [(1, "silver_t_cryptos", "ALL_SYMBOLS", 0, 9999), (2, "silver_t_cryptos", "AAA", 0, 9999),
         (3, "silver_t_cryptos", "AAA", 1990, 1991)],
        "request_id long, table_name string, symbol string, from_year int, to_year int")
    bars = spark.createDataFrame([("AAA", "cryptos", ts(15 * i)) for i in range(100)],
                                 "symbol string, type string, datetime timestamp")
    bars = bars.withColumn("year", F.year("datetime")).coalesce(1)
    for name in set(SILVER_COLUMNS) - set(bars.columns):
        bars = bars.withColumn(name, F.lit(None).cast("double"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = lake.read_bars(req, cov, bars).select(
            "request_id", "datetime", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted((r.request_id, r.datetime) for r in rows) == [
        (i, ts(15 * n)) for i in (1, 2) for n in range(100)]
    assert all(len({r.task for r in rows if r.request_id == i}) > 1 for i in (1, 2))


def test_search_rounds_half_to_even(spark):
    rows = [("u", "rsi a", "v1", [2, 3]), ("u", "rsi b", "v1", [3, 4]), ("u", "rsi c", "v1", [])]
    df = spark.createDataFrame(rows, "username string, model_name string, model_version string, "
                                     "ratings array<int>")
    out = {r.model_name: r.rating for r in cat.search_catalog(df, "RSI", "", 3).collect()}
    assert out == {"rsi b": 4}


def test_paginate_counts_pages(spark):
    rows = [(f"u{i:02d}", "m", "v") for i in range(10)]
    df = spark.createDataFrame(rows, "username string, model_name string, model_version string")
    page2 = cat.paginate(df, ["username", "model_name", "model_version"], 2, 5).collect()
    assert [r.position for r in page2] == [6, 7, 8, 9, 10] and page2[0].page_count == 2
    assert cat.paginate(df, ["username", "model_name", "model_version"], 3, 5).count() == 0


def test_purge_collapses_copies(spark):
    rows = [("x", dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
            ("x", dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
            ("y", dt.date(2024, 1, 2), dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "v string, audit_time date, date date")
    out = lake.purge_batch(df, "2024-01-02", "2024-01-01").collect()
    assert [r.v for r in out] == ["x"]


def test_regularize_inserts_gap_rows(spark):
    df = series_df(spark, [1, 2]).filter(F.col("close") == 1).unionByName(
        spark.createDataFrame([("AAA", ts(60), 5.0)], "symbol string, datetime timestamp, "
                                                     "close double"))
    out = ser.regularize(df, 900)
    assert out.count() == 5 and out.filter("present").count() == 2


def test_latest_bars_prefers_later_promotion(spark):
    rows = [("AAA", ts(0), "15min", 1.0, None, dt.date(2024, 1, 1)),
            ("AAA", ts(0), "15min", 0.5, 3.0, dt.date(2024, 1, 2)),
            ("AAA", ts(0), "1day", 9.0, 3.0, dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, "symbol string, datetime timestamp, frequency string, "
                                     "close double, volume double, audit_time date")
    out = bar_ops.latest_bars(df, "15min").collect()
    assert len(out) == 1 and out[0].close == 0.5


def test_empty_input(spark):
    df = spark.createDataFrame([], "symbol string, datetime timestamp, close double")
    assert ind.rsi(df).count() == 0 and ind.ema(df).count() == 0
