"""Lake jobs: ingest landed payloads and files into bronze, promote to silver,
rebuild the gold catalog, and read bars back through validated requests.

Each ``*_job`` function performs the writes of a job into a lake folder; the
matching query function returns the rows the job would write, so the same
plan can be inspected, tested and timed without side effects.

Clock parameters (``today``, ``load_date``, ``now``, ``audit_date``) are
arguments.  When omitted they are derived from the data itself: the day of
the latest fetched payload, the newest bronze load, or the latest catalog
mark, so a rerun over the same tables gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.columns import parse_text_datetime
from barlake.operators import lake
from barlake.operators.bars import trades_to_bars as build_bars
from barlake.schemas import EPOCH_BARS_OUT, SILVER_COLUMNS
from barlake.session import path_exists, stored
from barlake.sources import payloads as pl
from barlake.sources import sinks
from barlake.sources.tables import read_table

TEXT_BRONZE_OUT = ["symbol", "frequency", "datetime", "date", "open", "high", "low", "close",
                   "volume", "base_currency", "source", "type", "year", "month", "day",
                   "load_date"]


def _param(df: DataFrame, value, default: F.Column, name: str, cast: str) -> DataFrame:
    """Attach a one-row parameter column: the given value, or one derived from data."""
    if value is not None:
        return df.withColumn(name, F.lit(value).cast(cast))
    one = F.broadcast(default)  # a single-row aggregate
    return df.crossJoin(one)


def _fetch_day(payloads: DataFrame, name: str) -> DataFrame:
    return payloads.agg(F.to_date(F.max("fetched_at")).alias(name))


def _bronze_marks(spark: SparkSession, root: str) -> DataFrame:
    return lake.series_marks(read_table(spark, root, "coverage_marks"), "bronze")


def ingest_trade_payloads(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Landed trade pages to new 15-minute epoch-bronze bars (origin 'ApiTrades')."""
    payloads = read_table(spark, root, "landed_payloads")
    ticks = pl.decode_trades(payloads)
    bars = build_bars(ticks, 900).withColumn("frequency", F.lit("15min"))
    fresh = lake.newer_than(bars, _bronze_marks(spark, root), ["symbol", "frequency"])
    fresh = _param(fresh, load_date, _fetch_day(payloads, "_load"), "_load", "date")
    return lake.stamp_bronze(fresh, "ApiTrades", F.col("_load"))


def ingest_candle_payloads(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Landed candle pages to new 15-minute epoch-bronze bars (origin 'ApiOHLC')."""
    payloads = read_table(spark, root, "landed_payloads")
    bars = pl.decode_candles(payloads).withColumn("frequency", F.lit("15min"))
    fresh = lake.newer_than(bars, _bronze_marks(spark, root), ["symbol", "frequency"])
    fresh = _param(fresh, load_date, _fetch_day(payloads, "_load"), "_load", "date")
    return lake.stamp_bronze(fresh, "ApiOHLC", F.col("_load"))


def ingest_column_arrays(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Landed chart arrays to new index bars for epoch bronze (origin 'scraping')."""
    payloads = read_table(spark, root, "landed_payloads")
    bars = pl.decode_column_arrays(payloads).withColumn("frequency", F.lit("15min"))
    fresh = lake.newer_than(bars, _bronze_marks(spark, root), ["symbol", "frequency"])
    fresh = _param(fresh, load_date, _fetch_day(payloads, "_load"), "_load", "date")
    return lake.stamp_bronze(fresh, "scraping", F.col("_load"))


def ingest_vendor_records(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Landed vendor bar records (intraday and daily) to new text-family bronze rows."""
    payloads = read_table(spark, root, "landed_payloads")
    recs = pl.decode_bar_records(payloads).withColumn("_t", parse_text_datetime("datetime"))
    fresh = lake.newer_than(recs, _bronze_marks(spark, root), ["symbol", "frequency"], "_t")
    fresh = _param(fresh, load_date, _fetch_day(payloads, "_load"), "_load", "date")
    return fresh.withColumn("load_date", F.col("_load")).select(*TEXT_BRONZE_OUT)


def ingest_rate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed exchange-rate series to one rate per date and currency pair."""
    return pl.decode_rates(read_table(spark, root, "landed_payloads"))


def load_historic_bar_files(spark: SparkSession, root: str, load_date=None) -> DataFrame:
    """Headerless historic bar files (one row per file line) to epoch bronze.

    The default load date is the day of the latest bar in the files.
    """
    bars = pl.parse_bar_lines(read_table(spark, root, "bar_lines"))
    bars = _param(bars, load_date, bars.agg(F.to_date(F.max("datetime")).alias("_load")),
                  "_load", "date")
    return lake.stamp_bronze(bars, F.col("origin"), F.col("_load"))


def _catalog_day(coverage: DataFrame, name: str) -> DataFrame:
    return coverage.agg(F.to_date(F.max("end_datetime")).alias(name))


def plan_backfill(spark: SparkSession, root: str, today=None) -> DataFrame:
    """Per crypto series: the pending date range and the feed that loads it.

    The default ``today`` is the day of the latest mark in the catalog.
    """
    cov = read_table(spark, root, "coverage_marks")
    cov = _param(cov, today, _catalog_day(cov, "_today"), "_today", "date")
    return lake.plan_backfill(cov, F.col("_today"))


def plan_month_windows(spark: SparkSession, root: str, today=None) -> DataFrame:
    """Calendar-month fetch windows of each text-family series' pending range."""
    cov = read_table(spark, root, "coverage_marks")
    cov = _param(cov, today, _catalog_day(cov, "_today"), "_today", "date")
    return lake.plan_month_windows(cov, F.col("_today"))


def daily_crypto_load(spark: SparkSession, root: str, today=None, load_date=None) -> DataFrame:
    """The daily crypto load: per marked symbol pick the candle or trade feed from
    its gap, build bars from that feed only, keep bars after the mark and before
    the end of ``today``.  The default ``today`` is the latest fetch day."""
    payloads = read_table(spark, root, "landed_payloads")
    cov = read_table(spark, root, "coverage_marks")
    cov = _param(cov, today, _fetch_day(payloads, "_today"), "_today", "date")
    plan = (lake.plan_backfill(cov, F.col("_today"))
            .join(cov.filter((F.col("stage") == "bronze") & (F.col("frequency") == "15min"))
                  .groupBy("symbol").agg(F.max("end_datetime").alias("_mark"),
                                         F.first("_today").alias("_today")), "symbol"))
    candles = pl.decode_candles(payloads).withColumn("feed", F.lit("ohlc"))
    trades = build_bars(pl.decode_trades(payloads), 900).withColumn("feed", F.lit("trades"))
    bars = candles.unionByName(trades.withColumn("trades", F.col("trades").cast("int")))
    chosen = (bars.join(plan.select("symbol", "feed", "_mark", "_today"), ["symbol", "feed"])
              .filter((F.col("datetime") > F.col("_mark"))
                      & (F.col("datetime") < F.col("_today").cast("timestamp")
                         + F.expr("INTERVAL 1 DAY"))))
    chosen = _param(chosen, load_date, _fetch_day(payloads, "_load"), "_load", "date")
    origin = F.when(F.col("feed") == "ohlc", F.lit("ApiOHLC")).otherwise(F.lit("ApiTrades"))
    return lake.stamp_bronze(chosen, origin, F.col("_load"))


def daily_crypto_load_job(spark: SparkSession, root: str, lake_dir: str, today=None,
                          load_date=None) -> bool:
    """Run the daily crypto load and append new bars to ``bronze_t_cryptos``.

    Error payloads are skipped; nothing is written when no bar is new.
    """
    return sinks.write_bronze(daily_crypto_load(spark, root, today, load_date), lake_dir,
                              "cryptos")


def trades_to_bars(spark: SparkSession, root: str, interval_seconds: int = 900) -> DataFrame:
    """OHLCV bars from the whole trade-tick table, per symbol."""
    return build_bars(read_table(spark, root, "trade_ticks"), interval_seconds)


def promote_epoch_bronze(spark: SparkSession, root: str, audit_date=None) -> DataFrame:
    """New silver rows from the newest epoch-bronze load.  The default audit date is
    the newest load date."""
    bronze = read_table(spark, root, "bronze_bars")
    cov = read_table(spark, root, "coverage_marks")
    silver = read_table(spark, root, "silver_bars")
    audit = (F.lit(audit_date).cast("date") if audit_date is not None else None)
    if audit is None:
        newest = bronze.agg(F.max("load_date").alias("_audit"))
        rows = lake.promote_epoch(bronze, cov, silver, F.lit(None).cast("date"))
        return (rows.drop("audit_time").crossJoin(F.broadcast(newest))
                .withColumnRenamed("_audit", "audit_time").select(*SILVER_COLUMNS))
    return lake.promote_epoch(bronze, cov, silver, audit)


def promote_text_bronze(spark: SparkSession, root: str, now=None, hours: int = 48,
                        audit_date=None) -> DataFrame:
    """Incremental forex/commodities promotion over the loads of the last ``hours``.

    The default ``now`` is midnight of the newest load date and the default
    audit date is the date of ``now``.
    """
    bronze = read_table(spark, root, "bronze_quotes")
    cov = read_table(spark, root, "coverage_marks")
    silver = read_table(spark, root, "silver_bars")
    if now is None:
        ref = bronze.agg(F.max("load_date").cast("timestamp").alias("_now"))
        bronze = bronze.crossJoin(F.broadcast(ref))
        now_col = F.col("_now")
    else:
        now_col = F.lit(now).cast("timestamp")
    audit = F.lit(audit_date).cast("date") if audit_date is not None else None
    rows = lake.promote_text(bronze, cov, silver, now_col, hours,
                             audit if audit is not None else F.lit(None).cast("date"))
    if audit is None:
        ref = (read_table(spark, root, "bronze_quotes").agg(F.max("load_date").alias("_audit"))
               if now is None else
               spark.range(1).select(F.to_date(F.lit(now).cast("timestamp")).alias("_audit")))
        rows = (rows.drop("audit_time").crossJoin(F.broadcast(ref))
                .withColumnRenamed("_audit", "audit_time").select(*SILVER_COLUMNS))
    return rows


def promote_text_job(spark: SparkSession, lake_dir: str, asset_class: str, now, audit_date,
                     hours: int = 48) -> DataFrame:
    """Promote a lake's text bronze of one class into its silver table.

    Reads ``bronze_t_<class>``, ``silver_t_<class>`` and the gold catalog of
    ``lake_dir``; appends the new rows (a second run appends nothing) and
    returns the per-series row counts of the promoted batch.
    """
    from barlake.sources.tables import read_lake_table
    from barlake.schemas import BRONZE_TEXT, SILVER
    bronze = read_lake_table(spark, lake_dir, "bronze", asset_class, BRONZE_TEXT)
    silver = _lake_or_empty(spark, lake_dir, "silver", asset_class, SILVER)
    cov = _lake_coverage(spark, lake_dir)
    rows = lake.promote_text(bronze, cov, silver, now, hours, audit_date).persist()
    counts = lake.series_counts(rows.withColumn("load_date", F.col("audit_time"))
                                .withColumn("datetime", F.col("datetime").cast("string")))
    sinks.write_silver(rows, lake_dir, asset_class)
    result = counts.collect()  # one row per series of the batch
    rows.unpersist()
    return spark.createDataFrame(result, counts.schema)


def promote_epoch_job(spark: SparkSession, lake_dir: str, asset_class: str, audit_date) -> bool:
    """Promote the newest epoch-bronze load of one class into its silver table."""
    from barlake.sources.tables import read_lake_table
    from barlake.schemas import BRONZE_EPOCH, SILVER
    bronze = read_lake_table(spark, lake_dir, "bronze", asset_class, BRONZE_EPOCH)
    silver = _lake_or_empty(spark, lake_dir, "silver", asset_class, SILVER)
    rows = lake.promote_epoch(bronze, _lake_coverage(spark, lake_dir), silver, audit_date)
    return sinks.write_silver(rows, lake_dir, asset_class)


def _lake_or_empty(spark, lake_dir, stage, asset_class, schema) -> DataFrame:
    from barlake.sources.tables import read_lake_table
    path = sinks.lake_path(lake_dir, stage, asset_class)
    sinks.settle(spark, path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_lake_table(spark, lake_dir, stage, asset_class, schema)


def _lake_coverage(spark, lake_dir) -> DataFrame:
    from barlake.schemas import COVERAGE
    path = f"{lake_dir.rstrip('/')}/gold_t_coverage"
    if not path_exists(spark, path):
        return spark.createDataFrame([], COVERAGE)
    return spark.read.schema(COVERAGE).parquet(path)


def refresh_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The gold coverage catalog rebuilt over bronze and silver, ordered by stage and type."""
    cov = lake.coverage(read_table(spark, root, "bronze_bars"),
                        read_table(spark, root, "bronze_quotes"),
                        read_table(spark, root, "silver_bars"))
    return cov.orderBy("stage", "type", "symbol", "frequency")


def refresh_coverage_job(spark: SparkSession, root: str, lake_dir: str) -> None:
    """Overwrite the gold catalog of ``lake_dir``, partitioned by stage."""
    sinks.write_coverage(refresh_coverage(spark, root), lake_dir)


def purge_silver_batch(spark: SparkSession, root: str, audit_date=None, date=None) -> DataFrame:
    """Silver without one promotion batch (audit date and bar date), exact repeats
    collapsed.  By default the batch is the latest audit date and its latest bar date."""
    silver = read_table(spark, root, "silver_bars")
    if audit_date is None or date is None:
        last = silver.agg(F.max("audit_time").alias("_a"))
        batch = (silver.join(F.broadcast(last), F.col("audit_time") == F.col("_a"))
                 .agg(F.max("_a").alias("_a"), F.max("date").alias("_d")))
        a = F.lit(audit_date).cast("date") if audit_date is not None else F.col("_a")
        d = F.lit(date).cast("date") if date is not None else F.col("_d")
        marked = silver.crossJoin(F.broadcast(batch))
        keep = ~(F.col("audit_time").eqNullSafe(a) & F.col("date").eqNullSafe(d))
        return marked.filter(keep).select(*SILVER_COLUMNS).distinct()
    return lake.purge_batch(silver, audit_date, date)


def purge_silver_job(spark: SparkSession, silver_path: str, staging_root: str, audit_date,
                     date) -> int:
    """Remove one batch from a silver table in place through a checked staging copy."""
    sinks.settle(spark, silver_path)
    silver = spark.read.parquet(silver_path)
    return sinks.replace_staged(spark, lake.purge_batch(silver, audit_date, date), silver_path,
                                staging_root, partition_by=["symbol", "year"])


def rebuild_silver(spark: SparkSession, root: str) -> DataFrame:
    """All of silver anew, from the historic bar files and every bronze load.

    The files count as the oldest load; of the copies of a bar that of the
    latest load stays.  The audit date is the newest load date.
    """
    epoch = read_table(spark, root, "bronze_bars")
    quotes = read_table(spark, root, "bronze_quotes")
    files = load_historic_bar_files(spark, root).withColumn("load_date", F.lit(None).cast("date"))
    newest = (epoch.select("load_date").unionAll(quotes.select("load_date"))
              .agg(F.max("load_date").alias("_audit")))
    rows = lake.rebuild(files.select(*EPOCH_BARS_OUT).unionByName(epoch.select(*EPOCH_BARS_OUT)),
                        quotes)
    return lake.to_silver(rows.crossJoin(F.broadcast(newest)), F.col("_audit"))


def rebuild_silver_job(spark: SparkSession, root: str, lake_dir: str, staging_root: str) -> int:
    """Replace the silver tables of a lake by rebuilt ones, each through a checked staging copy."""
    rows = stored(rebuild_silver(spark, root), "rebuilt-silver")
    return sum(sinks.replace_staged(spark, rows.where(F.col("type") == row["type"]),
                                    sinks.lake_path(lake_dir, "silver", row["type"]), staging_root,
                                    partition_by=["symbol", "year"])
               for row in rows.select("type").distinct().collect())


def _daily_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a day's payloads add to epoch bronze, to text bronze and to silver."""
    epoch = daily_crypto_load(spark, root).unionByName(ingest_column_arrays(spark, root))
    text = ingest_vendor_records(spark, root).withColumn("volume", F.col("volume").cast("string"))
    every = lake.rebuild(
        read_table(spark, root, "bronze_bars").select(*EPOCH_BARS_OUT).unionByName(epoch),
        read_table(spark, root, "bronze_quotes").select(*TEXT_BRONZE_OUT).unionByName(text))
    marks = lake.series_marks(read_table(spark, root, "coverage_marks"), "silver")
    fresh = lake.not_in_silver(lake.newer_than(every, marks, ["symbol", "frequency"]),
                               read_table(spark, root, "silver_bars"))
    day = _fetch_day(read_table(spark, root, "landed_payloads"), "_audit")
    return epoch, text, lake.to_silver(fresh.crossJoin(F.broadcast(day)), F.col("_audit"))


def daily_lake_run(spark: SparkSession, root: str) -> DataFrame:
    """The coverage catalog after a day's run over all asset classes.

    Landed payloads become bronze bars, bronze bars after their series' mark
    become silver bars, and ``new_bars`` counts the bar times each series gained.
    """
    epoch, text, fresh = _daily_rows(spark, root)

    def grown(table: str, rows: DataFrame) -> DataFrame:
        old = read_table(spark, root, table).select(*rows.columns)
        return old.withColumn("new", F.lit(False)).unionByName(rows.withColumn("new", F.lit(True)))

    times = lake.stage_times(grown("bronze_bars", epoch), grown("bronze_quotes", text),
                             grown("silver_bars", fresh), ["new"])
    return (times.groupBy(*lake.SERIES, "datetime").agg(F.min("new").alias("new"))
            .groupBy(*lake.SERIES).agg(F.min("datetime").alias("init_datetime"),
                                       F.max("datetime").alias("end_datetime"),
                                       F.count_if("new").alias("new_bars"))
            .select("stage", F.concat("stage", F.lit("_t_"), "type").alias("table_name"), "symbol",
                    "base_currency", "type", "frequency", "init_datetime", "end_datetime",
                    "new_bars"))


def daily_lake_job(spark: SparkSession, root: str, lake_dir: str) -> None:
    """Append a day's new bronze and silver bars to a lake and replace its coverage catalog."""
    epoch, text, fresh = (stored(rows, "daily-run") for rows in _daily_rows(spark, root))
    catalog = stored(daily_lake_run(spark, root).drop("new_bars"), "daily-run")
    indices = F.col("origin") == "scraping"
    sinks.write_bronze(epoch.where(~indices), lake_dir, "cryptos")
    sinks.write_bronze(epoch.where(indices), lake_dir, "indices")
    for asset_class in ("forex", "commodities"):
        sinks.write_bronze(text.where(F.col("type") == asset_class), lake_dir, asset_class)
    for asset_class in ("cryptos", "indices", "forex", "commodities"):
        sinks.write_silver(fresh.where(F.col("type") == asset_class), lake_dir, asset_class)
    sinks.write_coverage(catalog, lake_dir)


def resolve_read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Reader requests validated and expanded to clamped per-symbol year ranges."""
    return lake.resolve_requests(read_table(spark, root, "read_requests"),
                                 read_table(spark, root, "coverage_marks"))


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """Silver bars of every accepted reader request."""
    return lake.read_bars(read_table(spark, root, "read_requests"),
                          read_table(spark, root, "coverage_marks"),
                          read_table(spark, root, "silver_bars"))


def read_symbol(spark: SparkSession, root: str, table: str = "silver_t_cryptos",
                symbol: str = "XBTUSD", from_year: int = 2024, to_year: int = 2024) -> DataFrame:
    """Silver bars of one symbol, or ``ALL_SYMBOLS``, of one table over a range of years.

    The call is checked against the coverage catalog first and raises a
    ValueError that names the reason.  Table, symbol and years are then plain
    filters on the scan.
    """
    bars = read_table(spark, root, "silver_bars").where(
        F.col("type") == table.removeprefix("silver_t_"))
    return _one_symbol(bars, read_table(spark, root, "coverage_marks"), table, symbol, from_year,
                       to_year)


def read_lake_symbol(spark: SparkSession, lake_dir: str, table: str, symbol: str = "ALL_SYMBOLS",
                     from_year: int = 0, to_year: int = 9999) -> DataFrame:
    """``read_symbol`` on a lake folder, where only the symbol's and years' folders are read."""
    from barlake.schemas import SILVER
    from barlake.sources.tables import read_lake_table
    sinks.settle(spark, sinks.lake_path(lake_dir, "silver", table.removeprefix("silver_t_")))
    bars = read_lake_table(spark, lake_dir, "silver", table.removeprefix("silver_t_"), SILVER)
    return _one_symbol(bars, _lake_coverage(spark, lake_dir), table, symbol, from_year, to_year)


def _one_symbol(bars: DataFrame, marks: DataFrame, table: str, symbol: str, from_year: int,
                to_year: int) -> DataFrame:
    """Bars of a valid reader call; an error for any other."""
    call = bars.sparkSession.createDataFrame(
        [(0, table, symbol, from_year, to_year)],
        "request_id long, table_name string, symbol string, from_year int, to_year int")
    ranges = lake.resolve_requests(call, marks)
    status, first, last = ranges.agg(F.min("status"), F.min("from_year"), F.max("to_year")).first()
    if status != "ok":
        raise ValueError(f"{status}: {table}, {symbol}, {from_year} to {to_year}")
    found = bars.where(F.col("year").between(first, last))
    if symbol != "ALL_SYMBOLS":
        return found.where(F.col("symbol") == symbol)
    # Every symbol has years of its own in the catalog.
    own = ranges.select(F.col("symbol").alias("_own"), "from_year", "to_year")
    return found.join(own, (F.col("symbol") == F.col("_own"))
                      & F.col("year").between(F.col("from_year"), F.col("to_year")), "left_semi")


def list_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every coverage row, ordered by stage, type, symbol and frequency."""
    return (read_table(spark, root, "coverage_marks")
            .select("stage", "table_name", "symbol", "base_currency", "type", "init_datetime",
                    "end_datetime", "frequency")
            .orderBy("stage", "type", "symbol", "frequency"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: time and epoch range and rows loaded into epoch bronze."""
    return lake.load_summary(read_table(spark, root, "bronze_bars"))


def series_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series present in each text-bronze load with their row counts."""
    return lake.series_counts(read_table(spark, root, "bronze_quotes"))


def bronze_job(spark: SparkSession, df: DataFrame, lake_dir: str, asset_class: str) -> bool:
    """Append ingested rows to a bronze table; empty batches write nothing."""
    return sinks.write_bronze(df, lake_dir, asset_class)


def ingest_rates_job(spark: SparkSession, root: str, lake_dir: str, load_date=None) -> bool:
    """Append the decoded exchange rates to their bronze table, by load date.

    Rates have no bars, so they have a table of their own beside the forex
    quotes.  The default load date is the day of the latest fetched payload.
    """
    day = _fetch_day(read_table(spark, root, "landed_payloads"), "load_date")
    rates = _param(ingest_rate_payloads(spark, root), load_date, day, "load_date", "date")
    return sinks.write_bronze(rates, lake_dir, "forex_rates")


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results.
# ---------------------------------------------------------------------------

TRADES_TO_BARS_SQL = """
WITH t AS (
  SELECT symbol, trade_id, arg_max(time, (time, price, volume)) AS time,
         max_by(price, (time, price, volume)) AS price,
         max_by(volume, (time, price, volume)) AS volume
  FROM trade_ticks WHERE price IS NOT NULL AND NOT isnan(price)
  GROUP BY symbol, trade_id),
b AS (SELECT *, CAST(make_timestamp(CAST(floor(epoch_us(time) / 900000000) AS BIGINT) * 900000000)
                  AS TIMESTAMPTZ) AS datetime
      FROM t)
SELECT symbol, datetime, arg_min(price, (time, trade_id)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (time, trade_id)) AS close, sum(volume) AS volume,
       count(*) AS trades
FROM b GROUP BY symbol, datetime
"""

LOAD_SUMMARY_SQL = """
SELECT symbol, min(datetime) AS min_datetime, max(datetime) AS max_datetime,
       min(CAST(floor(TRY_CAST(trim(timestamp) AS DOUBLE)) AS BIGINT)) AS min_epoch,
       max(CAST(floor(TRY_CAST(trim(timestamp) AS DOUBLE)) AS BIGINT)) AS max_epoch,
       count(*) AS rows
FROM bronze_bars GROUP BY symbol
"""

SERIES_COUNTS_SQL = """
SELECT load_date, symbol, base_currency, frequency, count(*) AS rows,
       count(DISTINCT datetime) AS distinct_bars
FROM bronze_quotes GROUP BY load_date, symbol, base_currency, frequency
"""

LIST_COVERAGE_SQL = """
SELECT stage, table_name, symbol, base_currency, type, init_datetime, end_datetime, frequency
FROM coverage_marks
"""

PLAN_BACKFILL_SQL = """
WITH d AS (SELECT CAST(max(end_datetime) AS DATE) AS today FROM coverage_marks)
SELECT symbol, CAST(end_datetime AS DATE) AS from_date, today AS to_date,
       CAST(today - CAST(end_datetime AS DATE) AS INTEGER) AS gap_days,
       CASE WHEN today - CAST(end_datetime AS DATE) < 7 THEN 'ohlc' ELSE 'trades' END AS feed
FROM coverage_marks, d
WHERE stage = 'bronze' AND type = 'cryptos' AND frequency = '15min'
"""

PLAN_MONTH_WINDOWS_SQL = """
WITH d AS (SELECT CAST(max(end_datetime) AS DATE) AS today FROM coverage_marks),
r AS (SELECT symbol, frequency, CAST(end_datetime AS DATE) AS a, today AS b
      FROM coverage_marks, d
      WHERE stage = 'bronze' AND type IN ('forex', 'commodities')
        AND CAST(end_datetime AS DATE) <= today),
m AS (SELECT symbol, frequency, a, b,
             CAST(unnest(generate_series(date_trunc('month', a), date_trunc('month', b),
                                         INTERVAL 1 MONTH)) AS DATE) AS mth
      FROM r)
SELECT symbol, frequency, greatest(mth, a) AS window_start, least(last_day(mth), b) AS window_end
FROM m
"""

REFRESH_COVERAGE_SQL = """
WITH allrows AS (
  SELECT 'bronze' AS stage, symbol, 'USD' AS base_currency,
         CASE WHEN origin = 'scraping' THEN 'indices' ELSE 'cryptos' END AS type,
         '15min' AS frequency, datetime
  FROM bronze_bars
  UNION ALL
  SELECT 'bronze', symbol, coalesce(base_currency, 'USD'), type, frequency,
         coalesce(TRY_STRPTIME(trim(datetime), '%Y-%m-%d %H:%M:%S'),
                  TRY_STRPTIME(trim(datetime), '%Y-%m-%d'))::TIMESTAMPTZ
  FROM bronze_quotes
  UNION ALL
  SELECT 'silver', symbol, base_currency, type, frequency, datetime FROM silver_bars)
SELECT stage, stage || '_t_' || type AS table_name, symbol, base_currency, type, frequency,
       min(datetime) AS init_datetime, max(datetime) AS end_datetime
FROM allrows WHERE datetime IS NOT NULL
GROUP BY stage, symbol, base_currency, type, frequency
"""

PURGE_SILVER_BATCH_SQL = """
WITH a AS (SELECT max(audit_time) AS a FROM silver_bars),
d AS (SELECT max(date) AS d FROM silver_bars, a WHERE audit_time = a.a)
SELECT DISTINCT s.* FROM silver_bars s, a, d
WHERE NOT (s.audit_time = a.a AND s.date = d.d)
"""

RESOLVE_READ_REQUESTS_SQL = """
WITH cov AS (SELECT * FROM coverage_marks WHERE stage = 'silver'),
yrs AS (SELECT table_name, symbol, year(min(init_datetime)) AS y0, year(max(end_datetime)) AS y1
        FROM cov GROUP BY table_name, symbol),
req AS (SELECT request_id, table_name, symbol AS rs, coalesce(from_year, 0) AS f, to_year AS t
        FROM read_requests),
st AS (
  SELECT req.*,
    CASE WHEN table_name NOT IN (SELECT table_name FROM yrs) THEN 'unknown_table'
         WHEN rs <> 'ALL_SYMBOLS' AND NOT EXISTS (
              SELECT 1 FROM yrs WHERE yrs.table_name = req.table_name AND yrs.symbol = req.rs)
           THEN 'unknown_symbol'
         WHEN f > t THEN 'reversed' END AS status
  FROM req),
ok AS (
  SELECT st.request_id, yrs.symbol, greatest(st.f, yrs.y0) AS from_year,
         least(st.t, yrs.y1) AS to_year, 'ok' AS status
  FROM st JOIN yrs ON yrs.table_name = st.table_name
       AND (st.rs = 'ALL_SYMBOLS' OR st.rs = yrs.symbol)
  WHERE st.status IS NULL AND greatest(st.f, yrs.y0) <= least(st.t, yrs.y1))
SELECT request_id, symbol, CAST(from_year AS INTEGER) AS from_year,
       CAST(to_year AS INTEGER) AS to_year, status FROM ok
UNION ALL
SELECT request_id, NULL, CAST(f AS INTEGER), CAST(t AS INTEGER),
       coalesce(status, 'out_of_range')
FROM st WHERE request_id NOT IN (SELECT request_id FROM ok)
"""

READ_BARS_SQL = RESOLVE_READ_REQUESTS_SQL.replace(
    "SELECT request_id, symbol, CAST(from_year AS INTEGER) AS from_year,\n"
    "       CAST(to_year AS INTEGER) AS to_year, status FROM ok\nUNION ALL\n"
    "SELECT request_id, NULL, CAST(f AS INTEGER), CAST(t AS INTEGER),\n"
    "       coalesce(status, 'out_of_range')\nFROM st WHERE request_id NOT IN "
    "(SELECT request_id FROM ok)\n", "") .rstrip() + """
SELECT ok.request_id, s.symbol, s.base_currency, s.type, s.datetime, s.date, s.time,
       s.frequency, s.year, s.month, s.day, s.open, s.high, s.low, s.close, s.volume, s.trades,
       s.audit_time
FROM ok JOIN read_requests r USING (request_id)
JOIN silver_bars s ON s.symbol = ok.symbol
  AND s.type = regexp_extract(r.table_name, '^silver_t_(.*)$', 1)
  AND s.year BETWEEN ok.from_year AND ok.to_year
"""

PROMOTE_EPOCH_BRONZE_SQL = """
WITH newest AS (SELECT max(load_date) AS d FROM bronze_bars),
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT bb.*, row_number() OVER (PARTITION BY symbol, datetime
        ORDER BY close DESC, volume DESC, high DESC, low DESC, open DESC, trades DESC NULLS LAST)
        AS rn
    FROM bronze_bars bb, newest WHERE load_date = newest.d) WHERE rn = 1),
marks AS (SELECT symbol, max(end_datetime) AS e FROM coverage_marks
          WHERE stage = 'silver' AND frequency = '15min' GROUP BY symbol)
SELECT b.symbol, 'USD' AS base_currency,
       CASE WHEN origin = 'scraping' THEN 'indices' ELSE 'cryptos' END AS type,
       b.datetime, CAST(b.datetime AS DATE) AS date, strftime(b.datetime, '%H:%M:%S') AS time,
       '15min' AS frequency, CAST(year(b.datetime) AS INTEGER) AS year,
       CAST(month(b.datetime) AS INTEGER) AS month, CAST(day(b.datetime) AS INTEGER) AS day,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       trades, (SELECT d FROM newest) AS audit_time
FROM b LEFT JOIN marks m ON m.symbol = b.symbol
WHERE (m.e IS NULL OR b.datetime > m.e)
  AND NOT EXISTS (SELECT 1 FROM silver_bars s WHERE s.symbol = b.symbol
                  AND s.frequency = '15min' AND s.datetime = b.datetime)
"""

LOAD_HISTORIC_BAR_FILES_SQL = """
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(file_name, '_15.csv') THEN left(file_name, length(file_name) - 7)
              ELSE split_part(file_name, '_', 1) END AS symbol,
         CASE WHEN suffix(file_name, '_15.csv') THEN 'historic' ELSE 'scraping' END AS origin,
         string_split(trim(regexp_replace(line, '\\r$', '')), ',') AS f,
         trim(regexp_replace(line, '\\r$', '')) AS clean
  FROM bar_lines),
p AS (
  SELECT file_name, line_no, symbol, origin,
         CAST(floor(TRY_CAST(trim(f[1]) AS DOUBLE)) AS BIGINT) AS s,
         nullif(TRY_CAST(trim(f[2]) AS DOUBLE), 'NaN'::DOUBLE) AS open,
         nullif(TRY_CAST(trim(f[3]) AS DOUBLE), 'NaN'::DOUBLE) AS high,
         nullif(TRY_CAST(trim(f[4]) AS DOUBLE), 'NaN'::DOUBLE) AS low,
         nullif(TRY_CAST(trim(f[5]) AS DOUBLE), 'NaN'::DOUBLE) AS close,
         nullif(TRY_CAST(trim(f[6]) AS DOUBLE), 'NaN'::DOUBLE) AS volume,
         TRY_CAST(trim(f[7]) AS DOUBLE) AS tr
  FROM l WHERE length(clean) > 0 AND len(f) = 7),
q AS (
  SELECT *, to_timestamp(s) AS datetime,
         row_number() OVER (PARTITION BY symbol, to_timestamp(s)
                            ORDER BY file_name DESC, line_no DESC) AS rn
  FROM p WHERE s IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL)
SELECT symbol, datetime, CAST(s AS VARCHAR) AS timestamp, open, high, low, close, volume,
       CASE WHEN tr = floor(tr) THEN CAST(tr AS INTEGER) END AS trades, origin,
       (SELECT CAST(max(datetime) AS DATE) FROM q WHERE rn = 1) AS load_date,
       CAST(year(datetime) AS INTEGER) AS year
FROM q WHERE rn = 1
"""

PROMOTE_TEXT_BRONZE_SQL = """
WITH ref AS (SELECT max(load_date) AS d FROM bronze_quotes),
b AS (
  SELECT q.symbol, coalesce(q.base_currency, 'USD') AS base_currency, q.type, q.frequency,
         CAST(coalesce(TRY_STRPTIME(trim(q.datetime), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(trim(q.datetime), '%Y-%m-%d')) AS TIMESTAMPTZ) AS datetime,
         q.open, q.high, q.low, q.close,
         CASE WHEN trim(q.volume) = '' THEN NULL
              ELSE nullif(TRY_CAST(trim(q.volume) AS DOUBLE), 'NaN'::DOUBLE) END AS volume,
         q.load_date
  FROM bronze_quotes q, ref
  WHERE q.load_date BETWEEN ref.d - INTERVAL 2 DAY AND ref.d),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, base_currency, frequency, datetime
        ORDER BY load_date DESC, close DESC, high DESC, low DESC, open DESC,
                 volume DESC NULLS LAST, type DESC) AS rn
    FROM b WHERE datetime IS NOT NULL) WHERE rn = 1),
marks AS (SELECT symbol, frequency, max(end_datetime) AS e FROM coverage_marks
          WHERE stage = 'silver' GROUP BY symbol, frequency)
SELECT o.symbol, o.base_currency, o.type, o.datetime, CAST(o.datetime AS DATE) AS date,
       strftime(o.datetime, '%H:%M:%S') AS time, o.frequency, CAST(year(o.datetime) AS INTEGER) AS year,
       CAST(month(o.datetime) AS INTEGER) AS month, CAST(day(o.datetime) AS INTEGER) AS day,
       CASE WHEN isnan(o.open) THEN NULL ELSE o.open END AS open,
       CASE WHEN isnan(o.high) THEN NULL ELSE o.high END AS high,
       CASE WHEN isnan(o.low) THEN NULL ELSE o.low END AS low,
       CASE WHEN isnan(o.close) THEN NULL ELSE o.close END AS close,
       o.volume, CAST(NULL AS INTEGER) AS trades, (SELECT d FROM ref) AS audit_time
FROM one o LEFT JOIN marks m ON m.symbol = o.symbol AND m.frequency = o.frequency
WHERE (m.e IS NULL OR o.datetime > m.e)
  AND NOT EXISTS (SELECT 1 FROM silver_bars s WHERE s.symbol = o.symbol
                  AND s.frequency = o.frequency AND s.datetime = o.datetime)
"""

_MARKS_SQL = """
marks AS (SELECT symbol, frequency, max(end_datetime) AS e FROM coverage_marks
          WHERE stage = 'bronze' GROUP BY symbol, frequency),
load AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM landed_payloads)"""


def _num_sql(expr: str) -> str:
    return f"nullif(TRY_CAST(trim({expr}) AS DOUBLE), 'NaN'::DOUBLE)"


def _at(i: int) -> str:
    return f"json_extract_string(a, '$[{i}]')"


def _result_rows_ctes(feed: str, p: str) -> str:
    """CTEs ``{p}p``, ``{p}e``, ``{p}r``: the rows under the first key of ``result`` of
    valid, error-free payloads of one feed."""
    return f"""
{p}p AS (
  SELECT payload_id, symbol, fetched_at, payload FROM landed_payloads
  WHERE feed = '{feed}' AND json_valid(payload) AND json_type(payload, '$.result') = 'OBJECT'
    AND coalesce(json_array_length(payload, '$.error'), 0) = 0),
{p}e AS (SELECT *, json_keys(payload, '$.result') AS ks FROM {p}p),
{p}r AS (
  SELECT symbol, payload_id, fetched_at,
         unnest(CAST(json_extract(payload, '$.result."' || ks[1] || '"') AS JSON[])) AS a
  FROM {p}e WHERE len(ks) > 0 AND json_type(payload, '$.result."' || ks[1] || '"') = 'ARRAY'),"""


def _trade_bar_ctes(p: str = "") -> str:
    """CTEs ending in ``{p}bars``: 15-minute bars of the decoded trade pages."""
    return _result_rows_ctes("trades", p) + f"""
{p}v AS (
  SELECT symbol, fetched_at, payload_id, {_num_sql(_at(0))} AS price, {_num_sql(_at(1))} AS volume,
         CAST(round(coalesce(TRY_CAST(trim({_at(2)}) AS DECIMAL(30, 9)),
                             CAST(TRY_CAST(trim({_at(2)}) AS DOUBLE) AS DECIMAL(30, 9)))
                    * 1000000) AS BIGINT) AS us,
         TRY_CAST(trim({_at(6)}) AS BIGINT) AS trade_id
  FROM {p}r),
{p}one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM {p}v WHERE price IS NOT NULL AND volume IS NOT NULL AND us IS NOT NULL
      AND trade_id IS NOT NULL) WHERE rn = 1),
{p}bars AS (
  SELECT symbol, CAST(make_timestamp((us // 900000000) * 900000000) AS TIMESTAMPTZ) AS datetime,
         arg_min(price, (us, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (us, trade_id)) AS close, sum(volume) AS volume,
         CAST(count(*) AS INTEGER) AS trades
  FROM {p}one GROUP BY ALL),"""


def _candle_ctes(p: str = "") -> str:
    """CTEs ending in ``{p}one``: decoded candles, the latest fetch per symbol and time."""
    return _result_rows_ctes("ohlc", p) + f"""
{p}v AS (
  SELECT symbol, fetched_at, payload_id,
         CAST(floor({_num_sql(_at(0))}) AS BIGINT) AS s, {_num_sql(_at(1))} AS open,
         {_num_sql(_at(2))} AS high, {_num_sql(_at(3))} AS low, {_num_sql(_at(4))} AS close,
         {_num_sql(_at(6))} AS volume, CAST(trunc({_num_sql(_at(7))}) AS INTEGER) AS trades
  FROM {p}r),
{p}one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, s
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM {p}v WHERE s IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
      AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL) WHERE rn = 1),"""


INGEST_TRADE_PAYLOADS_SQL = "WITH" + _trade_bar_ctes() + _MARKS_SQL + """
SELECT b.symbol, b.datetime, CAST(CAST(epoch(b.datetime) AS BIGINT) AS VARCHAR) AS timestamp,
       b.open, b.high, b.low, b.close, b.volume, b.trades, 'ApiTrades' AS origin,
       (SELECT d FROM load) AS load_date, CAST(year(b.datetime) AS INTEGER) AS year
FROM bars b LEFT JOIN marks m ON m.symbol = b.symbol AND m.frequency = '15min'
WHERE m.e IS NULL OR b.datetime > m.e
"""

INGEST_CANDLE_PAYLOADS_SQL = "WITH" + _candle_ctes() + _MARKS_SQL + """
SELECT o.symbol, to_timestamp(o.s) AS datetime, CAST(o.s AS VARCHAR) AS timestamp, o.open,
       o.high, o.low, o.close, o.volume, o.trades, 'ApiOHLC' AS origin,
       (SELECT d FROM load) AS load_date, CAST(year(to_timestamp(o.s)) AS INTEGER) AS year
FROM one o LEFT JOIN marks m ON m.symbol = o.symbol AND m.frequency = '15min'
WHERE m.e IS NULL OR to_timestamp(o.s) > m.e
"""

INGEST_COLUMN_ARRAYS_SQL = f"""
WITH p AS (
  SELECT payload_id, symbol, fetched_at, payload FROM landed_payloads
  WHERE feed = 'arrays' AND json_valid(payload) AND json_type(payload, '$.t') = 'ARRAY'),
i AS (SELECT *, unnest(range(CAST(json_array_length(payload, '$.t') AS BIGINT))) AS i FROM p),
v AS (
  SELECT symbol, fetched_at, payload_id,
         CAST(floor({_num_sql("json_extract_string(payload, '$.t[' || i || ']')")}) AS BIGINT) AS s,
         {_num_sql("json_extract_string(payload, '$.o[' || i || ']')")} AS open,
         {_num_sql("json_extract_string(payload, '$.h[' || i || ']')")} AS high,
         {_num_sql("json_extract_string(payload, '$.l[' || i || ']')")} AS low,
         {_num_sql("json_extract_string(payload, '$.c[' || i || ']')")} AS close,
         {_num_sql("json_extract_string(payload, '$.v[' || i || ']')")} AS volume
  FROM i),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, s
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM v WHERE s IS NOT NULL AND close IS NOT NULL) WHERE rn = 1),
{_MARKS_SQL}
SELECT o.symbol, to_timestamp(o.s) AS datetime, CAST(o.s AS VARCHAR) AS timestamp, o.open,
       o.high, o.low, o.close, o.volume, CAST(NULL AS INTEGER) AS trades, 'scraping' AS origin,
       (SELECT d FROM load) AS load_date, CAST(year(to_timestamp(o.s)) AS INTEGER) AS year
FROM one o LEFT JOIN marks m ON m.symbol = o.symbol AND m.frequency = '15min'
WHERE m.e IS NULL OR to_timestamp(o.s) > m.e
"""

INGEST_RATE_PAYLOADS_SQL = f"""
WITH p AS (
  SELECT payload_id, symbol, fetched_at, payload FROM landed_payloads
  WHERE feed = 'rates' AND json_valid(payload) AND json_type(payload, '$.response') = 'OBJECT'),
d AS (SELECT *, unnest(json_keys(payload, '$.response')) AS dk FROM p),
c AS (SELECT *, unnest(json_keys(payload, '$.response."' || dk || '"')) AS ck FROM d
      WHERE json_type(payload, '$.response."' || dk || '"') = 'OBJECT'),
v AS (
  SELECT symbol || ck AS pair, TRY_CAST(TRY_STRPTIME(dk, '%Y-%m-%d') AS DATE) AS date,
         symbol AS base,
         {_num_sql("json_extract_string(payload, '$.response.\"' || dk || '\".\"' || ck || '\"')")}
           AS rate, fetched_at, payload_id
  FROM c)
SELECT pair AS symbol, date, base, rate FROM (
  SELECT *, row_number() OVER (PARTITION BY pair, date ORDER BY fetched_at DESC, payload_id DESC)
    AS rn
  FROM v WHERE date IS NOT NULL AND rate IS NOT NULL) WHERE rn = 1
"""

_RECORD_FIELDS = "open, high, low, close, volume"

INGEST_VENDOR_RECORDS_SQL = f"""
WITH p AS (
  SELECT payload_id, symbol, fetched_at, payload FROM landed_payloads
  WHERE feed = 'records' AND json_valid(payload)),
recs AS (
  SELECT symbol, fetched_at, payload_id, '15min' AS frequency,
         unnest(CAST(json_extract(payload, '$') AS JSON[])) AS a
  FROM p WHERE json_type(payload) = 'ARRAY'
  UNION ALL
  SELECT symbol, fetched_at, payload_id, '1day' AS frequency,
         unnest(CAST(json_extract(payload, '$.historical') AS JSON[])) AS a
  FROM p WHERE json_type(payload) = 'OBJECT' AND json_type(payload, '$.historical') = 'ARRAY'),
v AS (
  SELECT symbol, fetched_at, payload_id, frequency,
         json_extract_string(a, '$.date') AS datetime,
         {", ".join(f"{_num_sql(chr(39).join(['json_extract_string(a, ', '$.' + f, ')']))} AS {f}"
                    for f in ["open", "high", "low", "close", "volume"])}
  FROM recs WHERE json_type(a) = 'OBJECT'),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, frequency, datetime
                                 ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM v WHERE datetime IS NOT NULL AND close IS NOT NULL) WHERE rn = 1),
{_MARKS_SQL}
SELECT o.symbol, o.frequency, o.datetime, left(o.datetime, 10) AS date, o.open, o.high, o.low,
       o.close, o.volume, 'USD' AS base_currency, 'records' AS source,
       CASE WHEN starts_with(o.symbol, 'USD') THEN 'forex' ELSE 'commodities' END AS type,
       CAST(year(TRY_STRPTIME(left(o.datetime, 10), '%Y-%m-%d')) AS INTEGER) AS year,
       CAST(month(TRY_STRPTIME(left(o.datetime, 10), '%Y-%m-%d')) AS INTEGER) AS month,
       CAST(day(TRY_STRPTIME(left(o.datetime, 10), '%Y-%m-%d')) AS INTEGER) AS day,
       (SELECT d FROM load) AS load_date
FROM one o LEFT JOIN marks m ON m.symbol = o.symbol AND m.frequency = o.frequency
WHERE m.e IS NULL OR coalesce(TRY_STRPTIME(trim(o.datetime), '%Y-%m-%d %H:%M:%S'),
                               TRY_STRPTIME(trim(o.datetime), '%Y-%m-%d'))::TIMESTAMPTZ > m.e
   OR coalesce(TRY_STRPTIME(trim(o.datetime), '%Y-%m-%d %H:%M:%S'),
               TRY_STRPTIME(trim(o.datetime), '%Y-%m-%d')) IS NULL
"""


DAILY_CRYPTO_LOAD_SQL = "WITH" + _trade_bar_ctes("t_") + _candle_ctes("c_") + """
today AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM landed_payloads),
plan AS (
  SELECT symbol, max(end_datetime) AS mark,
         CASE WHEN (SELECT d FROM today) - CAST(max(end_datetime) AS DATE) < 7 THEN 'ohlc'
              ELSE 'trades' END AS feed
  FROM coverage_marks WHERE stage = 'bronze' AND type = 'cryptos' AND frequency = '15min'
  GROUP BY symbol),
bars AS (
  SELECT symbol, datetime, open, high, low, close, volume, trades, 'trades' AS feed FROM t_bars
  UNION ALL
  SELECT symbol, to_timestamp(s), open, high, low, close, volume, trades, 'ohlc' FROM c_one)
SELECT b.symbol, b.datetime, CAST(CAST(epoch(b.datetime) AS BIGINT) AS VARCHAR) AS timestamp,
       b.open, b.high, b.low, b.close, b.volume, CAST(b.trades AS INTEGER) AS trades,
       CASE WHEN b.feed = 'ohlc' THEN 'ApiOHLC' ELSE 'ApiTrades' END AS origin,
       (SELECT d FROM today) AS load_date, CAST(year(b.datetime) AS INTEGER) AS year
FROM bars b JOIN plan p ON p.symbol = b.symbol AND p.feed = b.feed
WHERE b.datetime > p.mark
  AND b.datetime < CAST((SELECT d FROM today) + INTERVAL 1 DAY AS TIMESTAMPTZ)
"""


def coverage_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each stored catalog mark lags the bars actually held in bronze and
    silver: a stale mark makes the next incremental load re-fetch and re-append
    bars.  One row per stage and series present in either the catalog or the
    tables; ``lag_minutes`` is the actual last bar time minus the marked one."""
    actual = lake.coverage(read_table(spark, root, "bronze_bars"),
                           read_table(spark, root, "bronze_quotes"),
                           read_table(spark, root, "silver_bars"))
    keys = ["stage", "symbol", "frequency"]
    marks = (read_table(spark, root, "coverage_marks").groupBy(*keys)
             .agg(F.max("end_datetime").alias("marked_end")))
    stored = actual.groupBy(*keys).agg(F.max("end_datetime").alias("actual_end"))
    lag = (F.unix_seconds("actual_end") - F.unix_seconds("marked_end")) / F.lit(60)
    return (stored.join(marks, keys, "full")
            .select(*keys, "marked_end", "actual_end", F.floor(lag).cast("long").alias("lag_minutes"),
                    F.when(F.col("marked_end").isNull(), F.lit("unmarked"))
                    .when(F.col("actual_end").isNull(), F.lit("no_bars"))
                    .when(F.col("actual_end") > F.col("marked_end"), F.lit("stale"))
                    .otherwise(F.lit("current")).alias("status")))


COVERAGE_DRIFT_SQL = """
WITH a AS (SELECT stage, symbol, frequency, max(end_datetime) AS actual_end
           FROM (""" + REFRESH_COVERAGE_SQL + """) GROUP BY ALL),
m AS (SELECT stage, symbol, frequency, max(end_datetime) AS marked_end
      FROM coverage_marks GROUP BY ALL)
SELECT coalesce(a.stage, m.stage) AS stage, coalesce(a.symbol, m.symbol) AS symbol,
       coalesce(a.frequency, m.frequency) AS frequency, m.marked_end, a.actual_end,
       CAST(floor((epoch(a.actual_end) - epoch(m.marked_end)) / 60) AS BIGINT) AS lag_minutes,
       CASE WHEN m.marked_end IS NULL THEN 'unmarked' WHEN a.actual_end IS NULL THEN 'no_bars'
            WHEN a.actual_end > m.marked_end THEN 'stale' ELSE 'current' END AS status
FROM a FULL JOIN m ON a.stage = m.stage AND a.symbol = m.symbol AND a.frequency = m.frequency
"""

REBUILD_SILVER_SQL = """
WITH files AS (""" + LOAD_HISTORIC_BAR_FILES_SQL + """),
u AS (
  SELECT symbol, 'USD' AS base_currency,
         CASE WHEN origin = 'scraping' THEN 'indices' ELSE 'cryptos' END AS type,
         '15min' AS frequency, datetime, open, high, low, close, volume, trades,
         CAST(NULL AS DATE) AS load_date
  FROM files
  UNION ALL
  SELECT symbol, 'USD', CASE WHEN origin = 'scraping' THEN 'indices' ELSE 'cryptos' END, '15min',
         datetime, open, high, low, close, volume, trades, load_date
  FROM bronze_bars
  UNION ALL
  SELECT symbol, coalesce(base_currency, 'USD'), type, frequency,
         CAST(coalesce(TRY_STRPTIME(trim(datetime), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(trim(datetime), '%Y-%m-%d')) AS TIMESTAMPTZ),
         open, high, low, close, TRY_CAST(trim(volume) AS DOUBLE), NULL, load_date
  FROM bronze_quotes),
n AS (
  SELECT * REPLACE (nullif(open, 'NaN'::DOUBLE) AS open, nullif(high, 'NaN'::DOUBLE) AS high,
                    nullif(low, 'NaN'::DOUBLE) AS low, nullif(close, 'NaN'::DOUBLE) AS close,
                    nullif(volume, 'NaN'::DOUBLE) AS volume)
  FROM u WHERE datetime IS NOT NULL),
one AS (
  SELECT *, row_number() OVER (
      PARTITION BY symbol, base_currency, type, frequency, datetime
      ORDER BY load_date DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST,
               trades DESC NULLS LAST) AS rn
  FROM n)
SELECT symbol, base_currency, type, datetime, CAST(datetime AS DATE) AS date,
       strftime(datetime, '%H:%M:%S') AS time, frequency, CAST(year(datetime) AS INTEGER) AS year,
       CAST(month(datetime) AS INTEGER) AS month, CAST(day(datetime) AS INTEGER) AS day,
       open, high, low, close, volume, trades,
       greatest((SELECT max(load_date) FROM bronze_bars), (SELECT max(load_date) FROM bronze_quotes))
         AS audit_time
FROM one WHERE rn = 1
"""

DAILY_LAKE_RUN_SQL = """
WITH crypto AS (""" + DAILY_CRYPTO_LOAD_SQL + """),
arrays AS (""" + INGEST_COLUMN_ARRAYS_SQL + """),
records AS (""" + INGEST_VENDOR_RECORDS_SQL + """),
bronze AS (
  SELECT symbol, 'USD' AS base_currency,
         CASE WHEN origin = 'scraping' THEN 'indices' ELSE 'cryptos' END AS type,
         '15min' AS frequency, datetime, fresh
  FROM (SELECT symbol, origin, datetime, false AS fresh FROM bronze_bars
        UNION ALL SELECT symbol, origin, datetime, true FROM crypto
        UNION ALL SELECT symbol, origin, datetime, true FROM arrays)
  UNION ALL
  SELECT symbol, coalesce(base_currency, 'USD'), type, frequency,
         CAST(coalesce(TRY_STRPTIME(trim(datetime), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(trim(datetime), '%Y-%m-%d')) AS TIMESTAMPTZ), fresh
  FROM (SELECT symbol, base_currency, type, frequency, datetime, false AS fresh FROM bronze_quotes
        UNION ALL SELECT symbol, base_currency, type, frequency, datetime, true FROM records)),
marks AS (SELECT symbol, frequency, max(end_datetime) AS e FROM coverage_marks
          WHERE stage = 'silver' GROUP BY symbol, frequency),
stages AS (
  SELECT 'bronze' AS stage, * FROM bronze WHERE datetime IS NOT NULL
  UNION ALL
  SELECT 'silver', symbol, base_currency, type, frequency, datetime, false FROM silver_bars
  UNION ALL
  SELECT 'silver', b.symbol, b.base_currency, b.type, b.frequency, b.datetime, true
  FROM bronze b LEFT JOIN marks m ON m.symbol = b.symbol AND m.frequency = b.frequency
  WHERE b.datetime IS NOT NULL AND (m.e IS NULL OR b.datetime > m.e)
    AND NOT EXISTS (SELECT 1 FROM silver_bars s WHERE s.symbol = b.symbol
                    AND s.frequency = b.frequency AND s.datetime = b.datetime)),
times AS (
  SELECT stage, symbol, base_currency, type, frequency, datetime, bool_and(fresh) AS fresh
  FROM stages GROUP BY ALL)
SELECT stage, stage || '_t_' || type AS table_name, symbol, base_currency, type, frequency,
       min(datetime) AS init_datetime, max(datetime) AS end_datetime,
       count(*) FILTER (WHERE fresh) AS new_bars
FROM times GROUP BY stage, symbol, base_currency, type, frequency
"""
