"""Lake operators: bronze stamping, incremental marks, promotion, coverage and reads.

The gold coverage catalog holds one row per stage and series, so it is small
by construction (bounded by the number of series, not by data volume).  Joins
with it are left to adaptive execution, which broadcasts it after measuring
its size and falls back to a shuffle join otherwise.  Bars never pass through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import epoch_string, nan_to_null, parse_text_datetime, silver_parts
from barlake.operators.bars import pick_one
from barlake.schemas import EPOCH_BARS_OUT, SILVER_COLUMNS

#: Parts over which the reader deals each symbol's bars, and groups of requests for the same range.
READ_PARTS = 64


def stamp_bronze(bars: DataFrame, origin, load_date) -> DataFrame:
    """Epoch-bronze columns for bars: epoch text, origin, load date and year."""
    origin_col = origin if isinstance(origin, F.Column) else F.lit(origin)
    load = load_date if isinstance(load_date, F.Column) else F.lit(load_date).cast("date")
    out = (bars.withColumn("timestamp", epoch_string("datetime"))
           .withColumn("origin", origin_col)
           .withColumn("load_date", load)
           .withColumn("year", F.year("datetime")))
    if "trades" not in out.columns:
        out = out.withColumn("trades", F.lit(None).cast("int"))
    return out.select(*[F.col(c).cast("int").alias(c) if c == "trades" else F.col(c)
                        for c in EPOCH_BARS_OUT])


def newer_than(rows: DataFrame, marks: DataFrame, keys, time_col: str = "datetime") -> DataFrame:
    """Rows strictly after their series' ``end_datetime``; series without a mark keep all.

    ``marks`` holds one row per series (keys plus ``end_datetime``).  No
    broadcast is forced: adaptive execution broadcasts the catalog when its
    measured size is under the threshold and falls back to a shuffle join.
    """
    keys = list(keys)
    m = marks.select(*[F.col(k).alias(f"_m_{k}") for k in keys], F.col("end_datetime").alias("_end"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_m_{k}")
        cond = c if cond is None else cond & c
    cond = cond & (F.col(time_col) <= F.col("_end"))
    return rows.join(m, cond, "left_anti")


def series_marks(coverage: DataFrame, stage: str, frequency: str | None = None) -> DataFrame:
    """One mark per (symbol, frequency) of a stage: its last bar time."""
    c = coverage.filter(F.col("stage") == stage)
    if frequency is not None:
        c = c.filter(F.col("frequency") == frequency)
    return c.groupBy("symbol", "frequency").agg(F.max("end_datetime").alias("end_datetime"))


def not_in_silver(rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows whose (symbol, frequency, datetime) silver does not hold yet.

    Silver is first narrowed with the batch's per-series time span (one row
    per series), so only the overlapping slice of silver is shuffled
    into the anti join; on a lake partitioned by symbol and year the span
    also prunes files.
    """
    span = (rows.groupBy("symbol", "frequency")
            .agg(F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi")))
    held = (silver.select("symbol", "frequency", "datetime")
            .join(span, ["symbol", "frequency"], "inner")
            .filter(F.col("datetime").between(F.col("_lo"), F.col("_hi")))
            .select("symbol", "frequency", "datetime").distinct())
    return rows.join(held, ["symbol", "frequency", "datetime"], "left_anti")


def to_silver(rows: DataFrame, audit_date) -> DataFrame:
    """Silver columns: UTC parts of datetime, audit date, prices with NaN as null."""
    audit = audit_date if isinstance(audit_date, F.Column) else F.lit(audit_date).cast("date")
    parts = silver_parts("datetime")
    out = rows
    for name, expr in parts.items():
        out = out.withColumn(name, expr)
    out = out.withColumn("audit_time", audit)
    for c in ("open", "high", "low", "close", "volume"):
        out = out.withColumn(c, nan_to_null(F.col(c).cast("double")))
    return out.withColumn("trades", F.col("trades").cast("int")).select(*SILVER_COLUMNS)


def promote_epoch(bronze: DataFrame, coverage: DataFrame, silver: DataFrame,
                  audit_date) -> DataFrame:
    """New silver rows from the newest epoch-bronze load (cryptos and indices).

    One row per (symbol, datetime) with the larger close, then volume; bars at
    or before the series' silver mark or already in silver are left out, so a
    rerun adds nothing.
    """
    newest = bronze.agg(F.max("load_date").alias("_newest"))
    latest = (bronze.join(F.broadcast(newest), F.col("load_date") == F.col("_newest"), "inner")
              .drop("_newest"))
    typed = epoch_series(latest).select("symbol", "base_currency", "type", "frequency", "datetime",
                                        "open", "high", "low", "close", "volume", "trades")
    one = pick_one(typed, ["symbol", "datetime"], ["close", "volume", "high", "low", "open",
                                                    "trades"])
    fresh = newer_than(one, series_marks(coverage, "silver", "15min"), ["symbol", "frequency"])
    return to_silver(not_in_silver(fresh, silver), audit_date)


def normalize_text_bars(bronze: DataFrame) -> DataFrame:
    """Typed text-family bronze: date-only text is midnight, volume text a double
    (empty or bad as null), a missing base currency is USD."""
    return (bronze
            .withColumn("datetime", parse_text_datetime("datetime"))
            .withColumn("volume", F.when(F.trim("volume") == "", F.lit(None))
                        .otherwise(nan_to_null(F.trim("volume").try_cast("double"))))
            .withColumn("base_currency", F.coalesce(F.col("base_currency"), F.lit("USD")))
            .withColumn("trades", F.lit(None).cast("int"))
            .filter(F.col("datetime").isNotNull()))


def recent_loads(bronze: DataFrame, now, hours: int = 48) -> DataFrame:
    """Rows with ``load_date`` between the dates of ``now - hours`` and ``now``."""
    n = now if isinstance(now, F.Column) else F.lit(now).cast("timestamp")
    lo = F.to_date(n - F.make_dt_interval(F.lit(0), F.lit(int(hours))))
    return bronze.filter((F.col("load_date") >= lo) & (F.col("load_date") <= F.to_date(n)))


def promote_text(bronze: DataFrame, coverage: DataFrame, silver: DataFrame, now, hours: int,
                 audit_date) -> DataFrame:
    """Incremental forex/commodities promotion over the recent loads.

    One row per (symbol, base_currency, frequency, datetime): greatest
    load_date, then larger close, then larger high.  Rows at or before the
    series' silver mark or already in silver are left out.
    """
    rows = normalize_text_bars(recent_loads(bronze, now, hours))
    rows = rows.select("symbol", "base_currency", "type", "frequency", "datetime", "open", "high",
                       "low", "close", "volume", "trades", "load_date")
    one = pick_one(rows, ["symbol", "base_currency", "frequency", "datetime"],
                   ["load_date", "close", "high", "low", "open", "volume"]).drop("load_date")
    fresh = newer_than(one, series_marks(coverage, "silver"), ["symbol", "frequency"])
    return to_silver(not_in_silver(fresh, silver), audit_date)


def epoch_series(bronze: DataFrame) -> DataFrame:
    """Epoch bronze (cryptos and indices) with the series columns that silver has."""
    return bronze.withColumns({
        "type": F.when(F.col("origin") == "scraping", "indices").otherwise("cryptos"),
        "base_currency": F.lit("USD"), "frequency": F.lit("15min")})


def rebuild(epoch: DataFrame, quotes: DataFrame) -> DataFrame:
    """One bar per series and time over all loads of both bronze families.

    The latest load wins, a missing load date being the oldest, then the larger
    values; NaN counts as null, and null is lowest.
    """
    series = ["symbol", "base_currency", "type", "frequency", "datetime"]
    values = ["close", "high", "low", "open", "volume"]
    rows = epoch_series(epoch).select(*series, *values, "trades", "load_date").unionByName(
        normalize_text_bars(quotes).select(*series, *values, "trades", "load_date"))
    rows = rows.withColumns({c: nan_to_null(c) for c in values})
    return pick_one(rows, series, ["load_date", *values, "trades"]).drop("load_date")


SERIES = ["stage", "symbol", "base_currency", "type", "frequency"]


def stage_times(bronze_epoch: DataFrame, bronze_text: DataFrame, silver: DataFrame,
                extra=()) -> DataFrame:
    """Every stored bar time with its stage and series, and the ``extra`` columns."""
    epoch = epoch_series(bronze_epoch).withColumn("stage", F.lit("bronze"))
    text = bronze_text.withColumns({
        "stage": F.lit("bronze"), "base_currency": F.coalesce("base_currency", F.lit("USD")),
        "datetime": parse_text_datetime("datetime")}).filter(F.col("datetime").isNotNull())
    stored = silver.withColumn("stage", F.lit("silver"))
    columns = [*SERIES, "datetime", *extra]
    return epoch.select(*columns).unionByName(text.select(*columns)).unionByName(
        stored.select(*columns))


def coverage(bronze_epoch: DataFrame, bronze_text: DataFrame, silver: DataFrame) -> DataFrame:
    """First and last bar time per stage and series over bronze and silver."""
    return (stage_times(bronze_epoch, bronze_text, silver).groupBy(*SERIES)
            .agg(F.min("datetime").alias("init_datetime"), F.max("datetime").alias("end_datetime"))
            .withColumn("table_name", F.concat("stage", F.lit("_t_"), "type"))
            .select("stage", "table_name", "symbol", "base_currency", "type", "frequency",
                    "init_datetime", "end_datetime"))


def plan_backfill(coverage_marks: DataFrame, today, threshold_days: int = 7) -> DataFrame:
    """Per crypto bronze series: the range from its last loaded day to today and the
    feed to load it (candles under ``threshold_days``, trades otherwise)."""
    t = today if isinstance(today, F.Column) else F.lit(today).cast("date")
    marks = coverage_marks.filter((F.col("stage") == "bronze") & (F.col("type") == "cryptos")
                                  & (F.col("frequency") == "15min"))
    return (marks.select("symbol", F.to_date("end_datetime").alias("from_date"), t.alias("to_date"))
            .withColumn("gap_days", F.datediff("to_date", "from_date").cast("int"))
            .withColumn("feed", F.when(F.col("gap_days") < threshold_days, F.lit("ohlc"))
                        .otherwise(F.lit("trades"))))


def plan_month_windows(coverage_marks: DataFrame, today) -> DataFrame:
    """Calendar-month fetch windows covering each text-family series' pending range
    (from the date of its mark to today, both inclusive)."""
    t = today if isinstance(today, F.Column) else F.lit(today).cast("date")
    marks = (coverage_marks.filter((F.col("stage") == "bronze")
                                   & F.col("type").isin("forex", "commodities"))
             .select("symbol", "frequency", F.to_date("end_datetime").alias("_a"), t.alias("_b"))
             .filter(F.col("_a") <= F.col("_b")))
    months = marks.select("symbol", "frequency", "_a", "_b", F.explode(F.sequence(
        F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    return months.select("symbol", "frequency",
                         F.greatest("_m", "_a").alias("window_start"),
                         F.least(F.last_day("_m"), F.col("_b")).alias("window_end"))


def resolve_requests(requests: DataFrame, coverage_marks: DataFrame) -> DataFrame:
    """Validate reader requests against the silver catalog and expand them to
    per-symbol year ranges clamped to coverage.

    Statuses: ``unknown_table``, ``unknown_symbol``, ``reversed``,
    ``out_of_range`` (one row, null symbol) or ``ok`` (one row per symbol).
    """
    silver = coverage_marks.filter(F.col("stage") == "silver")
    years = (silver.groupBy("table_name", "symbol")
             .agg(F.year(F.min("init_datetime")).alias("_first"),
                  F.year(F.max("end_datetime")).alias("_last")))
    tables = years.select(F.col("table_name").alias("_tn")).distinct().withColumn("_known", F.lit(1))
    req = (requests.select("request_id", "table_name", F.col("symbol").alias("_req_symbol"),
                           F.coalesce(F.col("from_year"), F.lit(0)).alias("_from"),
                           F.col("to_year").alias("_to"))
           .join(tables, F.col("table_name") == F.col("_tn"), "left"))
    sym_known = years.select(F.col("table_name").alias("_tn2"), F.col("symbol").alias("_s2"),
                             F.lit(1).alias("_sym"))
    req = req.join(sym_known, (F.col("table_name") == F.col("_tn2"))
                   & (F.col("_req_symbol") == F.col("_s2")), "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_table"))
              .when((F.col("_req_symbol") != "ALL_SYMBOLS") & F.col("_sym").isNull(),
                    F.lit("unknown_symbol"))
              .when(F.col("_from") > F.col("_to"), F.lit("reversed")))
    req = req.withColumn("_status", status)
    candidates = req.filter(F.col("_status").isNull())
    y = years.select(F.col("table_name").alias("_tn3"), F.col("symbol"), "_first", "_last")
    expanded = (candidates.join(y, (F.col("table_name") == F.col("_tn3"))
                                & ((F.col("_req_symbol") == "ALL_SYMBOLS")
                                   | (F.col("_req_symbol") == F.col("symbol"))), "inner")
                .select("request_id", "symbol",
                        F.greatest("_from", "_first").alias("from_year"),
                        F.least("_to", "_last").alias("to_year"))
                .filter(F.col("from_year") <= F.col("to_year"))
                .withColumn("status", F.lit("ok")))
    accepted = expanded.select("request_id").distinct().withColumn("_ok", F.lit(1))
    rejected = (req.join(accepted, "request_id", "left")
                .filter(F.col("_ok").isNull())
                .select("request_id", F.lit(None).cast("string").alias("symbol"),
                        F.col("_from").alias("from_year"), F.col("_to").alias("to_year"),
                        F.coalesce(F.col("_status"), F.lit("out_of_range")).alias("status")))
    return (expanded.unionByName(rejected)
            .select("request_id", "symbol", F.col("from_year").cast("int").alias("from_year"),
                    F.col("to_year").cast("int").alias("to_year"), "status"))


def read_bars(requests: DataFrame, coverage_marks: DataFrame, silver: DataFrame) -> DataFrame:
    """The reader: silver bars of every accepted request's symbols and years.

    A bar comes once per request that asks for it, so there may be far more
    rows than bars.  Requests for the same symbol and years are matched as one
    and unfolded last, which halves the time of a row.  Each symbol's bars are
    dealt over ``READ_PARTS`` parts and merged, never broadcast, so that a few
    symbols keep a whole cluster busy.
    """
    resolved = resolve_requests(requests, coverage_marks).filter(F.col("status") == "ok")
    typed = (resolved.join(requests.select("request_id", "table_name"), "request_id")
             .select("request_id", F.col("symbol").alias("_sym"),
                     F.regexp_extract("table_name", "^silver_t_(.*)$", 1).alias("_type"),
                     F.col("from_year").alias("_fy"), F.col("to_year").alias("_ty")))
    ranges = (typed.groupBy("_sym", "_type", "_fy", "_ty",
                            F.pmod(F.xxhash64("request_id"), F.lit(READ_PARTS)).alias("_few"))
              .agg(F.collect_list("request_id").alias("_ids"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(READ_PARTS - 1)))))
    bars = silver.select(*SILVER_COLUMNS,
                         F.pmod(F.xxhash64("datetime"), F.lit(READ_PARTS)).alias("_of"))
    cond = ((F.col("symbol") == F.col("_sym")) & (F.col("type") == F.col("_type"))
            & (F.col("_of") == F.col("_part")) & F.col("year").between(F.col("_fy"), F.col("_ty")))
    return (bars.join(ranges.hint("merge"), cond)
            .select(F.explode("_ids").alias("request_id"), *SILVER_COLUMNS))


def purge_batch(silver: DataFrame, audit_date, date) -> DataFrame:
    """Silver without the rows of one audit date and bar date, exact repeated rows
    collapsed to one across the table (the semantics of EXCEPT DISTINCT)."""
    a = audit_date if isinstance(audit_date, F.Column) else F.lit(audit_date).cast("date")
    d = date if isinstance(date, F.Column) else F.lit(date).cast("date")
    batch = F.col("audit_time").eqNullSafe(a) & F.col("date").eqNullSafe(d)
    return silver.filter(~batch).distinct()


def load_summary(bronze: DataFrame) -> DataFrame:
    """Per symbol: time and epoch range and stored row count of epoch bronze."""
    epoch = F.floor(F.trim("timestamp").try_cast("double")).cast("long")
    return bronze.groupBy("symbol").agg(
        F.min("datetime").alias("min_datetime"), F.max("datetime").alias("max_datetime"),
        F.min(epoch).alias("min_epoch"), F.max(epoch).alias("max_epoch"),
        F.count(F.lit(1)).alias("rows"))


def series_counts(bronze_text: DataFrame) -> DataFrame:
    """Series per text-bronze load with stored rows and distinct bar times."""
    return bronze_text.groupBy("load_date", "symbol", "base_currency", "frequency").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("datetime").alias("distinct_bars"))
