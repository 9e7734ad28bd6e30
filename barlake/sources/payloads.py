"""Decoders of landed vendor payloads (raw JSON bodies already fetched).

Every decoder is a column-expression plan over the payload table: JSON is
parsed with ``from_json`` in two steps (the envelope as maps of raw JSON
text, then the inner array), rows are flattened with ``explode`` / ``inline``
and numbers are read leniently.  Invalid or error bodies yield no rows and
never fail the job.  Re-landed payloads are resolved by keeping the copy with
the latest ``fetched_at`` (ties to the larger ``payload_id``) per output key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import parse_double
from barlake.operators.bars import pick_one

ENVELOPE = "struct<error: array<string>, result: map<string, string>>"


def _first_result_value(payloads: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed whose body is valid JSON with an empty error list, with the
    raw JSON of the first key under ``result``."""
    env = F.from_json(F.col("payload"), ENVELOPE)
    return (payloads.filter(F.col("feed") == feed)
            .withColumn("_env", env)
            .filter(F.col("_env.result").isNotNull()
                    & (F.coalesce(F.size("_env.error"), F.lit(0)) <= 0))
            .withColumn("_keys", F.map_keys("_env.result"))
            .filter(F.size("_keys") > 0)
            .withColumn("_raw", F.element_at(F.col("_env.result"), F.element_at("_keys", 1)))
            .drop("_env", "_keys"))


def _epoch_micros(text) -> F.Column:
    """Fractional epoch seconds (text, possibly in exponent form) to whole microseconds."""
    exact = F.trim(text).try_cast("decimal(30,9)")
    via_double = F.trim(text).try_cast("double").cast("decimal(30,9)")
    secs = F.coalesce(exact, via_double)
    return F.round(secs * F.lit(1_000_000)).cast("long")


def decode_trades(payloads: DataFrame) -> DataFrame:
    """Trade-feed payloads to typed ticks.

    ``[price, volume, time, side, kind, misc, id]`` under the first key of
    ``result``; price and volume are parsed from text and unparseable trades
    dropped; a trade counts once per (row symbol, id).
    """
    rows = _first_result_value(payloads, "trades")
    trades = (rows.select("symbol", "fetched_at", "payload_id",
                          F.explode(F.from_json("_raw", "array<array<string>>")).alias("_t"))
              .select("symbol", "fetched_at", "payload_id",
                      parse_double(F.try_element_at("_t", F.lit(1))).alias("price"),
                      parse_double(F.try_element_at("_t", F.lit(2))).alias("volume"),
                      _epoch_micros(F.try_element_at("_t", F.lit(3))).alias("_us"),
                      F.try_element_at("_t", F.lit(4)).alias("buy_sell"),
                      F.try_element_at("_t", F.lit(5)).alias("market_limit"),
                      F.try_element_at("_t", F.lit(6)).alias("miscellaneous"),
                      F.trim(F.try_element_at("_t", F.lit(7))).try_cast("long").alias("trade_id"))
              .filter(F.col("price").isNotNull() & F.col("volume").isNotNull()
                      & F.col("_us").isNotNull() & F.col("trade_id").isNotNull())
              .withColumn("time", F.timestamp_micros("_us")).drop("_us"))
    one = pick_one(trades, ["symbol", "trade_id"], ["fetched_at", "payload_id"])
    return one.select("symbol", "trade_id", "price", "volume", "time", "buy_sell",
                      "market_limit", "miscellaneous")


def decode_candles(payloads: DataFrame) -> DataFrame:
    """Candle-feed payloads to 15-minute bars.

    ``[time, open, high, low, close, vwap, volume, count]``: vwap is dropped and
    count becomes ``trades``.  Overlapping pages are resolved per (symbol, time)
    by the latest fetch.
    """
    rows = _first_result_value(payloads, "ohlc")
    c = (rows.select("symbol", "fetched_at", "payload_id",
                     F.explode(F.from_json("_raw", "array<array<string>>")).alias("_c"))
         .select("symbol", "fetched_at", "payload_id",
                 F.floor(parse_double(F.try_element_at("_c", F.lit(1)))).cast("long").alias("_s"),
                 parse_double(F.try_element_at("_c", F.lit(2))).alias("open"),
                 parse_double(F.try_element_at("_c", F.lit(3))).alias("high"),
                 parse_double(F.try_element_at("_c", F.lit(4))).alias("low"),
                 parse_double(F.try_element_at("_c", F.lit(5))).alias("close"),
                 parse_double(F.try_element_at("_c", F.lit(7))).alias("volume"),
                 parse_double(F.try_element_at("_c", F.lit(8))).cast("int").alias("trades"))
         .filter(F.col("_s").isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull()
                 & F.col("low").isNotNull() & F.col("close").isNotNull()
                 & F.col("volume").isNotNull())
         .withColumn("datetime", F.timestamp_seconds("_s")).drop("_s"))
    latest = pick_one(c, ["symbol", "datetime"], ["fetched_at", "payload_id"])
    return latest.select("symbol", "datetime", "open", "high", "low", "close", "volume", "trades")


RECORD = "map<string, string>"


def decode_bar_records(payloads: DataFrame) -> DataFrame:
    """Vendor bar records to text-family bronze rows.

    A JSON list holds intraday records ('15min'); an object holds daily
    records under ``historical`` ('1day').  Numbers may be quoted; values that
    do not parse are null; records without date or close are dropped.
    """
    body = F.ltrim(F.col("payload"))
    rows = payloads.filter(F.col("feed") == "records")
    intraday = (rows.filter(body.startswith("["))
                .select("symbol", "fetched_at", "payload_id", F.lit("15min").alias("frequency"),
                        F.explode(F.from_json("payload", f"array<{RECORD}>")).alias("_r")))
    daily = (rows.filter(body.startswith("{"))
             .withColumn("_o", F.from_json("payload", f"struct<historical: array<{RECORD}>>"))
             .select("symbol", "fetched_at", "payload_id", F.lit("1day").alias("frequency"),
                     F.explode("_o.historical").alias("_r")))
    recs = (intraday.unionByName(daily)
            .select("symbol", "fetched_at", "payload_id", "frequency",
                    F.col("_r")["date"].alias("datetime"),
                    *[parse_double(F.col("_r")[c]).alias(c)
                      for c in ("open", "high", "low", "close", "volume")])
            .filter(F.col("datetime").isNotNull() & F.col("close").isNotNull()))
    latest = pick_one(recs, ["symbol", "frequency", "datetime"], ["fetched_at", "payload_id"])
    date_text = F.substring("datetime", 1, 10)
    d = F.try_to_date(date_text, "yyyy-MM-dd")
    return latest.select(
        "symbol", "frequency", "datetime", date_text.alias("date"), "open", "high", "low",
        "close", "volume", F.lit("USD").alias("base_currency"), F.lit("records").alias("source"),
        F.when(F.col("symbol").startswith("USD"), F.lit("forex")).otherwise(F.lit("commodities"))
        .alias("type"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def decode_rates(payloads: DataFrame) -> DataFrame:
    """Exchange-rate series payloads to one rate per date and currency pair.

    ``{"response": {DATE: {CCY: rate}}}``; the pair symbol is the row symbol
    (the base) followed by the currency code.  Other shapes yield nothing.
    """
    parsed = (payloads.filter(F.col("feed") == "rates")
              .withColumn("_o", F.from_json("payload",
                                            "struct<response: map<string, map<string, string>>>"))
              .filter(F.col("_o.response").isNotNull()))
    by_date = parsed.select("symbol", "fetched_at", "payload_id",
                            F.explode("_o.response").alias("_d", "_m"))
    rates = (by_date.select(F.col("symbol").alias("base"), "fetched_at", "payload_id",
                            F.try_to_date("_d", "yyyy-MM-dd").alias("date"),
                            F.explode("_m").alias("_ccy", "_rate"))
             .select(F.concat("base", "_ccy").alias("symbol"), "date", "base",
                     parse_double("_rate").alias("rate"), "fetched_at", "payload_id")
             .filter(F.col("date").isNotNull() & F.col("rate").isNotNull()))
    latest = pick_one(rates, ["symbol", "date"], ["fetched_at", "payload_id"])
    return latest.select("symbol", "date", "base", "rate")


COLUMN_ARRAYS = ("struct<t: array<string>, c: array<string>, o: array<string>, "
                 "h: array<string>, l: array<string>, v: array<string>>")


def decode_column_arrays(payloads: DataFrame) -> DataFrame:
    """Chart payloads of parallel arrays (time, close, open, high, low, volume) to bars.

    Position i gives a bar; a value missing at that position is null; bars
    without a close are dropped; bodies without ``t`` yield nothing.
    """
    parsed = (payloads.filter(F.col("feed") == "arrays")
              .withColumn("_o", F.from_json("payload", COLUMN_ARRAYS))
              .filter(F.col("_o.t").isNotNull()))
    pos = parsed.select("symbol", "fetched_at", "payload_id", "_o",
                        F.posexplode("_o.t").alias("_i", "_t"))
    at = lambda name: parse_double(F.try_element_at(F.col(f"_o.{name}"), F.col("_i") + 1))
    bars = (pos.select("symbol", "fetched_at", "payload_id",
                       F.floor(parse_double("_t")).cast("long").alias("_s"),
                       at("o").alias("open"), at("h").alias("high"), at("l").alias("low"),
                       at("c").alias("close"), at("v").alias("volume"))
            .filter(F.col("_s").isNotNull() & F.col("close").isNotNull())
            .withColumn("datetime", F.timestamp_seconds("_s")).drop("_s"))
    latest = pick_one(bars, ["symbol", "datetime"], ["fetched_at", "payload_id"])
    return latest.select("symbol", "datetime", "open", "high", "low", "close", "volume")


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Lines of headerless historic bar files to bars.

    The symbol and origin come from the file name: ``<SYMBOL>_15.csv`` is a
    crypto file ('historic'); otherwise the text before the first '_' names an
    index ('scraping').  Lines must hold exactly seven fields with a parseable
    time and prices; an unparseable volume or trade count is null.  When files
    repeat a bar, the greatest file name, then line number, wins.
    """
    name = F.col("file_name")
    crypto = name.endswith("_15.csv")
    symbol = F.when(crypto, F.regexp_replace(name, "_15\\.csv$", "")) \
        .otherwise(F.substring_index(name, "_", 1))
    clean = F.trim(F.regexp_replace(F.col("line"), "\r$", ""))
    fields = F.split(clean, ",")
    f = lambda i: F.trim(F.try_element_at(F.col("_f"), F.lit(i)))
    parsed = (lines.select("file_name", "line_no", symbol.alias("symbol"),
                           F.when(crypto, F.lit("historic")).otherwise(F.lit("scraping"))
                           .alias("origin"),
                           fields.alias("_f"), clean.alias("_line"))
              .filter((F.length("_line") > 0) & (F.size("_f") == 7))
              .select("file_name", "line_no", "symbol", "origin",
                      F.floor(parse_double(f(1))).cast("long").alias("_s"),
                      parse_double(f(2)).alias("open"), parse_double(f(3)).alias("high"),
                      parse_double(f(4)).alias("low"), parse_double(f(5)).alias("close"),
                      parse_double(f(6)).alias("volume"),
                      F.when(parse_double(f(7)) == F.floor(parse_double(f(7))),
                             parse_double(f(7)).cast("int")).alias("trades"))
              .filter(F.col("_s").isNotNull() & F.col("open").isNotNull()
                      & F.col("high").isNotNull() & F.col("low").isNotNull()
                      & F.col("close").isNotNull())
              .withColumn("datetime", F.timestamp_seconds("_s")).drop("_s"))
    latest = pick_one(parsed, ["symbol", "datetime"], ["file_name", "line_no"])
    return latest.select("symbol", "datetime", "open", "high", "low", "close", "volume",
                         "trades", "origin")
