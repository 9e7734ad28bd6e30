"""Declared schemas of the lake tables and landed inputs.

Columns are bound by name and kept in lower snake case.  Times are UTC
timestamps; dates are real dates.
"""

from pyspark.sql import types as T

S, D, I, L, TS, DT = (T.StringType(), T.DoubleType(), T.IntegerType(),
                      T.LongType(), T.TimestampType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRADE_TICKS = _schema(
    ("trade_id", L), ("symbol", S), ("price", D), ("volume", D), ("time", TS),
    ("buy_sell", S), ("market_limit", S), ("miscellaneous", S), ("received_at", TS))

LANDED_PAYLOADS = _schema(
    ("payload_id", L), ("feed", S), ("symbol", S), ("fetched_at", TS), ("payload", S))

BAR_LINES = _schema(("file_name", S), ("line_no", I), ("line", S))

# Epoch-family bronze: cryptos and indices.
BRONZE_EPOCH = _schema(
    ("timestamp", S), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
    ("trades", I), ("origin", S), ("load_date", DT), ("symbol", S), ("datetime", TS),
    ("year", I))

# Text-family bronze: forex and commodities, times kept as vendor text.
BRONZE_TEXT = _schema(
    ("datetime", S), ("date", S), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", S), ("symbol", S), ("base_currency", S), ("frequency", S), ("source", S),
    ("type", S), ("year", I), ("month", S), ("day", S), ("load_date", DT))

SILVER = _schema(
    ("symbol", S), ("base_currency", S), ("type", S), ("datetime", TS), ("date", DT),
    ("time", S), ("frequency", S), ("year", I), ("month", I), ("day", I), ("open", D),
    ("high", D), ("low", D), ("close", D), ("volume", D), ("trades", I), ("audit_time", DT))

SILVER_COLUMNS = [f.name for f in SILVER.fields]

COVERAGE = _schema(
    ("stage", S), ("table_name", S), ("symbol", S), ("base_currency", S), ("type", S),
    ("init_datetime", TS), ("end_datetime", TS), ("frequency", S))

READ_REQUESTS = _schema(
    ("request_id", L), ("username", S), ("table_name", S), ("symbol", S),
    ("from_year", I), ("to_year", I), ("requested_at", TS))

SIGNAL_ROWS = _schema(
    ("datetime", TS), ("close", D), ("signal", I), ("username", S), ("model_type", S),
    ("model_name", S), ("model_version", S), ("symbol", S), ("frecuency", S),
    ("base_currency", S))

MODEL_CATALOG = _schema(
    ("metadata_path", S), ("description", S), ("model_type", S), ("symbol", S),
    ("base_currency", S), ("frecuency", S), ("requirements", S),
    ("ratings", T.ArrayType(I)))

RATING_EVENTS = _schema(
    ("rating_id", L), ("metadata_path", S), ("rater", S), ("rating", I), ("rated_at", TS))

EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

# Output of the epoch-bronze loaders (bars in bronze column order).
EPOCH_BARS_OUT = ["symbol", "datetime", "timestamp", "open", "high", "low", "close",
                  "volume", "trades", "origin", "load_date", "year"]

TABLES = {
    "trade_ticks": TRADE_TICKS,
    "landed_payloads": LANDED_PAYLOADS,
    "bar_lines": BAR_LINES,
    "bronze_bars": BRONZE_EPOCH,
    "bronze_quotes": BRONZE_TEXT,
    "silver_bars": SILVER,
    "coverage_marks": COVERAGE,
    "read_requests": READ_REQUESTS,
    "signal_rows": SIGNAL_ROWS,
    "model_catalog": MODEL_CATALOG,
    "rating_events": RATING_EVENTS,
    "embeddings": EMBEDDINGS,
}
