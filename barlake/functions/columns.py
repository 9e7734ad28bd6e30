"""Column-level helpers built from Spark built-ins (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN compares greater than every number in Spark, so treat it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(c) -> Column:
    c = col(c)
    return c.isNull() | F.isnan(c)


def safe_div(a, b) -> Column:
    """Division that yields null instead of raising on a zero divisor."""
    return F.try_divide(col(a), col(b))


def ratio_or_one(num, den) -> Column:
    """``num / den``, or 1 when either side is zero or missing."""
    num, den = col(num), col(den)
    return F.when((num != 0) & (den != 0), num / den).otherwise(F.lit(1.0))


def series_window(keys, order="datetime"):
    """Rows of one series in time order; the partition key is never empty."""
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w, n: int):
    return w.rowsBetween(-(n - 1), Window.currentRow)


def epoch_bucket(ts, seconds: int) -> Column:
    """Start of the left-closed bucket of ``seconds`` on the UTC epoch grid."""
    secs = F.unix_seconds(col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def epoch_string(ts) -> Column:
    """Whole epoch seconds as decimal text, as bronze stores them."""
    return F.unix_seconds(col(ts)).cast("string")


def parse_double(c) -> Column:
    """Lenient numeric parse of text or numbers; bad values become null."""
    c = col(c)
    return nan_to_null(F.trim(c.cast("string")).try_cast("double"))


def parse_text_datetime(c) -> Column:
    """Vendor time text: ``yyyy-MM-dd HH:mm:ss`` or a bare date (midnight)."""
    t = F.trim(col(c))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")),
    )


def silver_parts(ts="datetime"):
    """date, time (HH:mm:ss), year, month and day of a UTC timestamp."""
    t = col(ts)
    return {
        "date": F.to_date(t),
        "time": F.date_format(t, "HH:mm:ss"),
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
    }
