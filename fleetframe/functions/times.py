"""Timestamp, date and duration helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the engine writes for an unset start or finish time.
ZERO_TIMESTAMP = "0001-01-01T00:00:00Z"

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799

_API_TIMESTAMP_PATTERN = (
    r"\A(?:\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d|\d{8}T\d{6})\.\d{1,9}(?:Z|[+-]\d\d:?\d\d)\z"
)
_TIMESTAMP_PARTS_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d\d\.\d{1,3})\d*"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 timestamp with fractional seconds and an offset, truncated to milliseconds.

    Return null for invalid dates and any other format, including ``ZERO_TIMESTAMP``.
    """
    normalized = F.when(
        text.rlike(_API_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _TIMESTAMP_PARTS_PATTERN, "$1-$2-$3T$4:$5:$6"),
    )
    ts = normalized.try_cast("timestamp")
    return F.when(F.unix_seconds(ts).between(_FIRST_SECOND, _LAST_SECOND), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)
    )


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def format_iso_timestamp(ts: Column | str, fraction_digits: int) -> Column:
    """Render an instant in UTC, as in ``2025-03-04T10:00:00.123Z``."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    date_time = F.replace(
        F.substring(to_utc_ntz(ts).cast("string"), 1, 19), F.lit(" "), F.lit("T")
    )
    return F.concat(
        date_time, F.lit("."), F.substring(fraction, 1, fraction_digits), F.lit("Z")
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Compute ``end - start`` in microseconds, then round down to milliseconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
