"""Time arithmetic in UTC microseconds, so that results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1000 * MICROS_PER_MS
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# JSON reader and writer options. Spark's default formats only have millisecond precision.
JSON_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_epoch_micros(timestamp: str | datetime) -> int:
    """Convert an ISO 8601 string or datetime to epoch microseconds. Values without a time zone are treated as UTC."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // datetime.resolution


def timestamp_literal(timestamp: str | datetime) -> Column:
    """Create a timestamp literal from any value accepted by `to_epoch_micros`."""
    return F.expr(f"timestamp_micros({to_epoch_micros(timestamp)}L)")


def floor_div(expression: str, divisor: int) -> Column:
    """Divide a SQL integer expression by `divisor`, rounding towards negative infinity."""
    return F.expr(f"(({expression}) - pmod({expression}, {divisor}L)) div {divisor}L")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a SQL timestamp expression."""
    return F.date_from_unix_date(
        floor_div(f"unix_micros({timestamp})", MICROS_PER_DAY).cast("int")
    )


def truncate_timestamp(timestamp: str, interval_us: int) -> Column:
    """Round a SQL timestamp expression down to a multiple of `interval_us` microseconds."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_us}L))"
    )


def millis_between(start: str, end: str) -> Column:
    """Return the milliseconds from the SQL timestamp expression `start` to `end`, rounded down."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", MICROS_PER_MS)
