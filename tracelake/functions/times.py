"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def timestamp_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(F.call_function("div", nanos, F.lit(1_000)))


def to_ms(nanos: Column | str) -> Column:
    """Convert nanoseconds to milliseconds without rounding."""
    return (F.col(nanos) if isinstance(nanos, str) else nanos) / 1e6
