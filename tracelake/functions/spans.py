"""Row-level column expressions for a spans table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake.conventions import SPAN_TYPE, STATUS_ERROR


def attribute(key: str) -> Column:
    """Return a span attribute, or null if the map, the key or the value is missing."""
    return F.col("attributes")[key]


def has_type(*span_types: str) -> Column:
    """Return whether the span has one of the given types."""
    return attribute(SPAN_TYPE).isin(*span_types)


def is_root() -> Column:
    """Return whether the span is a root, which exporters mark with a null or empty parent id."""
    parent = F.col("parent_span_id")
    return parent.isNull() | (parent == "")


def parent_id() -> Column:
    """Return the parent span id, or null for a root span."""
    return F.when(~is_root(), F.col("parent_span_id"))


def is_failed() -> Column:
    """Return whether the span has an error status. A missing status does not count as a failure."""
    return F.col("status.code").eqNullSafe(STATUS_ERROR)


def duration_ns() -> Column:
    """Return the duration in nanoseconds as an integer, since epoch nanoseconds lose precision as doubles."""
    return F.try_subtract("end_time_unix_nano", "start_time_unix_nano")


def duration_ms() -> Column:
    """Return the duration in milliseconds: null without an end time, negative if the clock moved backwards."""
    return duration_ns() / 1e6


def has_valid_duration() -> Column:
    """Return whether the span has an end time at or after its start time."""
    return F.col("end_time_unix_nano") >= F.col("start_time_unix_nano")


def token_count(key: str) -> Column:
    """Parse a token-count attribute as a bigint, returning null unless it consists of one to nine digits."""
    text = attribute(key)
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))
