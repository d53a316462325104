"""Queries for spans, requests and trace roots, used as the first step of most reports.

Collectors use at-least-once delivery, so a spans table may contain exact duplicates. These helpers
project before deduplicating, so only the columns a report needs are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import INPUTS, OUTPUTS, SPAN_TYPE
from tracelake.functions.spans import (
    attribute,
    duration_ms,
    has_type,
    is_failed,
    is_root,
)
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import first_per_key, join_skewed

SPAN_KEY = ("trace_id", "span_id")
MAX_BROADCAST_TRACES = 100_000


def deduplicate_spans(
    spans: DataFrame, /, *columns: str, **derived: Column
) -> DataFrame:
    """Select the span key and the given columns, then drop duplicate rows."""
    return spans.select(*SPAN_KEY, *columns, *alias_columns(**derived)).distinct()


def requests(spans: DataFrame, /, *columns: str, **derived: Column) -> DataFrame:
    """Return deduplicated root spans. A trace with two root spans counts as two requests."""
    return deduplicate_spans(spans.filter(is_root()), *columns, **derived)


def get_trace_roots(spans: DataFrame, /, *columns: str, **derived: Column) -> DataFrame:
    """Return one canonical root span per trace, choosing the lowest span id if there are several."""
    roots = spans.filter(is_root()).select(
        *SPAN_KEY, *columns, *alias_columns(**derived)
    )
    return first_per_key(roots, ["trace_id"], ["span_id"])


def recent_root_spans(spans: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent agent calls with their status and duration."""
    return _newest(spans.filter(is_root()), limit).select(
        "name",
        "kind",
        *alias_columns(
            status=F.col("status.code"),
            duration_ms=duration_ms(),
            started_at=F.col("time"),
        ),
    )


def recent_errors(spans: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent failed spans, at any depth, with their status messages."""
    return _newest(spans.filter(is_failed()), limit).select(
        "name",
        F.col("status.code").alias("status_code"),
        F.col("status.message").alias("status_message"),
        F.col("time").alias("at"),
    )


def spans_by_type(spans: DataFrame, span_types: Sequence[str]) -> DataFrame:
    """Return deduplicated spans of the given types, with a ``span_type`` column."""
    return deduplicate_spans(
        spans.filter(has_type(*span_types)),
        "experiment_id",
        span_type=attribute(SPAN_TYPE),
        name=F.col("name"),
        started_at=F.col("time"),
        status_code=F.col("status.code"),
        duration_ms=duration_ms(),
    )


def flatten_spans(spans: DataFrame) -> DataFrame:
    """Flatten spans without deduplicating, replacing attributes and events with their counts."""
    return spans.select(
        *SPAN_KEY,
        "parent_span_id",
        "experiment_id",
        "name",
        "kind",
        "start_time_unix_nano",
        "end_time_unix_nano",
        "time",
        F.col("status.code").alias("status_code"),
        attribute(SPAN_TYPE).alias("span_type"),
        F.greatest(F.size("attributes"), F.lit(0)).alias("n_attributes"),
        F.greatest(F.size("events"), F.lit(0)).alias("n_events"),
    )


def search_traces(
    spans: DataFrame, experiment_ids: Sequence[str], limit: int | None = 10
) -> DataFrame:
    """Return the most recent traces in the given experiments, with their request and response.

    Pass ``limit=None`` to return all. The result can be passed directly to ``datasets.eval_dataset``.
    """
    roots = spans.filter(is_root())
    in_experiments = F.col("experiment_id").isin(*experiment_ids)
    newest_first = [F.desc("started_at"), "trace_id"]
    # Roots in other experiments are still candidates for the canonical root, but only their ids are shuffled.
    start_if_matched = F.when(
        in_experiments, F.struct(F.col("time").alias("started_at"))
    ).alias("wanted")
    root_keys = first_per_key(
        roots.select(*SPAN_KEY, start_if_matched), ["trace_id"], ["span_id"]
    )
    root_keys = root_keys.filter(F.col("wanted").isNotNull()).select(
        *SPAN_KEY, "wanted.started_at"
    )
    if limit is not None:
        root_keys = root_keys.orderBy(*newest_first).limit(limit)
        root_keys = (
            F.broadcast(root_keys) if limit <= MAX_BROADCAST_TRACES else root_keys
        )
    traces = deduplicate_spans(
        join_skewed(roots.filter(in_experiments), root_keys, SPAN_KEY, "left_semi"),
        "experiment_id",
        started_at=F.col("time"),
        status=F.col("status.code"),
        request=attribute(INPUTS),
        response=attribute(OUTPUTS),
    )
    return traces if limit is None else traces.orderBy(*newest_first).limit(limit)


def _newest(spans: DataFrame, limit: int) -> DataFrame:
    return spans.orderBy(F.desc("time"), *SPAN_KEY).limit(limit)
