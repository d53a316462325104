"""Ingest raw exports into a store. Loads are idempotent and exclude erased traces and users."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.keyed import (
    broadcast_if_fits,
    broadcast_if_small,
    first_per_key,
    join_skewed,
)
from tracelake.operators.spans import SPAN_KEY
from tracelake.operators.traces import span_facts, summarise_traces, trace_metadata
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources import otlp
from tracelake.sources.relational import RelationalTraces
from tracelake.store import layouts
from tracelake.store.maintenance import erase_traces_of_erased_users, exclude_erased
from tracelake.store.tables import Appendable, collect_distinct_days
from tracelake.store.trace_store import TableSet, TraceTables

Result = TypeVar("Result")

DELIVERY_ORDER_COLUMNS = ("batch_id", "record_index")
# Logs and metric points have no IDs, so retries are deduplicated by payload digest.
_PAYLOAD_RECORD_KEY = ("experiment_id", "payload_digest", "record_index")


def ingest_spans(batches: DataFrame, tables: TableSet) -> DataFrame:
    """Ingest OTLP JSON trace exports; see ``store_spans``."""
    return store_spans(otlp.decode_spans(batches), tables)


def store_spans(
    records: DataFrame, tables: TableSet, skip_dedup: bool = False
) -> DataFrame:
    """Write the first valid record of each new span and quarantine invalid records.

    Returns the ``trace_id`` of each accepted span, including those already written by an earlier load.

    Args:
        records: decoded exports.
        skip_dedup: append without reading the table. Only safe if all spans are new and unique.
    """

    def write_spans(valid_df: DataFrame) -> DataFrame:
        if skip_dedup:
            tables.spans.append(valid_df.select(*layouts.SPANS.columns))
        else:
            tables.spans.append_new(_deduplicate_spans(valid_df), SPAN_KEY)
        return valid_df.select("trace_id")

    return _load_spans(records, tables, write_spans)


def ingest_logs(batches: DataFrame, tables: TableSet) -> None:
    """Ingest records from new log exports and quarantine invalid records."""
    _load_records(
        _checkpoint_decoded(otlp.decode_logs(batches)),
        tables,
        partial(_append_deduplicated, table=tables.logs),
    )


def ingest_metrics(batches: DataFrame, tables: TableSet) -> None:
    """Ingest data points from new metric exports and quarantine invalid records."""
    _load_records(
        _checkpoint_decoded(otlp.decode_metrics(batches)),
        tables,
        partial(_append_deduplicated, table=tables.metrics),
    )


def migrate_traces(source: RelationalTraces, tables: TableSet) -> None:
    """Migrate traces from a relational backend into the store. Reruns append only missing spans."""
    spans = source.as_spans()
    erase_traces_of_erased_users(spans, tables)
    tables.spans.append_new(exclude_erased(spans, tables), SPAN_KEY, within_days=0)


def quarantine(records: DataFrame, tables: TableSet) -> None:
    """Write rejected payloads and records to the quarantine table with their content and reject reason."""
    columns = [name for name in layouts.QUARANTINE.columns if name in records.columns]
    tables.quarantine.append_new(
        otlp.filter_rejected(records).select(*columns),
        DELIVERY_ORDER_COLUMNS,
        within_days=0,
    )


def publish_traces(tables: TableSet, trace_ids: DataFrame | None = None) -> None:
    """Refresh each location's trace metadata and unified view after a load."""
    refresh_metadata(tables, trace_ids)
    publish_views(tables)


def publish_views(tables: TableSet) -> None:
    """Publish the unified view for each location that has spans. The views reflect later table changes."""
    members_with_spans = [member for member in tables.members if member.spans.exists()]
    run_concurrently(
        tables.store.spark, [member.publish_unified for member in members_with_spans]
    )


def refresh_metadata(tables: TableSet, trace_ids: DataFrame | None = None) -> None:
    """Recompute and upsert each trace's metadata from the spans at its location.

    Args:
        trace_ids: all traces with new spans since the last refresh, if known. If it includes the
            ``day`` of those spans, only other partitions are searched for each trace's remaining spans.
    """
    is_incremental = trace_ids is not None and tables.metadata.exists()
    spans = (
        _read_trace_spans(tables.spans, trace_ids)
        if is_incremental
        else tables.spans.read()
    )
    tables.metadata.upsert(
        trace_metadata(spans, *tables.origin).drop(*tables.origin), ["trace_id"]
    )


def merge_late_spans(batches: DataFrame, tables: TraceTables) -> DataFrame:
    """Ingest late-arriving spans and update summaries only for traces with new spans.

    Returns one row per affected trace, with its previous and current state.
    """
    return _load_spans(
        otlp.decode_spans(batches), tables, partial(_merge_spans, tables=tables)
    )


def _read_trace_spans(spans: Appendable, trace_ids: DataFrame) -> DataFrame:
    if layouts.DAY in trace_ids.columns:
        trace_days = checkpoint(
            trace_ids.groupBy("trace_id").agg(F.max(layouts.DAY).alias(layouts.DAY))
        )
        target_ids = broadcast_if_fits(trace_days.select("trace_id"))
        known_days = collect_distinct_days(trace_days)
    else:
        target_ids = broadcast_if_small(trace_ids.select("trace_id").distinct())
        known_days = ()
    return join_skewed(
        spans.near(target_ids, known_days), target_ids, ["trace_id"], "left_semi"
    )


def _merge_spans(records: DataFrame, tables: TraceTables) -> DataFrame:
    new_spans = checkpoint(tables.spans.unseen(_deduplicate_spans(records), SPAN_KEY))
    added_counts = broadcast_if_small(
        new_spans.groupBy("trace_id").agg(F.count("*").alias("spans_added"))
    )
    candidate_spans = span_facts(tables.spans.near(added_counts.select("trace_id")))
    existing_spans = checkpoint(
        join_skewed(candidate_spans, added_counts, ["trace_id"], "left_semi").distinct()
    )
    updated_summaries = checkpoint(
        summarise_traces(existing_spans.unionByName(span_facts(new_spans)))
    )
    # Upsert summaries first: if the job fails before the spans are appended, a retry reprocesses the trace.
    tables.metadata.upsert(updated_summaries, ["trace_id"])
    tables.spans.append(new_spans)

    previous_states = summarise_traces(existing_spans).select(
        "trace_id", F.col("state").alias("previous_state")
    )
    change_type = F.when(F.col("previous_state").isNull(), "inserted").otherwise(
        "updated"
    )
    return (
        updated_summaries.join(added_counts, "trace_id")
        .join(previous_states, "trace_id", "left")
        .select(
            "trace_id",
            change_type.alias("change"),
            "spans_added",
            "span_count",
            "previous_state",
            "state",
        )
    )


def _checkpoint_decoded(records: DataFrame) -> DataFrame:
    is_rejected = F.col("reject_reason").isNotNull()
    return checkpoint(
        records.withColumn("content", F.when(is_rejected, F.col("content")))
    )


def _load_spans(
    records: DataFrame, tables: TableSet, store: Callable[[DataFrame], Result]
) -> Result:
    records = _checkpoint_decoded(records)
    erase_traces_of_erased_users(otlp.filter_accepted(records), tables)
    return _load_records(records, tables, store)


def _load_records(
    records: DataFrame, tables: TableSet, store: Callable[[DataFrame], Result]
) -> Result:
    """Filter out erased records, then write the valid ones and quarantine the rest."""
    records = exclude_erased(records, tables)
    jobs = [
        lambda: store(otlp.filter_accepted(records)),
        lambda: quarantine(records, tables),
    ]
    return run_concurrently(records.sparkSession, jobs)[0]


def _deduplicate_spans(records: DataFrame) -> DataFrame:
    spans = records.select(*layouts.SPANS.columns, *DELIVERY_ORDER_COLUMNS)
    return first_per_key(spans, SPAN_KEY, DELIVERY_ORDER_COLUMNS).drop(
        *DELIVERY_ORDER_COLUMNS
    )


def _append_deduplicated(records: DataFrame, table: Appendable) -> None:
    deduplicated_df = first_per_key(
        records.select(*table.layout.columns), _PAYLOAD_RECORD_KEY, ["batch_id"]
    )
    table.append_new(deduplicated_df, _PAYLOAD_RECORD_KEY, within_days=0)
