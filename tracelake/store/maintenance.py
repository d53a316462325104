"""Permanently delete rows from a store, rewriting only the affected day partitions.

Only the IDs of erased traces and users are retained, as tombstones. Every load checks these
tombstones so that late-arriving or redelivered records cannot reintroduce erased data.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import USER_ID
from tracelake.functions.spans import attribute
from tracelake.functions.values import sum_or_zero
from tracelake.operators.keyed import (
    broadcast_if_fits,
    broadcast_if_small,
    join_skewed,
    union_all,
)
from tracelake.operators.spans import SPAN_KEY
from tracelake.session import checkpoint, run_concurrently
from tracelake.store.layouts import DAY, TRACE_DATA_LAYOUTS, TableLayout
from tracelake.store.tables import Table, collect_distinct_days
from tracelake.store.trace_store import TableSet


def delete_traces(trace_ids: DataFrame, tables: TableSet) -> None:
    """Delete the spans, logs, annotations and derived rows for each ``trace_id``.

    Empty IDs are ignored, because logs that belong to no trace have an empty ``trace_id``.
    """
    _erase_traces(
        checkpoint(_get_requested_trace_ids(trace_ids).distinct()), tables, places={}
    )


def delete_user_traces(user_ids: DataFrame, tables: TableSet) -> DataFrame:
    """Erase every trace with a span that references one of the users, and return a receipt per user."""
    return process_erasure_requests(
        user_ids.select("user_id", F.lit(None).cast("string").alias("trace_id")), tables
    )


def process_erasure_requests(requests: DataFrame, tables: TableSet) -> DataFrame:
    """Erase traces by ``trace_id`` and by ``user_id`` in one batch, and return a receipt per user.

    Receipts are written before any rows are deleted, so a retry can still identify traces
    whose spans are already gone and return the same receipts.
    """
    counted_tables = {
        "span_rows": tables.spans,
        "log_rows": tables.logs,
        "annotation_rows": tables.annotations,
    }
    for table in counted_tables.values():
        table.recover()
    user_ids = requests.select("user_id").dropna().distinct()
    tables.store.erased_users.append_new(user_ids, ["user_id"])
    users = broadcast_if_small(user_ids)
    span_users = tables.spans.read().select(
        attribute(USER_ID).alias("user_id"), "trace_id"
    )
    user_traces = checkpoint(
        join_skewed(span_users, users, ["user_id"], "left_semi").distinct()
    )
    existing_receipts = join_skewed(
        tables.receipts.read(), users, ["user_id"], "left_semi"
    )
    trace_ids = union_all(
        df.select("trace_id")
        for df in (user_traces, existing_receipts, _get_requested_trace_ids(requests))
    )
    target_ids = checkpoint(trace_ids.dropna().distinct())

    # A single scan of the stored IDs yields both the receipt row counts and the partitions to rewrite.
    stored_ids = union_all(
        table.read().select(
            "trace_id", *tables.origin, DAY, F.lit(name).alias("counter")
        )
        for name, table in counted_tables.items()
    )
    matched_df = join_skewed(
        stored_ids, broadcast_if_fits(target_ids), ["trace_id"], "left_semi"
    )
    partition_counts = checkpoint(matched_df.groupBy(*stored_ids.columns).count())
    trace_row_counts = partition_counts.groupBy("trace_id").agg(
        *[
            sum_or_zero(F.when(F.col("counter") == name, F.col("count"))).alias(name)
            for name in counted_tables
        ]
    )
    tables.receipts.append_new(
        join_skewed(user_traces, trace_row_counts, ["trace_id"]),
        ["user_id", "trace_id"],
    )
    partitions = {
        table.layout: partition_counts.filter(F.col("counter") == name)
        for name, table in counted_tables.items()
    }
    _erase_traces(target_ids, tables, partitions)

    erasures = join_skewed(tables.receipts.read(), users, ["user_id"], "left_semi")
    receipts = erasures.groupBy("user_id").agg(
        F.count("*").alias("traces"),
        *[F.sum(name).alias(name) for name in counted_tables]
    )
    return user_ids.join(receipts, "user_id", "left").fillna(0)


def erase_traces_of_erased_users(incoming_spans: DataFrame, tables: TableSet) -> None:
    """Erase traces that an incoming span newly links to an already erased user."""
    if tables.store.erased_users.exists():
        span_users = incoming_spans.select(
            attribute(USER_ID).alias("user_id"), "trace_id"
        )
        user_traces = join_skewed(
            span_users, tables.store.erased_users.read(), ["user_id"], "left_semi"
        )
        target_ids = checkpoint(
            exclude_erased(user_traces.select("trace_id").distinct(), tables)
        )
        if not target_ids.isEmpty():
            _erase_traces(target_ids, tables, places={})


def exclude_erased(df: DataFrame, tables: TableSet) -> DataFrame:
    """Filter out rows that belong to an erased trace or whose attributes reference an erased user."""
    store, filtered_df = tables.store, df
    if "attributes" in df.columns and store.erased_users.exists():
        df_with_user_id = filtered_df.withColumn("user_id", attribute(USER_ID))
        filtered_df = join_skewed(
            df_with_user_id, store.erased_users.read(), ["user_id"], "left_anti"
        )
    if "trace_id" in df.columns and store.erased_traces.exists():
        filtered_df = join_skewed(
            filtered_df, store.erased_traces.read(), ["trace_id"], "left_anti"
        )
    return filtered_df.select(*df.columns)


def compact_spans(spans: Table) -> DataFrame:
    """Deduplicate the spans table, rewriting only partitions that contain duplicates.

    Returns ``rows_before`` and ``repeated_spans`` per experiment and day.
    """
    spans.recover()
    duplicate_stats = checkpoint(
        spans.read()
        .groupBy(*SPAN_KEY, "experiment_id", DAY)
        .count()
        .groupBy("experiment_id", DAY)
        .agg(
            F.sum("count").alias("rows_before"),
            F.count_if(F.col("count") > 1).alias("repeated_spans"),
        )
    )
    days = collect_distinct_days(duplicate_stats.filter(F.col("repeated_spans") > 0))
    spans.rewrite(days, lambda df: df.dropDuplicates(list(SPAN_KEY)))
    return duplicate_stats


def _get_requested_trace_ids(requests: DataFrame) -> DataFrame:
    return requests.select("trace_id").filter(F.col("trace_id") != "")


def _erase_traces(
    target_ids: DataFrame, tables: TableSet, places: Mapping[TableLayout, DataFrame]
) -> None:
    """Delete traces before writing their tombstones, so a tombstone guarantees the delete completed.

    Args:
        target_ids: a checkpointed DataFrame of distinct ``trace_id`` values.
        places: the partitions containing those traces, for tables that have already been scanned.
    """
    delete_jobs = [
        partial(tables.table(layout).delete, target_ids, places.get(layout))
        for layout in TRACE_DATA_LAYOUTS
    ]
    run_concurrently(target_ids.sparkSession, delete_jobs)
    tables.store.erased_traces.append_new(target_ids, ["trace_id"])
