"""Jobs that load, query, maintain and export a trace store. Results are read back from the store."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.spans import duration_ms, is_root
from tracelake.functions.values import alias_columns, sum_or_zero
from tracelake.operators.keyed import union_all
from tracelake.operators.spans import SPAN_KEY, flatten_spans
from tracelake.operators.traces import trace_metadata
from tracelake.plans.scratch import (
    create_bound_store,
    populate_tables,
    create_store,
    create_tables,
)
from tracelake.session import checkpoint, run_concurrently, new_scratch_path
from tracelake.sources import otlp, otlp_binary, otlp_export
from tracelake.sources.inputs import Inputs
from tracelake.store import bindings, ingest, layouts, maintenance
from tracelake.store.tables import Table
from tracelake.store.trace_store import TraceTables

SCAN_START = datetime(2026, 6, 3, 12, tzinfo=UTC)
SCAN_END = datetime(2026, 6, 5, 6, tzinfo=UTC)
RESET_SCHEMA = ("prod", "helpdesk")
RESET_AT = datetime(2026, 6, 8, tzinfo=UTC)

_PARTITION_COLUMNS = ["table_name", "experiment_id", layouts.DAY]
_UNIFIED_LISTS = {
    "spans": "span_ids",
    "logs": "log_bodies",
    "annotations": "annotation_ids",
}


def bind_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind each experiment to one trace location and return the outcome of each request."""
    return bindings.bind_experiments(
        create_store(spark), Inputs(spark, data_dir).binding_requests
    )


def write_trace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write telemetry to each experiment's location and return row counts by table, experiment and day."""
    inputs = Inputs(spark, data_dir)
    router = create_bound_store(inputs)
    _write_telemetry(inputs, router, F.lit(True))
    return _count_telemetry_rows(router, _PARTITION_COLUMNS, "row_count")


def publish_trace_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each location's trace metadata and unified view across two loads, then join them."""
    inputs = Inputs(spark, data_dir)
    router = create_bound_store(inputs)
    spans = router.only_bound(inputs.spans)
    router.spans.append(spans.filter(~is_root()))
    ingest.publish_traces(router)

    router.spans.append(spans.filter(is_root()))
    for table in (router.logs, router.metrics, router.annotations):
        table.append(router.only_bound(inputs.read(table.layout.name)))
    ingest.publish_traces(router, router.spans.read().filter(is_root()))

    def summarize_location(location: str, tables: TraceTables) -> DataFrame:
        count_columns = [
            F.size(column).cast("bigint").alias(name)
            for name, column in _UNIFIED_LISTS.items()
        ]
        summaries = tables.metadata.read().join(
            tables.publish_unified().drop("started_at"), "trace_id"
        )
        return summaries.select(
            F.lit(location).alias("location"),
            "trace_id",
            "started_at",
            "state",
            *count_columns,
        )

    jobs = [
        partial(summarize_location, *location)
        for location in zip(router.names, router.members)
    ]
    # Checkpoint each location separately: a combined plan is re-optimized whenever any stage completes.
    return union_all(checkpoint(df) for df in run_concurrently(spark, jobs))


def reset_trace_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebind a schema between two loads; count rows before the drop, after it and at the end."""
    inputs = Inputs(spark, data_dir)
    keys = ["table_name", "experiment_id"]
    router = create_bound_store(inputs)
    is_before_reset = F.col("time") < RESET_AT
    _write_telemetry(inputs, router, is_before_reset)
    counts_before = checkpoint(_count_telemetry_rows(router, keys, "rows_before_drop"))
    router.store.schema(*RESET_SCHEMA).drop()
    counts_after = checkpoint(_count_telemetry_rows(router, keys, "rows_after_drop"))
    bindings.bind_experiments(router.store, inputs.binding_requests)
    _write_telemetry(inputs, router, ~is_before_reset)
    counts = union_all(
        [
            counts_before,
            counts_after,
            _count_telemetry_rows(router, keys, "rows_at_end"),
        ]
    )
    return counts.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in counts.drop(*keys).columns]
    )


def scan_spans_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the spans and scan a time range, using partition pruning on the day."""
    spans = create_tables(spark).spans
    populate_tables(Inputs(spark, data_dir), spans)
    derived_columns = alias_columns(
        status_code=F.col("status.code"), duration_ms=duration_ms()
    )
    return spans.scan(SCAN_START, SCAN_END).select(
        *SPAN_KEY, "experiment_id", "name", "time", *derived_columns
    )


def ingest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated spans from the raw trace exports into a spans table."""
    tables = create_tables(spark)
    ingest.ingest_spans(Inputs(spark, data_dir).export_batches, tables)
    return flatten_spans(tables.spans.read())


def ingest_binary_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated spans from the protobuf trace exports into a spans table."""
    tables = create_tables(spark)
    ingest.store_spans(
        otlp_binary.decode_spans(Inputs(spark, data_dir).binary_export_batches), tables
    )
    return flatten_spans(tables.spans.read())


def quarantine_span_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw trace exports and quarantine each invalid payload or span with its reject reason."""
    tables = create_tables(spark)
    ingest.quarantine(otlp.decode_spans(Inputs(spark, data_dir).export_batches), tables)
    return tables.quarantine.read().select(
        "batch_id", "record_index", *SPAN_KEY, "reject_reason"
    )


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log exports into a logs table, preserving their trace and span IDs."""
    tables = create_tables(spark)
    ingest.ingest_logs(Inputs(spark, data_dir).export_batches, tables)
    return tables.logs.read().select(
        "batch_id",
        "record_index",
        "experiment_id",
        *SPAN_KEY,
        "time",
        "severity",
        "body",
        F.size("attributes").alias("n_attributes"),
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw metric exports into one table of counter, gauge and histogram data points."""
    tables = create_tables(spark)
    ingest.ingest_metrics(Inputs(spark, data_dir).export_batches, tables)
    series_columns = ["experiment_id", "instance_id", "name", "metric_type"]
    point_columns = ["time", "value", "count", "sum", "bounds", "bucket_counts"]
    point_index = F.col("record_index").alias("point_index")
    return tables.metrics.read().select(
        "batch_id", point_index, *series_columns, *point_columns
    )


def merge_late_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving spans into a populated store and report the changes to affected traces."""
    inputs = Inputs(spark, data_dir)
    tables = create_tables(spark)
    summaries = trace_metadata(inputs.spans)
    run_concurrently(
        spark,
        [
            lambda: populate_tables(inputs, tables.spans),
            lambda: tables.metadata.append(summaries),
        ],
    )
    return ingest.merge_late_spans(inputs.export_batches, tables)


def compact_span_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered spans in a stored table and return row counts before and after."""
    spans = create_tables(spark).spans
    populate_tables(Inputs(spark, data_dir), spans)
    compaction_stats = maintenance.compact_spans(spans)
    keys = ["experiment_id", layouts.DAY]
    return compaction_stats.join(
        _count_partition_rows([spans], "rows_after"), keys
    ).select(*keys, "rows_before", "rows_after", "repeated_spans")


def delete_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested traces from a populated store and return deleted and remaining row counts."""
    inputs = Inputs(spark, data_dir)
    tables = create_tables(spark)
    target_tables = [tables.spans, tables.logs, tables.annotations]
    populate_tables(inputs, *target_tables)
    counts_before = checkpoint(_count_partition_rows(target_tables, "rows_before"))
    maintenance.delete_traces(inputs.deletion_requests, tables)
    rows_deleted = (F.col("rows_before") - F.col("rows_left")).alias("rows_deleted")
    counts = counts_before.join(
        _count_partition_rows(target_tables, "rows_left"), _PARTITION_COLUMNS, "left"
    )
    return counts.fillna(0, "rows_left").select(
        *_PARTITION_COLUMNS, rows_deleted, "rows_left"
    )


def delete_user_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stored traces of users who requested erasure and return a receipt for each user."""
    inputs = Inputs(spark, data_dir)
    tables = create_tables(spark)
    populate_tables(inputs, tables.spans, tables.logs, tables.annotations)
    return maintenance.delete_user_traces(inputs.deletion_requests, tables)


def enforce_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply trace and user erasures, load more exports, and count deleted, blocked and remaining spans."""
    inputs = Inputs(spark, data_dir)
    tables = create_tables(spark)
    populate_tables(inputs, tables.spans)
    maintenance.process_erasure_requests(inputs.deletion_requests, tables)
    records = checkpoint(otlp.decode_spans(inputs.export_batches))
    ingest.store_spans(records, tables)

    sources = {
        "stored": inputs.spans,
        "incoming": otlp.filter_accepted(records),
        "left": tables.spans.read(),
    }
    keys = union_all(
        df.select(*SPAN_KEY, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    source_counts = [
        F.count_if(F.col("source") == name).alias(name) for name in sources
    ]
    counts = keys.distinct().groupBy("trace_id").agg(*source_counts)
    erased_traces = tables.store.erased_traces.read().withColumn("erased", F.lit(True))
    is_erased = F.col("erased").isNotNull()
    return counts.join(erased_traces, "trace_id", "left").select(
        "trace_id",
        *alias_columns(
            erased=is_erased,
            spans_deleted=F.when(is_erased, F.col("stored")).otherwise(0),
            spans_blocked=F.when(is_erased, F.col("incoming")).otherwise(0),
            spans_left=F.col("left"),
        ),
    )


def export_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each trace as one line of OpenTelemetry JSON for another collector or tool."""
    payloads = checkpoint(otlp_export.encode_spans(Inputs(spark, data_dir).spans))
    otlp_export.write_payloads(payloads, new_scratch_path(spark, "export"))
    return payloads


def _write_telemetry(
    inputs: Inputs, router: bindings.Routing, predicate: Column
) -> None:
    for layout in layouts.TELEMETRY_LAYOUTS:
        router.table(layout).append(inputs.read(layout.name).filter(predicate))


def _count_telemetry_rows(
    router: bindings.Routing, keys: Sequence[str], name: str
) -> DataFrame:
    telemetry = union_all(
        router.table(layout).read().select(*keys)
        for layout in layouts.TELEMETRY_LAYOUTS
    )
    return telemetry.groupBy(*keys).agg(F.count("*").alias(name))


def _count_partition_rows(tables: Sequence[Table], name: str) -> DataFrame:
    rows = union_all(
        table.read()
        .withColumn("table_name", F.lit(table.layout.name))
        .select(*_PARTITION_COLUMNS)
        for table in tables
    )
    return rows.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias(name))
