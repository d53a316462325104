"""Trace-level summaries and combined views of spans, logs and annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import INPUTS, OUTPUTS
from tracelake.functions.spans import attribute, is_failed, is_root
from tracelake.functions.times import to_ms
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import join_skewed, union_all
from tracelake.operators.spans import SPAN_KEY, deduplicate_spans

INCOMPLETE = "INCOMPLETE"

# Written in SQL so that the store can publish it as a view. Each table is aggregated to one row per
# trace before the joins to avoid fan-out. The id arrays are separate aggregates, so column pruning
# skips the full records when a query selects only ids.
# Spans and annotations are shuffled once, by trace_id, and deduplicated within each partition.
# Logs with no matching trace often share one id, so a semi join drops them before aggregation. The
# span_count filter lets it reuse the span shuffle; the hash has the same role as in ``join_skewed``.
UNIFIED_SQL = """
WITH distinct_spans AS (
    SELECT trace_id, span_id, name, time, start_time_unix_nano AS start,
           any_value(struct(*)) AS record
    FROM (SELECT * FROM {spans} WHERE trace_id IS NOT NULL DISTRIBUTE BY trace_id)
    GROUP BY trace_id, span_id, name, time, start_time_unix_nano
), span_lists AS (
    SELECT trace_id,
           min(time) AS started_at,
           count(*) AS span_count,
           sort_array(collect_list(struct(start, span_id, name))) AS outline,
           array_sort(collect_list(struct(struct(start, span_id) AS place, record)),
                      (a, b) -> int(a.place > b.place) - int(a.place < b.place)).record AS spans
    FROM distinct_spans
    GROUP BY trace_id
), log_lists AS (
    SELECT trace_id,
           sort_array(collect_list(struct(time, body))).body AS log_bodies,
           array_sort(collect_list(struct(struct(time, body) AS place, struct(*) AS record)),
                      (a, b) -> int(a.place > b.place) - int(a.place < b.place)).record AS logs
    FROM {logs}
    WHERE (trace_id, xxhash64(trace_id)) IN (
        SELECT trace_id, xxhash64(trace_id) FROM span_lists WHERE span_count > 0)
    GROUP BY trace_id
), distinct_annotations AS (
    SELECT trace_id, annotation_id, time, any_value(struct(*)) AS record
    FROM (SELECT * FROM {annotations} DISTRIBUTE BY trace_id)
    GROUP BY trace_id, annotation_id, time
), annotation_lists AS (
    SELECT trace_id,
           sort_array(collect_list(struct(time, annotation_id))).annotation_id AS annotation_ids,
           sort_array(collect_list(struct(time, annotation_id, record))).record AS annotations
    FROM distinct_annotations
    GROUP BY trace_id
)
SELECT trace_id,
       started_at,
       outline.span_id AS span_ids,
       outline.name AS span_names,
       coalesce(log_bodies, array()) AS log_bodies,
       coalesce(annotation_ids, array()) AS annotation_ids,
       spans,
       coalesce(logs, array()) AS logs,
       coalesce(annotations, array()) AS annotations
FROM span_lists
LEFT JOIN log_lists USING (trace_id)
LEFT JOIN annotation_lists USING (trace_id)
"""


def trace_unified(
    spans: DataFrame, logs: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Return one row per trace with time-ordered arrays of its spans, logs and annotations.

    Each trace must fit in a single row. For traces of any size, use ``trace_timeline``, which
    returns one row per record.
    """
    return spans.sparkSession.sql(
        UNIFIED_SQL, spans=spans, logs=logs, annotations=annotations
    )


def trace_timeline(
    spans: DataFrame, logs: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Return one row per span, log and annotation, with its time offset from the start of the trace."""
    span_rows = deduplicate_spans(
        spans, "time", title=F.col("name"), detail=F.col("status.code")
    )
    log_rows = logs.select(
        *SPAN_KEY, "time", *alias_columns(title=F.col("severity"), detail=F.col("body"))
    )
    annotation_cols = alias_columns(
        title=F.col("scorer"), detail=F.coalesce("error", "rationale")
    )
    annotation_rows = annotations.select(
        "annotation_id", "trace_id", "time", "value", *annotation_cols
    ).distinct()
    dfs_by_type = {"span": span_rows, "log": log_rows, "annotation": annotation_rows}
    records = union_all(
        df.withColumn("record_type", F.lit(record_type))
        for record_type, df in dfs_by_type.items()
    )
    trace_starts = spans.groupBy("trace_id").agg(F.min("time").alias("started_at"))
    offset = ((F.unix_micros("time") - F.unix_micros("started_at")) / 1e3).alias(
        "offset_ms"
    )
    return join_skewed(records, trace_starts, ["trace_id"]).select(
        "trace_id",
        "time",
        offset,
        "record_type",
        "span_id",
        "annotation_id",
        "title",
        "detail",
        "value",
    )


def span_facts(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the span columns needed for trace summaries. Text fields are null for non-root spans."""
    state = (
        F.when(F.col("end_time_unix_nano").isNull(), INCOMPLETE)
        .when(is_failed(), "ERROR")
        .otherwise("OK")
    )
    root_cols = {
        "root_id": F.col("span_id"),
        "root_name": F.col("name"),
        "state": state,
        "request": attribute(INPUTS),
        "response": attribute(OUTPUTS),
    }
    return spans.select(
        *extra_cols,
        *SPAN_KEY,
        "experiment_id",
        "time",
        "start_time_unix_nano",
        "end_time_unix_nano",
        is_failed().alias("failed"),
        *[F.when(is_root(), value).alias(name) for name, value in root_cols.items()],
    )


def summarise_traces(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate deduplicated ``span_facts`` into one row per trace. Supports batch and streaming input."""
    duration_ns = F.try_subtract(
        F.max("end_time_unix_nano"), F.min("start_time_unix_nano")
    )
    return facts.groupBy(*group_cols, "trace_id").agg(
        *alias_columns(
            experiment_id=F.min("experiment_id"),
            root_name=F.min_by("root_name", "root_id"),
            started_at=F.min("time"),
            duration_ms=to_ms(duration_ns),
            state=F.coalesce(F.min_by("state", "root_id"), F.lit(INCOMPLETE)),
            span_count=F.count("*"),
            error_count=F.count_if("failed"),
            request=F.min_by("request", "root_id"),
            response=F.min_by("response", "root_id"),
        )
    )


def trace_metadata(spans: DataFrame, *group_cols: str) -> DataFrame:
    """Return one summary row per trace, additionally grouped by ``group_cols`` if given.

    A trace takes the state of its root span and is incomplete until that span has ended.
    """
    return summarise_traces(span_facts(spans, *group_cols).distinct(), *group_cols)
