"""Reports on error rates, error origins and telemetry data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import EXCEPTION_EVENT, EXCEPTION_TYPE
from tracelake.functions.spans import is_failed, is_root, has_valid_duration, parent_id
from tracelake.functions.values import alias_columns, fraction_true
from tracelake.operators.by_trace import MAX_ROWS_IN_TASK, families, split_traces
from tracelake.operators.keyed import join_skewed
from tracelake.operators.spans import SPAN_KEY, deduplicate_spans

SEVERE_LEVELS = ("ERROR", "FATAL")


def error_rate(spans: DataFrame) -> DataFrame:
    """Compute the error rate per experiment and span name, separately for root and child spans."""
    outcomes = deduplicate_spans(
        spans,
        "experiment_id",
        span_name=F.col("name"),
        is_root=is_root(),
        failed=is_failed(),
    )
    return outcomes.groupBy("experiment_id", "span_name", "is_root").agg(
        F.count("*").alias("span_count"),
        F.count_if("failed").alias("error_count"),
        fraction_true(F.col("failed")).alias("error_rate"),
    )


def error_origins(spans: DataFrame) -> DataFrame:
    """Aggregate failures by span name and exception type, counting only the originating spans.

    Exceptions propagate to ancestor spans, so an origin is a failed span with no failed children.
    ``failed_traces`` counts the traces in which a root span also failed.
    """
    failed_spans = spans.filter(is_failed())
    exceptions = F.filter("events", lambda event: event["name"] == EXCEPTION_EVENT)
    last_exception_type = F.try_element_at(exceptions, F.lit(-1))["attributes"][
        EXCEPTION_TYPE
    ]
    failures = deduplicate_spans(
        failed_spans,
        "time",
        span_name=F.col("name"),
        exception_type=F.coalesce(last_exception_type, F.lit("unknown")),
    )
    parents_with_failed_child = (
        failed_spans.filter(F.col("parent_span_id") != F.col("span_id"))
        .select("trace_id", F.col("parent_span_id").alias("span_id"))
        .distinct()
    )
    failed_requests = (
        failed_spans.filter(is_root())
        .select("trace_id", F.lit(True).alias("request_failed"))
        .distinct()
    )
    per_trace = (
        failures.join(parents_with_failed_child, list(SPAN_KEY), "left_anti")
        .groupBy("span_name", "exception_type", "trace_id")
        .agg(
            *alias_columns(
                origins=F.count("*"), first_seen=F.min("time"), last_seen=F.max("time")
            )
        )
    )
    return (
        join_skewed(per_trace, failed_requests, ["trace_id"], "left")
        .groupBy("span_name", "exception_type")
        .agg(
            F.sum("origins").alias("origins"),
            F.count("*").alias("traces"),
            F.count("request_failed").alias("failed_traces"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def failed_span_logs(spans: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each failed span with its log counts and its first ERROR or FATAL message."""
    failures = deduplicate_spans(
        spans.filter(is_failed()), "name", status_message=F.col("status.message")
    )
    is_severe = F.col("severity").rlike(rf"(?i)\A(?:{'|'.join(SEVERE_LEVELS)})\z")
    severe_entry = F.when(
        is_severe & F.col("body").isNotNull(), F.struct("time", "body")
    )
    log_summary = logs.groupBy(*SPAN_KEY).agg(
        F.count("*").alias("log_count"),
        F.count_if(is_severe).alias("severe_count"),
        F.min(severe_entry)["body"].alias("first_severe_body"),
    )
    return failures.join(log_summary, list(SPAN_KEY), "left").fillna(
        0, ["log_count", "severe_count"]
    )


def trace_integrity_audit(
    spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return one row per trace and issue: duplicates or invalid timestamps, parents or root counts."""
    is_head = F.col("is_head")
    parent = F.col("parent")
    root_count = F.count_if(parent.isNull())
    checks = {
        "repeated": F.sum(F.when(is_head, F.col("copies") - 1)),
        "no_end": F.count_if(is_head & F.col("timed").isNull()),
        "end_before_start": F.count_if(is_head & ~F.col("timed")),
        "self_parent": F.count_if(is_head & (parent == F.col("span_id"))),
        "orphan": F.count_if(F.col("head").isNull()),
        "no_root": F.when(root_count == 0, F.count_if(is_head)),
        "several_roots": F.when(root_count > 1, root_count),
    }
    return (
        families(
            split_traces(
                spans, max_rows_in_task, parent=parent_id(), timed=has_valid_duration()
            )
        )
        .then(lambda df: df.groupBy("trace_id").agg(*alias_columns(**checks)))
        .rows()
        .unpivot("trace_id", list(checks), "problem", "affected")
        .filter(F.col("affected") > 0)
    )
