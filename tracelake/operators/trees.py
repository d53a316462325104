"""Span tree analysis: call graphs, critical paths, and time and token attribution.

``max_rows_in_task`` only selects the execution strategy for a trace and never affects the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.conventions import AGENT, CHAIN, INPUT_TOKENS, OUTPUT_TOKENS
from tracelake.functions.spans import (
    duration_ms,
    duration_ns,
    has_type,
    is_failed,
    has_valid_duration,
    parent_id,
    token_count,
)
from tracelake.functions.times import to_ms
from tracelake.functions.values import alias_columns
from tracelake.operators.by_trace import MAX_ROWS_IN_TASK, families, split_traces
from tracelake.operators.forest import with_ancestry, with_subtree_sums
from tracelake.operators.keyed import first_per_key
from tracelake.operators.running import with_running_aggregate
from tracelake.operators.spans import SPAN_KEY

# For oversized traces, each parent's interval is split into this many independently scanned slices.
SLICES_PER_PARENT = 65_536


def span_tree(spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK) -> DataFrame:
    """Return each span's parent, root, depth and path of span names.

    Spans in or below a cycle, or with a missing ancestor, are flagged ``orphan`` and have no tree position.
    """
    traces = split_traces(spans, max_rows_in_task, "name", parent=parent_id())
    return with_ancestry(traces, label="name").select(
        *SPAN_KEY,
        F.col("parent_label").alias("parent_name"),
        "root_span_id",
        "depth",
        "path",
        F.col("depth").isNull().alias("orphan"),
    )


def critical_path(
    spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return each trace's critical path by following the last child to finish, from the root down."""
    is_root = F.col("parent").isNull()
    end_col = "end_time_unix_nano"

    def get_last_child_per_parent(nodes: DataFrame) -> DataFrame:
        latest_first = F.when(is_root, 0).otherwise(F.bitwise_not(end_col))
        candidates = nodes.filter(is_root | F.isnotnull(end_col))
        return first_per_key(
            candidates, ["trace_id", "parent"], [latest_first, "span_id"]
        )

    traces = split_traces(
        spans,
        max_rows_in_task,
        "name",
        end_col,
        parent=parent_id(),
        duration_ms=duration_ms(),
    )
    path_spans = with_ancestry(traces.then(get_last_child_per_parent)).dropna(
        subset="depth"
    )
    step = F.col("depth").alias("step")
    return path_spans.select("trace_id", step, "span_id", "name", "duration_ms")


def subtree_tokens(
    spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return span and token counts for each agent or chain span, including its descendants."""
    measures = {
        "subtree_spans": F.lit(1).cast("bigint"),
        "input_tokens": F.coalesce(token_count(INPUT_TOKENS), F.lit(0)),
        "output_tokens": F.coalesce(token_count(OUTPUT_TOKENS), F.lit(0)),
    }
    derived_cols = {
        "parent": parent_id(),
        "is_step": has_type(AGENT, CHAIN),
        **measures,
    }
    subtree_totals = with_subtree_sums(
        split_traces(spans, max_rows_in_task, "name", **derived_cols), list(measures)
    )
    return subtree_totals.filter("is_step").select(*SPAN_KEY, "name", *measures)


def span_call_graph(
    spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Return each experiment's call graph edges with call counts, error counts and mean latency."""

    def aggregate_edges_per_trace(members: DataFrame) -> DataFrame:
        edge_cols = alias_columns(
            parent_name=F.col("head.name"), child_name=F.col("name")
        )
        return (
            members.filter(_is_child() & F.col("head").isNotNull())
            .groupBy("trace_id", "experiment_id", *edge_cols)
            .agg(
                *alias_columns(calls=F.count("*"), errors=F.count_if("failed")),
                *alias_columns(
                    timed=F.count("nanos"), nanos=F.sum(F.col("nanos").cast("double"))
                ),
            )
        )

    derived_cols = {
        "parent": parent_id(),
        "failed": is_failed(),
        "nanos": duration_ns(),
    }
    traces = split_traces(
        spans, max_rows_in_task, "experiment_id", "name", **derived_cols
    )
    edges = families(traces, "name").then(aggregate_edges_per_trace).rows()
    return edges.groupBy("experiment_id", "parent_name", "child_name").agg(
        F.sum("calls").alias("calls"),
        F.count("*").alias("traces"),
        F.sum("errors").alias("errors"),
        to_ms(F.try_divide(F.sum("nanos"), F.sum("timed"))).alias("avg_ms"),
    )


def span_self_time(
    spans: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Compute each span's self time: its duration minus the time covered by its children.

    Child intervals are clipped to the parent's and sorted by start time. Each contributes only the
    part after the running maximum of earlier end times, so overlaps are subtracted once.
    """
    parent_keys = ["trace_id", "family"]

    def build_intervals(members: DataFrame) -> DataFrame:
        """Build one interval per distinct offset from the parent's start. The parent's own is empty."""

        def clipped_offset(time_col: str) -> Column:
            clipped = F.least(F.greatest(time_col, "head.start"), "head.end")
            return F.when(_is_child(), clipped - F.col("head.start")).otherwise(0)

        parent_cols = alias_columns(
            name=F.col("head.name"), total_ns=F.col("head.end") - F.col("head.start")
        )
        return (
            members.dropna(subset="head")
            .groupBy(*parent_keys, *parent_cols, clipped_offset("start").alias("opens"))
            .agg(
                *alias_columns(
                    closes=F.max(clipped_offset("end")),
                    children=F.count_if(_is_child()),
                )
            )
        )

    def add_running_max(intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy(*parent_keys).orderBy("opens")
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return intervals.withColumn("reach", F.max("closes").over(preceding_rows))

    def add_running_max_in_slices(intervals: DataFrame) -> DataFrame:
        start_fraction = F.col("opens") / F.greatest("total_ns", F.lit(1))
        return with_running_aggregate(
            intervals,
            "reach",
            F.max,
            F.col("closes"),
            keys=parent_keys,
            order="opens",
            block=F.floor(start_fraction * SLICES_PER_PARENT),
            inclusive=False,
        )

    def subtract_child_time(intervals: DataFrame) -> DataFrame:
        newly_covered = F.greatest(
            F.col("closes") - F.greatest("opens", "reach"), F.lit(0)
        )
        return intervals.groupBy(*parent_keys, "name", "total_ns").agg(
            *alias_columns(
                self_ns=F.col("total_ns") - F.sum(newly_covered),
                children=F.sum("children"),
            )
        )

    time_cols = {
        "start": F.col("start_time_unix_nano"),
        "end": F.col("end_time_unix_nano"),
    }
    valid_spans = spans.filter(has_valid_duration())
    traces = split_traces(
        valid_spans, max_rows_in_task, "name", parent=parent_id(), **time_cols
    )
    return (
        families(traces, "name", *time_cols)
        .then(build_intervals)
        .then(add_running_max, add_running_max_in_slices)
        .then(subtract_child_time)
        .rows()
        .withColumnRenamed("family", "span_id")
    )


def _is_child() -> Column:
    """Check whether a ``families`` row is a child. Excludes the parent, even if it references itself."""
    return F.col("span_id") != F.col("family")
