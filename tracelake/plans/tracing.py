"""Jobs that analyze traces and their span trees."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import failures, spans, traces, trees
from tracelake.plans.scratch import create_tables
from tracelake.sources.inputs import STORE_SETTING, Inputs
from tracelake.store import layouts

SEARCHED_EXPERIMENTS = ("1001", "1002")


def search_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent traces of two experiments, with their requests and responses."""
    return spans.search_traces(
        Inputs(spark, data_dir).spans, SEARCHED_EXPERIMENTS
    ).drop("span_id")


def trace_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one summary row per trace into a location's metadata table and return its contents."""
    metadata = create_tables(spark).metadata
    metadata.upsert(traces.trace_metadata(Inputs(spark, data_dir).spans), ["trace_id"])
    return metadata.read().drop(layouts.DAY)


def trace_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unified trace view and return it without the nested spans, logs and annotations."""
    inputs = Inputs(spark, data_dir)
    record_types = ("spans", "logs", "annotations")
    if spark.conf.get(STORE_SETTING, None):
        # A store already publishes this view for each location at load time.
        return traces.trace_unified(inputs.spans, inputs.logs, inputs.annotations).drop(
            *record_types
        )
    sources = {
        kind: f"parquet.`{inputs.path(f'otel_{kind}')}`" for kind in record_types
    }
    view = create_tables(spark).publish_view(
        "trace_unified", traces.UNIFIED_SQL.format(**sources)
    )
    return view.drop(*record_types)


def trace_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's timeline, with one row per span, log or annotation."""
    inputs = Inputs(spark, data_dir)
    return traces.trace_timeline(inputs.spans, inputs.logs, inputs.annotations)


def trace_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traces whose spans are duplicated, have inconsistent timestamps or do not form a single tree."""
    return failures.trace_integrity_audit(Inputs(spark, data_dir).spans)


def span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's root, depth and path, flagging spans that are unreachable from a root."""
    return trees.span_tree(Inputs(spark, data_dir).spans)


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain of spans that determines each request's latency."""
    return trees.critical_path(Inputs(spark, data_dir).spans)


def subtree_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum token usage for each agent and planning step, including its descendants."""
    return trees.subtree_tokens(Inputs(spark, data_dir).spans)


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's duration excluding time spent waiting for its children."""
    return trees.span_self_time(Inputs(spark, data_dir).spans)


def span_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each experiment's call graph, with call counts and outcomes per caller and callee."""
    return trees.span_call_graph(Inputs(spark, data_dir).spans)
