"""Streaming jobs that process all available input and return the contents of their sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.models.scorers import RELEVANT, SAFE, make_judge_scorers
from tracelake.models.stand_ins import WORD_OVERLAP_JUDGE
from tracelake.operators.spans import SPAN_KEY, flatten_spans
from tracelake.plans.scratch import create_tables
from tracelake.session import new_scratch_path
from tracelake.sources.inputs import Inputs
from tracelake.store import layouts
from tracelake.streaming import feeds, monitors
from tracelake.streaming.live_table import LiveTable
from tracelake.streaming.runner import StreamSettings

Monitor = Callable[[DataFrame, LiveTable, StreamSettings], StreamingQuery]


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trace exports as they arrive so their spans are immediately queryable."""
    batches = Inputs(spark, data_dir).stream("export_batches")
    tables = create_tables(spark)
    feeds.stream_ingest(
        batches, tables, _create_stream_settings(spark)
    ).awaitTermination()
    return flatten_spans(tables.spans.read()).drop(
        "kind", "span_type", "n_attributes", "n_events"
    )


def stream_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request for relevance and safety as soon as its root span arrives."""
    spans = Inputs(spark, data_dir).stream("otel_spans")
    annotations = create_tables(spark).annotations
    scorers = make_judge_scorers(WORD_OVERLAP_JUDGE, RELEVANT, SAFE)
    feeds.stream_evaluate(
        spans, scorers, annotations, _create_stream_settings(spark)
    ).awaitTermination()
    return annotations.read().select(
        *SPAN_KEY, "scorer", "value", F.isnotnull("error").alias("failed")
    )


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user complaint to its request and queue it for review."""
    inputs = Inputs(spark, data_dir)
    queue = create_tables(spark).table(layouts.REVIEW_QUEUE)
    spans = inputs.stream("otel_spans")
    annotations = inputs.stream("otel_annotations")
    query = feeds.stream_review_queue(
        spans, annotations, lambda: inputs.spans, queue, _create_stream_settings(spark)
    )
    query.awaitTermination()
    return queue.read().select(*layouts.REVIEW_QUEUE.columns)


def stream_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of requests, errors and latency per experiment and five-minute window."""
    return _run_stream_to_completion(
        spark, data_dir, "otel_spans", monitors.stream_traffic, layouts.LIVE_TRAFFIC
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of per-model error rates over a one-hour sliding window, flagging high rates."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        "otel_spans",
        monitors.stream_error_alerts,
        layouts.LIVE_ERROR_ALERTS,
    )


def stream_trace_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of trace summaries from spans that may arrive out of order."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        "otel_spans",
        monitors.stream_trace_metadata,
        layouts.LIVE_TRACES,
    )


def stream_latest_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of the latest assessment per trace, scorer and source."""
    monitor = monitors.stream_latest_assessments
    return _run_stream_to_completion(
        spark, data_dir, "otel_annotations", monitor, layouts.LIVE_ASSESSMENTS
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: str,
    monitor: Monitor,
    layout: layouts.LiveTableLayout,
) -> DataFrame:
    table = LiveTable(create_tables(spark), layout)
    monitor(
        Inputs(spark, data_dir).stream(source), table, _create_stream_settings(spark)
    ).awaitTermination()
    return table.read()


def _create_stream_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_scratch_path(spark, "stream"))
