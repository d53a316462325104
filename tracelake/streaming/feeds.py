"""Streams that append to a location's tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.conventions import USER_FEEDBACK
from tracelake.functions.spans import is_root
from tracelake.functions.times import utc_date
from tracelake.models.pacing import NO_RATE_LIMIT, Pacing
from tracelake.models.scorers import Scorer
from tracelake.operators.assessments import matches_scorer
from tracelake.operators.datasets import (
    eval_dataset,
    exchange_columns,
    request_exchanges,
)
from tracelake.operators.keyed import broadcast_if_small
from tracelake.operators.spans import SPAN_KEY
from tracelake.session import checkpoint
from tracelake.sources import otlp
from tracelake.store.evaluations import append_scores, log_scores
from tracelake.store.ingest import DELIVERY_ORDER_COLUMNS, store_spans
from tracelake.store.layouts import DAY, REVIEW_QUEUE
from tracelake.store.tables import Appendable, collect_distinct_days
from tracelake.store.trace_store import TableSet
from tracelake.streaming.runner import StreamSettings, start, start_deduplicated_stream


def stream_ingest(
    batches: DataFrame,
    tables: TableSet,
    settings: StreamSettings,
    decode: Callable[[DataFrame], DataFrame] = otlp.decode_spans,
) -> StreamingQuery:
    """Ingest trace exports as they arrive; see ``store.ingest.store_spans``.

    Spans loaded by other jobs before the stream was started or resumed are also skipped.
    """
    # Give rejected records their own deduplication key so a later valid copy of the span is not dropped.
    rejection_key = F.when(
        F.col("reject_reason").isNotNull(), F.concat_ws("/", *DELIVERY_ORDER_COLUMNS)
    )
    records = decode(batches).withColumn("rejection", rejection_key)
    keys_df = tables.spans.read().select(
        *SPAN_KEY, F.lit(None).cast("string").alias("rejection")
    )

    def write(batch: DataFrame, all_new: bool) -> None:
        store_spans(batch, tables, all_new)

    return start_deduplicated_stream(
        records, keys_df, tables.spans, write, settings, order=DELIVERY_ORDER_COLUMNS
    )


def stream_evaluate(
    spans: DataFrame,
    scorers: Sequence[Scorer],
    annotations: Appendable,
    settings: StreamSettings,
    run_id: str = "online",
    rate_limit: Pacing = NO_RATE_LIMIT,
) -> StreamingQuery:
    """Score each request once, when its root span arrives, and append the scores."""
    root_spans = spans.filter(is_root()).withColumns(exchange_columns())
    requests = root_spans.select(*SPAN_KEY, "experiment_id", *exchange_columns())
    is_run_score = (F.col("run_id") == run_id) & F.col("scorer").isin(
        [scorer.name for scorer in scorers]
    )
    score_counts = annotations.read().filter(is_run_score).groupBy(*SPAN_KEY).count()
    scored_keys = score_counts.filter(F.col("count") >= len(scorers)).drop("count")

    def score_batch(batch: DataFrame, all_new: bool) -> None:
        (append_scores if all_new else log_scores)(
            eval_dataset(batch), scorers, annotations, run_id, rate_limit
        )

    return start_deduplicated_stream(
        requests, scored_keys, annotations, score_batch, settings
    )


def stream_review_queue(
    spans: DataFrame,
    annotations: DataFrame,
    read_spans: Callable[[], DataFrame],
    queue: Appendable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Join negative user feedback to its request and append the result to a ``REVIEW_QUEUE`` table.

    Either may arrive first. With ``max_delay``, their event times must be within that interval of each other.

    Args:
        read_spans: reads the source table of ``spans``. The state holds only each request's key and time;
            the text is looked up in that table for the few requests with negative feedback.
    """
    requests = spans.filter(is_root()).select(
        *SPAN_KEY, F.col("time").alias("started_at")
    )
    negative_feedback = annotations.filter(
        matches_scorer(USER_FEEDBACK) & (F.col("value") == 0)
    ).select(
        "annotation_id",
        F.col("trace_id").alias("about"),
        F.col("time").alias("feedback_at"),
        "rationale",
    )
    join_condition = F.col("about") == F.col("trace_id")
    if settings.max_delay:
        started_at = F.col("started_at")
        delay = F.lit(settings.max_delay).cast("interval")
        join_condition &= F.col("feedback_at").between(
            started_at - delay, started_at + delay
        )
    matches = settings.without_copies(
        negative_feedback, ("annotation_id",), "feedback_at"
    ).join(settings.without_copies(requests, SPAN_KEY, "started_at"), join_condition)

    def enqueue(batch: DataFrame, _: int) -> None:
        if not (batch := checkpoint(batch)).isEmpty():
            entries = _add_request_and_response(batch, read_spans()).select(
                *REVIEW_QUEUE.columns
            )
            queue.append_new(entries, ["annotation_id", "span_id"], within_days=0)

    return start(matches, enqueue, settings)


def _add_request_and_response(matches: DataFrame, spans: DataFrame) -> DataFrame:
    """Add request and response text, scanning only the matching days, or time range if unpartitioned."""
    if DAY in spans.columns:
        in_range = F.col(DAY).isin(
            sorted(
                collect_distinct_days(matches.select(utc_date("started_at").alias(DAY)))
            )
        )
    else:
        bounds = matches.agg(
            *[F.unix_micros(agg_fn("started_at")) for agg_fn in (F.min, F.max)]
        ).first()
        in_range = F.col("time").between(
            *[F.timestamp_micros(F.lit(bound)) for bound in bounds]
        )
    join_keys = list(SPAN_KEY)
    matched_spans = spans.filter(in_range).join(
        broadcast_if_small(matches.select(join_keys)), join_keys, "left_semi"
    )
    return request_exchanges(matched_spans).join(matches.drop("started_at"), join_keys)
