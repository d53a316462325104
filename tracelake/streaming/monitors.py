"""Live tables for dashboards and alerts. Late rows are included and spans are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.conventions import LLM, MODEL
from tracelake.functions.spans import (
    attribute,
    duration_ns,
    has_type,
    is_failed,
    is_root,
)
from tracelake.functions.times import to_ms
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import last_per_key
from tracelake.operators.spans import SPAN_KEY
from tracelake.operators.traces import span_facts, summarise_traces
from tracelake.store.layouts import LIVE_ASSESSMENTS
from tracelake.streaming.live_table import LiveTable
from tracelake.streaming.runner import StreamSettings, start


def stream_traffic(
    spans: DataFrame,
    table: LiveTable,
    settings: StreamSettings,
    window: str = "5 minutes",
) -> StreamingQuery:
    """Maintain request volume, errors and latency per experiment and window in a ``LIVE_TRAFFIC`` table."""
    root_spans = spans.filter(is_root()).select(
        *SPAN_KEY,
        "experiment_id",
        "time",
        *alias_columns(failed=is_failed(), nanos=duration_ns()),
    )
    window_metrics = (
        settings.without_copies(root_spans, SPAN_KEY, "time")
        .groupBy("experiment_id", F.window("time", window))
        .agg(
            *alias_columns(requests=F.count("*"), errors=F.count_if("failed")),
            *alias_columns(avg_ms=to_ms(F.avg("nanos")), max_ms=to_ms(F.max("nanos"))),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    return start(window_metrics, table.upsert, settings, "update")


def stream_error_alerts(
    spans: DataFrame,
    table: LiveTable,
    settings: StreamSettings,
    *,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    min_calls: int = 5,
    max_error_rate: float = 0.25,
) -> StreamingQuery:
    """Maintain each model's error rate per sliding window in a ``LIVE_ERROR_ALERTS`` table.

    A window raises an alert if it has at least ``min_calls`` calls and exceeds ``max_error_rate``.
    """
    llm_calls = spans.filter(has_type(LLM)).select(
        *SPAN_KEY, "time", *alias_columns(model=attribute(MODEL), failed=is_failed())
    )
    error_rate = F.col("errors") / F.col("calls")
    should_alert = (F.col("calls") >= min_calls) & (error_rate > max_error_rate)
    window_metrics = (
        settings.without_copies(llm_calls.dropna(subset="model"), SPAN_KEY, "time")
        .groupBy("model", F.window("time", window, slide))
        .agg(*alias_columns(calls=F.count("*"), errors=F.count_if("failed")))
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "error_rate": error_rate,
                "alert": should_alert,
            }
        )
    )
    return start(window_metrics, table.upsert, settings, "update")


def stream_trace_metadata(
    spans: DataFrame, table: LiveTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain one summary per trace in a ``LIVE_TRACES`` table, regardless of span arrival order.

    The aggregation state is one small row per trace for any span count, with no request or response text.
    """
    null_text_cols = dict.fromkeys(["request", "response"], F.lit(None).cast("string"))
    facts = settings.without_copies(
        span_facts(spans).withColumns(null_text_cols), SPAN_KEY, "time"
    )
    return start(summarise_traces(facts), table.upsert, settings, "update")


def stream_latest_assessments(
    annotations: DataFrame, table: LiveTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest annotation per trace, scorer and source in a ``LIVE_ASSESSMENTS`` table.

    The query is stateless because the table prevents older annotations from replacing newer ones.
    """

    def upsert_latest(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            last_per_key(batch, LIVE_ASSESSMENTS.key, LIVE_ASSESSMENTS.version),
            batch_id,
        )

    return start(
        annotations.select(*LIVE_ASSESSMENTS.layout.columns), upsert_latest, settings
    )
