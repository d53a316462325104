"""Build evaluation datasets from stored traces.

A dataset has one row per request: ``trace_id``, ``span_id``, ``experiment_id`` and ``started_at``
identify its source; ``inputs``, ``outputs`` and optionally ``context`` are passed to the scorers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.conventions import MISSING_VALUE_TEXT, INPUTS, OUTPUTS, RETRIEVER
from tracelake.functions.payloads import (
    request_query,
    response_text,
    retrieved_passages,
)
from tracelake.functions.spans import attribute, has_type, is_failed, is_root
from tracelake.functions.text import format_bullet_list
from tracelake.functions.values import alias_columns
from tracelake.operators.keyed import first_per_key
from tracelake.operators.quantiles import nearest_rank
from tracelake.operators.spans import SPAN_KEY, requests, get_trace_roots

# Number of leading hex digits of a digest used to split a stratum into uniform hash ranges.
RANGE_DIGITS = 3


def exchange_columns() -> dict[str, Column]:
    """Return column expressions for a root span's start time, request and response."""
    return {
        "started_at": F.col("time"),
        "request": attribute(INPUTS),
        "response": attribute(OUTPUTS),
    }


def trace_exchanges(spans: DataFrame) -> DataFrame:
    """Return the ``request`` and ``response`` from each trace's root span."""
    return get_trace_roots(spans, "experiment_id", **exchange_columns())


def experiment_exchanges(spans: DataFrame) -> DataFrame:
    """Like ``trace_exchanges``, but select one root span per experiment and trace."""
    roots = spans.filter(is_root()).select(
        *SPAN_KEY, "experiment_id", *alias_columns(**exchange_columns())
    )
    return first_per_key(roots, ["experiment_id", "trace_id"], ["span_id"])


def request_exchanges(spans: DataFrame) -> DataFrame:
    """Like ``trace_exchanges``, but keep every root, as a stream cannot know which will sort first."""
    return requests(spans, "experiment_id", **exchange_columns())


def eval_dataset(
    exchanges: DataFrame, *, drop_missing: bool = False, decode_outputs: bool = False
) -> DataFrame:
    """Build a dataset with the user's query in ``inputs``, regardless of the request format.

    Args:
        drop_missing: Drop rows with a null request or response. Otherwise, nulls become "None".
        decode_outputs: Return the user-facing response text instead of the stored JSON.
    """
    if drop_missing:
        exchanges = exchanges.dropna(subset=["request", "response"])
    response = F.col("response")
    outputs = (
        response_text(response)
        if decode_outputs
        else F.coalesce(response, F.lit(MISSING_VALUE_TEXT))
    )
    inputs = F.struct(request_query(F.col("request")).alias("query"))
    return exchanges.select(
        *SPAN_KEY,
        "experiment_id",
        "started_at",
        *alias_columns(inputs=inputs, outputs=outputs)
    )


def with_context(
    traces: DataFrame, spans: DataFrame, *, keep_repeats: bool = False
) -> DataFrame:
    """Add each trace's retrieved ``context``, in retrieval order, and a ``passages`` count.

    Passages are deduplicated per trace unless ``keep_repeats`` is set. Deduplication bounds the
    context of an agent stuck in a loop to the size of its knowledge base.
    """
    texts = retrieved_passages(attribute(OUTPUTS))["text"]
    sort_key = F.struct("start_time_unix_nano", "span_id", "index").alias("place")
    retrieved = (
        spans.filter(has_type(RETRIEVER))
        .select(
            *SPAN_KEY,
            "start_time_unix_nano",
            F.posexplode(texts).alias("index", "text")
        )
        .select("trace_id", "text", sort_key)
        .dropna(subset="text")
    )
    if keep_repeats:
        passages = retrieved.distinct()
    else:
        passages = retrieved.groupBy("trace_id", "text").agg(
            F.min("place").alias("place")
        )
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    contexts = passages.groupBy("trace_id").agg(
        *alias_columns(
            context=format_bullet_list(sorted_texts), passages=F.count("*").cast("int")
        )
    )
    return traces.join(contexts, "trace_id", "left").fillna(0, "passages")


def answer_consistency(spans: DataFrame) -> DataFrame:
    """Measure how much responses vary for requests repeated within an experiment."""
    exchanges = trace_exchanges(spans).dropna(subset=["request", "response"])
    return (
        exchanges.groupBy("experiment_id", "request", "response")
        .count()
        .groupBy("experiment_id", "request")
        .agg(
            F.sum("count").alias("traces"),
            F.count("*").alias("distinct_responses"),
            F.min(F.struct(-F.col("count"), "response"))["response"].alias(
                "top_response"
            ),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .filter(F.col("traces") > 1)
    )


def sample_traces(spans: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return a deterministic sample of traces, stratified by experiment and failure status.

    Each stratum keeps the ``fraction`` of traces with the smallest SHA-256 digests; ``weight`` is the
    number of traces each sampled row represents. Digests are first counted per hash range, so ranges
    beyond the quota are dropped without sorting and the rest are ranked independently.
    """
    stratum_keys = ["experiment_id", "failed"]
    traces = get_trace_roots(spans, "experiment_id", failed=is_failed()).withColumn(
        "digest", F.sha2("trace_id", 256)
    )
    traces = traces.withColumn("range", F.substring("digest", 1, RANGE_DIGITS))
    stratum_window = Window.partitionBy(*stratum_keys)
    stratum_size = F.sum("count").over(stratum_window)
    ranges = (
        traces.groupBy(*stratum_keys, "range")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "quota": nearest_rank(stratum_size, fraction).cast("bigint"),
                "before": F.sum("count").over(stratum_window.orderBy("range"))
                - F.col("count"),
            }
        )
        .filter(F.col("before") < F.col("quota"))
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*stratum_keys, "range").orderBy("digest")
    )
    weight = (F.col("stratum_size") / F.col("quota")).alias("weight")
    return (
        traces.join(ranges, [*stratum_keys, "range"])
        .withColumn("rank", F.col("before") + rank_in_range)
        .filter(F.col("rank") <= F.col("quota"))
        .select("trace_id", *stratum_keys, "stratum_size", weight)
    )
