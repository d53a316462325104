"""Enrich traces with customer data, user features and model registry metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import INPUT_TOKENS, LLM, MODEL, OUTPUT_TOKENS, USER_ID
from tracelake.functions.spans import attribute, duration_ns, has_type, token_count
from tracelake.functions.times import MINUTE, period_number
from tracelake.functions.values import alias_columns, sum_or_zero
from tracelake.operators.keyed import join_skewed, union_all
from tracelake.operators.latency import request_latency
from tracelake.operators.running import with_running_aggregate
from tracelake.operators.spans import (
    SPAN_KEY,
    deduplicate_spans,
    requests,
    get_trace_roots,
)

UNKNOWN = "unknown"


def join_on_attribute(
    spans: DataFrame, table: DataFrame, key: str, column: str
) -> DataFrame:
    """Left join spans to ``table``, matching the span attribute ``key`` to ``column``.

    The attribute is cast to the column's type. Unmatched spans are kept, with null lookup values.
    """
    join_key = attribute(key).try_cast(table.schema[column].dataType)
    return join_skewed(spans.withColumn(column, join_key), table, [column], "left")


def enrich_spans(spans: DataFrame, users: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich each span with its trace's customer details and its model's provider."""
    customers = join_skewed(
        get_trace_roots(spans, user_id=attribute(USER_ID)).drop("span_id"),
        users.select("user_id", "tier", "sales_region"),
        ["user_id"],
        "left",
    )
    unique_spans = deduplicate_spans(spans, "name", model=attribute(MODEL))
    unique_spans = join_skewed(
        unique_spans, models.select("model", "provider"), ["model"], "left"
    )
    return join_skewed(unique_spans, customers, ["trace_id"], "left").select(
        *SPAN_KEY, "name", "user_id", "tier", "sales_region", "model", "provider"
    )


def latency_by_customer(
    spans: DataFrame, users: DataFrame, dimension: str
) -> DataFrame:
    """Compute request latency by a customer dimension. Unmatched requests are grouped as unknown."""
    durations = requests(spans, user_id=attribute(USER_ID), nanos=duration_ns())
    enriched = join_skewed(
        durations, users.select("user_id", dimension), ["user_id"], "left"
    )
    label = F.coalesce(F.col(dimension).cast("string"), F.lit(UNKNOWN))
    return request_latency(
        enriched.select(label.alias(dimension), "nanos"), [dimension]
    )


def cost_by_attribute(spans: DataFrame, models: DataFrame, key: str) -> DataFrame:
    """Aggregate model calls, tokens and cost by a root span attribute.

    The grouping column is named after ``key``, with dots replaced by underscores. Costs are integer
    microdollars. Calls missing a price or token count are reported as unpriced, not estimated.
    """
    dimension = key.replace(".", "_")
    calls = deduplicate_spans(
        spans.filter(has_type(LLM)),
        model=attribute(MODEL),
        tokens_in=token_count(INPUT_TOKENS),
        tokens_out=token_count(OUTPUT_TOKENS),
    )
    cost = F.col("tokens_in") * F.col("input_micros") + F.col("tokens_out") * F.col(
        "output_micros"
    )
    is_priced = cost.isNotNull()
    metrics = {
        "calls": F.count("*"),
        "unpriced_calls": F.count_if(~is_priced),
        "input_tokens": sum_or_zero(F.when(is_priced, F.col("tokens_in"))),
        "output_tokens": sum_or_zero(F.when(is_priced, F.col("tokens_out"))),
        "cost_micros": sum_or_zero(cost),
    }
    per_trace = (
        join_skewed(calls, models, ["model"], "left")
        .groupBy("trace_id")
        .agg(*alias_columns(**metrics))
    )
    return (
        per_trace.join(get_trace_roots(spans, label=attribute(key)), "trace_id", "left")
        .groupBy(F.coalesce("label", F.lit(UNKNOWN)).alias(dimension))
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def join_user_features(spans: DataFrame, features: DataFrame) -> DataFrame:
    """Point-in-time join each request to its user's latest features at or before the request time.

    Requests and feature rows are unioned into one timeline per user, and the latest feature row is
    forward-filled. This avoids joining each request to the user's entire feature history.
    """
    feature_cols = [
        name for name in features.columns if name not in ("user_id", "computed_at")
    ]
    user_requests = requests(
        spans, user_id=attribute(USER_ID), started_at=F.col("time")
    )
    snapshots = features.dropna(subset=["user_id", "computed_at"]).select(
        "user_id",
        *alias_columns(
            started_at=F.col("computed_at"),
            snapshot=F.struct("computed_at", *feature_cols),
        ),
    )
    timeline = with_running_aggregate(
        union_all([user_requests, snapshots]),
        "latest",
        F.max,
        F.col("snapshot"),
        keys=["user_id"],
        order="started_at",
        block=period_number("started_at", MINUTE),
        inclusive=True,
    )
    return timeline.filter(F.col("snapshot").isNull()).select(
        *user_requests.columns, "latest.*"
    )
