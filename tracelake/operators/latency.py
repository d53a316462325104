"""Latency and volume reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import LLM, RETRIEVER, SPAN_TYPE, TOOL
from tracelake.functions.spans import (
    attribute,
    duration_ns,
    is_failed,
    has_valid_duration,
)
from tracelake.functions.times import HOUR, period_start, to_ms, utc_date
from tracelake.functions.values import alias_columns, sum_or_zero
from tracelake.operators.keyed import broadcast_if_small, join_skewed, top_per_key
from tracelake.operators.quantiles import aggregate_with_quantiles
from tracelake.operators.spans import (
    SPAN_KEY,
    deduplicate_spans,
    requests,
    get_trace_roots,
)
from tracelake.session import checkpoint

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
STEP_TYPES = {"retriever_ms": RETRIEVER, "llm_ms": LLM, "tool_ms": TOOL}


def span_latency(spans: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the row count, mean and approximate p95 latency per span name, by descending count.

    Scans three columns in a single pass and does not deduplicate. The percentile's relative rank
    error is at most ``1 / accuracy``.
    """

    def to_rounded_ms(nanos: Column) -> Column:
        return F.round(nanos.cast("decimal(24, 4)") / 1_000_000, 1).cast("double")

    return (
        spans.groupBy(F.col("name").alias("span_name"))
        .agg(
            F.count("*").alias("span_count"),
            to_rounded_ms(F.avg(duration_ns())).alias("avg_ms"),
            to_rounded_ms(F.percentile_approx(duration_ns(), 0.95, accuracy)).alias(
                "p95_ms"
            ),
        )
        .orderBy(F.desc("span_count"), "span_name")
    )


def latency_percentiles(spans: DataFrame) -> DataFrame:
    """Return the exact p50, p95, p99 and maximum latency per span name."""
    summary = aggregate_with_quantiles(
        deduplicate_spans(spans, span_name=F.col("name"), nanos=duration_ns()),
        ["span_name"],
        alias_columns(timed_spans=F.count("nanos"), max_ms=to_ms(F.max("nanos"))),
        "nanos",
        PERCENTILES,
    )
    percentiles = [to_ms(name).alias(name) for name in PERCENTILES]
    return summary.select("span_name", "timed_spans", *percentiles, "max_ms")


def request_latency(
    durations: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the request count, ``extra_aggs``, and the mean and exact p95 of ``nanos`` per group."""
    aggregates = [
        F.count("*").alias("requests"),
        *extra_aggs,
        to_ms(F.avg("nanos")).alias("avg_ms"),
    ]
    summary = aggregate_with_quantiles(
        durations, keys, aggregates, "nanos", {"p95_ms": 0.95}
    )
    return summary.withColumn("p95_ms", to_ms("p95_ms"))


def traffic_over_time(spans: DataFrame, period_seconds: int = HOUR) -> DataFrame:
    """Return the request count, error count and latency per experiment and period."""
    durations = requests(
        spans,
        "experiment_id",
        period_start=period_start("time", period_seconds),
        failed=is_failed(),
        nanos=duration_ns(),
    )
    error_count = F.count_if("failed").alias("errors")
    return request_latency(durations, ["experiment_id", "period_start"], error_count)


def slowest_requests(spans: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` slowest traces per experiment and day, with the total duration per step type."""
    roots = get_trace_roots(
        spans, "experiment_id", day=utc_date("time"), nanos=duration_ns()
    )
    ranked = top_per_key(
        roots.dropna(subset="nanos"),
        ["experiment_id", "day"],
        [F.desc("nanos"), "trace_id"],
        k,
    )
    slowest = broadcast_if_small(
        ranked.select(
            "experiment_id",
            "day",
            "rank",
            "trace_id",
            to_ms("nanos").alias("duration_ms"),
        )
    )
    steps = spans.select(
        *SPAN_KEY, *alias_columns(span_type=attribute(SPAN_TYPE), nanos=duration_ns())
    )
    step_totals = [
        to_ms(
            sum_or_zero(
                F.when(F.col("span_type") == step, F.col("nanos").cast("double"))
            )
        ).alias(name)
        for name, step in STEP_TYPES.items()
    ]
    return (
        join_skewed(steps, slowest, ["trace_id"])
        .distinct()
        .groupBy(*slowest.columns)
        .agg(*step_totals)
    )


def latency_anomalies(
    spans: DataFrame, threshold: int = 10, min_spans: int = 30
) -> DataFrame:
    """Return spans more than ``threshold`` median absolute deviations (MAD) slower than the median.

    The median and MAD are computed exactly per span name. Names with fewer than ``min_spans`` spans
    or a MAD of zero are skipped.
    """
    durations = checkpoint(
        deduplicate_spans(
            spans.filter(has_valid_duration()), "name", nanos=duration_ns()
        )
    )
    medians = aggregate_with_quantiles(
        durations, ["name"], alias_columns(spans=F.count("*")), "nanos", {"median": 0.5}
    )
    baselines = broadcast_if_small(medians.filter(F.col("spans") >= min_spans))
    residual = F.col("nanos") - F.col("median")
    deviations = join_skewed(durations, baselines, ["name"]).withColumn(
        "deviation", F.abs(residual)
    )
    mad_by_name = aggregate_with_quantiles(
        deviations, ["name"], [], "deviation", {"mad": 0.5}
    )
    return (
        join_skewed(
            deviations,
            broadcast_if_small(mad_by_name.filter(F.col("mad") > 0)),
            ["name"],
        )
        .filter(residual > F.try_multiply("mad", F.lit(threshold)))
        .select(
            *SPAN_KEY,
            "name",
            *alias_columns(
                duration_ms=to_ms("nanos"),
                median_ms=to_ms("median"),
                mad_ms=to_ms("mad"),
            ),
            F.try_divide(residual, "mad").alias("score"),
        )
    )
