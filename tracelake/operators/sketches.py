"""Approximate aggregates using mergeable sketches, whose size does not grow with data volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.conventions import INPUTS, USER_ID
from tracelake.functions.spans import attribute, duration_ns, has_valid_duration
from tracelake.functions.times import to_ms, utc_date
from tracelake.functions.values import alias_columns
from tracelake.operators.latency import PERCENTILES
from tracelake.operators.spans import deduplicate_spans, requests

# 2^14 HyperLogLog registers give a standard error below 1%.
DISTINCT_PRECISION = 14
# This KLL sketch size gives a rank error of about 0.4%.
QUANTILE_SKETCH_SIZE = 800
# A frequent-items sketch with m slots over n rows has a count error of at most this factor * n / m.
FREQUENCY_ERROR_FACTOR = 4
# Merge sketches in two stages so that no task receives one from every partition.
MERGE_GROUPS = 256


def active_users(spans: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return request counts and estimated daily and rolling distinct users per experiment and day.

    Each day's sketch is built once and merged into every trailing window that includes that day.
    """
    user_id = F.col("user_id")
    daily = (
        requests(
            spans, "experiment_id", day=utc_date("time"), user_id=attribute(USER_ID)
        )
        .withColumn("user_hash", F.when(user_id.isNotNull(), F.xxhash64(user_id)))
        .groupBy("experiment_id", "day")
        .agg(
            *alias_columns(
                requests=F.count("*"),
                users=F.hll_sketch_agg("user_hash", DISTINCT_PRECISION),
            )
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy("experiment_id", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("requests"))).alias("requests"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "users_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                f"users_{trailing_days}d"
            ),
        )
        .dropna(subset="requests")
    )


def frequent_requests(
    spans: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return request texts that account for at least ``min_share`` of requests, with estimated counts.

    The count error is at most ``tolerance`` times the total request count. Texts with a share below
    ``min_share - tolerance`` are never reported.
    """
    num_slots = math.ceil(FREQUENCY_ERROR_FACTOR / (tolerance / 2))
    texts = requests(spans, request=attribute(INPUTS)).dropna(subset="request")
    partial_sketches = texts.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(request, {num_slots})").alias("sketch"),
        F.count("*").alias("requests"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would yield one.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_slots})").alias("sketch"),
        F.sum("requests").alias("total_requests"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - tolerance))})"
    )
    estimates = merged.select(
        F.inline(top_k).alias("request", "estimated_count"), "total_requests"
    )
    return estimates.filter(
        F.col("estimated_count")
        >= F.col("total_requests") * (min_share - tolerance / 2)
    )


def daily_latency_sketches(spans: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch, a few kilobytes in size, per span name and day."""
    durations = deduplicate_spans(
        spans.filter(has_valid_duration()),
        span_name=F.col("name"),
        day=utc_date("time"),
        nanos=duration_ns(),
    )
    return durations.groupBy("span_name", "day").agg(
        F.count("*").alias("span_count"),
        F.kll_sketch_agg_bigint("nanos", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def weekly_latency(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly percentiles per span name by merging daily sketches. Weeks start on Monday."""
    weekly = daily_sketches.groupBy(
        "span_name", F.trunc("day", "week").alias("week_start")
    ).agg(
        F.sum("span_count").alias("span_count"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = [
        to_ms(F.kll_sketch_get_quantile_bigint("sketch", F.lit(level))).alias(name)
        for name, level in PERCENTILES.items()
    ]
    return weekly.select("span_name", "week_start", "span_count", *percentiles)
