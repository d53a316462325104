"""Rollups of counters, gauges and histograms across the instances of an agent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_date,
)
from tracelake.functions.values import is_finite, alias_columns, sum_or_zero
from tracelake.operators.quantiles import nearest_rank
from tracelake.operators.running import with_running_aggregate

SERIES_KEY = ("experiment_id", "instance_id", "name")


def counter_increase(metrics: DataFrame) -> DataFrame:
    """Return the hourly increase of cumulative counters.

    A decrease is treated as a counter reset, so the new value is counted in full.
    """
    points = with_running_aggregate(
        _get_finite_points(metrics, "counter"),
        "previous",
        F.max,
        F.struct("time", "value"),
        keys=SERIES_KEY,
        order="time",
        block=period_number("time", 15 * MINUTE),
        inclusive=False,
    )
    value = F.col("value")
    previous = F.col("previous.value")
    is_reset = value < previous
    return points.groupBy(
        "experiment_id", "name", period_start("time", HOUR).alias("hour_start")
    ).agg(
        sum_or_zero(F.when(is_reset, value).otherwise(value - previous)).alias(
            "increase"
        ),
        F.count("*").alias("points"),
        F.count_if(is_reset).alias("resets"),
    )


def gauge_rollup(metrics: DataFrame) -> DataFrame:
    """Return each gauge's hourly min, max and mean, and the sum of the latest value per instance."""
    per_instance = (
        _get_finite_points(metrics, "gauge")
        .groupBy(*SERIES_KEY, period_start("time", HOUR).alias("hour_start"))
        .agg(
            *alias_columns(
                least=F.min("value"),
                greatest=F.max("value"),
                last=F.max_by("value", "time"),
            ),
            *alias_columns(added=F.sum("value"), points=F.count("*")),
        )
    )
    return per_instance.groupBy("experiment_id", "name", "hour_start").agg(
        F.count("*").alias("instances"),
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        (F.sum("added") / F.sum("points")).alias("avg_value"),
        F.sum("last").alias("last_total"),
    )


def histogram_rollup(metrics: DataFrame) -> DataFrame:
    """Merge histograms by day and report the upper bound of the bucket containing the p95.

    Points with different bounds are never merged, and malformed points are dropped.
    """
    is_well_formed = (
        (F.size("bucket_counts") == F.size("bounds") + 1)
        & F.forall("bounds", F.isnotnull)
        & F.forall("bucket_counts", lambda count: count >= 0)
    )
    keys = ["experiment_id", "name", "day", "bounds"]
    buckets = (
        _get_distinct_points(
            metrics.filter(is_well_formed), "histogram", "bounds", "bucket_counts"
        )
        .withColumn("day", utc_date("time"))
        .select(*keys, F.posexplode("bucket_counts").alias("bucket", "count"))
        .groupBy(*keys, "bucket")
        .agg(*alias_columns(points=F.count("*"), count=F.sum("count")))
    )
    window = Window.partitionBy(*keys)
    running_count = F.sum("count").over(window.orderBy("bucket"))
    reaches_p95 = (running_count > 0) & (
        running_count >= nearest_rank(F.sum("count").over(window), 0.95)
    )
    return (
        buckets.withColumn("at_p95", F.when(reaches_p95, F.col("bucket")))
        .groupBy(*keys)
        .agg(
            F.max("points").alias("points"),
            F.sort_array(F.collect_list(F.struct("bucket", "count")))["count"].alias(
                "bucket_counts"
            ),
            F.sum("count").alias("observations"),
            F.get("bounds", F.min("at_p95")).alias("p95_upper_bound"),
        )
    )


def _get_distinct_points(
    metrics: DataFrame, metric_type: str, *columns: str
) -> DataFrame:
    points = metrics.filter(F.col("metric_type") == metric_type)
    return points.select(*SERIES_KEY, "time", *columns).distinct()


def _get_finite_points(metrics: DataFrame, metric_type: str) -> DataFrame:
    return _get_distinct_points(
        metrics.filter(is_finite(F.col("value"))), metric_type, "value"
    )
