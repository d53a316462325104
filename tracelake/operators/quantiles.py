"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.keyed import join_skewed

SKETCH_ACCURACY = 10_000


def nearest_rank(count: Column, quantile: float) -> Column:
    """Compute ``ceil(quantile * count)`` using decimals to avoid floating-point error."""
    return F.ceil(count * F.lit(Decimal(str(quantile))))


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return ``df.groupBy(keys).agg(aggregates)`` plus a column per named quantile of ``value_col``.

    Uses the nearest-rank method: quantile p of n non-null values is the ceil(p * n)-th smallest, or
    null if n is 0.

    The first pass uses a mergeable sketch to find an interval containing each quantile, based on its
    guaranteed rank error of ``1 / accuracy``. The second pass clamps values outside these intervals
    to an interval bound, which preserves the quantiles, and counts each distinct value. Only those
    counts are sorted, so a task handles a few ten-thousandths of a group for any distribution.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    levels = sorted(set(quantiles.values()))
    margin = 2 / accuracy
    bounds = [
        bound for p in levels for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    estimates = keyed.groupBy("_group").agg(
        F.percentile_approx(value_col, bounds, accuracy).alias("_edges"),
        F.struct(*aggregates).alias("_plain"),
    )
    agg_names = estimates.schema["_plain"].dataType.names
    value_counts = (
        join_skewed(keyed.select("_group", value_col), estimates, ["_group"], "left")
        .groupBy(
            "_group", _clamp_to_brackets(F.col(value_col), len(levels)).alias("_value")
        )
        .agg(
            F.count(value_col).alias("_count"),
            *[F.first(f"_plain.{name}").alias(name) for name in agg_names],
        )
    )

    window = Window.partitionBy("_group")
    ranked = value_counts.withColumns(
        {
            "_size": F.sum("_count").over(window),
            "_rank": F.sum("_count").over(window.orderBy("_value")),
        }
    )

    def compute_quantile(p: float) -> Column:
        return F.min(
            F.when(F.col("_rank") >= nearest_rank(F.col("_size"), p), F.col("_value"))
        )

    quantile_cols = [compute_quantile(p).alias(name) for name, p in quantiles.items()]
    result = ranked.groupBy("_group").agg(
        *[F.first(name).alias(name) for name in agg_names], *quantile_cols
    )
    return result.select("_group.*", *result.columns[1:])


def _clamp_to_brackets(value: Column, num_intervals: int) -> Column:
    """Clamp an out-of-range value up to the next interval, or down to the last if it exceeds them all."""
    bounds = F.col("_edges")
    clamped = [
        F.when(value <= bounds[2 * index + 1], F.greatest(value, bounds[2 * index]))
        for index in range(num_intervals)
    ]
    return F.coalesce(*clamped, bounds[2 * num_intervals - 1])
