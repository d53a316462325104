"""Compute prefix sums over a globally ordered table without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import Materializer


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    step: Column,
    materialize: Materializer,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition and sort the rows, then add ``before``, the sum of ``step`` over all preceding rows.

    The sorted partitions are materialized so that row positions stay stable. Each row's prefix sum is
    the total of all preceding groups plus ``step`` times the row's offset within its own group.

    Args:
        group_by: leading ``order_by`` columns that determine ``step``; empty if it is constant. There is one
            group per partition and distinct value of these columns, so the caller must bound their cardinality.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    group_totals = indexed_df.groupBy("_range", *group_by).agg(
        F.min("_place").alias("_first"), F.sum(step).alias("_total")
    )
    preceding_total = F.sum("_total").over(Window.orderBy("_first")) - F.col("_total")
    group_totals = group_totals.select(
        "_range", *group_by, "_first", preceding_total.alias("before")
    )
    return (
        indexed_df.join(F.broadcast(group_totals), ["_range", *group_by])
        .withColumn(
            "before", F.col("before") + (F.col("_place") - F.col("_first")) * step
        )
        .drop("_range", "_place", "_first")
    )
