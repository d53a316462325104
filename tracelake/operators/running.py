"""Skew-resistant running aggregates that avoid shuffling all rows of a key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.operators.keyed import union_all


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: str,
    block: Column,
    inclusive: bool,
) -> DataFrame:
    """Add a column ``name`` with the running ``agg_func`` of ``value`` per key.

    Each key is partitioned into blocks of consecutive rows, which are processed independently. Each
    block is seeded with an extra row holding the aggregate of all preceding blocks.

    Args:
        agg_func: an aggregate that can merge its own partial results, such as ``F.sum`` or ``F.max``.
        block: the block number; must be non-decreasing in ``order``.
        inclusive: whether to include the current row and all rows that tie with it.
    """
    data_rows = rows.withColumns(
        {"_block": block, "_value": value, "_is_data": F.lit(True)}
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(preceding_blocks),
                "_is_data": F.lit(False),
            }
        )
        .filter(F.col("_value").isNotNull())
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_data", order)
    running_window = (
        block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        if inclusive
        else block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([data_rows, seed_rows])
        .withColumn(name, agg_func("_value").over(running_window))
        .filter("_is_data")
        .drop("_block", "_value", "_is_data")
    )
