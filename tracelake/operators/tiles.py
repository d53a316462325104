"""All-pairs search between queries and items with the same key, split into tasks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tracelake.operators.keyed import broadcast_if_fits, join_skewed
from tracelake.session import checkpoint


def search_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    key: str,
    tile_size: int,
    search_func: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: pa.Schema,
) -> DataFrame:
    """Apply ``search_func`` per key to tiles of about ``tile_size`` queries and ``tile_size`` items.

    The two sides are hashed into buckets on their ``query`` and ``item`` columns. Each row is replicated
    once per bucket of the other side, so a small key fits in one tile and a hot key spans many tasks.
    """
    tagged_keys = queries.select(key, F.lit(True).alias("is_query")).union(
        items.select(key, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_query") / tile_size).alias("query_strips"),
        F.ceil(F.count_if(~F.col("is_query")) / tile_size).alias("item_strips"),
    )
    hot_keys = checkpoint(
        bucket_counts.where(F.greatest("query_strips", "item_strips") > 1)
    )
    # If there are no hot keys, limit(0) lets the optimiser eliminate the joins below.
    hot_keys = hot_keys.limit(0) if hot_keys.isEmpty() else broadcast_if_fits(hot_keys)

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_replicas = (
            F.greatest(f"{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        bucket_cols = {
            f"{this_side}_strip": F.pmod(F.xxhash64(this_side), num_buckets),
            f"{other_side}_strip": F.explode(F.sequence(F.lit(0), num_replicas - 1)),
        }
        tiled = join_skewed(df, hot_keys, [key], "left").withColumns(bucket_cols)
        # Alias the columns to avoid ambiguous references when both sides derive from the same table.
        columns = [F.col(name).alias(name) for name in df.columns]
        return tiled.select(
            F.struct(key, "query_strip", "item_strip").alias("tile"), *columns
        )

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        has_both_sides = tile_queries.num_rows and tile_items.num_rows
        return (
            search_func(tile_queries, tile_items)
            if has_both_sides
            else output_schema.empty_table()
        )

    return (
        assign_tiles(queries, "query", "item")
        .groupBy("tile")
        .cogroup(assign_tiles(items, "item", "query").groupBy("tile"))
        .applyInArrow(search_tile, from_arrow_schema(output_schema))
    )
