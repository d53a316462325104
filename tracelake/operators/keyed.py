"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.values import sum_or_zero
from tracelake.session import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64
NUM_SALT_BUCKETS = 4_096


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides were shuffled specifically for this join and
    no downstream operator relies on their partitioning. An input just aggregated by the join key
    silently disables this optimization. Adding the key's hash to the join keys re-enables it.
    """
    key_hash = F.xxhash64(*on)
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, [*on, "_route"], how).drop("_route")


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, *, spread_by: str
) -> DataFrame:
    """Perform a salted inner or left join for rows with known key skew.

    Rows are assigned to salt buckets by a hash of ``spread_by``. Each lookup row is replicated only
    to the buckets that occur for its key, which avoids unnecessary copies of rare keys.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and return whether their estimated size is within the broadcast limit."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return rows.agg(sum_or_zero(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_fits(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, to avoid a shuffle."""
    return F.broadcast(stored) if fits_broadcast(stored) else stored


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Like ``broadcast_if_fits``, but checkpoint first to avoid computing the rows twice."""
    return broadcast_if_fits(checkpoint(rows))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    first_row = F.min_by(_non_key_struct(rows, keys), F.struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("_row")).select(*keys, "_row.*")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    last_row = F.max_by(_non_key_struct(rows, keys), F.struct(*order))
    return rows.groupBy(*keys).agg(last_row.alias("_row")).select(*keys, "_row.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with their ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in rows.columns if name not in keys])
