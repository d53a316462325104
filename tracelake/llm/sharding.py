"""Deterministic global shuffle into shards with balanced row counts.

Rows are numbered in id order. A seeded Feistel network permutes the row numbers, and the shard and slot
are the remainder and quotient of dividing the result by the shard count. The permutation is invertible, so
a trainer can compute which document is at any shard and slot without an index.

All rows pass through unchanged, including nulls and duplicates, and empty input produces empty output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.corpus import restore_input_columns, stash_input_columns
from tracelake.llm.sweep import with_prefix_sum
from tracelake.session import checkpoint_as_table

ROUNDS = 8
# Always enough for up to 1,024 rows. Above that, each step is out of range with probability below 1/16.
MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``.

    The network's domain size is ``size`` rounded up to a perfect square. Out-of-range results are
    permuted again until they are back in range (cycle walking).
    """

    size: int
    seed: int

    def forward(self, index: Column) -> Column:
        """Return the permuted position of ``index``."""
        return self._walk(
            index, lambda value: self._network(value, list(range(ROUNDS)), 1)
        )

    def backward(self, position: Column) -> Column:
        """Return the original index that maps to ``position``."""
        return self._walk(
            position, lambda value: self._network(value, list(range(ROUNDS))[::-1], -1)
        )

    def _network(self, value: Column, round_keys: list[int], sign: int) -> Column:
        radix = math.isqrt(max(self.size, 1) - 1) + 1

        def apply_round(halves: Column, key: Column) -> Column:
            round_hash = F.pmod(
                F.xxhash64(F.lit(self.seed).cast("bigint"), key, halves[1]), radix
            )
            return F.array(halves[1], F.pmod(halves[0] + sign * round_hash, radix))

        halves = F.array(_integer_divide(value, radix), value % radix)
        return F.aggregate(
            F.lit(round_keys), halves, apply_round, lambda acc: acc[1] * radix + acc[0]
        )

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)),
            permute(value.cast("bigint")),
            lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            lambda acc: F.when(acc < self.size, acc).otherwise(
                F.raise_error("The cycle walk did not end.")
            ),
        )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, each numbered consecutively from 0.

    Shard row counts differ by at most one. Null ids are numbered first, and ties on id are broken
    by a hash of the row's content. Duplicate rows each get their own slot.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    # Duplicates are interchangeable. The source partition id only spreads large groups across range partitions.
    df = stash_input_columns(
        docs, id=F.col("doc_id"), content=row_hash, origin=F.spark_partition_id()
    )
    numbered = with_prefix_sum(
        df, ["id", "content", "origin"], F.lit(1), checkpoint_as_table
    )
    permutation = FeistelPermutation(numbered.count(), seed)
    position = F.col("position")
    return restore_input_columns(
        numbered.withColumn("position", permutation.forward(F.col("before"))),
        row_number=F.col("before"),
        shard=(position % shards).cast("int"),
        slot=_integer_divide(position, shards),
    )


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that ``assign_shards`` maps to a shard and slot, given ``rows`` total rows."""
    return FeistelPermutation(rows, seed).backward(slot * shards + shard)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
