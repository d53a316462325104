"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (free space) in open sequences, by
descending size. In that order, assignment reduces to bracket matching: a piece goes into the nearest
preceding free gap, which is the smallest one it fits. A prefix sum gives each row its nesting depth. When
pieces compete for a gap, the first by rank gets that gap's depth, and each subsequent piece moves out one
level to the next larger gap. Matched gaps shrink, and unmatched pieces carry over to the next superstep.

Each superstep places about half of the pending pieces. Only counts by size are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.corpus import restore_input_columns, stash_input_columns
from tracelake.llm.expressions import indices
from tracelake.llm.sweep import with_prefix_sum
from tracelake.operators.keyed import union_all
from tracelake.session import Materializer, checkpoint_as_table, work_tables

# Row types in the packing state. For equal sizes, gaps sort before pieces.
GAP, PIECE, PLACED = range(3)
_KIND, _SIZE = "kind", "size"


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows of ``doc_id``, ``piece``, ``length``.

    Ties on length are broken by a hash of ``doc_id`` and ``piece``. Duplicates on all three columns,
    including rows with null ids, are interchangeable and each get their own placement.

    Raises:
        ValueError: if a length is not between 1 and ``capacity``.
    """
    checkpointed_df = checkpoint_as_table(
        stash_input_columns(
            pieces_df,
            id=F.monotonically_increasing_id(),
            size=F.coalesce("length", F.lit(0)).cast("bigint"),
            rank=F.xxhash64("doc_id", "piece"),
        )
    )
    with work_tables(pieces_df.sparkSession) as materialize:
        placements_df = _compute_placements(
            checkpointed_df.select("id", _SIZE, "rank", F.lit(PIECE).alias(_KIND)),
            capacity,
            materialize,
        )
    return restore_input_columns(
        checkpointed_df.join(placements_df, "id"), "sequence_id", "offset"
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and each piece's start offset."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


@dataclass(frozen=True)
class _Census:
    """Size histograms of the gaps and pending pieces."""

    gaps: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, state_df: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        valid_size = F.when(F.col(_SIZE).between(1, capacity), F.col(_SIZE))
        for kind, size, count in state_df.groupBy(_KIND, valid_size).count().collect():
            if size is None:
                raise ValueError(
                    f"{count} pieces have a length that is not between 1 and {capacity}."
                )
            counts[kind, size] = count
        return cls(counts[GAP], counts[PIECE])

    @property
    def waiting_sizes(self) -> list[int]:
        return np.flatnonzero(self.pieces).tolist()

    def sequences_lacking(self) -> int:
        """Return a lower bound on the extra sequences needed, from token totals and counts of larger pieces."""
        sizes = np.arange(len(self.gaps))
        capacity = len(self.gaps) - 1
        cumulative_pieces, cumulative_gaps, excess_tokens = (
            np.cumsum(counts[::-1])[::-1]
            for counts in (self.pieces, self.gaps, sizes * (self.pieces - self.gaps))
        )
        shortfalls = [(excess_tokens.max(), capacity)] + [
            (
                cumulative_pieces[size] - cumulative_gaps[size::size].sum(),
                capacity // size,
            )
            for size in self.waiting_sizes
        ]
        return int(
            max(
                0,
                *(
                    -(-shortfall // per_sequence)
                    for shortfall, per_sequence in shortfalls
                ),
            )
        )


def _compute_placements(
    state_df: DataFrame, capacity: int, materialize: Materializer
) -> DataFrame:
    spark, num_sequences = state_df.sparkSession, 0
    placement_dfs = [
        spark.createDataFrame([], "id bigint, sequence_id bigint, offset bigint").limit(
            0
        )
    ]
    while sizes := (histogram := _Census.of(state_df, capacity)).waiting_sizes:
        first_new_id = num_sequences
        num_sequences = num_sequences + histogram.sequences_lacking()
        new_gaps_df = spark.range(first_new_id, num_sequences).withColumns(
            {_KIND: F.lit(GAP), _SIZE: F.lit(capacity)}
        )
        usable_df = union_all([state_df, new_gaps_df]).filter(F.col(_SIZE) >= sizes[0])
        result_df = materialize(
            _apply_placements(
                _match_pieces_to_gaps(_split_gaps(usable_df, sizes[-1]), materialize),
                capacity,
            )
        )
        placement_dfs.append(
            result_df.filter(F.col(_KIND) == PLACED).select(
                "id", "sequence_id", "offset"
            )
        )
        state_df = result_df.filter(F.col(_KIND) != PLACED).select(
            "id", _KIND, _SIZE, "rank"
        )
    return checkpoint_as_table(union_all(placement_dfs))


def _split_gaps(state_df: DataFrame, max_piece_size: int) -> DataFrame:
    """Split gaps that can hold several of the largest pieces, so they can be filled in one superstep."""
    size, part = F.col(_SIZE), F.col("part")
    num_parts = F.greatest(F.floor(size / max_piece_size), F.lit(1))
    return state_df.withColumn("part", F.explode(indices(num_parts))).select(
        "id",
        _KIND,
        F.when(part == 0, size - (num_parts - 1) * max_piece_size)
        .otherwise(max_piece_size)
        .alias(_SIZE),
        F.when(F.col(_KIND) == PIECE, F.col("rank")).otherwise(size).alias("rank"),
        size.alias("whole"),
    )


def _match_pieces_to_gaps(
    candidates_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each gap with its matched ``piece``, if any, along with the unmatched pieces."""
    is_gap = F.col(_KIND) == GAP
    sort_keys = [F.desc(_SIZE), _KIND]
    prefix_sum_df = with_prefix_sum(
        candidates_df,
        [*sort_keys, "rank", "id"],
        F.when(is_gap, 1).otherwise(-1),
        materialize,
        [_SIZE, _KIND],
    )
    # Gaps and pieces alternate within a depth, so each window partition has at most two rows per size.
    depth_window = Window.partitionBy("depth").orderBy(*sort_keys)
    return (
        prefix_sum_df.withColumn("depth", F.col("before") + is_gap.cast("int"))
        .withColumns(
            {
                "piece": F.when(
                    is_gap, F.lead(F.struct(_SIZE, "rank", "id")).over(depth_window)
                ),
                "found_gap": F.lag(_KIND).over(depth_window).isNotNull(),
            }
        )
        .filter(is_gap | ~F.col("found_gap"))
    )


def _apply_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: remaining gaps, pending pieces and one row per newly placed piece."""
    sequence_window = Window.partitionBy(_KIND, "id").orderBy(F.desc("piece"))
    used_tokens = F.coalesce(F.sum("piece.size").over(sequence_window), F.lit(0))
    df = matched_df.withColumns(
        {
            "left": F.col("whole") - used_tokens,
            "is_last": F.lead("id").over(sequence_window).isNull(),
        }
    )
    null_bigint = F.lit(None).cast("bigint")
    offset = capacity - F.col("left") - F.col("piece.size")
    placed = F.struct(
        "piece.id", F.lit(PLACED), "piece.size", null_bigint, "id", offset
    )
    remaining = F.struct("id", _KIND, "left", "rank", null_bigint, null_bigint)
    schema = "struct<id:bigint, kind:int, size:bigint, rank:bigint, sequence_id:bigint, offset:bigint>"
    output_rows = F.array(
        placed.cast(schema), F.when(F.col("is_last"), remaining.cast(schema))
    )
    return df.select(F.inline(output_rows)).filter(F.col(_SIZE) > 0)
