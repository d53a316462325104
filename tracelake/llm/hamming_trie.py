"""Connect 64-bit keys within a small Hamming distance using a self-join on their binary trie.

The traversal starts with the root paired with itself and descends both nodes of a pair together, tracking
the Hamming distance between their paths. A pair is pruned as soon as that distance exceeds the budget for
its depth. Spark traverses the upper levels, with one row per key per surviving pair, until every pair fits
in a task regardless of key skew. The lower levels are traversed locally within that task.

Allowing the full budget at the root would leave thousands of candidate pairs per key. Instead, the bits
are split into three blocks and the trie is traversed once starting from each, with the budget growing by a
third per block. No edge is missed: by the cycle lemma, any allowed difference stays within these partial
budgets for at least one rotation (Qin and Xiao, "Pigeonring", 2018).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.keyed import broadcast_if_fits, join_skewed, union_all
from tracelake.session import Materializer

BITS = 64
BLOCK_STARTS = (0, 21, 42)
LEVELS_PER_PASS = 4
MAX_KEYS_PER_TASK = 100_000
MAX_PAIRS_PER_STEP = 1 << 15

# A node pair is identified by its trie's rotation, the path to the first node, and the XOR of both paths.
_NODE_PAIR_COLUMNS = ["rotation", "path", "difference"]


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    def at(self, rotation: int, depth: int) -> int:
        """Return how many of the first ``depth`` bits may differ in the trie that starts at bit ``rotation``."""
        blocks_entered = sum(
            (start - rotation) % BITS < depth for start in BLOCK_STARTS
        )
        return blocks_entered * self.max_distance // len(BLOCK_STARTS)


def find_spanning_edges(
    keys: DataFrame,
    max_distance: int,
    materialize: Materializer,
    max_keys_per_task: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    Each task returns a spanning forest rather than every pair, so it emits at most one row per key even
    for a dense cluster.

    Args:
        keys: a single bigint column of distinct values.
    """
    budget = _DistanceBudget(max_distance)
    key = F.col(keys.columns[0])
    rotated_keys = [
        F.struct(F.lit(start).alias("rotation"), _rotate_left(key, start).alias("key"))
        for start in BLOCK_STARTS
    ]
    frontier = keys.select(
        F.inline(F.array(*rotated_keys)), F.lit(0).cast("bigint").alias("difference")
    )
    edge_dfs = []
    for depth in range(LEVELS_PER_PASS, BITS + 1, LEVELS_PER_PASS):
        pair_keys = _descend(frontier, depth, budget)
        pair_sizes = pair_keys.groupBy(*_NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"), F.count_if("in_first").alias("first")
        )
        oversized_pairs = materialize(
            pair_sizes.filter(F.col("size") > max(max_keys_per_task, 2))
        )
        if oversized_pairs.isEmpty():
            edge_dfs.append(_search_node_pairs(pair_keys, depth, budget))
            break
        pair_keys = join_skewed(
            pair_keys, broadcast_if_fits(oversized_pairs), _NODE_PAIR_COLUMNS, "left"
        )
        edge_dfs.append(
            _search_node_pairs(pair_keys.filter(F.col("size").isNull()), depth, budget)
        )
        both_nodes_exist = (F.col("difference") == 0) | F.col("first").between(
            1, F.col("size") - 1
        )
        frontier = materialize(
            pair_keys.filter(F.col("size").isNotNull() & both_nodes_exist).select(
                *frontier.columns
            )
        )
    return union_all(edge_dfs)


def _rotate_left(key: Column, bits: int) -> Column:
    return (
        F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(key, BITS - bits))
        if bits
        else key
    )


def _descend(frontier: DataFrame, depth: int, budget: _DistanceBudget) -> DataFrame:
    """Advance each key to ``depth``, emitting a row for every pair within budget that includes its node."""
    suffix_mask = F.explode(F.lit(list(range(1 << LEVELS_PER_PASS))))
    difference = F.shiftleft("difference", LEVELS_PER_PASS).bitwiseOR(F.col("further"))
    budget_by_rotation = F.create_map(
        *[F.lit(x) for start in BLOCK_STARTS for x in (start, budget.at(start, depth))]
    )
    key_path = F.shiftrightunsigned("key", BITS - depth)
    paired_path = key_path.bitwiseXOR(F.col("difference"))
    return (
        frontier.withColumn("further", suffix_mask)
        .select("rotation", "key", difference.alias("difference"))
        .filter(F.bit_count("difference") <= budget_by_rotation[F.col("rotation")])
        .withColumns(
            {
                "path": F.least(key_path, paired_path),
                "in_first": key_path <= paired_path,
            }
        )
    )


def _search_node_pairs(
    pair_keys: DataFrame, depth: int, budget: _DistanceBudget
) -> DataFrame:
    def find_edges(group: pa.Table) -> pa.Table:
        rotation = group["rotation"][0].as_py()
        difference = group["difference"][0].as_py()
        keys = np.sort(group["key"].to_numpy().view(np.uint64))
        budgets = [budget.at(rotation, level) for level in range(BITS + 1)]
        roots = _traverse_node_pair(
            keys, depth, (difference % (1 << BITS)).bit_count(), budgets
        )
        if rotation:
            keys = keys >> np.uint64(rotation) | keys << np.uint64(BITS - rotation)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        return pa.table(
            {
                "a": keys[non_roots].view(np.int64),
                "b": keys[roots[non_roots]].view(np.int64),
            }
        )

    return (
        pair_keys.select(*_NODE_PAIR_COLUMNS, "key")
        .groupBy(*_NODE_PAIR_COLUMNS)
        .applyInArrow(find_edges, "a bigint, b bigint")
    )


def _traverse_node_pair(
    keys: np.ndarray, depth: int, distance: int, budgets: list[int]
) -> np.ndarray:
    """Return the lowest index in each key's connected component, given the sorted keys of one node pair.

    A node is an index range into the keys. Pairs are processed in batches, depth-first to bound memory.
    """
    n_keys, roots = len(keys), np.arange(len(keys))
    paths = keys >> np.uint64(BITS - depth)
    split = int(np.searchsorted(paths, paths[0], "right"))
    if distance and split == n_keys:
        return roots
    bit_prefix_sums: dict[int, np.ndarray] = {}
    initial_pair = (
        [0, split, split, n_keys, distance] if distance else [0, n_keys, 0, n_keys, 0]
    )
    stack = [(depth, np.array(initial_pair, np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a = a_start[is_leaf_pair]
        b = b_start[is_leaf_pair]
        within_distance = np.bitwise_count(keys[a] ^ keys[b]) <= budgets[BITS]
        roots = _union_components(roots, a[within_distance], b[within_distance])
        if is_leaf_pair.all():
            continue
        if depth not in bit_prefix_sums:
            bit = keys >> np.uint64(BITS - 1 - depth) & np.uint64(1)
            bit_prefix_sums[depth] = np.concatenate(
                [[0], np.cumsum(bit, dtype=np.int32)], dtype=np.int32
            )
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], bit_prefix_sums[depth], budgets[depth + 1]
        )
        for offset in range(0, children.shape[1], MAX_PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, offset : offset + MAX_PAIRS_PER_STEP]))
    return roots


def _expand_child_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    """Return the pairs of non-empty child nodes that are within budget, deduplicating symmetric pairs."""
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = a_end - (bit_prefix_sums[a_end] - bit_prefix_sums[a_start])
    b_split = b_end - (bit_prefix_sums[b_end] - bit_prefix_sums[b_start])
    mirrored_distances = np.where(a_start == b_start, budget, distances) + 1
    candidates = [
        (a_start, a_split, b_start, b_split, distances),
        (a_split, a_end, b_split, b_end, distances),
        (a_start, a_split, b_split, b_end, distances + 1),
        (a_split, a_end, b_start, b_split, mirrored_distances),
    ]
    children = np.hstack([np.stack(candidate) for candidate in candidates])
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= budget),
    ]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each ``a``, ``b`` pair and return the path-compressed union-find array."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
