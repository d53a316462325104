"""Deep-shallow suffix sorting within a single task (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by their first few bytes. Groups that remain tied have long common
prefixes, which quicksort would rescan on every pass. Each such group is sorted with a blind trie instead,
which inspects only the bits at which its members branch. Both phases are vectorized across all groups.
"""

import numpy as np

DIGIT_BYTES = 8
SHALLOW_DIGITS = 2
_DIGIT_BITS = 8 * DIGIT_BYTES
_NO_BIT = np.iinfo(np.int32).max


def compute_suffix_ranks(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket and then by the first ``depth`` bytes.

    Tied suffixes form a contiguous interval of the array and all get its lowest rank.

    Args:
        starts: suffix offsets in ``data``. Each must have ``depth`` bytes remaining, with ``depth`` at least 8.
        buckets: bucket id of each suffix, numbered consecutively from 0.
    """
    digits = np.ndarray(len(data) - DIGIT_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )
    # The last digit overlaps the previous one to avoid reading past the sort depth.
    offsets = np.minimum(np.arange(0, depth, DIGIT_BYTES), depth - DIGIT_BYTES)
    ranks = _multikey_quicksort(digits, starts, buckets, offsets[:SHALLOW_DIGITS])
    is_tie = np.bincount(ranks) > 1
    tied = np.flatnonzero(is_tie[ranks])
    if len(tied) and len(offsets) > SHALLOW_DIGITS:
        groups = (np.cumsum(is_tie) - 1)[ranks[tied]]
        ranks[tied] += _BlindTries(
            digits[starts[tied, None] + offsets[SHALLOW_DIGITS:]], groups
        ).ranks()
    return ranks


def _multikey_quicksort(
    digits: np.ndarray, starts: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Rank suffixes by three-way partitioning; only the partition equal to the pivot advances to the next digit."""
    ranks = np.empty(len(starts), np.int64)
    # Each group pivots on the digit of its last suffix, so shuffle the suffixes to randomize the pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    groups = buckets[active]
    sizes = np.bincount(buckets)
    bounds = np.cumsum(sizes) - sizes
    levels = np.zeros(len(sizes), np.int64)
    while len(active):
        digit = digits[starts[active] + offsets[levels][groups]]
        pivots = np.empty(len(bounds), np.uint64)
        pivots[groups] = digit
        pivot = pivots[groups]
        partitions = 3 * groups + (digit >= pivot) + (digit > pivot)
        sizes = np.bincount(partitions, minlength=3 * len(bounds)).reshape(-1, 3)
        bounds = np.column_stack(
            [bounds, bounds + sizes[:, 0], bounds + sizes[:, 0] + sizes[:, 1]]
        ).ravel()
        levels = np.column_stack([levels, levels + 1, levels]).ravel()
        needs_sort = (sizes.ravel() > 1) & (levels < len(offsets))
        ranks[active] = bounds[partitions]
        remaining = np.flatnonzero(needs_sort[partitions])
        active = active[remaining]
        groups = (np.cumsum(needs_sort) - 1)[partitions[remaining]]
        bounds = bounds[needs_sort]
        levels = levels[needs_sort]
    return ranks


class _BlindTries:
    """One path-compressed binary trie per group of strings, where each string is a row of digits.

    An internal node stores only the bit position where its subtrees differ. A leaf stores one representative
    of its identical strings. Node ``g`` is the root of group ``g``.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray) -> None:
        self.strings, self.groups = strings, groups
        self.size = int(groups.max()) + 1
        self.branch_bit = np.full(2 * len(groups), _NO_BIT)
        self.children = np.zeros((2 * len(groups), 2), np.int64)
        self.member = np.zeros(2 * len(groups), np.int64)
        pending = np.random.default_rng(0).permutation(len(groups))
        self.member[groups[pending]] = pending
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its group by counting the strings to the left of its path."""
        ranks = np.zeros(len(self.groups), np.int64)
        active = np.arange(len(self.groups))
        nodes = self.groups
        while (is_internal := self.branch_bit[nodes] != _NO_BIT).any():
            active = active[is_internal]
            nodes = nodes[is_internal]
            side = self._bit(active, self.branch_bit[nodes])
            ranks[active] += (
                side * np.bincount(nodes[side == 0], minlength=self.size)[nodes]
            )
            nodes = self.children[nodes, side]
        return ranks

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert at most one new leaf above each node and return the indices of the strings to retry.

        Each string follows only the branch bits to a leaf. One comparison with that leaf finds where it diverges.
        """
        leaves = self._descend(pending, np.full(len(pending), _NO_BIT))
        differences = self.strings[pending] ^ self.strings[self.member[leaves]]
        is_new = differences.any(axis=1)
        pending = pending[is_new]
        branch_bits = _first_set_bit(differences[is_new])
        nodes, insert_idx = np.unique(
            self._descend(pending, branch_bits), return_index=True
        )
        moved_nodes = self.size + 2 * np.arange(len(nodes))
        self.size += 2 * len(nodes)
        for column in (self.branch_bit, self.children, self.member):
            column[moved_nodes] = column[nodes]
        side = self._bit(pending[insert_idx], branch_bits[insert_idx])
        self.member[moved_nodes + 1] = pending[insert_idx]
        self.branch_bit[nodes] = branch_bits[insert_idx]
        self.children[nodes, side], self.children[nodes, 1 - side] = (
            moved_nodes + 1,
            moved_nodes,
        )
        return np.delete(pending, insert_idx)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first node on each string's path that is a leaf or branches at or after its bit limit."""
        nodes = self.groups[string_ids]
        active = np.arange(len(string_ids))
        while len(
            active := active[self.branch_bit[nodes[active]] < bit_limits[active]]
        ):
            parents = nodes[active]
            nodes[active] = self.children[
                parents, self._bit(string_ids[active], self.branch_bit[parents])
            ]
        return nodes

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        shifts = (_DIGIT_BITS - 1 - bit_positions % _DIGIT_BITS).astype(np.uint64)
        return (
            self.strings[string_ids, bit_positions // _DIGIT_BITS] >> shifts
            & np.uint64(1)
        ).astype(np.int64)


def _first_set_bit(rows: np.ndarray) -> np.ndarray:
    first_nonzero = (rows != 0).argmax(axis=1)
    mask = rows[np.arange(len(rows)), first_nonzero]
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> np.uint64(shift)
    return (first_nonzero + 1) * _DIGIT_BITS - np.bitwise_count(mask)
