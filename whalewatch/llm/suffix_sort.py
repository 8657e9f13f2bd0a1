"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied share long
prefixes, where quicksort would be slow, so they are sorted with blind tries instead. Both phases
process all groups in lockstep so that the inner loops run in NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from whalewatch.llm.arrays import lengths_to_bounds

KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 2**20
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 24,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by bucket id, then by their first `depth` bytes.

    Returns the suffix array and a mask marking the adjacent pairs that are in the same bucket and
    share a prefix of `depth` bytes. Every suffix must be at least `depth` bytes long.
    """
    # A fixed-seed permutation randomizes both pivot selection and trie insertion order.
    permutation = np.random.default_rng(0).permutation(len(starts))
    starts = starts[permutation]
    buckets = buckets[permutation]
    shallow_depth = min(shallow_depth, depth) // KEY_BYTES * KEY_BYTES
    ranks, tied = _multikey_quicksort(data, starts, buckets, shallow_depth)
    if len(tied):
        ranks[tied] += _BlindTries(data, starts[tied], ranks[tied], depth).ranks()
    order = np.argsort(ranks)
    return starts[order], np.diff(ranks[order]) == 0


def big_endian_keys(data: np.ndarray) -> np.ndarray:
    """Pack the `KEY_BYTES` bytes at each position into an integer with the same sort order."""
    count = max(len(data) - KEY_BYTES + 1, 0)
    return np.ndarray(count, ">u8", data, strides=(1,)).astype(np.uint64)


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank suffixes by group and first `depth` bytes; return the ranks and the indices of ties.

    Each iteration does a three-way partition of every group around a pivot key. The partition
    equal to the pivot advances to the next key.
    """
    keys = big_endian_keys(data)
    ranks = np.empty(len(starts), np.int64)
    active = np.arange(len(starts))
    sizes = np.bincount(groups)
    group_starts = lengths_to_bounds(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    ties = []
    while True:
        needs_split = (sizes > 1) & (depths < depth)
        is_active = needs_split[groups]
        finished = active[~is_active]
        finished_groups = groups[~is_active]
        ranks[finished] = group_starts[finished_groups]
        ties.append(finished[sizes[finished_groups] > 1])
        if not is_active.any():
            return ranks, np.concatenate(ties)
        active = active[is_active]
        groups = (np.cumsum(needs_split) - 1)[groups[is_active]]
        group_starts = group_starts[needs_split]
        depths = depths[needs_split]

        active_keys = keys[starts[active] + depths[groups]]
        group_pivots = np.empty(len(group_starts), np.uint64)
        group_pivots[groups] = active_keys
        pivots = group_pivots[groups]
        groups = 3 * groups + (active_keys >= pivots) + (active_keys > pivots)
        partition_sizes = np.bincount(groups, minlength=3 * len(group_starts)).reshape(
            -1, 3
        )
        sizes = partition_sizes.ravel()
        group_starts = (
            group_starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        depths = (depths[:, None] + [0, KEY_BYTES, 0]).ravel()


class _BlindTries:
    """One binary trie per group, whose nodes store only the index of the bit they branch on.

    Each slot of `_links` holds a node index or the bitwise complement of a leaf index. Inserting
    suffix `i` creates leaf `i` and node `i`, whose children are in slots `2i` and `2i + 1`. The
    first suffix of a group needs no node, so its slot is reused for the root pointer.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        _, first_suffixes, trie_ids = np.unique(
            groups, return_index=True, return_inverse=True
        )
        self._roots = 2 * first_suffixes
        self._links = np.zeros(2 * len(starts), np.int64)
        self._links[self._roots] = ~first_suffixes
        self._branch_bits = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        pending = np.delete(self._leaf_of, first_suffixes)
        slots = self._roots[trie_ids[pending]]
        while len(pending):
            pending, slots = self._insert(pending, slots)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group, following the leaf order of its trie."""
        links = self._links
        levels = [self._roots]
        while len(nodes := links[levels[-1]][links[levels[-1]] >= 0]):
            levels.append(np.concatenate([2 * nodes, 2 * nodes + 1]))
        leaf_sizes = np.bincount(self._leaf_of, minlength=len(self._starts))
        subtree_sizes = np.zeros_like(links)
        for slots in reversed(levels):
            targets = links[slots]
            subtree_sizes[slots] = np.where(
                targets < 0,
                leaf_sizes[~targets],
                subtree_sizes[2 * targets] + subtree_sizes[2 * targets + 1],
            )
        slot_ranks = np.zeros_like(links)
        leaf_ranks = np.zeros_like(leaf_sizes)
        for slots in levels:
            targets = links[slots]
            leaf_ranks[~targets[targets < 0]] = slot_ranks[slots[targets < 0]]
            left = 2 * targets[targets >= 0]
            slot_ranks[left] = slot_ranks[slots[targets >= 0]]
            slot_ranks[left + 1] = slot_ranks[left] + subtree_sizes[left]
        return leaf_ranks[self._leaf_of]

    def _insert(
        self, suffixes: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert one suffix per edge reached; return the rest and the slots to resume from.

        Each suffix descends to a leaf, testing only the branch bits. One comparison with that leaf
        gives the first differing bit, and a second descent finds the edge that spans this bit.
        """
        total_bits = 8 * self._depth
        leaves = ~self._links[
            self._descend(suffixes, slots, np.full(len(suffixes), total_bits))
        ]
        bits = self._first_difference(suffixes, leaves)
        is_duplicate = bits == total_bits
        self._leaf_of[suffixes[is_duplicate]] = leaves[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        bits = bits[~is_duplicate]
        slots = self._descend(suffixes, slots[~is_duplicate], bits)

        edges, first_indices = np.unique(slots, return_index=True)
        new_nodes = suffixes[first_indices]
        side = self._bit(new_nodes, bits[first_indices])
        self._branch_bits[new_nodes] = bits[first_indices]
        self._links[2 * new_nodes + side] = ~new_nodes
        self._links[2 * new_nodes + 1 - side] = self._links[edges]
        self._links[edges] = new_nodes
        return np.delete(suffixes, first_indices), np.delete(slots, first_indices)

    def _descend(
        self, suffixes: np.ndarray, slots: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Descend from each suffix's slot to a leaf or a node branching at or past its limit."""
        slots = slots.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[slots[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bits[nodes]
            )
        return slots

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) of each pair in bits, capped at the sort depth."""
        prefixes = sliding_window_view(self._data, self._depth)
        lcp_bits = np.empty(len(left), np.int64)
        chunk_size = max(_COMPARISON_BATCH_SIZE // self._depth, 1)
        for offset in range(0, len(left), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            left_starts = self._starts[left[chunk]]
            right_starts = self._starts[right[chunk]]
            byte_index = (prefixes[left_starts] != prefixes[right_starts]).argmax(
                axis=1
            )
            xor = (
                self._data[left_starts + byte_index]
                ^ self._data[right_starts + byte_index]
            )
            lcp_bits[chunk] = np.where(
                xor, 8 * byte_index + _LEADING_ZEROS[xor], 8 * self._depth
            )
        return lcp_bits
