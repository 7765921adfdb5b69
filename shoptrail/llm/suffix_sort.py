"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one shard of a suffix array.

Suffixes are bucketed by their first two bytes. Multikey quicksort sorts each bucket to a shallow depth,
and a blind trie sorts each group that is still tied at that depth. All buckets and tries are processed
in lockstep, so every step is a single vectorized operation.
"""

from collections.abc import Iterator

import numpy as np

from shoptrail.llm.arrays import (
    sliding_uint64_keys,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)

_BUCKET_DEPTH = 2
SHALLOW_DEPTH = 18


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the suffixes at ``starts`` by group and then by their first ``depth`` bytes.

    ``depth`` must be at least 8, and every suffix must be at least ``depth`` bytes long. Returns the sorted
    starts and a mask of the suffixes that share their group and first ``depth`` bytes with the previous one.
    """
    words = sliding_uint64_keys(data)
    buckets = groups << 16 | (words[starts] >> 48).view(np.int64)
    order = np.argsort(buckets)
    suffixes = starts[order]
    matches_previous = np.zeros(len(starts), bool)
    shallow_depth = min(SHALLOW_DEPTH, depth)
    range_starts, sizes = _multikey_quicksort(
        words, suffixes, *runs(buckets[order]), shallow_depth
    )

    tied_indices = concat_ranges(range_starts, sizes)
    tied_suffixes = suffixes[tied_indices]
    deep_keys = np.stack(
        [
            words[tied_suffixes + offset]
            for offset in [*range(shallow_depth, depth - 8, 8), depth - 8]
        ]
    )
    ranks = _BlindTries(deep_keys, sizes).ranks()
    order = np.argsort(ranks, kind="stable")
    suffixes[tied_indices] = tied_suffixes[order]
    matches_previous[tied_indices] = ranks[order] != np.arange(len(tied_indices))
    return suffixes, matches_previous


def _multikey_quicksort(
    words: np.ndarray,
    suffixes: np.ndarray,
    range_starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each range of ``suffixes`` in place by its first ``max_depth`` bytes, using 8-byte keys. Return the tied ranges."""
    rng = np.random.default_rng(0)
    pending = suffixes.copy()
    depths = np.full(len(sizes), _BUCKET_DEPTH)
    tied_starts, tied_sizes = [], []
    while True:
        active = (sizes > 1) & (depths < max_depth)
        done = np.flatnonzero(~active & (sizes > 0))
        is_pending = np.repeat(active, sizes)
        suffixes[concat_ranges(range_starts[done], sizes[done])] = pending[~is_pending]
        tied = done[sizes[done] > 1]
        tied_starts.append(range_starts[tied])
        tied_sizes.append(sizes[tied])
        if not active.any():
            return np.concatenate(tied_starts), np.concatenate(tied_sizes)

        active = np.flatnonzero(active)
        pending, range_starts, sizes, depths = (
            pending[is_pending],
            range_starts[active],
            sizes[active],
            depths[active],
        )
        offsets, range_indices = lengths_to_offsets(sizes)[:-1], parent_indices(sizes)
        keys = words[pending + np.minimum(depths, max_depth - 8)[range_indices]]
        pivots = keys[offsets + (rng.random() * sizes).astype(np.int64)][range_indices]
        partitions = [
            np.flatnonzero(mask)
            for mask in (keys < pivots, keys == pivots, keys > pivots)
        ]
        n_less, n_equal, n_greater = (
            np.bincount(range_indices[partition], minlength=len(sizes))
            for partition in partitions
        )
        pending = pending[np.concatenate(partitions)]
        range_starts = np.concatenate(
            [range_starts, range_starts + n_less, range_starts + n_less + n_equal]
        )
        sizes = np.concatenate([n_less, n_equal, n_greater])
        depths = np.concatenate([depths, depths + 8, depths])


class _BlindTries:
    """A binary Patricia trie for each group of keys. Each node stores only the index of its branching bit.

    A lookup tests only those bits, then compares the full key once, against the leaf it reaches. If they
    differ, the first differing bit determines where to insert the key. ``keys`` has one column of 64-bit words
    per key. A slot stores a leaf as its key's index, or an internal node as the bitwise complement of its index.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        n_keys = keys.shape[1]
        self._keys = keys
        self._trie = parent_indices(sizes)
        self._heads = lengths_to_offsets(sizes)[:-1]
        self._slots = np.empty(len(sizes) + 2 * n_keys, np.int64)
        self._slots[: len(sizes)] = self._heads
        self._bits = np.empty(n_keys, np.int64)
        self._nodes = 0
        self._leaf = np.arange(n_keys)
        pending = np.delete(self._leaf, self._heads)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each key's rank: the number of keys before its leaf in a left-to-right traversal of the tries."""
        leaf_counts = np.bincount(self._leaf, minlength=len(self._leaf))
        leaves = np.flatnonzero(leaf_counts)
        ranks = self._heads[self._trie]
        for active, nodes, sides in self._walk(leaves):
            keys = leaves[active]
            left_counts = np.bincount(nodes, leaf_counts[keys] * (1 - sides)).astype(
                np.int64
            )
            ranks[keys] += sides * left_counts[nodes]
        return ranks[self._leaf]

    def _insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys, adding at most one new leaf per slot. Return the keys that must be retried."""
        leaves = self._slots[self._descend(keys)]
        is_equal = np.ones(len(keys), bool)
        for word in self._keys:
            is_equal &= word[keys] == word[leaves]
        self._leaf[keys[is_equal]] = leaves[is_equal]
        keys, leaves = keys[~is_equal], leaves[~is_equal]

        branch_bits = _count_leading_zeros(self._keys[:, keys] ^ self._keys[:, leaves])
        slots, inserted = np.unique(self._descend(keys, branch_bits), return_index=True)
        nodes = self._nodes + np.arange(len(slots))
        self._nodes += len(slots)
        self._bits[nodes] = branch_bits[inserted]
        sides = self._side(keys[inserted], nodes)
        self._slots[self._slot(nodes, sides)] = keys[inserted]
        self._slots[self._slot(nodes, 1 - sides)] = self._slots[slots]
        self._slots[slots] = ~nodes
        return np.delete(keys, inserted)

    def _descend(
        self, keys: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> np.ndarray:
        slots = self._trie[keys]
        for active, nodes, sides in self._walk(keys, bit_limits):
            slots[active] = self._slot(nodes, sides)
        return slots

    def _walk(
        self, keys: np.ndarray, bit_limits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active key indices, their nodes and the branches taken at each level. Keys stop at a leaf or their bit limit."""
        active = np.arange(len(keys))
        slots = self._trie[keys]
        while len(active):
            nodes = ~self._slots[slots]
            continuing = np.flatnonzero(nodes >= 0)
            if bit_limits is not None:
                continuing = continuing[
                    self._bits[nodes[continuing]] < bit_limits[active[continuing]]
                ]
            active = active[continuing]
            nodes = nodes[continuing]
            sides = self._side(keys[active], nodes)
            slots = self._slot(nodes, sides)
            yield active, nodes, sides

    def _side(self, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        word_index, bit_index = np.divmod(self._bits[nodes], 64)
        return self._keys[word_index, keys].view(np.int64) >> (63 - bit_index) & 1

    def _slot(self, nodes: np.ndarray, sides: np.ndarray) -> np.ndarray:
        return len(self._heads) + 2 * nodes + sides


def _count_leading_zeros(columns: np.ndarray) -> np.ndarray:
    """Count the leading zero bits in each column of 64-bit words. Every column must have at least one set bit."""
    word_index = (columns != 0).argmax(axis=0)
    smeared = columns[word_index, np.arange(len(word_index))]
    for shift in (1, 2, 4, 8, 16, 32):
        smeared |= smeared >> shift
    return 64 * word_index + 64 - np.bitwise_count(smeared)
