"""Vectorised deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort down to a shallow depth.
Groups that are still tied have long common prefixes. Each is inserted into a blind trie, which stores only the
positions where its members differ, and is sorted by traversing the leaves from left to right.
"""

from __future__ import annotations

import numpy as np

from penstock.llm.arrays import (
    ByteReader,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)

_BUCKET_BYTES = 2


class Suffixes:
    """Suffixes of ``data``, identified by start offset and compared on their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long.
    """

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self._data = data
        self._reader = ByteReader(data)
        self._depth = depth

    def sort(self, starts: np.ndarray, shallow_depth: int = 18) -> np.ndarray:
        """Return the suffix array: ``starts`` sorted lexicographically by suffix."""
        shallow_depth = min(shallow_depth, self._depth)
        buckets = self._reader.read(starts, min(_BUCKET_BYTES, shallow_depth)).astype(
            np.uint16
        )
        bucket_order = np.argsort(buckets, kind="stable")
        suffix_array = starts[bucket_order]
        offsets = run_offsets(buckets[bucket_order])
        group_starts, sizes = _drop_singleton_groups(offsets[:-1], np.diff(offsets))
        for depth in range(_BUCKET_BYTES, shallow_depth, 8):
            group_starts, sizes = self._quicksort(
                suffix_array, group_starts, sizes, depth, min(8, shallow_depth - depth)
            )
        tied_idx = concat_ranges(group_starts, sizes)
        suffix_array[tied_idx] = self._order_by_blind_tries(
            suffix_array[tied_idx], sizes, shallow_depth
        )
        return suffix_array

    def common_prefixes(self, suffix_array: np.ndarray) -> np.ndarray:
        """Return the LCP array: the longest common prefix length, in bytes, of each pair of adjacent suffixes."""
        return self._first_differing_bit(suffix_array[:-1], suffix_array[1:], 0) // 8

    def _quicksort(
        self,
        suffix_array: np.ndarray,
        group_starts: np.ndarray,
        sizes: np.ndarray,
        depth: int,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort groups of ``suffix_array`` in place by ``width`` bytes at ``depth`` (one multikey quicksort pass).

        Each iteration partitions every group three ways around a random pivot. The smaller and larger partitions
        are split again on this key; the equal partitions are returned, to be sorted on the next key.
        """
        suffixes = suffix_array[concat_ranges(group_starts, sizes)]
        rng = np.random.default_rng(depth)
        keys = self._reader.read(suffixes + depth, width)
        equal_starts = [group_starts[:0]]
        equal_sizes = [sizes[:0]]
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            pivots = np.repeat(
                keys[offsets[:-1] + (rng.random(len(sizes)) * sizes).astype(np.int64)],
                sizes,
            )
            is_smaller = keys < pivots
            is_larger = keys > pivots
            n_smaller = segment_sums(is_smaller, offsets)
            n_larger = segment_sums(is_larger, offsets)
            equal_starts.append(group_starts + n_smaller)
            equal_sizes.append(sizes - n_smaller - n_larger)
            suffix_array[concat_ranges(equal_starts[-1], equal_sizes[-1])] = suffixes[
                np.flatnonzero(keys == pivots)
            ]

            remaining = np.concatenate(
                [np.flatnonzero(is_smaller), np.flatnonzero(is_larger)]
            )
            suffixes = suffixes[remaining]
            keys = keys[remaining]
            group_starts = np.concatenate(
                [group_starts, group_starts + sizes - n_larger]
            )
            sizes = np.concatenate([n_smaller, n_larger])
            non_empty = np.flatnonzero(sizes > 0)
            group_starts = group_starts[non_empty]
            sizes = sizes[non_empty]
        return _drop_singleton_groups(
            np.concatenate(equal_starts), np.concatenate(equal_sizes)
        )

    def _order_by_blind_tries(
        self, suffixes: np.ndarray, sizes: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Sort consecutive groups of ``suffixes`` whose members share their first ``prefix_len`` bytes.

        All tries are built together. Each iteration compares every pending suffix with the leaf it has reached.
        Equal suffixes are assigned to that leaf. Otherwise the earliest differing bit at the leaf becomes a new
        branch, and the remaining suffixes descend through it by testing only that bit.
        """
        tries = _PatriciaTries(sizes)
        leaf_ids = np.arange(len(suffixes))
        pending = concat_ranges(sizes_to_offsets(sizes)[:-1] + 1, sizes - 1)
        edges = segment_ids(sizes - 1)
        while len(pending):
            leaves = tries.leaf[edges]
            bits = self._first_differing_bit(
                suffixes[pending], suffixes[leaves], prefix_len
            )
            differs = bits < 8 * self._depth
            leaf_ids[pending[~differs]] = leaves[~differs]
            pending = pending[differs]
            edges = edges[differs]
            bits = bits[differs]

            edge_order = np.argsort(edges * 8 * self._depth + bits)
            first = edge_order[run_offsets(edges[edge_order])[:-1]]
            tries.branch(
                edges[first],
                bits[first],
                pending[first],
                self._bit(suffixes[pending[first]], bits[first]),
            )
            pending = np.delete(pending, first)
            edges = np.delete(edges, first)
            edges = tries.left[edges] + self._bit(suffixes[pending], tries.bit[edges])
        return suffixes[np.argsort(tries.leaf_ranks()[leaf_ids])]

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self._data[suffixes + bits // 8] >> (7 - bits % 8)) & 1

    def _first_differing_bit(
        self, left: np.ndarray, right: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return each pair's first differing bit as an offset from the suffix start, or ``8 * depth`` if equal."""
        bits = np.full(len(left), 8 * self._depth)
        tied_idx = np.arange(len(left))
        for depth in range(prefix_len, self._depth, 8):
            width = min(8, self._depth - depth)
            xor = self._reader.read(left[tied_idx] + depth, width) ^ self._reader.read(
                right[tied_idx] + depth, width
            )
            # Clear the bit below the highest set bit so that the conversion to float cannot round up.
            bit_length = np.frexp((xor & ~(xor >> np.uint64(1))).astype(np.float64))[1]
            bits[tied_idx] = 8 * (depth + width) - bit_length
            tied_idx = tied_idx[xor == 0]
        return bits


class _PatriciaTries:
    """One binary Patricia trie per group, stored in shared arrays indexed by edge.

    Edge ``g`` points to the root of group ``g``. An edge points to either a ``leaf`` or a branch that tests
    one ``bit`` and has child edges ``left`` and ``left + 1``. No other suffix data is stored.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        self._offsets = sizes_to_offsets(sizes)
        self._edges = len(sizes)
        self.leaf, self.bit, self.left = np.full((3, 2 * self._offsets[-1]), -1)
        self.leaf[: len(sizes)] = self._offsets[:-1]
        self._levels: list[np.ndarray] = []

    def branch(
        self,
        edges: np.ndarray,
        bits: np.ndarray,
        new_leaves: np.ndarray,
        sides: np.ndarray,
    ) -> None:
        """Replace each edge's leaf with a branch, with the new leaf on the given side and the old one as its sibling."""
        left = self._edges + 2 * np.arange(len(edges))
        self.leaf[left + sides], self.leaf[left + 1 - sides] = (
            new_leaves,
            self.leaf[edges],
        )
        self.leaf[edges], self.bit[edges], self.left[edges] = -1, bits, left
        self._edges += 2 * len(edges)
        self._levels.append(edges)

    def leaf_ranks(self) -> np.ndarray:
        """Return each leaf's sort rank, ordered by group and then from left to right."""
        leaf_counts = np.ones(self._edges, np.int64)
        for edges in reversed(self._levels):
            leaf_counts[edges] = (
                leaf_counts[self.left[edges]] + leaf_counts[self.left[edges] + 1]
            )
        first_rank = np.zeros(self._edges, np.int64)
        first_rank[: len(self._offsets) - 1] = self._offsets[:-1]
        for edges in self._levels:
            left = self.left[edges]
            first_rank[left], first_rank[left + 1] = (
                first_rank[edges],
                first_rank[edges] + leaf_counts[left],
            )
        ranks = np.zeros(self._offsets[-1], np.int64)
        leaf_edges = np.flatnonzero(self.leaf >= 0)
        ranks[self.leaf[leaf_edges]] = first_rank[leaf_edges]
        return ranks


def _drop_singleton_groups(
    group_starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return group_starts[sizes > 1], sizes[sizes > 1]
