"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np

# The odd number nearest to 2**64 divided by the golden ratio, the usual multiplier for combining hashes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def split_ranges(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size`` elements; return each chunk's range index, start and size."""
    chunk_counts = -(-sizes // max_size)
    range_ids = segment_ids(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * max_size
    return (
        range_ids,
        starts[range_ids] + chunk_offsets,
        np.minimum(sizes[range_ids] - chunk_offsets, max_size),
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last one."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each unsigned 64-bit hash, in ascending order.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of its hash.
    An adaptive sort then fixes the few positions whose order depended on the overwritten bits.
    """
    flat = hashes.ravel()
    index_mask = np.uint64(2 ** hashes.size.bit_length() - 1)
    order = (
        np.sort(flat & ~index_mask | np.arange(len(flat), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_hashes = flat[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = flat[order]
    ranks = np.zeros(len(flat), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_hashes[1:] != sorted_hashes[:-1])
    return ranks.reshape(hashes.shape)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0, and booleans are summed as integers."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=totals.dtype
    )
    return totals


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class ByteReader:
    """Reads up to eight bytes at any offset as a big-endian integer, preserving lexicographic byte order."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._loads = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return self._loads[starts].byteswap() >> np.asarray(64 - 8 * sizes).astype(
            np.uint64
        )
