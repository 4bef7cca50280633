"""Exact substring deduplication: remove passages found in an earlier document, using sharded suffix arrays.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash of its substrings
of half that length, so equal windows have equal anchors, and adjacent windows usually do too.

1. Anchors are counted across the corpus. Windows whose anchor occurs only once cannot be duplicates.
2. The remaining windows are sharded by anchor, with adjacent windows grouped into one *excerpt*. Windows with a hot
   (very frequent) anchor are routed individually by their own hash, so common phrases cannot skew a shard.
3. Each shard builds a suffix array of its candidate duplicates. A run whose common prefixes reach the minimum
   length holds identical windows, and the smallest document id in the run is the first occurrence.
4. Each block of documents receives one bit per window, set if an earlier document has it, and removes those windows.

Hashes only determine where bytes are compared, never whether they are equal, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, StructType

from penstock.llm.arrays import (
    GOLDEN_RATIO_64,
    split_ranges,
    dense_rank_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64_mix,
    segment_sums,
)
from penstock.llm.blocks import Blocks
from penstock.llm.suffix_sort import Suffixes
from penstock.llm.texts import Texts, row_struct_without_text, with_text_restored
from penstock.schemas import LONG, schema_of

_MAX_ID = 2**63 - 1
_EXCERPT_WINDOWS = 27
_TILE_BYTES = 32 * 1024
_PART_EXCERPTS = 16_000
_MANY_SHARDS = 256
_MAX_SHARD_GROWTH = 16
_SPANS_SCHEMA = schema_of(
    n_bytes=LONG, spans=ArrayType(schema_of(start=LONG, end=LONG)), kept=BinaryType()
)


@dataclass(frozen=True)
class ShardingConfig:
    """Size settings that bound per-task memory. They never affect the result.

    A shard covers at least ``shard_bytes`` of the corpus. An anchor is hot if it occurs more than ``hot_anchor`` times.
    """

    block_bytes: int = 2 * 1024**2
    shard_bytes: int = 1024**2
    hot_anchor: int = 20_000

    def bytes_per_shard(self, corpus_bytes: int) -> int:
        """Scale shard size rather than shard count, up to a limit, because every block sends a row to every shard."""
        return min(
            max(self.shard_bytes, ceil(corpus_bytes / _MANY_SHARDS)),
            _MAX_SHARD_GROWTH * self.shard_bytes,
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find the bytes covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Each row contains ``doc_id``, ``n_bytes``, the maximal duplicate ``spans`` (``start`` and exclusive ``end``, in
    UTF-8 bytes) and the ``kept`` bytes. Substrings never cross documents and are matched against the original input.

    Null text is treated as empty, and texts are never truncated. A null id is treated as the largest. Rows with the
    same id, including duplicate rows, are not deduplicated against each other. Other columns are ignored.
    """

    def build_span_columns(
        texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        text_starts = texts.offsets[texts.owner_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, texts.offsets).astype(np.int32), spans
        )
        return [texts.sizes, spans_per_text, _remove_spans(texts, starts, ends)]

    return _map_spans(
        docs, col("doc_id"), build_span_columns, _SPANS_SCHEMA, min_bytes, sharding
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving the input columns.

    Spans are expanded to character boundaries, so texts remain valid UTF-8. A document whose entire text is
    removed is dropped; one that was already null or empty is left unchanged.
    """

    def remove_aligned_spans(
        texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        is_continuation_byte = np.append((texts.data & 0xC0) == 0x80, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
        return [texts.sizes, _remove_spans(texts, starts, ends)]

    deduped_df = _map_spans(
        docs,
        row_struct_without_text(),
        remove_aligned_spans,
        schema_of(n_bytes=LONG, kept=BinaryType()),
        min_bytes,
        sharding,
    )
    retained_df = deduped_df.filter((col("n_bytes") == 0) | (octet_length("kept") > 0))
    return with_text_restored(retained_df, col("kept").cast("string"))


def _map_spans(
    docs: DataFrame,
    passthrough_col: Column,
    span_fn: Callable[[Texts, np.ndarray, np.ndarray], Sequence[np.ndarray | pa.Array]],
    result_schema: StructType,
    min_bytes: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Apply ``span_fn`` to each block's texts and duplicate span bounds; return ``passthrough_col`` and the results."""
    if min_bytes < 1:
        raise ValueError(f"the minimum length must be positive, got {min_bytes}")
    input_df = docs.select(
        passthrough_col,
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        "text",
    )
    schema = StructType([input_df.schema[0], *result_schema])

    def extract_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        *_, routes = _anchored_runs(Texts.of(block["text"]), min_bytes)
        return routes, np.ones(len(routes), bool)

    def build_request(
        block: pa.Table, counts: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        request = _RepeatRequest.of(block, counts, min_bytes, sharding.hot_anchor)
        requested = request.asked
        return requested.routes, [
            requested.strings(request.texts.data, min_bytes),
            requested.ids,
            requested.routes.astype(np.uint8),
        ]

    def apply_masks(block: pa.Table, counts: np.ndarray, masks: np.ndarray) -> pa.Table:
        request = _RepeatRequest.of(block, counts, min_bytes, sharding.hot_anchor)
        starts, ends = _merge_windows(
            request.texts, request.repeated_windows(masks), min_bytes
        )
        return pa.table(
            [block.column(0), *span_fn(request.texts, starts, ends)], names=schema.names
        )

    blocks = Blocks(input_df, sharding.block_bytes)
    anchor_counts = blocks.count(extract_anchors, 8 * sharding.shard_bytes)
    excerpt_dtype = np.dtype((np.uint8, min_bytes + _EXCERPT_WINDOWS))
    request_dtypes = {
        "excerpt": excerpt_dtype,
        "id": np.dtype("<i8"),
        "route_byte": np.dtype(np.uint8),
    }
    responses = blocks.consult(
        build_request,
        request_dtypes,
        _find_shard_repeats,
        sharding.bytes_per_shard(blocks.size),
        anchor_counts,
    )
    return blocks.map(apply_masks, schema, anchor_counts, responses)


@dataclass(frozen=True)
class _Excerpts:
    """Runs of adjacent windows that share a routing key (``routes``).

    Each has a starting byte offset, a number of ``windows``, a document id, and a flag for whether its anchor is hot.
    """

    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray
    ids: np.ndarray
    is_hot: np.ndarray

    def __getitem__(self, index: np.ndarray) -> _Excerpts:
        return _Excerpts(*(column[index] for column in vars(self).values()))

    def distinct(
        self, data: np.ndarray, min_bytes: int
    ) -> tuple[_Excerpts, np.ndarray]:
        """Return the distinct excerpts sorted by routing key, each with its smallest id, and the inverse indices."""
        route_order = np.argsort(self.routes, kind="stable")
        inverse = np.empty_like(route_order)
        strings, inverse[route_order] = _deduplicate_rows(
            self[route_order].strings(data, min_bytes)
        )
        representatives = np.empty(len(strings), np.int64)
        representatives[inverse] = np.arange(len(inverse))
        distinct = self[representatives]
        np.minimum.at(distinct.ids, inverse, self.ids)
        return distinct, inverse

    def with_hot_ones_split(self, data: np.ndarray, min_bytes: int) -> _Excerpts:
        """Split hot excerpts into single windows, each routed by a hash of all its bytes. Order is preserved."""
        split_counts = np.where(self.is_hot, self.windows, 1)
        split = replace(
            self[segment_ids(split_counts)],
            starts=concat_ranges(self.starts, split_counts),
        )
        split.windows[split.is_hot] = 1
        split.routes[split.is_hot] = splitmix64_mix(
            _window_min_hashes(data, min_bytes, min_bytes)[split.starts[split.is_hot]]
        )
        return split

    def per_window(self, values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Given per-window ``values`` for all excerpts, gather those of the excerpts at ``indices``."""
        return values[
            concat_ranges(
                sizes_to_offsets(self.windows)[indices], self.windows[indices]
            )
        ]

    def strings(self, data: np.ndarray, min_bytes: int) -> np.ndarray:
        """Encode each excerpt as a fixed-width row: its zero-padded bytes followed by its window count."""
        width = min_bytes + _EXCERPT_WINDOWS
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[self.starts]
        rows *= np.tri(width, k=-1, dtype=np.uint8).take(
            self.windows + min_bytes - 1, axis=0
        )
        rows[:, -1] = self.windows
        return rows


@dataclass(frozen=True)
class _RepeatRequest:
    """A block's candidate ``excerpts``, and the deduplication steps (``reductions``) applied before the shard lookup."""

    texts: Texts
    excerpts: _Excerpts
    reductions: list[tuple[_Excerpts, np.ndarray]]

    @staticmethod
    def of(
        block: pa.Table, anchor_counts: np.ndarray, min_bytes: int, hot_anchor: int
    ) -> _RepeatRequest:
        texts = Texts.of(block["text"])
        starts, window_counts, routes = _anchored_runs(texts, min_bytes)
        anchor_freqs = anchor_counts[dense_rank_hashes(routes)]
        ids = block["id"].to_numpy()[texts.owner_of(starts)]
        excerpts = _Excerpts(
            starts, window_counts, routes, ids, anchor_freqs > hot_anchor
        )[anchor_freqs > 1]
        distinct, inverse = excerpts.distinct(texts.data, min_bytes)
        reductions = [(distinct, inverse)]
        if distinct.is_hot.any():
            reductions.append(
                distinct.with_hot_ones_split(texts.data, min_bytes).distinct(
                    texts.data, min_bytes
                )
            )
        return _RepeatRequest(texts, excerpts, reductions)

    @property
    def asked(self) -> _Excerpts:
        return self.reductions[-1][0]

    def repeated_windows(self, masks: np.ndarray) -> np.ndarray:
        """Return the sorted offsets of windows found in an earlier document, given each requested excerpt's bitmask."""
        requested = self.asked
        is_repeat = (
            np.repeat(masks, requested.windows) >> concat_ranges(0, requested.windows)
        ) & 1
        # The exact id of the first occurrence does not matter, so use id - 1 as a placeholder.
        first_ids = np.repeat(requested.ids, requested.windows) - is_repeat
        for distinct, inverse in reversed(self.reductions):
            first_ids = distinct.per_window(first_ids, inverse)
        excerpts = self.excerpts
        return concat_ranges(excerpts.starts, excerpts.windows)[
            first_ids < np.repeat(excerpts.ids, excerpts.windows)
        ]


def _anchored_runs(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows within each text into runs that share an anchor; return their starts, sizes and routing keys."""
    anchors = _window_min_hashes(texts.data, (min_bytes + 1) // 2, min_bytes)
    window_ends = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[np.concatenate([run_offsets(anchors), texts.offsets, window_ends])] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = boundaries[:-1] < window_ends[texts.owner_of(boundaries[:-1])]
    _, starts, window_counts = split_ranges(
        boundaries[:-1][in_bounds], np.diff(boundaries)[in_bounds], _EXCERPT_WINDOWS
    )
    return starts, window_counts, splitmix64_mix(anchors[starts])


def _window_min_hashes(
    data: np.ndarray, ngram_bytes: int, window_bytes: int
) -> np.ndarray:
    """Return each window's minimum hash over its substrings of ``ngram_bytes``. Tiled to fit in the CPU cache."""
    min_hashes = np.empty(max(0, len(data) - window_bytes + 1), np.uint64)
    for tile_start in range(0, len(min_hashes), _TILE_BYTES):
        hashes = data[
            tile_start : tile_start + _TILE_BYTES + window_bytes - 1
        ] * np.array([GOLDEN_RATIO_64])
        covered = 1
        while covered < ngram_bytes:
            step = min(covered, ngram_bytes - covered)
            hashes = (
                hashes[:-step] * np.uint64(pow(int(GOLDEN_RATIO_64), covered, 2**64))
                + hashes[step:]
            )
            covered += step
        while covered < window_bytes:
            step = min(covered - ngram_bytes + 1, window_bytes - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        min_hashes[tile_start : tile_start + _TILE_BYTES] = hashes
    return min_hashes


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte rows in order of first occurrence, and the inverse indices."""
    width = rows.shape[1]
    encoded = pa.Array.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(rows.ravel())]
    ).dictionary_encode()
    return (
        Texts.of(encoded.dictionary).data.reshape(-1, width),
        encoded.indices.to_numpy(),
    )


def _find_shard_repeats(
    strings: np.ndarray, ids: np.ndarray, route_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a shard's ``_repeat_masks`` in cache-sized partitions. Safe because equal windows share a routing key."""
    partition_ids = route_bytes % np.uint16(min(256, ceil(len(ids) / _PART_EXCERPTS)))
    partition_order = np.argsort(partition_ids, kind="stable")
    masks = np.empty(len(ids), np.int64)
    for indices in np.split(
        partition_order, run_offsets(partition_ids[partition_order])[1:-1]
    ):
        masks[indices] = _repeat_masks(strings[indices], ids[indices])
    return masks, np.arange(len(masks) + 1)


def _repeat_masks(strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a bitmask per excerpt, with a bit set for each window that also occurs in an excerpt with a smaller id."""
    distinct, inverse = _deduplicate_rows(strings)
    width = distinct.shape[1]
    window_counts = distinct[:, -1].astype(np.int64)
    data = distinct.ravel()
    min_bytes = width - _EXCERPT_WINDOWS
    min_ids = np.full(len(window_counts), _MAX_ID)
    masks = np.zeros(len(window_counts), np.int64)
    np.minimum.at(min_ids, inverse, ids)

    # In larger corpora, more windows share an anchor by chance. Skip sorting those whose full hash is unique.
    starts = concat_ranges(np.arange(len(window_counts)) * width, window_counts)
    hash_ranks = dense_rank_hashes(
        _window_min_hashes(data, min_bytes, min_bytes)[starts]
    )
    starts = starts[np.bincount(hash_ranks)[hash_ranks] > 1]
    if len(starts):
        suffixes = Suffixes(data, min_bytes)
        suffix_array = suffixes.sort(starts)
        run_bounds = np.flatnonzero(
            np.concatenate(
                [[True], suffixes.common_prefixes(suffix_array) < min_bytes, [True]]
            )
        )
        excerpt_idx, window_idx = np.divmod(suffix_array, width)
        is_repeat = min_ids[excerpt_idx] > np.repeat(
            np.minimum.reduceat(min_ids[excerpt_idx], run_bounds[:-1]),
            np.diff(run_bounds),
        )
        np.add.at(masks, excerpt_idx[is_repeat], 1 << window_idx[is_repeat])
    return np.where(
        ids > min_ids[inverse], (1 << window_counts[inverse]) - 1, masks[inverse]
    )


def _merge_windows(
    texts: Texts, window_starts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the windows at the sorted ``window_starts`` into maximal spans per text; return their starts and ends."""
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = np.diff(window_starts) > min_bytes
    is_boundary[np.searchsorted(window_starts, texts.offsets)] = True
    return window_starts[is_boundary[:-1]], window_starts[is_boundary[1:]] + min_bytes


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Return each text with the given spans removed. Spans must be in ascending order."""
    boundaries = np.maximum.accumulate(
        np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return (
        Texts(
            texts.data[keep_mask],
            sizes_to_offsets(segment_sums(keep_mask, texts.offsets)),
        )
        .to_arrow()
        .cast(pa.binary())
    )
