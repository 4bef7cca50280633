"""Pack tokenised documents into fixed-length sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, into full windows and a remainder. Remainders are
packed longest first, each into the open sequence with the least capacity that fits it (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). Each task packs its own partition without a shuffle, in
independent shards of a few thousand documents, so memory use does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BinaryType, StructType

from penstock.llm.arrays import split_ranges, sizes_to_offsets
from penstock.llm.texts import (
    ROW_BYTES,
    Texts,
    map_batches,
    text_or_empty,
    iter_text_slices,
)
from penstock.llm.tokens import SLICE_BYTES, Vocabulary, sanitize_utf8
from penstock.scaling.groups import get_partition_count
from penstock.schemas import LONG, schema_of

_TASK_BYTES = 256 * 1024**2
_SEQUENCES_PER_PARTITION = 2**32
_PIECES_SCHEMA = schema_of(
    start=LONG,
    length=LONG,
    ids=BinaryType(),
    doc_tokens=LONG,
    sequence_id=LONG,
    offset=LONG,
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int,
    end_id: int,
    shard_bytes: int = 16 * 1024**2,
    scatter: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and pack it into sequences, returning one row per document piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` in the document, its ``ids`` as little-endian
    uint32, the document's token count ``doc_tokens``, and the piece's ``sequence_id`` and ``offset`` in that
    sequence. Sequences have no gaps and at most ``window`` tokens; sequence ids are unique but not consecutive.

    ``scatter`` first repartitions the rows round-robin, which shuffles all texts. Use it when the input has too
    few partitions, or has adjacent duplicates that should go to different tasks, such as after dataset mixing.

    A null or empty text produces only ``end_id``. Duplicate rows are packed as separate documents, and ``doc_id``
    is passed through unchanged. Equal-length remainders are packed in ``doc_id`` order. Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"the window must be positive, got {window}")
    rows = sanitize_utf8(
        _repartition_for_packing(docs.select("doc_id", "text"), shard_bytes)
        if scatter
        else docs
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for shard in _iter_shards(batches, shard_bytes):
            token_ids, doc_tokens = _encode_shard(shard, vocabulary, end_id)
            doc_idx, starts, sizes = split_ranges(
                np.zeros_like(doc_tokens), doc_tokens, window
            )
            sequences, offsets = best_fit_decreasing(sizes, window)
            sequence_ids = (
                shard[0]["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
                + n_sequences
                + sequences
            )
            n_sequences += sequences.max() + 1
            doc_ids = pa.concat_arrays([batch["doc_id"] for batch in shard])
            pieces = (
                Texts(token_ids.view(np.uint8), 4 * sizes_to_offsets(sizes))
                .to_arrow()
                .cast(pa.binary())
            )
            columns = [
                doc_ids.take(doc_idx),
                starts,
                sizes,
                pieces,
                doc_tokens[doc_idx],
                sequence_ids,
                offsets,
            ]
            yield pa.record_batch(columns, names=["doc_id", *_PIECES_SCHEMA.names])

    # Sort so that a retried task produces the same sequences regardless of input row order.
    sorted_rows = rows.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    return map_batches(
        sorted_rows, pack_partition, StructType([rows.schema[0], *_PIECES_SCHEMA])
    )


def _repartition_for_packing(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Repartition round-robin across all cores, using fewer partitions if there are fewer shards of data."""
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + ROW_BYTES)).first()[0] or 0
    )
    n_partitions = max(
        1,
        min(get_partition_count(docs.sparkSession), ceil(total_bytes / shard_bytes)),
        total_bytes // _TASK_BYTES,
    )
    return docs.repartition(n_partitions)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches of documents, yielding a shard whenever the buffer reaches ``shard_bytes`` or the input ends."""
    shard, buffered_bytes = [], 0
    for batch in iter_text_slices(batches, min(SLICE_BYTES, shard_bytes)):
        shard.append(batch)
        buffered_bytes += batch.nbytes + ROW_BYTES * len(batch)
        if buffered_bytes >= shard_bytes:
            yield shard
            shard, buffered_bytes = [], 0
    if shard:
        yield shard


def _encode_shard(
    shard: list[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's token ids, with ``end_id`` after each document, and the token count per document."""
    encoded = [vocabulary.encode(Texts.of(batch["text"])) for batch in shard]
    token_ids, counts = map(np.concatenate, zip(*encoded))
    return np.insert(token_ids.view("<u4"), np.cumsum(counts), end_id), counts + 1


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``ids`` padded to ``window``, and piece ``lengths``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def best_fit_decreasing(
    sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset within that sequence. Sizes must be from 1 to ``window``."""
    sequences = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    order = np.argsort(-sizes, kind="stable")
    for piece, size in zip(order.tolist(), sizes[order].tolist()):
        if capacity := open_sequences.tightest_room(size):
            sequence = open_sequences.take(capacity)
        else:
            sequence = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        sequences[piece], offsets[piece] = sequence, window - capacity
        if capacity > size:
            open_sequences.add(sequence, capacity - size)
    return sequences, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the largest available in its subtree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def tightest_room(self, size: int) -> int:
        """Return the smallest available capacity that fits ``size``, or 0 if there is none."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves

    def add(self, sequence: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence)
        self._refresh(capacity)

    def take(self, capacity: int) -> int:
        sequence = self._with_room[capacity].pop()
        self._refresh(capacity)
        return sequence

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])
