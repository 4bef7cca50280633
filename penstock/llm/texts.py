"""Text and word-splitting utilities, as column expressions and as NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, left, lit, regexp_count, struct
from pyspark.sql.types import StructType

from penstock.llm.arrays import (
    GOLDEN_RATIO_64,
    ByteReader,
    split_ranges,
    run_offsets,
    splitmix64_mix,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed per-row overhead, so that large batches of empty texts are still split into slices.
ROW_BYTES = 64

_SLICE_BYTES = 1024**2
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow buffers grow in powers of two, so keep the batch size just below a power of two.
_BATCH_BYTES = 15 * 1024**2


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("document")


def row_struct_without_text() -> Column:
    """Like ``row_struct``, for text that is processed separately. ``text`` is emptied, preserving nulls."""
    return struct("*").withField("text", left("text", lit(0))).alias("document")


def with_text_restored(df: DataFrame, text: Column) -> DataFrame:
    """Unpack a ``row_struct_without_text`` struct, replacing each non-null text with ``text``."""
    document = col("document").withField("text", concat("document.text", text))
    return df.select(document.alias("document")).select("document.*")


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts: byte ``starts`` and ``sizes``, 64-bit ``fingerprints`` and per-text ``offsets``."""

    starts: np.ndarray
    sizes: np.ndarray
    fingerprints: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offset_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        return Texts(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data + is_upper.view(np.uint8) * (ord("a") - ord("A")), self.offsets
        )

    def words(self) -> Words:
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        fingerprints = _fingerprint_words(self.data, starts, ends)
        return Words(
            starts, ends - starts, fingerprints, np.searchsorted(starts, self.offsets)
        )


def _fingerprint_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte chunk together with its distance from the end of the word, and sum the hashes per word."""
    reader = ByteReader(data)

    def hash_chunks(offsets: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return splitmix64_mix(
            reader.read(offsets, np.minimum(distance, 8))
            + distance.view(np.uint64) * GOLDEN_RATIO_64
        )

    fingerprints = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    word_idx, chunk_starts, _ = split_ranges(
        starts[long_words] + 8, ends[long_words] - starts[long_words] - 8, 8
    )
    np.add.at(
        fingerprints,
        long_words[word_idx],
        hash_chunks(chunk_starts, ends[long_words[word_idx]] - chunk_starts),
    )
    return fingerprints


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices of at most ``slice_bytes`` of ``text``, not counting each slice's last row."""
    for batch in filter(len, batches):
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        num_slices = ceil(sizes.sum() / slice_bytes)
        for start, end in pairwise(
            run_offsets((np.cumsum(sizes) - sizes) * num_slices // sizes.sum())
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, setting the session's batch byte limit if it is not already set.

    The JVM and the Python worker each hold several batches off-heap and retain that memory afterwards.
    With Spark's default of 64 MB, this adds up to hundreds of megabytes per core.
    """
    conf = df.sparkSession.conf
    conf.set(_MAX_BATCH_BYTES_KEY, conf.get(_MAX_BATCH_BYTES_KEY, str(_BATCH_BYTES)))
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[Texts], Sequence[np.ndarray | pa.Array]],
    result_schema: StructType,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the columns ``func`` computes from each row's text, without a shuffle.

    ``func`` receives whole texts, one slice at a time, so memory scales with the longest text, not the partition.
    """
    passthrough_schema = docs.select(*passthrough_cols).schema
    df = (
        docs.select(*passthrough_cols)
        if "text" in passthrough_schema.names
        else docs.select(*passthrough_cols, "text")
    )
    schema = StructType([*passthrough_schema, *result_schema])

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            result_cols = func(Texts.of(batch["text"]))
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_schema)], *result_cols],
                names=schema.names,
            )

    return map_batches(df, process_batches, schema)
