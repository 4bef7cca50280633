"""Shared CSV sink helpers for sorting rows by output file and batching records into text chunks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from penstock.schemas import LINE_END, FileFormat


class TextChunk(NamedTuple):
    """Consecutive records of one file, joined by line separators with no trailing separator."""

    key: tuple
    rows: int
    text: pa.Scalar


def sort_into_file_segments(
    df: DataFrame, keys: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Repartition and sort rows into contiguous file segments. Large files are split across tasks.

    The number of segments depends on the file's size, not on the input partitioning. For sorted formats,
    the segments are ordered by partition index.
    """
    sort_cols = [*keys, *file_format.order_by]
    df = df.select(*keys, *file_format.schema.names)
    partitioned_df = (
        df.repartitionByRange(*sort_cols)
        if file_format.order_by
        else df.hint("rebalance", *keys)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TextChunk]:
    """Split batches into text chunks at each key change. The last column is the record; the rest form the key."""
    for batch in filter(len, batches):
        *key_cols, records = batch.columns
        if any(col.null_count for col in key_cols):
            raise ValueError(
                f"rows without {' or '.join(batch.schema.names[:-1])} belong to no file"
            )
        key_changed = np.any(
            [
                pc.not_equal(col[1:], col[:-1]).to_numpy(zero_copy_only=False)
                for col in key_cols
            ],
            axis=0,
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, records),
            pa.scalar(LINE_END, records.type),
        )
        for (start, end), text in zip(pairwise(offsets), texts):
            yield TextChunk(
                tuple(col[start].as_py() for col in key_cols), end - start, text
            )
