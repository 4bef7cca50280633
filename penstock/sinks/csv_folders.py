"""Write DataFrames as plain CSV, partitioned by network or date."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from penstock.functions.csv_text import format_csv_record, format_csv_field
from penstock.locations import Location, PathLike
from penstock.schemas import LINE_END, LONG, SEPARATOR, TEXT, FileFormat, schema_of
from penstock.session import PARALLEL_SMALL_WRITES, settings, create_small_df
from penstock.sinks.records import sort_into_file_segments, iter_text_chunks

log = logging.getLogger(__name__)


def write_csv_folders(
    df: DataFrame,
    file_format: FileFormat,
    partition_col: str,
    destination: PathLike,
    expected_values: Iterable = (),
) -> None:
    """Write CSV to ``destination/<partition_col>=<value>/`` using dynamic partition overwrite.

    Large partitions are split into multiple files, each with a header. Any of the ``expected_values`` with no
    rows logs a warning, and its previously exported files, if any, are replaced with a header-only file.
    """
    root = Location.of(df.sparkSession, destination)
    existing_files = {
        str(value): (root / f"{partition_col}={value}").names()
        for value in expected_values
    }
    sorted_df = sort_into_file_segments(df, [partition_col], file_format)
    with settings(df.sparkSession, PARALLEL_SMALL_WRITES):
        if file_format.free_text:
            _partition_overwrite_writer(
                _to_csv_text(sorted_df, file_format, partition_col), partition_col
            ).text(root.uri, lineSep=LINE_END)
        else:
            _write_with_csv_source(sorted_df, file_format, partition_col, root)

    missing_values = [
        value
        for value, names in existing_files.items()
        if (root / f"{partition_col}={value}").names() == names
    ]
    for value in missing_values:
        log.warning("no rows for %s %s", partition_col, value)
    if header_rows := [
        (value, file_format.header) for value in missing_values if existing_files[value]
    ]:
        headers_df = create_small_df(
            df.sparkSession, header_rows, schema_of(**{partition_col: TEXT}, text=TEXT)
        )
        _partition_overwrite_writer(headers_df, partition_col).text(
            root.uri, lineSep=LINE_END
        )


def _partition_overwrite_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    return (
        df.write.mode("overwrite")
        .partitionBy(partition_col)
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
    )


def _write_with_csv_source(
    df: DataFrame, file_format: FileFormat, partition_col: str, root: Location
) -> None:
    header_names = file_format.header.split(SEPARATOR)
    fields = [
        format_csv_field(field).alias(name)
        for field, name in zip(file_format.schema, header_names)
    ]
    _partition_overwrite_writer(df.select(partition_col, *fields), partition_col).csv(
        root.uri,
        sep=SEPARATOR,
        lineSep=LINE_END,
        escape='"',
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _to_csv_text(
    df: DataFrame, file_format: FileFormat, partition_col: str
) -> DataFrame:
    """Serialize rows to CSV text, with a header at the start of each output file.

    Spark's CSV writer replaces line breaks inside quoted fields with the file's line separator, which would
    alter free text. The text writer preserves them but does not write a header.
    """
    header = file_format.header

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for position, chunk in enumerate(iter_text_chunks(batches)):
            text = (
                chunk.text.as_py()
                if chunk.key == current_key
                else header + LINE_END + chunk.text.as_py()
            )
            current_key = chunk.key
            yield pa.record_batch(
                {partition_col: list(chunk.key), "position": [position], "text": [text]}
            )

    records_df = df.select(
        df[partition_col].cast("string"),
        format_csv_record(file_format.schema).alias("record"),
    )
    chunks_df = records_df.mapInArrow(
        add_headers, schema_of(**{partition_col: TEXT}, position=LONG, text=TEXT)
    )
    return chunks_df.sortWithinPartitions(partition_col, "position").drop("position")
