"""Read partitioned plain CSV exports."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from penstock.locations import Location, PathLike
from penstock.schemas import SEPARATOR, TEXT, FileFormat, schema_of
from penstock.sources.records import (
    for_each_split,
    parse_records,
    skip_header,
    splits_frame,
)


def read_csv_folders(
    spark: SparkSession,
    path: PathLike,
    file_format: FileFormat,
    partition_col: str,
    partition_type: DataType,
) -> DataFrame:
    """Read CSV from ``path/<partition_col>=<value>/``, with the partition column first. Malformed files fail the job."""
    root = Location.of(spark, path)
    schema = StructType([*file_format.schema, StructField(partition_col, TEXT)])
    if file_format.free_text:
        df = _read_free_text(spark, root, file_format, schema)
    else:
        float_options = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}
        df = spark.read.csv(
            root.uri,
            schema,
            sep=SEPARATOR,
            escape='"',
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            **float_options,
        )
    return df.select(df[partition_col].cast(partition_type), *file_format.schema.names)


def _read_free_text(
    spark: SparkSession, root: Location, file_format: FileFormat, schema: StructType
) -> DataFrame:
    """Parse multiline CSV file by file. Spark's reader cannot split it either, and drops some quoted control characters."""
    partition_col = schema.names[-1]
    files = []
    total_bytes = 0
    for folder in (
        name for name in root.names() if name.startswith(f"{partition_col}=")
    ):
        for entry in (root / folder).entries():
            if not entry.base_name.startswith(("_", ".")):
                files.append(
                    {
                        "path": f"{folder}/{entry.base_name}",
                        "value": folder.removeprefix(f"{partition_col}="),
                    }
                )
                total_bytes += entry.size

    def read_file(file: dict) -> Iterator[pa.Table]:
        with io.BufferedReader((root / file["path"]).open_read()) as stream:
            skip_header(stream, file_format.header, file["path"])
            yield from parse_records(
                stream, file_format.schema, **{partition_col: file["value"]}
            )

    return for_each_split(
        splits_frame(spark, files, schema_of(path=TEXT, value=TEXT), total_bytes),
        read_file,
        schema,
    )
