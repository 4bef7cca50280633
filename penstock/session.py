"""Spark session configuration and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from penstock.locations import Location

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Opening a small file costs more than writing its rows, so avoid coalescing many small partitions into one task.
PARALLEL_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# A reading takes a few bytes on disk but over a hundred in an aggregation, so Spark's defaults create oversized tasks.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffle data is up to about three times the size of the same rows in Parquet.
_PARTITIONS_PER_SCAN_TASK = 4

INLINE_ROWS = 20_000

_TEMPORARY_FOLDERS: ContextVar[list[Location]] = ContextVar("temporary_folders")


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs can also run in any other session."""
    return (
        SparkSession.builder.appName("penstock")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streaming queries started inside the block retain the overrides."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_task_sizes(spark: SparkSession) -> None:
    """Set partition sizes suited to narrow rows, unless they are already configured.

    The settings are not restored, because Spark only reads them when an action runs.
    """
    for name, size in _TASK_SIZE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, size))


def tune_shuffle_partitions(scan_df: DataFrame) -> None:
    """Scale the initial shuffle partition count to the size of the files that ``scan_df`` reads.

    Spark coalesces small partitions but never splits those of an aggregation or window, so with a fixed count,
    memory per task would grow with the table. This only ever increases the count and does not trigger a job.
    """
    conf = scan_df.sparkSession.conf
    current_partitions = conf.get(INITIAL_PARTITIONS, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    num_full_tasks = scan_df.rdd.getNumPartitions() - 1
    if current_partitions.isdigit() and (
        target_partitions := _PARTITIONS_PER_SCAN_TASK * num_full_tasks
    ) > int(current_partitions):
        conf.set(INITIAL_PARTITIONS, str(target_partitions))


def get_scratch_root(spark: SparkSession) -> Location:
    """The shared folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="penstock-"))
        root = sc.getCheckpointDir()
    return Location.of(spark, root)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch folder location without creating it."""
    folder = get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    _TEMPORARY_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created inside the block. Write results before exiting."""
    folders: list[Location] = []
    token = _TEMPORARY_FOLDERS.set(folders)
    try:
        yield
    finally:
        _TEMPORARY_FOLDERS.reset(token)
        for folder in folders:
            folder.discard_folder()


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and giving Spark accurate size statistics.

    ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_folder(rows.sparkSession, "table").uri
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def snapshot(rows: DataFrame) -> DataFrame:
    """Snapshot a selection of IDs so all job steps see the same rows: inline if small, otherwise as a scratch table."""
    collected_rows = rows.limit(INLINE_ROWS + 1).collect()
    return (
        create_small_df(rows.sparkSession, collected_rows, rows.schema)
        if len(collected_rows) <= INLINE_ROWS
        else materialize(rows)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a short list, such as file names or job parameters, without triggering a job."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
