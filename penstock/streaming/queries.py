"""Helpers for reading streams, starting streaming queries and replaying historical data."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from penstock.locations import Location, PathLike
from penstock.scaling.groups import get_partition_count
from penstock.session import INITIAL_PARTITIONS, new_scratch_folder, settings
from penstock.sinks.stored_table import BatchId
from penstock.sources.tables import conform_to_schema

TRIGGER_INTERVAL = timedelta(minutes=30)

# The watermark cannot advance within a micro-batch, so all of its input enters the state. A backlog is
# therefore processed in micro-batches limited to this many bytes of Parquet per cluster core.
TRIGGER_BYTES_PER_CORE = 8 * 1024**2

# Keep state off-heap in RocksDB unless the session configures another provider.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_CHANGELOG_CHECKPOINTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

Service = Callable[..., StreamingQuery | list[StreamingQuery]]


def read_stream(
    spark: SparkSession,
    input_dir: PathLike,
    schema: StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with the given schema.

    Each micro-batch reads the oldest files, up to ``max_bytes`` but always at least one. For services with
    bounded lateness, files must therefore arrive in ``received_at`` order.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes or _get_max_bytes_per_trigger(spark)
    )
    return reader.parquet(str(input_dir))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: PathLike,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. If it is None, process the available data and stop.

    Long-running queries use changelog checkpointing, with periodic state snapshots. An ``availableNow`` query may
    stop before any snapshot, so each restart would replay the whole changelog; it checkpoints the full state instead.
    """
    defaults = {
        **_STATE_STORE_SETTINGS,
        _CHANGELOG_CHECKPOINTING: "false" if interval is None else "true",
    }
    writer = writer.option("checkpointLocation", str(checkpoint))
    with settings(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    ):
        if interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        ).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: PathLike,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or updated rows. A replayed batch keeps its ``BatchId``."""
    checkpoint_uri = Location.of(stream.sparkSession, checkpoint).uri
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_number: process_batch(
            batch_df, BatchId(checkpoint_uri, batch_number)
        )
    )
    return start(stream.sparkSession, writer.outputMode("update"), checkpoint, interval)


def start_parquet_sink(
    stream: DataFrame, path: PathLike, checkpoint: PathLike, interval: timedelta | None
) -> StreamingQuery:
    """Append to a Parquet directory using Spark's file sink, which provides exactly-once output."""
    writer = stream.writeStream.format("parquet").option("path", str(path))
    return start(stream.sparkSession, writer, checkpoint, interval)


def replay(
    history: DataFrame,
    order_by: str,
    schema: StructType,
    service: Service,
    *service_args: object,
    loads: int,
) -> None:
    """Replay historical data through a service to rebuild its tables or backtest a change.

    ``service`` is a ``start_`` function, and ``service_args`` are its arguments between the stream and the
    checkpoint. The history is sorted once by ``order_by`` and split into ``loads`` batches, or more if they would
    exceed the trigger size limit. Each is moved to a scratch input directory and processed by a new service run.
    """
    spark = history.sparkSession
    work_dir = new_scratch_folder(spark, "replay")
    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    checkpoint = work_dir / "checkpoint"
    partitioned_df = conform_to_schema(
        history, schema, "the replayed table"
    ).repartitionByRange(max(loads, get_partition_count(spark)), order_by)
    rows_per_file = TRIGGER_BYTES_PER_CORE // (8 * len(schema))
    partitioned_df.sortWithinPartitions(order_by).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(staging_dir.uri)
    input_dir.make_folder()
    num_partitions = str(_get_state_partition_count(spark))
    for file_batch in _loads(staging_dir, loads, _get_max_bytes_per_trigger(spark)):
        for name in file_batch:
            (staging_dir / name).move_to(input_dir / name)
        # File modification times do not reflect the sort order, so each batch must be read in a single trigger.
        stream = read_stream(
            spark, input_dir, schema, max_bytes=sum(file_batch.values())
        )
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": num_partitions,
                INITIAL_PARTITIONS: num_partitions,
            },
        ):
            started = service(stream, *service_args, checkpoint, interval=None)
        queries = started if isinstance(started, list) else [started]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _get_max_bytes_per_trigger(spark: SparkSession) -> int:
    return TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _get_state_partition_count(spark: SparkSession) -> int:
    """Cap state partitions at one per core: each adds a checkpoint per trigger, and batch size is bounded."""
    cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return min(cores, int(configured)) if configured.isdigit() else cores


def _loads(
    folder: Location, min_batches: int, max_bytes: int
) -> Iterator[dict[str, int]]:
    """Yield a sorted table's file names and sizes in order, in at least ``min_batches`` of up to ``max_bytes``."""
    sizes = {
        file.base_name: file.size
        for file in folder.entries()
        if file.base_name.startswith("part-")
    }
    # Part file names start with the task number and end with the file's sequence number within that task.
    names = sorted(
        sizes, key=lambda name: [int(number) for number in re.findall(r"\d+", name)]
    )
    file_batch: dict[str, int] = {}
    for index, name in enumerate(names):
        is_batch_boundary = index * min_batches // len(names) > (
            index - 1
        ) * min_batches // len(names)
        if file_batch and (
            is_batch_boundary or sum(file_batch.values()) + sizes[name] > max_bytes
        ):
            yield file_batch
            file_batch = {}
        file_batch[name] = sizes[name]
    yield file_batch
