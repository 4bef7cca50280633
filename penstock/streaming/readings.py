"""Streaming services that deduplicate readings and track each point's latest value."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from penstock.locations import PathLike
from penstock.operators.readings import LOOKBACK, is_future_dated, usable_readings
from penstock.schemas import DOUBLE, LONG, TIME, schema_of
from penstock.sinks.merges import max_by_rule, shard_id
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.streaming.lateness import accepted, with_event_time
from penstock.streaming.queries import (
    TRIGGER_INTERVAL,
    start_parquet_sink,
    start_foreach_batch,
)

DISTINCT_READINGS = schema_of(
    point_id=LONG, measure_datetime=TIME, calculated_measure=DOUBLE
)


def start_deduplication(
    stream: DataFrame,
    path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    lateness: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Deduplicate and append accepted readings. A different value for the same timestamp is kept as a correction.

    A reading stays in the state store only while a duplicate of it could still be accepted.
    """
    # The state store compares bytes; adding zero normalizes -0.0 to 0.0.
    value = (col("calculated_measure") + 0.0).alias("calculated_measure")
    readings = accepted(stream, lateness).select("point_id", "measure_datetime", value)
    locally_deduplicated = readings.mapInArrow(
        _deduplicate_within_batches, DISTINCT_READINGS
    )
    deduplicated = with_event_time(
        locally_deduplicated, "measure_datetime", lateness
    ).dropDuplicates()
    return start_parquet_sink(
        deduplicated.drop("event_time"), path, checkpoint, interval
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch map-side, so a burst of duplicates is not all shuffled to one stateful task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def start_latest_values(
    stream: DataFrame,
    path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each point's latest usable value in a table partitioned by ``shard``.

    Readings are ordered by measurement time, so late data cannot overwrite a newer value. Readings dated far
    in the future are ignored so that they cannot block updates. The state is one row per point.
    """
    table = StoredTable(stream.sparkSession, path, "shard")
    order_by = ["measure_datetime", "received_at", "value"]
    keep_latest = max_by_rule(["point_id"], order_by, readings="count(*)")
    merge_rule = max_by_rule(["shard", "point_id"], ["readings", *order_by])

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(batch_df.withColumn("shard", shard_id("point_id")), merge_rule)

    return start_foreach_batch(
        keep_latest(usable_readings(stream).filter(~is_future_dated())),
        upsert_batch,
        checkpoint,
        interval,
    )
