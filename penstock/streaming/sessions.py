"""Sessionize readings by arrival time to track when each piece of equipment is connected."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit
from pyspark.sql.streaming import StreamingQuery

from penstock.functions.dates import truncate_to_month
from penstock.functions.times import time_bucket
from penstock.locations import Location, PathLike
from penstock.operators.coverage import MAX_READING_GAP
from penstock.operators.readings import is_late, join_point_details
from penstock.session import cached
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.streaming.queries import TRIGGER_INTERVAL, start_foreach_batch


class SessionTables:
    """Tables for ``closed`` sessions (append-only) and ``open`` sessions (at most one per equipment ID)."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        folder = Location.of(spark, path)
        self.closed = StoredTable(spark, folder / "closed", "month")
        self.open = StoredTable(spark, folder / "open", "month")

    def read(self) -> DataFrame:
        """Return all closed and open sessions."""
        return self.closed.read().unionByName(self.open.read()).drop("month")


def start_sessions(
    stream: DataFrame,
    installed: DataFrame,
    path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    gap: timedelta = MAX_READING_GAP,
) -> StreamingQuery:
    """Track sessions in ``SessionTables``, closing each once the stream is more than ``gap`` past its last row.

    Spark's session windows emit a session only after it closes, but this service must report which equipment
    is currently connected. Open sessions are therefore stored in a table, which also serves as the state.
    """
    tables = SessionTables(stream.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if tables.open.holds(batch_id):
            return
        partial_sessions = _build_partial_sessions(batch_df, installed, gap)
        if tables.open.version:
            partial_sessions = partial_sessions.unionByName(
                tables.open.read().drop("month")
            )
        with cached(
            _merge_partial_sessions(partial_sessions, gap).withColumn(
                "month", truncate_to_month("last_received_at")
            )
        ) as sessions:
            max_received_at = sessions.agg(F.max("last_received_at")).scalar()
            is_closed = col("last_received_at") + lit(gap) < max_received_at
            tables.closed.append(sessions.filter(is_closed), batch_id)
            tables.open.overwrite(sessions.filter(~is_closed), batch_id)

    return start_foreach_batch(stream, process_batch, checkpoint, interval)


def _build_partial_sessions(
    readings: DataFrame, installed: DataFrame, gap: timedelta
) -> DataFrame:
    """Pre-aggregate readings into arrival time buckets of width ``gap``, which cannot span two sessions."""
    return (
        join_point_details(readings, installed, "equipment_id")
        .groupBy("equipment_id", time_bucket("received_at", gap).alias("bucket"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("readings"),
            count_if(is_late()).alias("late_readings"),
        )
        .drop("bucket")
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("equipment_id").orderBy(
        "first_received_at", "last_received_at"
    )
    is_new_session = col("first_received_at") > lag("last_received_at").over(
        window
    ) + lit(gap)
    return (
        partial_sessions.withColumn("session", count_if(is_new_session).over(window))
        .groupBy("equipment_id", "session")
        .agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("readings").alias("readings"),
            F.sum("late_readings").alias("late_readings"),
        )
        .drop("session")
    )
