"""Streaming low-pressure alarm detection.

Alarms use hysteresis: they open below one threshold and clear only at a higher one, which prevents
flapping when the pressure is near a threshold. Alarms are raised as soon as their readings arrive.
Within the allowed lateness, a late or corrected reading can still shift, clear or withdraw them.

The state table holds the readings still within the lateness window, plus one summary row for each
alarm that was open at the start of that window. Each micro-batch runs as a batch job over the state
and the new readings, so even a single high-volume logger is distributed across many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from penstock.functions.dates import truncate_to_month
from penstock.functions.times import timestamp_ntz_literal
from penstock.locations import Location, PathLike
from penstock.operators.readings import LOOKBACK, get_readings_by_kind
from penstock.scaling.joins import lookup_join
from penstock.scaling.slices import slice_width, find_state_runs
from penstock.session import cached
from penstock.sinks.merges import max_by_rule
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.streaming.lateness import accepted
from penstock.streaming.queries import TRIGGER_INTERVAL, start_foreach_batch

OPEN_THRESHOLD = 10.0
CLEAR_THRESHOLD = 15.0

_ALARM_COLUMNS = ("point_id", "opened_at", "cleared_at", "readings", "lowest")


class AlarmTables:
    """The service's ``alarms`` table, which flags ``withdrawn`` alarms, and its ``state`` table."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        folder = Location.of(spark, path)
        self.alarms = StoredTable(spark, folder / "alarms", "month")
        self.state = StoredTable(spark, folder / "state", "month")

    def read(self) -> DataFrame:
        """Return the alarms that have not been withdrawn. ``cleared_at`` is null for open alarms."""
        return self.alarms.read().filter(~col("withdrawn")).select(*_ALARM_COLUMNS)


def detect_low_pressure_alarms(
    readings: DataFrame, open_below: float, clear_from: float
) -> DataFrame:
    """Detect alarms, counting each reading ``weight`` times. Readings must be unique per point and timestamp."""
    value = col("value")
    alarm_state = when(value < open_below, True).when(value >= clear_from, False)
    readings_with_width = readings.withColumn(
        "slice_width", slice_width(readings, "point_id")
    )
    runs = find_state_runs(
        readings_with_width, alarm_state, keep=col("state"), weight=col("weight")
    )
    return runs.withColumnsRenamed(
        {"started_at": "opened_at", "next_at": "cleared_at"}
    ).select(*_ALARM_COLUMNS)


def start_alarms(
    stream: DataFrame,
    points: DataFrame,
    path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    lateness: timedelta = LOOKBACK,
    open_below: float = OPEN_THRESHOLD,
    clear_from: float = CLEAR_THRESHOLD,
) -> StreamingQuery:
    """Record each alarm in ``AlarmTables`` when it opens and update it when it clears."""
    if clear_from < open_below:
        raise ValueError("an alarm cannot clear below the pressure at which it opens")
    tables = AlarmTables(stream.sparkSession, path)
    deduplicate = max_by_rule(
        ["point_id", "measure_datetime"], ["received_at", "value", "weight"]
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if tables.state.holds(batch_id):
            return
        min_received_at, max_received_at = batch_df.agg(
            F.min("received_at"), F.max("received_at")
        ).collect()[0]
        if min_received_at is None and tables.state.version:
            return
        changed_from, watermark = (
            timestamp_ntz_literal(time or datetime.max) - lit(lateness)
            for time in (min_received_at, max_received_at)
        )
        readings = get_readings_by_kind(
            accepted(batch_df, lateness), points, ["pressure"]
        )
        readings = readings.withColumn("weight", lit(1).cast("bigint"))
        if tables.state.version:
            readings = readings.unionByName(
                tables.state.read(), allowMissingColumns=True
            )
        with cached(deduplicate(readings)) as deduplicated, cached(
            detect_low_pressure_alarms(deduplicated, open_below, clear_from)
        ) as alarms:
            _upsert_alarms(tables.alarms, alarms, changed_from, batch_id)
            tables.state.overwrite(
                _build_next_state(deduplicated, alarms, watermark), batch_id
            )

    return start_foreach_batch(stream, process_batch, checkpoint, interval)


def _upsert_alarms(
    table: StoredTable, alarms: DataFrame, changed_from: Column, batch_id: BatchId
) -> None:
    """Upsert the detected alarms and withdraw stored alarms invalidated by new readings.

    Every alarm that could have changed gets a tombstone. If the alarm is detected again, its higher revision wins.
    """
    versions = alarms.withColumns(
        {"withdrawn": lit(False), "month": truncate_to_month("opened_at")}
    )
    if table.version:
        recent_alarms = table.read().filter(
            (col("month") >= truncate_to_month(changed_from))
            & (col("opened_at") >= changed_from)
        )
        versions = versions.unionByName(
            recent_alarms.drop("revision").withColumn("withdrawn", lit(True))
        )
    revision = lit(2 * batch_id.number).cast("bigint") + (~col("withdrawn")).cast("int")
    keep_latest = max_by_rule(
        ["month", *_ALARM_COLUMNS[:2]], ["revision", *_ALARM_COLUMNS[2:], "withdrawn"]
    )
    table.upsert(
        keep_latest(versions.withColumn("revision", revision)), keep_latest, batch_id
    )


def _build_next_state(
    readings: DataFrame, alarms: DataFrame, watermark: Column
) -> DataFrame:
    """Keep readings from ``watermark`` on, plus one weighted summary of earlier readings per alarm open then."""
    event_time = col("measure_datetime")
    open_at_watermark = alarms.filter(
        (col("opened_at") < watermark)
        & (coalesce("cleared_at", watermark) >= watermark)
    )
    finalized_readings = lookup_join(
        readings.filter(event_time < watermark),
        open_at_watermark,
        ["point_id"],
        "semi",
        event_time >= col("opened_at"),
    )
    alarm_summaries = finalized_readings.groupBy("point_id").agg(
        F.min(event_time).alias("measure_datetime"),
        F.max("received_at").alias("received_at"),
        F.min("value").alias("value"),
        F.sum("weight").alias("weight"),
    )
    return (
        readings.filter(event_time >= watermark)
        .unionByName(alarm_summaries)
        .withColumn("month", truncate_to_month(watermark))
    )
