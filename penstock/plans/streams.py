"""Plans that replay historical data through each streaming service, restarting it between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from penstock.jobs.consumption import consumption_folder
from penstock.jobs.recovery import last_delivered
from penstock.operators.consumption import total_aggs
from penstock.operators.series import SERIES_KEY
from penstock.plans.defaults import NUM_BATCHES
from penstock.schemas import CONSUMPTION, CONSUMPTION_FILE, MEASUREMENTS
from penstock.session import new_scratch_folder, settings
from penstock.sinks.stored_table import StoredTable
from penstock.sources.archives import (
    archive_ref_date,
    archive_stamp,
    read_archives,
    read_telemetry_archives,
)
from penstock.sources.tables import Tables
from penstock.streaming.alarms import AlarmTables, start_alarms
from penstock.streaming.consumption import start_consumption_export
from penstock.streaming.queries import Service, replay
from penstock.streaming.readings import (
    DISTINCT_READINGS,
    start_deduplication,
    start_latest_values,
)
from penstock.streaming.series import (
    start_export,
    start_recent_means,
    start_series_table,
)
from penstock.streaming.sessions import SessionTables, start_sessions

# Tracking the state store row count costs a lookup per write and only feeds progress metrics, which are unused here.
_COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def stream_export(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Run the streaming telemetry export and return the last delivered version of each series row."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "telemetry")
    _replay_readings(tables, loads, start_export, tables.exported, destination)
    return last_delivered(
        read_telemetry_archives(spark, destination), archive_stamp(col("archive"))
    )


def stream_consumption_export(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Run the streaming consumption export and return the totals of each reference date's final archive."""
    scratch_dir = new_scratch_folder(spark, "consumption")
    mart_df = Tables(spark, folder).consumption()
    output_paths = (scratch_dir / "destination", scratch_dir / "history")
    replay(
        mart_df,
        "datetime",
        CONSUMPTION,
        start_consumption_export,
        *output_paths,
        loads=loads,
    )
    records_df = read_archives(
        spark, consumption_folder(spark, scratch_dir / "destination"), CONSUMPTION_FILE
    )
    summary_df = records_df.groupBy("archive").agg(
        count("*").alias("row_count"), *total_aggs()
    )
    return summary_df.select(archive_ref_date(col("archive")).alias("ref_date"), "*")


def stream_bucket_average(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return 2-minute means for registered sensors, updated no matter how late readings arrive."""
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "series")
    _replay_readings(tables, loads, start_series_table, tables.exported(), path)
    return StoredTable(spark, path).read().select(*SERIES_KEY, "value")


def stream_late_readings(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return 2-minute means per point, updated by readings that arrive up to two hours late."""
    scratch_dir = new_scratch_folder(spark, "recent-means")
    _replay_readings(
        Tables(spark, folder),
        loads,
        start_recent_means,
        scratch_dir / "means",
        scratch_dir / "rejected",
    )
    means_df = StoredTable(spark, scratch_dir / "means").read()
    return means_df.select(
        "point_id", "timestamp", "readings", "value", "last_received_at"
    )


def stream_reading_dedup(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return the accepted readings, deduplicated to remove resends."""
    path = new_scratch_folder(spark, "distinct-readings")
    _replay_readings(Tables(spark, folder), loads, start_deduplication, path)
    return spark.read.schema(DISTINCT_READINGS).parquet(path.uri)


def stream_latest_reading(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return each point's latest value, which late or incorrectly timestamped readings cannot overwrite."""
    path = new_scratch_folder(spark, "latest-values")
    _replay_readings(Tables(spark, folder), loads, start_latest_values, path)
    latest_df = StoredTable(spark, path).read()
    return latest_df.select(
        "point_id", "measure_datetime", "received_at", "value", "readings"
    )


def stream_reporting_sessions(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return the closed and open reporting sessions for each piece of equipment."""
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "sessions")
    _replay_readings(tables, loads, start_sessions, tables.installed(), path)
    return SessionTables(spark, path).read()


def stream_low_pressure_alarms(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Return the cleared and open low-pressure alarms."""
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "alarms")
    _replay_readings(tables, loads, start_alarms, tables.points(), path)
    return AlarmTables(spark, path).read()


def _replay_readings(
    tables: Tables, loads: int, service: Service, *args: object
) -> None:
    with settings(
        tables.spark,
        {_COUNT_STATE_ROWS: tables.spark.conf.get(_COUNT_STATE_ROWS, "false")},
    ):
        replay(
            tables.measurements(),
            "received_at",
            MEASUREMENTS,
            service,
            *args,
            loads=loads,
        )
