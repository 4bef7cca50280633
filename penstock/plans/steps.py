"""Intermediate steps of the export pipelines, for tracing where a row is dropped or changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from penstock.functions.dates import (
    format_date_key,
    previous_month,
    format_timestamp,
    time_stamp,
)
from penstock.functions.labels import sensor_id, sensor_label
from penstock.functions.times import (
    DAY,
    HOUR,
    utc_to_local,
    time_bucket,
    timestamp_ntz_literal,
)
from penstock.functions.values import clamp_negative
from penstock.jobs.landing import extract_readings
from penstock.jobs.publish import publish, published_records
from penstock.jobs.telemetry import export_backfill, export_telemetry_csv
from penstock.operators import consumption, coverage, readings, registry, series
from penstock.plans.defaults import BACKFILL_START, LOCAL_ZONE, RUN_TIME
from penstock.schemas import (
    CONSUMPTION_FILE,
    INT,
    LONG,
    TELEMETRY_FILE,
    TEXT,
    schema_of,
)
from penstock.session import new_scratch_folder, create_small_df
from penstock.sinks.archives import write_archives
from penstock.sinks.layouts import network_layout, ref_date_layout
from penstock.sources.archives import read_archives
from penstock.sources.csv_folders import read_csv_folders
from penstock.sources.tables import Tables


def sensor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point ID parsed from each registry label."""
    return (
        Tables(spark, folder)
        .registry()
        .select("sensor", sensor_id(col("sensor")).alias("point_id"))
    )


def sensor_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export label for each point."""
    return (
        Tables(spark, folder)
        .points()
        .select(col("id").alias("point_id"), sensor_label(col("id")).alias("name"))
    )


def sensors_by_network(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points registered for each network."""
    return registry.get_network_sensors(Tables(spark, folder).registry())


def unknown_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry entries with no matching point."""
    tables = Tables(spark, folder)
    return registry.find_unknown_sensors(tables.registry(), tables.points())


def silent_sensors(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return registered sensors that exist but have no readings in the lookback window."""
    tables = Tables(spark, folder)
    start = readings.get_lookback_start(as_of)
    return registry.find_silent_sensors(
        tables.registry(), tables.points(), tables.measurements(), start, as_of
    )


def points_of_requested_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points on equipment referenced by extract requests."""
    tables = Tables(spark, folder)
    return readings.select_points(
        tables.points(), equipment_ids=tables.extract_requests().select("equipment_id")
    )


def readings_in_range(
    spark: SparkSession,
    folder: str,
    since: datetime = BACKFILL_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Return the readings in a backfill's time range."""
    return Tables(spark, folder).measurements(since, as_of)


def readings_in_lookback(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the readings in a scheduled run's lookback window."""
    return readings.filter_by_lookback(Tables(spark, folder).measurements(), as_of)


def readings_with_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings for known points, enriched with the point name."""
    tables = Tables(spark, folder)
    return readings.join_point_details(
        tables.measurements(), readings.get_point_details(tables.points()), "point_name"
    )


def readings_with_equipment(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings for points on known equipment, enriched with the equipment ID and name."""
    tables = Tables(spark, folder)
    return readings.join_point_details(
        tables.measurements(), tables.installed(), "equipment_id", "equipment_name"
    )


def extracted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract job's output: the full reading history with point and equipment details."""
    return extract_readings(Tables(spark, folder))


def registered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings from registered sensors."""
    tables = Tables(spark, folder)
    return series.filter_registered_readings(
        tables.measurements(), registry.get_valid_entries(tables.registry())
    )


def clamped_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with a ``value`` column in which negative measurements are clamped."""
    return (
        Tables(spark, folder)
        .measurements()
        .withColumn("value", clamp_negative(col("calculated_measure")))
    )


def readings_in_local_time(
    spark: SparkSession, folder: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add the local time to each reading, treating logger timestamps as UTC."""
    return (
        Tables(spark, folder)
        .measurements()
        .withColumn("local_time", utc_to_local(col("measure_datetime"), zone))
    )


def bucketed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with the start of its time bucket."""
    return Tables(spark, folder).measurements().select("*", series.bucket())


def bucket_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mergeable statistics per installed point and time bucket."""
    tables = Tables(spark, folder)
    return series.compute_equipment_bucket_stats(
        tables.measurements(), tables.installed()
    )


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the bucket statistics to one row per point and day."""
    return series.merge_stats(
        bucket_summaries(spark, folder),
        ["point_id", time_bucket("timestamp", DAY).alias("day")],
    )


def bucket_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bucket's mean from its statistics."""
    return series.with_mean(bucket_summaries(spark, folder)).select(
        "point_id", "timestamp", "value"
    )


def series_in_delivery_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full series, numbered in the order rows are written to the export files."""
    tables = Tables(spark, folder)
    return series.with_delivery_position(
        series.build_telemetry_series(tables.measurements(), tables.exported())
    )


def series_with_file_names(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the full series with each row's target archive and member for a run at ``as_of``."""
    tables = Tables(spark, folder)
    series_df = series.build_telemetry_series(tables.measurements(), tables.exported())
    return network_layout(time_stamp(timestamp_ntz_literal(as_of))).assign(series_df)


def request_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumption request's timestamp in the formats used for range bounds and file names."""
    requested_at = col("requested_at")
    formatted_cols = {
        "range_bound": format_timestamp(requested_at),
        "file_stamp": time_stamp(requested_at),
        "date_key": format_date_key(requested_at),
        "date_stamp": format_date_key(requested_at, "_"),
    }
    return (
        Tables(spark, folder)
        .consumption_requests()
        .withColumns(formatted_cols)
        .select("request_id", *formatted_cols)
    )


def reading_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each installed point's first and last reading, including those with incorrect timestamps."""
    tables = Tables(spark, folder)
    return coverage.get_reading_span(tables.measurements(), tables.installed())


def points_in_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return all points ranked by name, as in the coverage report."""
    points_df = readings.get_point_details(Tables(spark, folder).points())
    return coverage.rank_by_name(points_df.select("point_id", "point_name"))


def checked_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart cast to its schema, whether reference dates are stored as dates, strings or numbers."""
    return Tables(spark, folder).consumption()


def consumption_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the mart columns that are exported to the receiver."""
    return consumption.select_export_columns(Tables(spark, folder).consumption())


def consumption_of_latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart rows for the latest reference date."""
    mart_df = Tables(spark, folder).consumption()
    return consumption.filter_by_ref_date(
        mart_df, mart_df.agg(F.max("ref_date")).scalar()
    )


def consumption_of_previous_month(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the mart rows for the previous month, which a monthly run selects by default."""
    return consumption.filter_by_ref_date(
        Tables(spark, folder).consumption(),
        previous_month(timestamp_ntz_literal(as_of)),
    )


def consumption_of_typed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart rows for dates requested explicitly, in year-first or day/month/year format."""
    tables = Tables(spark, folder)
    return consumption.filter_by_explicit_dates(
        tables.consumption(), tables.consumption_requests()
    )


def consumption_of_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart rows matching any request, including month-only ones, plus one row per invalid request."""
    tables = Tables(spark, folder)
    requests_df = tables.consumption_requests()
    invalid_df = consumption.find_invalid_requests(requests_df).select(
        col("request_id").alias("invalid_request_id"),
        col("month_text").alias("invalid_text"),
    )
    return consumption.filter_by_requests(
        tables.consumption(), requests_df
    ).unionByName(invalid_df, allowMissingColumns=True)


def consumption_with_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mart with each row's target archive and member."""
    return ref_date_layout().assign(Tables(spark, folder).consumption())


def consumption_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mart to ZIP archives by reference date and read them back."""
    destination = new_scratch_folder(spark, "archives")
    write_archives(
        Tables(spark, folder).consumption().dropna(subset="ref_date"),
        ref_date_layout(),
        destination,
    )
    return read_archives(spark, destination, CONSUMPTION_FILE)


def hourly_series_as_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full series in hourly buckets as plain CSV and read it back."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "hourly-csv")
    export_telemetry_csv(tables, tables.registry(), destination, width=HOUR)
    return read_csv_folders(spark, destination, TELEMETRY_FILE, "network", TEXT)


def backfill_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the full reading history in 180-day chunks and report which files are delivered or skipped."""
    tables, deliveries = Tables(spark, folder), []
    min_time, max_time = (
        tables.measurements()
        .agg(F.min("measure_datetime"), F.max("measure_datetime"))
        .first()
    )
    if min_time:
        start = datetime.combine(min_time.date(), datetime.min.time())
        destination = new_scratch_folder(spark, "backfill")
        deliveries = export_backfill(
            tables,
            tables.registry(),
            destination,
            start,
            max_time,
            180,
            chunks_per_pass=500,
        )
    outcomes = [
        (*delivery.key, delivery.row_count, delivery.status) for delivery in deliveries
    ]
    return create_small_df(
        spark, outcomes, schema_of(network=TEXT, chunk=INT, row_count=LONG, status=TEXT)
    )


def published_members(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish both feeds and count the records in each archive member."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "publish")
    publish(tables, tables.registry(), destination, as_of)
    return (
        published_records(spark, destination)
        .groupBy("archive", "member")
        .agg(count("*").alias("row_count"))
    )
