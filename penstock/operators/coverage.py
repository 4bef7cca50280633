"""Data coverage, outages and availability for points and equipment."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    date_add,
    explode,
    hour,
    lead,
    lit,
    sequence,
    to_date,
)

from penstock.functions.times import seconds_between, time_bucket, timestamp_ntz_literal
from penstock.operators.readings import (
    Ids,
    filter_by_time_range,
    get_installed_points,
    filter_by_points,
    point_readings,
    select_points,
    join_point_details,
)
from penstock.operators.registry import get_network_sensors
from penstock.scaling.numbering import with_position

MAX_READING_GAP = timedelta(hours=2)


def get_reading_span(measurements: DataFrame, installed_points: DataFrame) -> DataFrame:
    """Return the first and last reading time of each installed point with readings, including null-valued ones."""
    reading_ts = col("measure_datetime")
    spans = (
        point_readings(measurements)
        .groupBy("point_id")
        .agg(
            F.min(reading_ts).alias("first_reading"),
            F.max(reading_ts).alias("last_reading"),
        )
    )
    return spans.join(installed_points, "point_id").select(
        "equipment_id",
        "equipment_name",
        "point_id",
        "point_name",
        "first_reading",
        "last_reading",
    )


def rank_by_name(report: DataFrame) -> DataFrame:
    """Add a ``position`` column ordered by point name (byte order, nulls last), then by point id."""
    return with_position(report, asc_nulls_last("point_name"), asc("point_id"))


def build_coverage_report(
    measurements: DataFrame,
    points: DataFrame,
    equipment: DataFrame,
    since: datetime,
    as_of: datetime,
    equipment_ids: Ids | None = None,
    point_ids: Ids | None = None,
) -> DataFrame:
    """Build the coverage report from ``since`` to ``as_of``, optionally filtered by equipment or point ids."""
    installed_points = get_installed_points(
        select_points(points, equipment_ids, point_ids), equipment
    )
    readings = filter_by_time_range(measurements, since, as_of)
    if equipment_ids is not None or point_ids is not None:
        readings = filter_by_points(readings, installed_points)
    return rank_by_name(get_reading_span(readings, installed_points))


def detect_outages(
    measurements: DataFrame,
    installed_points: DataFrame,
    since: datetime,
    as_of: datetime,
    max_gap: timedelta = MAX_READING_GAP,
) -> DataFrame:
    """Find gaps longer than ``max_gap`` in which a piece of equipment has no readings from any of its points.

    ``silent_until`` is null for an outage still ongoing at ``as_of``. An outage cannot fit inside a bucket
    of width ``max_gap``, so only each bucket's first and last reading times need to be sorted.
    """
    reading_ts = col("measure_datetime")
    active_buckets = (
        join_point_details(
            filter_by_time_range(measurements, since, as_of),
            installed_points,
            "equipment_id",
        )
        .groupBy("equipment_id", time_bucket(reading_ts, max_gap))
        .agg(
            F.min(reading_ts).alias("first_reading"),
            F.max(reading_ts).alias("silent_from"),
        )
    )
    next_reading_ts = lead("first_reading").over(
        Window.partitionBy("equipment_id").orderBy("first_reading")
    )
    gap_start = col("silent_from")
    gap_end = coalesce("silent_until", timestamp_ntz_literal(as_of))
    return (
        active_buckets.select(
            "equipment_id", "silent_from", next_reading_ts.alias("silent_until")
        )
        .filter(gap_end > gap_start + lit(max_gap))
        .withColumn("silent_seconds", seconds_between(gap_start, gap_end))
    )


def compute_availability(
    measurements: DataFrame, registry: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily ``hours_with_data`` and rolling seven-day availability for each registered sensor."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    start = datetime.combine(first_day, datetime.min.time())
    end = datetime.combine(last_day, datetime.max.time())
    hour_bit = call_function("shiftleft", lit(1), hour("measure_datetime"))
    daily_coverage = (
        point_readings(filter_by_time_range(measurements, start, end))
        .filter(col("calculated_measure").isNotNull())
        .groupBy("point_id", to_date("measure_datetime").alias("day"))
        .agg(bit_count(bit_or(hour_bit)).alias("hours_with_data"))
    )
    offsets = explode(sequence(lit(0), lit((last_day - first_day).days)))
    date_spine = get_network_sensors(registry).withColumn("offset", offsets)
    rolling_window = (
        Window.partitionBy("network", "point_id")
        .orderBy("day")
        .rowsBetween(-6, Window.currentRow)
    )
    return (
        date_spine.withColumn("day", date_add(lit(first_day), "offset"))
        .join(daily_coverage, ["point_id", "day"], "left")
        .fillna(0, ["hours_with_data"])
        .select("network", "point_id", "day", "hours_with_data")
        .withColumn("availability_7d", avg("hours_with_data").over(rolling_window) / 24)
    )
