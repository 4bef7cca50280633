"""Build the exported time series of per-sensor bucket means, and the corresponding mergeable statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, to_date

from penstock.functions.labels import sensor_label
from penstock.functions.times import (
    DAY,
    HOUR,
    WEEK,
    floor_time,
    utc_to_local,
    time_bucket,
)
from penstock.functions.values import (
    clamp_negative,
    merge_summary_aggs,
    summary_mean,
    summary_aggs,
)
from penstock.operators.readings import point_readings
from penstock.scaling.joins import lookup_join
from penstock.scaling.numbering import with_position

BUCKET_WIDTH = timedelta(minutes=2)
SERIES_KEY = ("network", "name", "timestamp")


def bucket(width: timedelta = BUCKET_WIDTH) -> Column:
    """Return a reading's time bucket, aliased as ``timestamp``."""
    return time_bucket("measure_datetime", width).alias("timestamp")


def mean_reading() -> Column:
    """Return the mean aggregate for the exported ``value``.

    Negatives are clamped to 0 and nulls are ignored. The result is null if all inputs are null.
    """
    return avg(clamp_negative(col("calculated_measure"))).alias("value")


def compute_bucket_means(
    measurements: DataFrame, width: timedelta = BUCKET_WIDTH
) -> DataFrame:
    """Compute the mean ``value`` per ``point_id`` and non-empty time bucket."""
    return (
        point_readings(measurements)
        .groupBy("point_id", bucket(width))
        .agg(mean_reading())
    )


def to_series(point_series: DataFrame, exported_points: DataFrame) -> DataFrame:
    """Replace ``point_id`` with ``network`` and ``name``, emitting a row for each network that exports the point."""
    other_columns = [column for column in point_series.columns if column != "point_id"]
    joined = lookup_join(point_series, exported_points, ["point_id"])
    return joined.select(
        "network", sensor_label(col("point_id")).alias("name"), *other_columns
    )


def build_telemetry_series(
    measurements: DataFrame, exported_points: DataFrame, width: timedelta = BUCKET_WIDTH
) -> DataFrame:
    """Build ``network``, ``name``, ``timestamp`` and ``value`` rows for the points from ``get_exported_points``.

    Readings are aggregated before the join, so only partial aggregates are shuffled and each point
    contributes at most one row per bucket to the join, regardless of its sampling rate.
    """
    return to_series(compute_bucket_means(measurements, width), exported_points)


def filter_registered_readings(
    measurements: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Filter readings to the points in ``sensors``. Duplicate sensor entries do not duplicate readings."""
    return lookup_join(
        point_readings(measurements),
        sensors.select("point_id").distinct(),
        ["point_id"],
        "semi",
    )


def with_delivery_position(series: DataFrame) -> DataFrame:
    """Add each row's ``position`` in delivery order: by network, timestamp and name."""
    return with_position(series, "network", "timestamp", "name")


def compute_bucket_stats(
    measurements: DataFrame, width: timedelta = BUCKET_WIDTH
) -> DataFrame:
    """Compute summary statistics (``n``, ``total``) per point and bucket. Unlike means, these can be merged."""
    return (
        point_readings(measurements)
        .groupBy("point_id", bucket(width))
        .agg(*summary_aggs(col("calculated_measure")))
    )


def compute_equipment_bucket_stats(
    measurements: DataFrame,
    installed_points: DataFrame,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Join ``compute_bucket_stats`` to the points from ``get_installed_points``, adding their equipment columns.

    With a shuffle hash join, each task holds only its partition of the points and streams the statistics. Without
    the hint, Spark would sort all the statistics when there are many points. The output is partitioned by point,
    so merging per point needs no further shuffle and keeps only the merged rows in memory.
    """
    return (
        compute_bucket_stats(measurements, width)
        .join(installed_points.hint("shuffle_hash"), "point_id")
        .select("point_id", "timestamp", "equipment_id", "equipment_name", "n", "total")
    )


def merge_stats(stats: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge summary statistics, grouping by ``keys``."""
    return stats.groupBy(*keys).agg(*merge_summary_aggs())


def with_mean(stats: DataFrame) -> DataFrame:
    """Add each summary's mean as ``value``."""
    return stats.withColumn("value", summary_mean())


def roll_up_by_period(measurements: DataFrame) -> DataFrame:
    """Compute each point's statistics and mean per ``hour``, ``day`` and ``week`` in one pass over the readings."""
    hour = col("timestamp")
    period_starts = {
        "hour": hour,
        "day": floor_time(hour, DAY),
        "week": floor_time(hour, WEEK),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    hourly_stats = compute_bucket_stats(measurements, HOUR).select(
        "*", inline(array(*periods))
    )
    return with_mean(merge_stats(hourly_stats, ["grain", "point_id", "period_start"]))


def compute_local_daily_means(measurements: DataFrame, zone: str) -> DataFrame:
    """Aggregate each point's readings by local day in time zone ``zone``, assuming UTC logger timestamps."""
    readings = point_readings(measurements).withColumn(
        "local", utc_to_local(col("measure_datetime"), zone)
    )
    return readings.groupBy("point_id", to_date("local").alias("local_day")).agg(
        count("*").alias("readings"),
        F.min("local").alias("first_local_time"),
        F.max("local").alias("last_local_time"),
        mean_reading(),
    )
