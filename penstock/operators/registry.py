"""Point selection and validation checks for the sensor registry."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    when,
)

from penstock.functions.labels import sensor_id
from penstock.functions.times import timestamp_ntz_literal
from penstock.operators.readings import (
    LOOKBACK,
    filter_by_time_range,
    get_installed_points,
    get_lookback_start,
    get_point_details,
    point_readings,
)
from penstock.schemas import NETWORKS, REGISTRY


def get_valid_entries(registry: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid entries as ``network``, ``subnet``, ``point_id`` and ``extra_columns``, keeping duplicates.

    An entry is valid if its type exactly matches a network and its label contains a point id.
    """
    point_id = sensor_id(col("sensor")).alias("point_id")
    entries = registry.select(
        col("type").alias("network"), "subnet", point_id, *extra_columns
    )
    return entries.filter(col("network").isin(*NETWORKS) & col("point_id").isNotNull())


def get_network_sensors(registry: DataFrame) -> DataFrame:
    """Return the distinct registered ``network`` and ``point_id`` pairs."""
    return get_valid_entries(registry).select("network", "point_id").distinct()


def get_subnet_sensors(registry: DataFrame) -> DataFrame:
    """Return the distinct registered ``network``, ``subnet`` and ``point_id`` rows, excluding null subnets."""
    return get_valid_entries(registry).filter(col("subnet").isNotNull()).distinct()


def get_exported_points(
    points: DataFrame, equipment: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the ``network`` and ``point_id`` of registered points that exist and are installed on known equipment."""
    installed_points = get_installed_points(points, equipment)
    return (
        get_network_sensors(registry)
        .join(installed_points, "point_id", "semi")
        .select("network", "point_id")
    )


def exclude_removed_entries(registry: DataFrame, removed: DataFrame) -> DataFrame:
    """Return distinct entries not in ``removed``, using null-safe equality on all three registry columns."""
    return (
        registry.select(REGISTRY.names)
        .distinct()
        .subtract(removed.select(REGISTRY.names).distinct())
    )


def find_unknown_sensors(registry: DataFrame, points: DataFrame) -> DataFrame:
    """Find distinct entries whose label is malformed or references a nonexistent point."""
    return (
        _get_distinct_entries(registry)
        .join(get_point_details(points), "point_id", "anti")
        .select(*REGISTRY.names, "point_id")
    )


def find_silent_sensors(
    registry: DataFrame,
    points: DataFrame,
    measurements: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Find registered sensors that exist in ``points`` but have no readings from ``start`` to ``end``."""
    reporting_points = (
        point_readings(filter_by_time_range(measurements, start, end))
        .select("point_id")
        .distinct()
    )
    existing_sensors = get_network_sensors(registry).join(
        get_point_details(points), "point_id", "semi"
    )
    return existing_sensors.join(reporting_points, "point_id", "anti").select(
        "network", "point_id"
    )


def get_installation_status(points: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return each ``point_id`` with a flag for whether it is ``installed`` on known equipment."""
    equipment_lookup = equipment.select(
        col("id").alias("equipment_id"), lit(True).alias("found")
    )
    return (
        get_point_details(points)
        .join(equipment_lookup, "equipment_id", "left")
        .select("point_id", col("found").isNotNull().alias("installed"))
    )


def check_onboarding(
    registry: DataFrame,
    points: DataFrame,
    equipment: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each distinct entry with its latest reading time up to ``as_of`` and its onboarding status.

    The status is the first failed check that blocks export: ``bad_label``, ``bad_type``,
    ``unknown_point``, ``no_equipment`` or ``silent``. Entries that pass every check are ``active``.
    """
    readings = point_readings(filter_by_time_range(measurements, None, as_of))
    last_readings = readings.groupBy("point_id").agg(
        F.max("measure_datetime").alias("last_reading")
    )
    status = (
        when(col("point_id").isNull(), "bad_label")
        .when(col("type").isNull() | ~col("type").isin(*NETWORKS), "bad_type")
        .when(col("installed").isNull(), "unknown_point")
        .when(~col("installed"), "no_equipment")
        .when(
            col("last_reading")
            >= timestamp_ntz_literal(get_lookback_start(as_of, lookback)),
            "active",
        )
        .otherwise("silent")
    )
    return (
        _get_distinct_entries(registry)
        .join(get_installation_status(points, equipment), "point_id", "left")
        .join(last_readings, "point_id", "left")
        .select(*REGISTRY.names, "point_id", "last_reading", status.alias("status"))
    )


def find_unregistered_points(
    measurements: DataFrame, points: DataFrame, registry: DataFrame, removed: DataFrame
) -> DataFrame:
    """Find points that have readings but are not registered, flagging whether each is known or retired."""
    activity = (
        point_readings(measurements)
        .groupBy("point_id")
        .agg(
            count("*").alias("readings"), F.max("received_at").alias("last_received_at")
        )
    )
    known_points = get_point_details(points).select(
        "point_id", "point_name", lit(True).alias("known")
    )
    retired_points = (
        get_valid_entries(removed)
        .select("point_id", lit(True).alias("retired"))
        .distinct()
    )
    return (
        activity.join(get_network_sensors(registry), "point_id", "anti")
        .join(known_points, "point_id", "left")
        .join(retired_points, "point_id", "left")
        .fillna(False, ["known", "retired"])
        .select(
            "point_id", "point_name", "known", "retired", "readings", "last_received_at"
        )
    )


def find_conflicts(registry: DataFrame) -> DataFrame:
    """Find points with multiple entries, classified as ``both_networks``, ``several_subnets`` or ``repeated``."""
    entry_counts = (
        get_valid_entries(registry).groupBy("point_id", "network", "subnet").count()
    )
    per_point = entry_counts.groupBy("point_id").agg(
        F.sum("count").alias("listings"),
        size(collect_set("network")).alias("network_count"),
        sort_array(collect_set("subnet")).alias("subnets"),
    )
    conflict = (
        when(col("network_count") > 1, "both_networks")
        .when(size("subnets") > 1, "several_subnets")
        .otherwise("repeated")
    )
    return per_point.filter(col("listings") > 1).select(
        "point_id",
        "listings",
        "network_count",
        size("subnets").alias("subnet_count"),
        array_join("subnets", ",").alias("subnets"),
        conflict.alias("conflict"),
    )


def _get_distinct_entries(registry: DataFrame) -> DataFrame:
    return (
        registry.select(REGISTRY.names)
        .distinct()
        .withColumn("point_id", sensor_id(col("sensor")))
    )
