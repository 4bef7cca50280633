"""Filter readings and join them to point and equipment metadata."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from penstock.functions.times import date_literal, timestamp_ntz_literal
from penstock.functions.values import clamp_negative, is_finite
from penstock.scaling.joins import lookup_join

LOOKBACK = timedelta(hours=2)
HISTORY_START = datetime(2022, 1, 1)
CLOCK_TOLERANCE = timedelta(hours=1)
ANALOG_KINDS = ("pressure", "flow", "level")

# Maximum number of point ids to push down to a source as a filter.
MAX_PUSHED_IDS = 20_000

Ids = Collection[int] | DataFrame


def filter_by_time_range(
    measurements: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return readings measured from ``start`` to ``end``, inclusive; None leaves that side unbounded.

    Landed tables are also filtered on their ``day`` column to enable partition pruning.
    """
    for bound, compare in ((start, ge), (end, le)):
        if bound is not None:
            measurements = measurements.filter(
                compare(col("measure_datetime"), timestamp_ntz_literal(bound))
            )
            if "day" in measurements.columns:
                measurements = measurements.filter(
                    compare(col("day"), date_literal(bound.date()))
                )
    return measurements


def collect_pushdown_ids(points: DataFrame) -> list[int] | None:
    """Collect the distinct ``point_id`` values, or return None if there are too many rows for filter pushdown."""
    rows = points.select("point_id").dropna().limit(MAX_PUSHED_IDS + 1).collect()
    return (
        sorted({int(row.point_id) for row in rows})
        if len(rows) <= MAX_PUSHED_IDS
        else None
    )


def filter_by_points(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Keep readings for each ``point_id`` in ``points``, using filter pushdown or, for large sets, a semi-join."""
    ids = collect_pushdown_ids(points)
    if ids is None:
        join_keys = points.select(col("point_id").alias("pointconfig_id")).distinct()
        return lookup_join(measurements, join_keys, ["pointconfig_id"], "semi")
    # A SQL string sends the list to the JVM in one call; ``isin`` would make several calls per id.
    return measurements.filter(
        f"pointconfig_id IN ({', '.join(f'{point_id}L' for point_id in ids)})"
        if ids
        else "false"
    )


def get_lookback_start(as_of: datetime, lookback: timedelta = LOOKBACK) -> datetime:
    """Return the start of the lookback window ending at ``as_of``, truncated to whole seconds."""
    if lookback < timedelta(0):
        raise ValueError(f"the lookback cannot be negative, got {lookback}")
    return (as_of - lookback).replace(microsecond=0)


def filter_by_lookback(
    measurements: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return readings in the lookback window ending at ``as_of``."""
    return filter_by_time_range(
        measurements, get_lookback_start(as_of, lookback), as_of
    )


def is_late(lateness: timedelta = LOOKBACK) -> Column:
    """Check whether a reading was received more than ``lateness`` after it was measured."""
    return col("received_at") > col("measure_datetime") + lit(lateness)


def is_future_dated(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Check whether a reading's measurement time is more than ``tolerance`` after it was received."""
    return col("measure_datetime") > col("received_at") + lit(tolerance)


def point_readings(measurements: DataFrame) -> DataFrame:
    """Rename ``pointconfig_id`` to the standard output name ``point_id`` and drop rows where it is null."""
    return measurements.withColumnRenamed("pointconfig_id", "point_id").filter(
        col("point_id").isNotNull()
    )


def usable_readings(measurements: DataFrame) -> DataFrame:
    """Keep readings with a point id and a finite measure, adding ``value`` with negatives clamped to 0."""
    measure = col("calculated_measure")
    return (
        point_readings(measurements)
        .filter(is_finite(measure))
        .withColumn("value", clamp_negative(measure))
    )


def current_readings(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate usable readings per point and timestamp by latest ``received_at``, then largest ``value``."""
    keys = ["point_id", *extra_keys, "measure_datetime"]
    latest = readings.groupBy(*keys).agg(
        F.max(struct("received_at", "value")).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def get_point_details(points: DataFrame) -> DataFrame:
    """Rename the points table's columns to their standard output names."""
    column_mapping = {
        "id": "point_id",
        "name": "point_name",
        "equipmentinstallation_id": "equipment_id",
    }
    return points.withColumnsRenamed(column_mapping)


def get_installed_points(points: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return points installed on known equipment, with ``equipment_name`` added."""
    equipment_lookup = equipment.select(
        col("id").alias("equipment_id"), col("name").alias("equipment_name")
    )
    return get_point_details(points).join(equipment_lookup, "equipment_id")


def select_points(
    points: DataFrame, equipment_ids: Ids | None = None, point_ids: Ids | None = None
) -> DataFrame:
    """Filter points by optional equipment and point ids, each a collection or a single-column DataFrame."""
    for column, ids in (("equipmentinstallation_id", equipment_ids), ("id", point_ids)):
        if isinstance(ids, DataFrame):
            points = points.join(
                ids.toDF("_wanted"), col(column) == col("_wanted"), "semi"
            )
        elif ids is not None:
            points = points.filter(col(column).isin(list(ids)))
    return points


def join_point_details(
    measurements: DataFrame, point_details: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join readings to ``point_details`` on ``point_id``, adding the given ``columns``."""
    return lookup_join(
        point_readings(measurements),
        point_details.select("point_id", *columns),
        ["point_id"],
    )


def get_readings_by_kind(
    measurements: DataFrame, points: DataFrame, kinds: Collection[str], *columns: str
) -> DataFrame:
    """Return usable readings for points of the given ``kinds``, with the requested point detail ``columns``."""
    matching_points = get_point_details(points).filter(col("kind").isin(list(kinds)))
    return join_point_details(usable_readings(measurements), matching_points, *columns)
