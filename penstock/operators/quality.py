"""Daily reports on readings: data quality metrics, subnet rollups and export drop reasons."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    to_date,
    when,
)

from penstock.operators.readings import (
    LOOKBACK,
    is_future_dated,
    is_late,
    point_readings,
)
from penstock.operators.registry import get_valid_entries, get_installation_status


def compute_daily_quality_metrics(
    measurements: DataFrame, lateness: timedelta = LOOKBACK
) -> DataFrame:
    """Count null, negative, duplicate, late and future-dated readings and conflicting timestamps per point and day."""
    measure = col("calculated_measure")
    count_conditions = {
        "readings": lit(True),
        "null_values": measure.isNull(),
        "negative_values": measure < 0,
        "late": is_late(lateness),
        "early": is_future_dated(timedelta(0)),
    }
    timestamp_metrics = (
        point_readings(measurements)
        .groupBy("point_id", "measure_datetime")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            (F.min(measure) != F.max(measure)).alias("conflicting"),
        )
    )
    sum_aggs = {name: F.sum(name).alias(name) for name in count_conditions}
    return timestamp_metrics.groupBy(
        "point_id", to_date("measure_datetime").alias("day")
    ).agg(
        sum_aggs["readings"],
        sum_aggs["null_values"],
        sum_aggs["negative_values"],
        F.sum(col("readings") - 1).alias("repeated"),
        count_if("conflicting").alias("conflicting_instants"),
        sum_aggs["late"],
        sum_aggs["early"],
    )


def count_by_drop_reason(
    measurements: DataFrame,
    points: DataFrame,
    equipment: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Count daily readings and points by the first ``reason`` a reading is dropped or altered, or ``exported``."""
    measure = col("calculated_measure")
    daily_counts = measurements.groupBy(
        col("pointconfig_id").alias("point_id"),
        to_date("measure_datetime").alias("day"),
        (measure < 0).alias("negative"),
    ).count()
    registered_points = (
        get_valid_entries(registry)
        .select("point_id", lit(True).alias("listed"))
        .distinct()
    )
    reason = (
        when(col("point_id").isNull(), "no_point")
        .when(col("installed").isNull(), "unknown_point")
        .when(~col("installed"), "no_equipment")
        .when(col("listed").isNull(), "unregistered")
        .when(col("negative").isNull(), "null_value")
        .when(col("negative"), "clamped")
        .otherwise("exported")
    )
    return (
        daily_counts.join(
            get_installation_status(points, equipment), "point_id", "left"
        )
        .join(registered_points, "point_id", "left")
        .groupBy("day", reason.alias("reason"))
        .agg(
            F.sum("count").alias("readings"), count_distinct("point_id").alias("points")
        )
    )


def roll_up_by_subnet(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up daily counts to the ``subnet``, ``network`` and ``all`` levels, counting each sensor once per row."""
    measure = col("calculated_measure")
    count_conditions = {
        "readings": lit(True),
        "null_values": measure.isNull(),
        "negative_values": measure < 0,
    }
    daily_counts = (
        point_readings(measurements)
        .groupBy("point_id", to_date("measure_datetime").alias("day"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    level = (
        when(grouping("network") == 1, "all")
        .when(grouping("subnet") == 1, "network")
        .otherwise("subnet")
    )
    grouping_sets = [
        ["point_id", "network", "subnet"],
        ["point_id", "network"],
        ["point_id"],
    ]
    memberships = (
        get_valid_entries(registry)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"))
        .filter((col("level") != "subnet") | col("subnet").isNotNull())
    )
    return (
        daily_counts.join(memberships, "point_id")
        .groupBy("day", "level", "network", "subnet")
        .agg(
            count("*").alias("sensors"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
