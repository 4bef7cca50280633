"""Approximate aggregations using sketches: fixed-size summaries built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    trunc,
    xxhash64,
)

from penstock.functions.times import seconds_between
from penstock.operators.readings import (
    point_readings,
    usable_readings,
    join_point_details,
)
from penstock.operators.series import bucket
from penstock.sinks.merges import MergeRule

# Quantile rank error is at most 1/2000. Distinct counts are exact up to 2^14 and within about 1% above that.
_QUANTILE_ACCURACY = 2000
_LOG_SKETCH_ENTRIES = 14
_ACTIVITY_SKETCHES = ("points", "buckets")


def estimate_value_quantiles(measurements: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each point's values over its full history."""
    grouped = usable_readings(measurements).groupBy("point_id")
    return _approx_quantiles(
        grouped, col("value"), {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def estimate_arrival_delays(
    measurements: DataFrame, installed_points: DataFrame
) -> DataFrame:
    """Estimate the median and tail latency from measurement to ingestion, per equipment and arrival week."""
    week = trunc(to_date("received_at"), "week").alias("week")
    grouped = join_point_details(
        measurements, installed_points, "equipment_id"
    ).groupBy("equipment_id", week)
    delay = seconds_between(col("measure_datetime"), col("received_at"))
    return _approx_quantiles(
        grouped, delay, {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    )


def build_daily_activity_sketches(measurements: DataFrame) -> DataFrame:
    """Count each day's readings and build sketches of its distinct points and export rows.

    Theta sketches depend only on the set of input values, so row order and duplicates do not affect them.
    """
    readings = point_readings(measurements).select(
        "point_id", to_date("measure_datetime").alias("day"), bucket()
    )
    return readings.groupBy("day").agg(
        count("*").alias("readings"),
        theta_sketch_agg("point_id", _LOG_SKETCH_ENTRIES).alias("points"),
        theta_sketch_agg(xxhash64("point_id", "timestamp"), _LOG_SKETCH_ENTRIES).alias(
            "buckets"
        ),
    )


def activity_merge_rule(*keys: str) -> MergeRule:
    """Return a merge rule that sums reading counts and unions activity sketches by ``keys``."""
    union_exprs = {
        name: f"theta_union_agg({name}, {_LOG_SKETCH_ENTRIES})"
        for name in _ACTIVITY_SKETCHES
    }
    return MergeRule(list(keys), {"readings": "sum(readings)", **union_exprs})


def estimate_activity_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate activity per ``day``, ``week`` and ``month``.

    Merges the output of ``build_daily_activity_sketches`` without rescanning the readings.
    """
    day = col("day")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged = activity_merge_rule("grain", "period_start")(
        daily_sketches.select("*", inline(array(*periods)))
    )
    return merged.withColumns(
        {name: theta_sketch_estimate(name) for name in _ACTIVITY_SKETCHES}
    )


def find_heavy_hitter_points(measurements: DataFrame, share: float = 0.02) -> DataFrame:
    """Find points that account for at least ``share`` of a day's arrivals, excluding any below ``share / 2``.

    The frequent-items sketch is sized to keep its error below a tenth of ``share``, and the filter threshold
    is the midpoint of the two bounds.
    """
    num_candidates = math.ceil(2 / share)
    top_points = call_function(
        "approx_top_k", col("point_id"), lit(num_candidates), lit(20 * num_candidates)
    )
    return (
        point_readings(measurements)
        .groupBy(to_date("received_at").alias("day"))
        .agg(top_points.alias("leaders"), count("*").alias("day_readings"))
        .select(
            "day",
            inline("leaders").alias("point_id", "estimated_readings"),
            "day_readings",
        )
        .filter(col("estimated_readings") >= 0.75 * share * col("day_readings"))
    )


def _approx_quantiles(
    grouped: GroupedData, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    aggregated = grouped.agg(
        count("*").alias("readings"),
        percentile_approx(
            value, list(probabilities.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    return aggregated.withColumns(
        {name: col("quantiles")[index] for index, name in enumerate(probabilities)}
    ).drop("quantiles")
