"""What is normal for a point or a piece of equipment."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    greatest,
    hour,
    lit,
    size,
    sqrt,
    to_date,
    weekday,
    when,
)

from penstock.functions.times import HOUR, time_bucket
from penstock.operators.readings import (
    ANALOG_KINDS,
    get_readings_by_kind,
    usable_readings,
    join_point_details,
)
from penstock.scaling.groups import apply_per_group
from penstock.scaling.joins import lookup_join
from penstock.scaling.quantiles import exact_quantiles
from penstock.schemas import DATE, DOUBLE, INT, LONG, schema_of
from penstock.session import materialize

VALUES_IN_MEMORY = 200_000

_CLIP_MARGIN = 1e-6
_SHIFT_MARGIN = 1e-3
_SPLIT_TIE_TOLERANCE = 1e-9
_OPERATING_RANGE_SCHEMA = schema_of(
    rounds=INT, kept=LONG, discarded=LONG, low=DOUBLE, high=DOUBLE, mean_value=DOUBLE
)
_SEGMENT_SCHEMA = schema_of(first_day=DATE, last_day=DATE, days=INT, mean_value=DOUBLE)


def hour_bucket() -> Column:
    """A reading's hour, as the column ``hour_start``."""
    return time_bucket("measure_datetime", HOUR).alias("hour_start")


def compute_hourly_means(readings: DataFrame, *also_by: str) -> DataFrame:
    """The mean ``value`` of usable readings per point and ``hour_start``."""
    return readings.groupBy("point_id", *also_by, hour_bucket()).agg(
        avg("value").alias("value")
    )


def pivot_hourly_by_equipment(
    measurements: DataFrame, installed: DataFrame
) -> DataFrame:
    """One row per piece of equipment and hour, with a column for each quantity that it measures."""

    def of_kind(kind: str) -> Column:
        return when(col("kind") == kind, col("value"))

    return (
        join_point_details(
            usable_readings(measurements), installed, "equipment_id", "kind"
        )
        .groupBy("equipment_id", hour_bucket())
        .agg(
            count("*").alias("readings"),
            avg(of_kind("pressure")).alias("mean_pressure"),
            avg(of_kind("flow")).alias("mean_flow"),
            avg(of_kind("level")).alias("mean_level"),
            avg((of_kind("pump") > 0).cast("double")).alias("pump_on_share"),
            F.max(of_kind("volume")).alias("max_volume"),
            F.min(of_kind("battery")).alias("min_battery"),
        )
    )


def compute_hour_of_week_bands(measurements: DataFrame) -> DataFrame:
    """Each point's exact median and 10-90% band per ``weekday`` (Monday is 1) and ``hour_of_day``."""
    day = to_date("measure_datetime")
    readings = usable_readings(measurements).withColumns(
        {"weekday": weekday(day) + 1, "hour_of_day": hour("measure_datetime")}
    )
    counts = [
        count("*").alias("readings"),
        size(collect_set(day)).cast("bigint").alias("days"),
    ]
    return exact_quantiles(
        readings,
        ["point_id", "weekday", "hour_of_day"],
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        counts,
    )


def compute_operating_ranges(
    measurements: DataFrame,
    points: DataFrame,
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Each analog sensor's range after sigma clipping, which removes spikes and error codes.

    A pass discards the values more than ``deviations`` standard deviations from the mean of those
    left. Readings are first reduced to a count per value. A point whose distinct values fit in memory
    is then clipped in one go; the others are clipped with distributed aggregations, pass by pass.
    """
    readings = get_readings_by_kind(measurements, points, ANALOG_KINDS)
    counts = materialize(
        readings.groupBy("point_id", "value").agg(count("*").alias("weight"))
    )

    def clip(value: np.ndarray, weight: np.ndarray) -> dict[str, list]:
        return _sigma_clip_in_memory(value, weight, deviations, max_passes)

    large = (
        counts.groupBy("point_id")
        .count()
        .filter(col("count") > VALUES_IN_MEMORY)
        .select("point_id")
    )
    if large.isEmpty():
        return apply_per_group(counts, ["point_id"], clip, _OPERATING_RANGE_SCHEMA)
    large = materialize(large)
    in_memory = apply_per_group(
        lookup_join(counts, large, ["point_id"], "anti"),
        ["point_id"],
        clip,
        _OPERATING_RANGE_SCHEMA,
    )
    large_counts = materialize(lookup_join(counts, large, ["point_id"], "semi"))
    return in_memory.unionByName(
        _sigma_clip_distributed(large_counts, deviations, max_passes)
    )


def _sigma_clip_in_memory(
    values: np.ndarray, weights: np.ndarray, deviations: float, max_passes: int
) -> dict[str, list]:
    order = np.argsort(values)
    values, weights, total, passes = values[order], weights[order], weights.sum(), 0
    while True:
        mean = np.average(values, weights=weights)
        reach = (
            deviations * np.sqrt(np.average((values - mean) ** 2, weights=weights))
            + _CLIP_MARGIN
        )
        outlying = np.abs(values - mean) > reach
        if passes == max_passes or not outlying.any():
            break
        values = values[~outlying]
        weights = weights[~outlying]
        passes = passes + 1
    row = (passes, weights.sum(), total - weights.sum(), values[0], values[-1], mean)
    return {name: [figure] for name, figure in zip(_OPERATING_RANGE_SCHEMA.names, row)}


def _sigma_clip_distributed(
    counts: DataFrame, deviations: float, max_passes: int
) -> DataFrame:
    """The kept values always form an interval, so a point's state between passes is one row."""
    value = col("value")
    weight = col("weight")
    mean = col("mean_value")
    kept = value.between(col("low"), col("high"))
    summary = [
        F.sum(weight).alias("kept"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
    ]
    reach = (
        deviations * sqrt(F.sum(weight * F.pow(value - mean, 2)) / F.sum(weight))
        + _CLIP_MARGIN
    )
    has_outliers = greatest(col("high") - mean, mean - col("low")) > col("reach")

    finished = []
    active = materialize(
        counts.groupBy("point_id").agg(F.sum(weight).alias("total"), *summary)
    )
    for passes in range(max_passes):
        remaining = lookup_join(counts, active, ["point_id"], condition=kept)
        measured = materialize(
            remaining.groupBy(active.columns).agg(reach.alias("reach"))
        )
        finished.append(
            measured.filter(~has_outliers)
            .drop("reach")
            .withColumn("rounds", lit(passes))
        )
        within_reach = kept & (F.abs(value - mean) <= col("reach"))
        left = lookup_join(
            counts, measured.filter(has_outliers), ["point_id"], condition=within_reach
        )
        active = materialize(left.groupBy("point_id", "total").agg(*summary))
        if active.isEmpty():
            break
    finished.append(active.withColumn("rounds", lit(max_passes)))
    ranges = reduce(DataFrame.unionByName, finished).withColumn(
        "discarded", col("total") - col("kept")
    )
    return ranges.select("point_id", *_OPERATING_RANGE_SCHEMA.names)


def segment_by_level_shifts(
    measurements: DataFrame,
    points: DataFrame,
    min_days: int = 5,
    min_shift: float = 0.1,
) -> DataFrame:
    """Split each pressure and level history where its daily median shifts by over ``min_shift`` for good.

    This is binary segmentation, with at least ``min_days`` on each side of a cut. It runs per point on
    one median per day.
    """
    readings = get_readings_by_kind(measurements, points, ["pressure", "level"])
    medians = exact_quantiles(
        readings.withColumn("day", to_date("measure_datetime")),
        ["point_id", "day"],
        {"median": 0.5},
    )

    def segment(day: np.ndarray, median: np.ndarray) -> dict[str, np.ndarray]:
        order = np.argsort(day)
        day, median = day[order], median[order]
        bounds = np.array(_find_segment_bounds(median, min_days, min_shift))
        starts, lengths = bounds[:-1], np.diff(bounds)
        means = np.add.reduceat(median, starts) / lengths
        return {
            "first_day": day[starts],
            "last_day": day[bounds[1:] - 1],
            "days": lengths,
            "mean_value": means,
        }

    return apply_per_group(medians, ["point_id"], segment, _SEGMENT_SCHEMA)


def _find_segment_bounds(
    values: np.ndarray, min_days: int, min_shift: float
) -> list[int]:
    bounds = [0, len(values)]
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        if cut := _find_change_point(values[start:end], min_days, min_shift):
            bounds.append(start + cut)
            pending += [(start, start + cut), (start + cut, end)]
    return sorted(bounds)


def _find_change_point(
    values: np.ndarray, min_days: int, min_shift: float
) -> int | None:
    """The earliest cut that explains the most squared deviation, if its two sides differ enough."""
    left = np.arange(min_days, len(values) - min_days + 1)
    if not len(left):
        return None
    right, mean = len(values) - left, values.mean()
    surplus = np.cumsum(values - mean)[left - 1]
    shift = surplus / left + surplus / right
    explained = surplus * shift
    best = np.argmax(explained >= explained.max() - _SPLIT_TIE_TOLERANCE)
    return (
        int(left[best]) if abs(shift[best]) > min_shift * mean + _SHIFT_MARGIN else None
    )
