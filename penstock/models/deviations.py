"""Hourly deviation of each analog sensor from its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hour,
    median,
    try_divide,
    weekday,
    when,
)

from penstock.operators.profiles import hour_bucket
from penstock.operators.readings import (
    ANALOG_KINDS,
    usable_readings,
    join_point_details,
)

# Loggers report a failed measurement as about -9999 or 65535; valid readings fall within this range.
PLAUSIBLE_RANGE = (-9000.0, 65000.0)

_MIN_SAMPLES = 4


def compute_hourly_deviations(
    measurements: DataFrame,
    installed_points: DataFrame,
    baseline_filter: Column,
    plausible_range: tuple[float, float],
) -> DataFrame:
    """Return one row per analog sensor and hour with its ``value``, baseline (``usual``) and ``deviation``.

    ``usual`` is the median for that hour of a weekday or weekend, and ``typical`` is the median across all
    hours. Both use only the hours matching ``baseline_filter``. The deviation is relative: 0.5 means 50% above
    baseline. Readings outside ``plausible_range`` are error codes; an hour with only error codes has a null value.
    The windows run over hourly aggregates, so their size is bounded by the date range.
    """
    sensors = installed_points.filter(col("kind").isin(*ANALOG_KINDS))
    is_plausible = col("calculated_measure").between(*plausible_range)
    hourly = (
        join_point_details(
            usable_readings(measurements), sensors, "equipment_id", "kind"
        )
        .groupBy("point_id", "equipment_id", "kind", hour_bucket())
        .agg(avg(when(is_plausible, col("value"))).alias("value"))
        .withColumns(
            {"hour_of_day": hour("hour_start"), "weekend": weekday("hour_start") >= 5}
        )
        .withColumn("learned", when(baseline_filter, col("value")))
        .repartition("point_id")
    )

    def median_by(*keys: str) -> Column:
        """Return the sensor's median per group, or null with too few samples.

        Low-frequency loggers report in most hours only during anomalies, so small samples are biased.
        """
        window = Window.partitionBy("point_id", *keys)
        return when(
            count("learned").over(window) >= _MIN_SAMPLES,
            median("learned").over(window),
        )

    baseline = coalesce(median_by("hour_of_day", "weekend"), median_by("hour_of_day"))
    scale = greatest("usual", col("typical") / 2)
    return (
        hourly.withColumns({"usual": baseline, "typical": median_by()})
        .withColumn("deviation", try_divide(col("value") - col("usual"), scale))
        .drop("hour_of_day", "weekend", "learned")
    )
