"""Time series analysis of point readings: volumes, pump cycles, fault detection and as-of joins."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    call_function,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from penstock.functions.times import DAY, HOUR, seconds_between
from penstock.operators.readings import (
    ANALOG_KINDS,
    current_readings,
    get_point_details,
    get_readings_by_kind,
    usable_readings,
)
from penstock.operators.series import BUCKET_WIDTH, compute_bucket_means
from penstock.scaling.slices import (
    to_deduplicated_sequence,
    pair_consecutive_readings,
    slice_index,
    slice_width,
    find_state_runs,
    with_rolling_moments,
)

LITRES_PER_M3 = 1000


def build_sequences(
    measurements: DataFrame,
    points: DataFrame,
    kinds: Collection[str],
    max_slice_width: timedelta = DAY,
) -> DataFrame:
    """Return deduplicated, usable readings for points of the given ``kinds``, ready for time-sliced processing."""
    return to_deduplicated_sequence(
        get_readings_by_kind(measurements, points, kinds), max_slice_width
    )


def fill_gaps(
    measurements: DataFrame,
    max_gap: timedelta = timedelta(minutes=20),
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Linearly interpolate each point's bucket means across gaps of up to ``max_gap``, flagging new rows as ``filled``.

    The window operates on buckets, so each point's partition size is bounded by the time range.
    """
    bucket_start = col("timestamp")
    value = col("value")
    step = col("step")
    point_window = Window.partitionBy("point_id").orderBy(bucket_start)
    gap = lead(bucket_start).over(point_window) - bucket_start
    num_steps = when(
        gap <= lit(max_gap), call_function("div", gap, lit(width))
    ).otherwise(1)
    interpolated_value = value + (col("next_value") - value) * (step / col("steps"))
    return (
        compute_bucket_means(usable_readings(measurements), width)
        .withColumns({"steps": num_steps, "next_value": lead(value).over(point_window)})
        .withColumn("step", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            "point_id",
            (bucket_start + lit(width) * step).alias("timestamp"),
            when(step > 0, interpolated_value).otherwise(value).alias("value"),
            (step > 0).alias("filled"),
        )
    )


def compute_flow_volumes(
    measurements: DataFrame, points: DataFrame, max_hold: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute the daily volume and time-weighted mean flow of each flow meter.

    Each reading is carried forward until the next one, for at most ``max_hold``. Intervals are split at midnight.
    """
    start_time = col("measure_datetime")
    end_time = col("until")
    day = col("day")
    day_start = day.cast("timestamp_ntz")
    hold_seconds = seconds_between(
        greatest(start_time, day_start), least(end_time, day_start + lit(DAY))
    )
    intervals = (
        pair_consecutive_readings(build_sequences(measurements, points, ["flow"]))
        .withColumn("until", least("next_at", start_time + lit(max_hold)))
        .withColumn(
            "offset",
            explode(sequence(lit(0), datediff(to_date(end_time), to_date(start_time)))),
        )
        .withColumn("day", date_add(to_date(start_time), "offset"))
        .withColumn("held", hold_seconds)
    )
    total_seconds = F.sum("held")
    total_litres = F.sum(col("value") * col("held"))
    return (
        intervals.groupBy("point_id", "day")
        .agg(
            total_seconds.alias("covered_seconds"),
            (total_litres / LITRES_PER_M3).alias("volume_m3"),
            try_divide(total_litres, total_seconds).alias("mean_flow"),
        )
        .filter(col("covered_seconds") > 0)
        .withColumn("covered_seconds", F.round("covered_seconds", 6))
    )


def compute_counter_volumes(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the daily volume of each cumulative meter. A negative delta is a counter reset and adds no volume."""
    counters = build_sequences(
        measurements.filter(col("calculated_measure") >= 0), points, ["volume"]
    )
    delta = col("next_value") - col("value")
    return (
        pair_consecutive_readings(counters)
        .groupBy("point_id", to_date("next_at").alias("day"))
        .agg(
            count("*").alias("step_count"),
            count_if(delta < 0).alias("restarts"),
            F.sum(greatest(delta, lit(0.0))).alias("volume_m3"),
            max_by("next_value", "next_at").alias("closing_value"),
        )
    )


def reconcile_meter_volumes(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Compare flow meter volumes with counter volumes per equipment and day.

    Both measure the same water, so a ``ratio`` that drifts from 1 means that one needs calibrating. A day is
    included only if every reporting flow meter has full coverage and no counter was reset.
    """
    point_equipment = get_point_details(points).select("point_id", "equipment_id")
    daily_keys = ["equipment_id", "day"]

    def sum_by_equipment_day(
        volumes: DataFrame, output_column: str, is_valid: Column
    ) -> DataFrame:
        grouped = volumes.join(point_equipment, "point_id").groupBy(daily_keys)
        return grouped.agg(
            when(bool_and(is_valid), F.sum("volume_m3")).alias(output_column)
        ).filter(col(output_column).isNotNull())

    has_full_coverage = col("covered_seconds") == DAY.total_seconds()
    flow_volumes = sum_by_equipment_day(
        compute_flow_volumes(measurements, points), "flow_m3", has_full_coverage
    )
    counter_volumes = sum_by_equipment_day(
        compute_counter_volumes(measurements, points),
        "counter_m3",
        col("restarts") == 0,
    )
    return flow_volumes.join(counter_volumes, daily_keys).withColumn(
        "ratio", try_divide("flow_m3", "counter_m3")
    )


def detect_pump_cycles(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Find the periods in which each pump was on. ``stopped_at`` and ``run_seconds`` are null for ongoing cycles."""
    cycles = find_state_runs(
        build_sequences(measurements, points, ["pump"]),
        col("value") > 0,
        keep=col("state"),
    )
    return cycles.select(
        "point_id",
        "started_at",
        col("next_at").alias("stopped_at"),
        "readings",
        seconds_between(col("started_at"), col("next_at")).alias("run_seconds"),
    )


def detect_flatlines(
    measurements: DataFrame,
    points: DataFrame,
    min_readings: int = 10,
    min_duration: timedelta = HOUR,
) -> DataFrame:
    """Find long runs of identical values from analog sensors, whose readings normally fluctuate slightly."""
    is_long_run = (col("readings") >= min_readings) & (
        col("ended_at") >= col("started_at") + lit(min_duration)
    )
    runs = find_state_runs(
        build_sequences(measurements, points, ANALOG_KINDS),
        col("value"),
        keep=is_long_run,
    )
    return runs.select(
        "point_id", "started_at", "ended_at", "readings", col("state").alias("value")
    )


def detect_spikes(
    measurements: DataFrame,
    points: DataFrame,
    baseline: timedelta = DAY,
    min_readings: int = 12,
    num_stddevs: float = 4.0,
    margin: float = 0.01,
) -> DataFrame:
    """Find readings more than ``num_stddevs`` standard deviations plus ``margin`` from their trailing mean."""
    readings_with_stats = with_rolling_moments(
        build_sequences(measurements, points, ANALOG_KINDS, baseline), baseline
    )
    residual = col("value") - col("mean")
    is_outlier = (col("count") >= min_readings) & (
        F.abs(residual) > num_stddevs * col("deviation") + margin
    )
    return readings_with_stats.filter(is_outlier).select(
        "point_id",
        "measure_datetime",
        "value",
        col("count").alias("baseline_count"),
        col("mean").alias("baseline_mean"),
        when(residual > 0, "high").otherwise("low").alias("direction"),
    )


def asof_join_pressure_with_flow(
    measurements: DataFrame, points: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """Join each pressure reading to the latest flow reading on the same equipment, at most ``tolerance`` earlier.

    Both kinds are unioned and sorted within time slices, which avoids generating candidate pairs. Each slice's
    last flow reading is also replicated to the subsequent slices within ``tolerance``.
    """
    event_time = col("measure_datetime")
    is_flow = col("is_flow")
    installed_points = points.filter(
        col("equipmentinstallation_id").isNotNull()
    ).withColumn("is_flow", col("kind") == "flow")
    readings = get_readings_by_kind(
        measurements, installed_points, ["pressure", "flow"], "equipment_id", "is_flow"
    )
    sliced_readings = (
        current_readings(readings, "equipment_id", "is_flow")
        .withColumn("slice_width", slice_width(readings, "equipment_id"))
        .withColumn("slice", slice_index(event_time))
    )
    min_id_tiebreaker = bitwise_not("point_id")
    carryover_flows = (
        sliced_readings.filter(
            is_flow & (slice_index(event_time + lit(tolerance)) > col("slice"))
        )
        .groupBy("equipment_id", "slice_width", "slice")
        .agg(
            F.max(
                struct(event_time, min_id_tiebreaker, "point_id", "is_flow", "value")
            ).alias("last")
        )
        .select("equipment_id", "slice_width", "slice", "last.*")
        .withColumn(
            "slice",
            explode(
                sequence(col("slice") + 1, slice_index(event_time + lit(tolerance)))
            ),
        )
    )
    columns = [
        "equipment_id",
        "slice",
        "measure_datetime",
        "is_flow",
        "point_id",
        "value",
    ]
    running_window = (
        Window.partitionBy("equipment_id", "slice")
        .orderBy(event_time, is_flow.desc(), min_id_tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_flow = last(
        when(is_flow, struct("point_id", event_time, "value")), ignorenulls=True
    ).over(running_window)
    matched_flow = when(
        col("latest.measure_datetime") >= event_time - lit(tolerance), col("latest")
    )
    return (
        sliced_readings.select(columns)
        .union(carryover_flows.select(columns))
        .withColumn("latest", latest_flow)
        .filter(~is_flow)
        .select(
            "point_id",
            event_time,
            "equipment_id",
            col("value").alias("pressure"),
            matched_flow["point_id"].alias("flow_point_id"),
            matched_flow["measure_datetime"].alias("flow_time"),
            matched_flow["value"].alias("flow"),
        )
    )
