"""Analytical queries over sensor readings and metered consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.jobs.upserts import merge_daily_activity
from penstock.operators import (
    compression,
    consumption,
    correlation,
    profiles,
    series,
    signals,
    sketches,
    subnets,
)
from penstock.plans.defaults import LOCAL_ZONE
from penstock.session import new_scratch_folder
from penstock.sources.tables import Tables


def merge_stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each point's statistics by hour, day and week, with count-weighted means."""
    return series.roll_up_by_period(Tables(spark, folder).measurements())


def local_time_series(
    spark: SparkSession, folder: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each point's mean per local day, treating logger timestamps as UTC."""
    return series.compute_local_daily_means(Tables(spark, folder).measurements(), zone)


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build each point's 2-minute series, interpolating gaps of up to 20 minutes."""
    return signals.fill_gaps(Tables(spark, folder).measurements())


def daily_flow_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volumes and time-weighted means from irregularly sampled flow readings."""
    tables = Tables(spark, folder)
    return signals.compute_flow_volumes(tables.measurements(), tables.points())


def totalizer_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volumes from cumulative counters, accounting for counter resets."""
    tables = Tables(spark, folder)
    return signals.compute_counter_volumes(tables.measurements(), tables.points())


def meter_counter_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each station's daily flow meter and counter volumes to detect meter drift."""
    tables = Tables(spark, folder)
    return signals.reconcile_meter_volumes(tables.measurements(), tables.points())


def pump_run_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start time, stop time and duration of every pump cycle."""
    tables = Tables(spark, folder)
    return signals.detect_pump_cycles(tables.measurements(), tables.points())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a sensor reported a constant value."""
    tables = Tables(spark, folder)
    return signals.detect_flatlines(tables.measurements(), tables.points())


def rolling_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers relative to each point's trailing 24-hour baseline."""
    tables = Tables(spark, folder)
    return signals.detect_spikes(tables.measurements(), tables.points())


def pressure_flow_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each pressure reading to the most recent flow reading on the same equipment."""
    tables = Tables(spark, folder)
    return signals.asof_join_pressure_with_flow(tables.measurements(), tables.points())


def series_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the pressure history with an error tolerance of one metre of head."""
    tables = Tables(spark, folder)
    return compression.downsample_series(tables.measurements(), tables.points())


def equipment_hourly_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot readings to one row per equipment and hour, with a column for each measured quantity."""
    tables = Tables(spark, folder)
    return profiles.pivot_hourly_by_equipment(tables.measurements(), tables.installed())


def weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's typical value and range for every hour of the week."""
    return profiles.compute_hour_of_week_bands(Tables(spark, folder).measurements())


def clipped_operating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each analog sensor's normal operating range, excluding spikes and error codes."""
    tables = Tables(spark, folder)
    return profiles.compute_operating_ranges(tables.measurements(), tables.points())


def level_shift_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each pressure and level series at sustained level shifts."""
    tables = Tables(spark, folder)
    return profiles.segment_by_level_shifts(tables.measurements(), tables.points())


def subnet_sensor_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations within each subnet to identify redundant or misassigned sensors."""
    tables = Tables(spark, folder)
    return correlation.compute_subnet_correlations(
        tables.measurements(), tables.registry()
    )


def minimum_night_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each water subnet's night flow with its baseline from the previous week."""
    tables = Tables(spark, folder)
    return subnets.compute_night_flows(
        tables.measurements(), tables.points(), tables.registry()
    )


def subnet_water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the billed share of each subnet's monthly supply."""
    tables = Tables(spark, folder)
    return subnets.compute_water_balance(
        tables.measurements(), tables.points(), tables.registry(), tables.consumption()
    )


def consumption_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly totals and ratios of metered usage, revenue and connections."""
    return consumption.summarize_by_month(Tables(spark, folder).consumption())


def consumption_tag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tag's month-over-month and year-over-year usage changes, including missing months."""
    return consumption.compute_tag_changes(Tables(spark, folder).consumption())


def consumption_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten consumers and their share of its metered usage."""
    return consumption.get_top_tags(Tables(spark, folder).consumption())


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each point's 5th, 50th and 95th percentiles for setting alarm thresholds."""
    return sketches.estimate_value_quantiles(Tables(spark, folder).measurements())


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly arrival delays per equipment to find links whose latency exceeds the lookback."""
    tables = Tables(spark, folder)
    return sketches.estimate_arrival_delays(tables.measurements(), tables.installed())


def approx_active_points(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active point and export row counts per day, week and month from stored daily sketches."""
    table = merge_daily_activity(
        Tables(spark, folder).measurements(),
        new_scratch_folder(spark, "activity"),
        "history",
    )
    return sketches.estimate_activity_by_period(table.read())


def approx_chatty_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: points that account for a large share of each day's ingested readings."""
    return sketches.find_heavy_hitter_points(Tables(spark, folder).measurements())
