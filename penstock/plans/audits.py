"""Audit queries for data coverage, export completeness and data loss."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from penstock.functions.times import DAY
from penstock.operators import backfill, coverage, quality, run_log, schedule
from penstock.operators.readings import HISTORY_START
from penstock.plans.defaults import BACKFILL_START, RUN_TIME
from penstock.sources.tables import Tables


def coverage_report(
    spark: SparkSession,
    folder: str,
    since: datetime = HISTORY_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Report the first and last reading per equipment and point, numbered in point name order."""
    tables = Tables(spark, folder)
    return coverage.build_coverage_report(
        tables.measurements(), tables.points(), tables.equipment(), since, as_of
    )


def equipment_outages(
    spark: SparkSession,
    folder: str,
    since: datetime = HISTORY_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Detect periods longer than two hours in which a piece of equipment recorded no readings."""
    tables = Tables(spark, folder)
    return coverage.detect_outages(
        tables.measurements(), tables.installed(), since, as_of
    )


def sensor_availability(
    spark: SparkSession,
    folder: str,
    since: datetime = BACKFILL_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Compute each registered sensor's daily and seven-day availability through the last complete day."""
    tables = Tables(spark, folder)
    return coverage.compute_availability(
        tables.measurements(), tables.registry(), since.date(), as_of.date() - DAY
    )


def reading_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, negatives, duplicates, conflicts, late arrivals and future timestamps per point and day."""
    return quality.compute_daily_quality_metrics(Tables(spark, folder).measurements())


def export_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's exportable readings and its dropped readings by reason."""
    tables = Tables(spark, folder)
    return quality.count_by_drop_reason(
        tables.measurements(), tables.points(), tables.equipment(), tables.registry()
    )


def network_subnet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily counts by subnet, by network and overall, without double-counting sensors."""
    tables = Tables(spark, folder)
    return quality.roll_up_by_subnet(tables.measurements(), tables.registry())


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the output of each half-hourly export run with a two-hour lookback."""
    tables = Tables(spark, folder)
    return schedule.simulate_series_per_run(tables.measurements(), tables.exported())


def lookback_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare lookback windows by the share of readings they would export and how often they would send them."""
    return schedule.compare_lookbacks(Tables(spark, folder).measurements())


def export_run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and whether a file was written for each logged run and network."""
    tables = Tables(spark, folder)
    return run_log.build_run_manifest(
        tables.measurements(), tables.exported(), tables.export_runs()
    )


def export_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bucket age at first delivery, per network and day."""
    tables = Tables(spark, folder)
    return run_log.compute_freshness(
        tables.measurements(), tables.exported(), tables.export_runs()
    )


def unsent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per point and day by delivery status: read by a logged run, arrived too late, or never covered."""
    tables = Tables(spark, folder)
    return run_log.count_by_delivery_status(tables.measurements(), tables.export_runs())


def partial_bucket_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find buckets where a later run overwrote a more complete mean with one computed from partial data."""
    tables = Tables(spark, folder)
    return run_log.find_overwritten_buckets(tables.measurements(), tables.export_runs())


def backfill_gap_audit(
    spark: SparkSession,
    folder: str,
    since: datetime = BACKFILL_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Report, per point, the readings that the legacy backfill skipped or read past the end of the range."""
    return backfill.audit_legacy_gaps(
        Tables(spark, folder).measurements(), since, as_of
    )
