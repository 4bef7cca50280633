"""Incremental upserts into stored tables. Each function applies one batch and returns the table."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from penstock.functions.dates import truncate_to_month
from penstock.locations import Location, PathLike
from penstock.operators.readings import filter_by_time_range, point_readings
from penstock.operators.registry_files import (
    ENTRY_KEY,
    get_complete_fetches,
    build_validity_periods,
)
from penstock.operators.run_log import last_sent_series, get_run_ranges
from penstock.operators.series import (
    BUCKET_WIDTH,
    SERIES_KEY,
    compute_equipment_bucket_stats,
    with_mean,
)
from penstock.operators.sketches import (
    build_daily_activity_sketches,
    activity_merge_rule,
)
from penstock.schemas import EXPORT_RUNS
from penstock.session import materialize
from penstock.sinks.merges import SUMMED_STATS, MergeRule, max_by_rule, shard_id
from penstock.sinks.stored_table import BatchId, StoredTable

log = logging.getLogger(__name__)


def upsert_readings(measurements: DataFrame, path: PathLike) -> StoredTable:
    """Upsert the most recently received reading per point and timestamp, breaking ties by the largest value."""
    merge_rule = max_by_rule(
        ["day", "point_id", "measure_datetime"],
        ["received_at", "calculated_measure"],
        first_received_at="min(first_received_at)",
    )
    readings = point_readings(measurements).withColumns(
        {"day": to_date("measure_datetime"), "first_received_at": col("received_at")}
    )
    table = StoredTable(measurements.sparkSession, path, "day")
    table.upsert_versions(readings, merge_rule)
    return table


def merge_bucket_stats(
    measurements: DataFrame,
    installed_points: DataFrame,
    path: PathLike,
    batch_id: str,
    width: timedelta = BUCKET_WIDTH,
) -> StoredTable:
    """Merge a batch into the stored aggregates per point and bucket, without rescanning earlier readings.

    The table records each ``batch_id`` so that a replayed batch is not double-counted. If a point has moved
    to other equipment, an updated bucket takes the equipment from the latest ``version``.
    """
    equipment_aggs = {
        name: f"max_by({name}, version)" for name in ("equipment_id", "equipment_name")
    }
    merge_rule = MergeRule(
        ["day", "point_id", "timestamp"],
        {**equipment_aggs, **SUMMED_STATS, "version": "max(version)"},
    )
    table = StoredTable(measurements.sparkSession, path, "day")
    stats = with_mean(
        compute_equipment_bucket_stats(measurements, installed_points, width)
    ).withColumns({"version": lit(table.version + 1), "day": to_date("timestamp")})
    table.upsert(stats, merge_rule, BatchId(batch_id))
    return table


def merge_daily_activity(
    measurements: DataFrame, path: PathLike, batch_id: str
) -> StoredTable:
    """Merge a batch into the stored daily sketches, which can be rolled up into weekly and monthly estimates."""
    daily_sketches = build_daily_activity_sketches(measurements).withColumn(
        "month", truncate_to_month("day")
    )
    table = StoredTable(measurements.sparkSession, path, "month")
    table.upsert(daily_sketches, activity_merge_rule("month", "day"), BatchId(batch_id))
    return table


def upsert_consumption(consumption: DataFrame, path: PathLike) -> StoredTable:
    """Upsert consumption by tag and reading time, keeping the values from the latest reference date."""
    merge_rule = max_by_rule(
        ["month", "tag", "datetime"],
        ["ref_date", "value", "profit", "connections"],
        first_ref_date="min(first_ref_date)",
    )
    updates = consumption.dropna(subset=["tag", "datetime", "ref_date"]).withColumns(
        {"month": truncate_to_month("datetime"), "first_ref_date": col("ref_date")}
    )
    table = StoredTable(consumption.sparkSession, path, "month")
    table.upsert_versions(updates, merge_rule)
    return table


def apply_export_runs(
    measurements: DataFrame,
    exported_points: DataFrame,
    export_runs: DataFrame,
    path: PathLike,
) -> StoredTable:
    """Mirror the receiver's table by upserting the rows sent by the logged runs, keeping the latest run's values.

    This is idempotent, and runs may be applied in any order.
    """
    spark = measurements.sparkSession
    folder = Location.of(spark, path)
    table = StoredTable(spark, folder / "series", "day")
    pending_runs = _unapplied_runs(
        StoredTable(spark, folder / "runs", "month"), export_runs, table.version
    )

    run_ranges = get_run_ranges(pending_runs, measurements)
    start, end = run_ranges.agg(F.min("covers_from"), F.max("started_at")).collect()[0]
    readings_in_range = (
        filter_by_time_range(measurements, start, end)
        if start
        else measurements.filter(lit(False))
    )
    merge_rule = max_by_rule(
        ["day", *SERIES_KEY],
        ["started_at", "run_id", "value"],
        times_sent="sum(times_sent)",
    )
    table.upsert(
        last_sent_series(readings_in_range, exported_points, run_ranges).withColumn(
            "day", to_date("timestamp")
        ),
        merge_rule,
    )
    return table


def _unapplied_runs(
    ledger: StoredTable, export_runs: DataFrame, applied_version: int
) -> DataFrame:
    """Return the runs not yet applied to the table, so that ``times_sent`` counts each run once.

    Each run is recorded in the ledger with its target table version, and its first entry is retained.
    Runs whose target version is not yet committed are pending, including those from an interrupted call.
    """
    keep_first_rule = MergeRule(
        ["month", *EXPORT_RUNS.names], {"version": "min(version)"}
    )
    entries = export_runs.withColumns(
        {"month": truncate_to_month("started_at"), "version": lit(applied_version + 1)}
    )
    ledger.upsert(keep_first_rule(entries), keep_first_rule)
    return ledger.read().filter(col("version") > applied_version)


def merge_registry_fetches(registry_files: DataFrame, path: PathLike) -> StoredTable:
    """Update the registry's validity periods (SCD Type 2), closing entries that were removed from their list.

    Each list's fetches must be passed in order; any at or before the last merged fetch are skipped and logged.
    Failed and empty downloads carry no information about the entries, so they never close one.
    """
    table = StoredTable(registry_files.sparkSession, path, "shard")
    fetches = get_complete_fetches(registry_files)
    open_periods = None
    if table.version:
        history = table.read()
        high_water_marks = history.groupBy("list_name").agg(
            F.max("merged_through").alias("merged_through")
        )
        is_new = col("merged_through").isNull() | (col("fetch") > col("merged_through"))
        incoming_fetches = fetches.join(high_water_marks, "list_name", "left")
        skipped_count, example_id = (
            incoming_fetches.filter(~is_new)
            .agg(count("*"), F.min("fetch.fetch_id"))
            .first()
        )
        if skipped_count:
            log.warning(
                "%d fetch(es) are repeats or out of order and are skipped, such as fetch %d",
                skipped_count,
                example_id,
            )
        fetches = incoming_fetches.filter(is_new).drop("merged_through")
        open_periods = history.filter(col("valid_to").isNull()).drop("merged_through")
    periods = build_validity_periods(materialize(fetches), open_periods)
    merge_rule = max_by_rule(
        ["shard", *ENTRY_KEY, "first_fetch_id", "valid_from"],
        ["merged_through", "valid_to"],
    )
    table.upsert(periods.withColumn("shard", shard_id("list_name")), merge_rule)
    return table
