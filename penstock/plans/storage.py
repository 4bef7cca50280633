"""Plans that run a landing or upsert job against an empty table and read back the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from penstock.jobs import landing, upserts
from penstock.operators.registry_files import ENTRY_KEY
from penstock.operators.series import SERIES_KEY
from penstock.plans.defaults import NUM_BATCHES
from penstock.scaling.batches import split_into_batches
from penstock.session import new_scratch_folder
from penstock.sources.tables import Tables


def telemetry_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land readings by day, quarantine invalid ones, and return row counts per outcome and day."""
    scratch_dir = new_scratch_folder(spark, "landing")
    landed = landing.land_telemetry(
        Tables(spark, folder), scratch_dir / "readings", scratch_dir / "quarantine"
    )
    return landing.telemetry_landing_report(landed)


def consumption_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the mart by reference date, quarantine invalid rows, and return row counts per outcome and date."""
    scratch_dir = new_scratch_folder(spark, "landing")
    landed = landing.land_consumption(
        Tables(spark, folder), scratch_dir / "consumption", scratch_dir / "quarantine"
    )
    return landing.consumption_landing_report(landed)


def reading_correction_upsert(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Upsert readings in arrival order and return the current reading per point and timestamp."""
    path = new_scratch_folder(spark, "current-readings")
    for batch_df in split_into_batches(
        Tables(spark, folder).measurements(), "received_at", loads
    ):
        table = upserts.upsert_readings(batch_df, path)
    return table.read().select(
        "point_id",
        "measure_datetime",
        "calculated_measure",
        "received_at",
        "first_received_at",
    )


def bucket_stats_incremental_merge(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally merge readings in arrival order and return the stored 2-minute statistics per point."""
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "bucket-stats")
    installed_df = tables.installed()
    for batch_id, batch_df in enumerate(
        split_into_batches(tables.measurements(), "received_at", loads)
    ):
        table = upserts.merge_bucket_stats(
            batch_df, installed_df, path, f"load-{batch_id}"
        )
    return table.read().select(
        "point_id", "timestamp", "equipment_id", "equipment_name", "n", "total", "value"
    )


def receiver_series_upsert(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Replay the logged export runs and return the receiver's table with each row's delivery count."""
    tables = Tables(spark, folder)
    path = new_scratch_folder(spark, "receiver")
    measurements_df = tables.measurements()
    exported_df = tables.exported()
    for runs_df in split_into_batches(tables.export_runs(), "started_at", loads):
        table = upserts.apply_export_runs(measurements_df, exported_df, runs_df, path)
    return table.read().select(*SERIES_KEY, "value", "run_id", "times_sent")


def consumption_restatement_upsert(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Upsert the mart in reference date order and return the current consumption figures."""
    path = new_scratch_folder(spark, "current-consumption")
    for batch_df in split_into_batches(
        Tables(spark, folder).consumption(), "ref_date", loads
    ):
        table = upserts.upsert_consumption(batch_df, path)
    return table.read().select(
        "tag",
        "datetime",
        "value",
        "profit",
        "connections",
        "ref_date",
        "first_ref_date",
    )


def registry_change_history(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Merge registry snapshots in fetch order and return each entry's validity intervals."""
    path = new_scratch_folder(spark, "registry-history")
    for batch_df in split_into_batches(
        Tables(spark, folder).registry_files(), "fetched_at", loads
    ):
        table = upserts.merge_registry_fetches(batch_df, path)
    return table.read().select(*ENTRY_KEY, "first_fetch_id", "valid_from", "valid_to")
