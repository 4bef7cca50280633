"""Queries that run an export job and read back its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from penstock.functions.labels import sensor_label
from penstock.jobs.consumption import (
    consumption_folder,
    export_consumption,
    export_consumption_csv,
    export_requested_consumption,
)
from penstock.jobs.onboarding import deliver_new_sensors
from penstock.jobs.publish import publish
from penstock.jobs.recovery import catch_up
from penstock.jobs.telemetry import (
    export_backfill,
    export_telemetry,
    export_telemetry_csv,
)
from penstock.operators.series import SERIES_KEY
from penstock.plans.defaults import BACKFILL_START, NUM_BATCHES, RUN_TIME
from penstock.scaling.batches import split_into_batches
from penstock.scaling.joins import lookup_join
from penstock.schemas import (
    CONSUMPTION_FILE,
    DATE,
    INT,
    TELEMETRY_FILE,
    TEXT,
    schema_of,
)
from penstock.session import new_scratch_folder, create_small_df
from penstock.sinks.stored_table import StoredTable
from penstock.sources.archives import read_archives, read_telemetry_archives
from penstock.sources.csv_folders import read_csv_folders
from penstock.sources.tables import Tables


def telemetry_export(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run one scheduled export of registered sensors' 2-minute means for the last two hours, zipped per network."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "telemetry")
    export_telemetry(tables, tables.registry(), destination, as_of)
    return read_telemetry_archives(spark, destination)


def backfill_export(
    spark: SparkSession,
    folder: str,
    since: datetime = BACKFILL_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill the series over a long time range, zipped per network and 30-day chunk."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "backfill")
    deliveries = export_backfill(tables, tables.registry(), destination, since, as_of)
    chunk_rows = [(delivery.archive, delivery.key[1]) for delivery in deliveries]
    chunks = create_small_df(spark, chunk_rows, schema_of(archive=TEXT, chunk=INT))
    records = read_telemetry_archives(spark, destination)
    return records.join(chunks, "archive").select(
        *SERIES_KEY, "value", "chunk", "archive"
    )


def telemetry_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full series history as plain CSV, partitioned by network."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "telemetry-csv")
    export_telemetry_csv(tables, tables.registry(), destination)
    return read_csv_folders(spark, destination, TELEMETRY_FILE, "network", TEXT)


def consumption_export(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Run the monthly export, writing the previous month's metered consumption to one archive."""
    destination = new_scratch_folder(spark, "consumption")
    export_consumption(Tables(spark, folder), destination, as_of)
    return read_archives(
        spark, consumption_folder(spark, destination), CONSUMPTION_FILE
    )


def consumption_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one consumption archive per requested reference date."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "requests")
    export_requested_consumption(tables, tables.consumption_requests(), destination)
    records = read_archives(
        spark, consumption_folder(spark, destination), CONSUMPTION_FILE
    )
    return records.select("archive", *CONSUMPTION_FILE.schema.names)


def consumption_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full consumption mart as plain CSV partitioned by reference date, then rerun the latest date."""
    tables = Tables(spark, folder)
    destination = new_scratch_folder(spark, "consumption-csv")
    export_consumption_csv(tables, destination)
    if latest_ref_date := tables.consumption().agg(F.max("ref_date")).collect()[0][0]:
        export_consumption_csv(tables, destination, latest_ref_date)
    return read_csv_folders(spark, destination, CONSUMPTION_FILE, "ref_date", DATE)


def publish_exports(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish the telemetry and consumption feeds to one destination and return a delivery receipt."""
    tables = Tables(spark, folder)
    return publish(
        tables, tables.registry(), new_scratch_folder(spark, "publish"), as_of
    )


def export_catch_up(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Resend buckets with readings that no logged run delivered, and return them joined to their ledger entries."""
    tables = Tables(spark, folder)
    scratch_folder = new_scratch_folder(spark, "catch-up")
    catch_up(
        tables.measurements(),
        tables.exported(),
        tables.export_runs(),
        scratch_folder / "archives",
        scratch_folder / "ledger",
        as_of,
    )
    ledger = (
        StoredTable(spark, scratch_folder / "ledger")
        .read()
        .select(*SERIES_KEY, "missed_readings")
    )
    resent_records = read_telemetry_archives(spark, scratch_folder / "archives").select(
        *SERIES_KEY, "value"
    )
    return resent_records.join(ledger.hint("merge"), list(SERIES_KEY))


def new_sensor_history_delivery(
    spark: SparkSession, folder: str, loads: int = NUM_BATCHES
) -> DataFrame:
    """Backfill each sensor's series from before it first appeared in a downloaded sensor list.

    Returns the delivered records with ``listed_at`` from the ledger.
    """
    tables = Tables(spark, folder)
    scratch_folder = new_scratch_folder(spark, "onboarding")
    for batch in split_into_batches(tables.registry_files(), "fetched_at", loads):
        deliver_new_sensors(
            tables, batch, scratch_folder / "archives", scratch_folder / "ledger"
        )
    ledger = StoredTable(spark, scratch_folder / "ledger").read()
    onboarded_sensors = ledger.select(
        "network", sensor_label(col("point_id")).alias("name"), "listed_at"
    )
    delivered_records = read_telemetry_archives(
        spark, scratch_folder / "archives"
    ).select(*SERIES_KEY, "value")
    return lookup_join(delivered_records, onboarded_sensors, ["network", "name"])
