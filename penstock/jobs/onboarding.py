"""Backfill the receiver with the history of sensors newly added to a downloaded sensor list."""

from __future__ import annotations

import logging
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from penstock.functions.dates import truncate_to_month
from penstock.locations import PathLike
from penstock.operators.readings import get_installed_points
from penstock.operators.registry import get_valid_entries
from penstock.operators.registry_files import parse_sensor_lists
from penstock.operators.series import BUCKET_WIDTH, to_series, compute_bucket_means
from penstock.scaling.joins import lookup_join
from penstock.session import materialize
from penstock.sinks.archives import Delivery, write_archives
from penstock.sinks.layouts import TELEMETRY_PREFIX, network_layout
from penstock.sinks.stored_table import StoredTable
from penstock.sources.tables import Source

log = logging.getLogger(__name__)


class OnboardingResult(NamedTuple):
    """Deliveries, new sensor statuses (``served``, ``no_readings`` or ``unknown_point``) and unusable fetches."""

    deliveries: list[Delivery]
    sensors: DataFrame
    bad_fetches: DataFrame


def deliver_new_sensors(
    source: Source,
    registry_files: DataFrame,
    destination: PathLike,
    ledger_path: PathLike,
    width: timedelta = BUCKET_WIDTH,
    prefix: str = TELEMETRY_PREFIX,
) -> OnboardingResult:
    """For each new sensor in ``registry_files``, export the buckets that start before it was first listed.

    Fetches must be passed in chronological order. After the export, sensors found in the source are recorded in
    the ledger with their ``listed_at`` and are never backfilled again. Archives are named ``<prefix>-HISTORY``
    and numbered by ledger version, so only a retry can overwrite one.
    """
    ledger = StoredTable(source.spark, ledger_path, "month")
    # The local copy does not show when a sensor was listed, so replace it with the downloaded text.
    lines = materialize(
        parse_sensor_lists(registry_files.withColumn("local_text", col("remote_text")))
    )
    timestamped_lines = lookup_join(
        lines, registry_files.select("fetch_id", "fetched_at"), ["fetch_id"]
    )
    new_sensors = (
        get_valid_entries(timestamped_lines, "fetched_at")
        .groupBy("network", "point_id")
        .agg(F.min("fetched_at").alias("listed_at"))
    )
    if ledger.version:
        new_sensors = new_sensors.join(ledger.read(), ["network", "point_id"], "anti")
    installed_sensors = materialize(
        new_sensors.join(
            get_installed_points(source.points(), source.equipment()),
            "point_id",
            "semi",
        )
    )

    bucket_means = materialize(
        compute_bucket_means(source.measurements(points=installed_sensors), width)
    )
    history = to_series(bucket_means, installed_sensors).filter(
        col("timestamp") < col("listed_at")
    )
    layout = network_layout(lit(f"{ledger.version + 1:014d}"), f"{prefix}-HISTORY")
    deliveries = write_archives(history, layout, destination)
    ledger.append(installed_sensors.withColumn("month", truncate_to_month("listed_at")))

    sensors = materialize(
        _with_onboarding_status(new_sensors, installed_sensors, bucket_means)
    )
    bad_fetches = lines.filter(col("status") != "ok").select("fetch_id", "status")
    _log_status_warnings(
        "new sensor(s)", sensors.filter(col("status") != "served"), "point_id"
    )
    _log_status_warnings("download(s)", bad_fetches, "fetch_id")
    return OnboardingResult(deliveries, sensors, bad_fetches)


def _with_onboarding_status(
    new_sensors: DataFrame, installed_sensors: DataFrame, bucket_means: DataFrame
) -> DataFrame:
    first_buckets = bucket_means.groupBy("point_id").agg(
        F.min("timestamp").alias("first_bucket")
    )
    status = when(col("first_bucket") < col("listed_at"), "served").otherwise(
        "no_readings"
    )
    statuses = installed_sensors.join(first_buckets, "point_id", "left").select(
        "network", "point_id", status.alias("status")
    )
    return new_sensors.join(statuses, ["network", "point_id"], "left").fillna(
        "unknown_point", ["status"]
    )


def _log_status_warnings(label: str, df: DataFrame, id_col: str) -> None:
    for status, count, example_id in (
        df.groupBy("status").agg(F.count("*"), F.min(id_col)).collect()
    ):
        log.warning(
            "%d %s have the status %s, such as %s %d",
            count,
            label,
            status,
            id_col,
            example_id,
        )
