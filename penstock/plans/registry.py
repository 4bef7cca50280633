"""Queries for sensor registry validation and subnet topology."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from penstock.operators import registry, registry_files, subnets
from penstock.plans.defaults import RUN_TIME
from penstock.sources.tables import Tables


def sensor_onboarding_check(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Check whether each registry entry is well formed and its point exists and is collecting data."""
    tables = Tables(spark, folder)
    return registry.check_onboarding(
        tables.registry(),
        tables.points(),
        tables.equipment(),
        tables.measurements(),
        as_of,
    )


def registry_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each downloaded sensor list, returning its rows or the reason it produced none."""
    return registry_files.parse_sensor_lists(Tables(spark, folder).registry_files())


def registry_minus_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry entries that have not been removed."""
    tables = Tables(spark, folder)
    return registry.exclude_removed_entries(tables.registry(), tables.removed())


def unregistered_active_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find points that send readings but are never exported because they have no registry entry."""
    tables = Tables(spark, folder)
    return registry.find_unregistered_points(
        tables.measurements(), tables.points(), tables.registry(), tables.removed()
    )


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors with more than one registry entry."""
    return registry.find_conflicts(Tables(spark, folder).registry())


def subnet_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group subnets connected by shared boundary sensors into zones."""
    return subnets.assign_zones(Tables(spark, folder).registry())


def subnet_hops_to_live_meter(
    spark: SparkSession, folder: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute the hop count from each subnet to the nearest active flow meter to identify monitoring gaps."""
    tables = Tables(spark, folder)
    return subnets.compute_hops_to_live_meter(
        tables.registry(), tables.points(), tables.measurements(), as_of
    )
