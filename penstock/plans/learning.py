"""Queries that train and apply a model in a single call."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from penstock.functions.times import DAY
from penstock.models import (
    clusters,
    events,
    forecasts,
    incidents,
    point_kinds,
    regression,
)
from penstock.plans.defaults import (
    CONSUMPTION_FORECAST_START,
    FLOW_FORECAST_START,
    INCIDENT_SCORING_START,
    RUN_TIME,
)
from penstock.sources.tables import Tables


def flow_forecast(
    spark: SparkSession, folder: str, first_hour: datetime = FLOW_FORECAST_START
) -> DataFrame:
    """Return each flow meter's forecast and actual hourly flow for the week starting at ``first_hour``."""
    tables = Tables(spark, folder)
    return forecasts.forecast_flow(tables.measurements(), tables.points(), first_hour)


def consumption_forecast(
    spark: SparkSession, folder: str, first_month: date = CONSUMPTION_FORECAST_START
) -> DataFrame:
    """Return each tag's forecast and actual metered usage for the three months starting at ``first_month``."""
    return forecasts.forecast_consumption(
        Tables(spark, folder).consumption(), first_month
    )


def demand_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster flow meters into three groups by the shape of their daily demand profile."""
    tables = Tables(spark, folder)
    return clusters.cluster_demand_profiles(tables.measurements(), tables.points())


def incident_day_classifier(
    spark: SparkSession,
    folder: str,
    first_day: date = INCIDENT_SCORING_START,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Compute a burst or blockage score per equipment and complete day, starting at ``first_day``."""
    tables = Tables(spark, folder)
    last_day = as_of.date() - DAY
    return incidents.score_days(
        tables.measurements(),
        tables.installed(),
        tables.incidents(),
        first_day,
        last_day,
    )


def point_kind_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each point's kind from its readings and return it alongside the recorded kind."""
    tables = Tables(spark, folder)
    return point_kinds.classify_points(tables.measurements(), tables.points())


def pressure_flow_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of pressure on flow for each piece of equipment."""
    tables = Tables(spark, folder)
    return regression.regress_pressure_on_flow(
        tables.measurements(), tables.installed()
    )


def network_event_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts, slow leaks, blockages, storms and sensor faults, with their location, time and magnitude."""
    tables = Tables(spark, folder)
    return events.detect_events(
        tables.measurements(), tables.installed(), tables.registry(), tables.incidents()
    )
