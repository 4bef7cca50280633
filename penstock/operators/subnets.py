"""Supply, water loss and connectivity analysis for subnets (the districts of a network)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    hour,
    last_day,
    percentile,
    substring_index,
    to_date,
    try_divide,
    unix_date,
)

from penstock.functions.dates import truncate_to_month
from penstock.functions.times import DAY
from penstock.operators.consumption import compute_monthly_usage
from penstock.operators.profiles import compute_hourly_means
from penstock.operators.readings import (
    LOOKBACK,
    filter_by_lookback,
    get_point_details,
    point_readings,
    get_readings_by_kind,
)
from penstock.operators.registry import get_subnet_sensors
from penstock.operators.signals import LITRES_PER_M3
from penstock.scaling.graphs import find_connected_components, find_nearest_sources
from penstock.scaling.joins import lookup_join
from penstock.schemas import WATER
from penstock.session import materialize

NIGHT_HOURS = (2, 3)
BASELINE_DAYS = 7

_GRAPH_COLUMN_MAPPING = {"network": "graph", "subnet": "node", "point_id": "link"}


def compute_night_flows(
    measurements: DataFrame, points: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare each water subnet's flow from 02:00 to 04:00 with its median over the previous seven nights.

    Demand is minimal during those hours, so a ``ratio`` that stays above 1 suggests a new leak.
    """
    night_measurements = measurements.filter(
        hour("measure_datetime").isin(*NIGHT_HOURS)
    )
    night_flows = (
        get_readings_by_kind(night_measurements, points, ["flow"])
        .groupBy("point_id", to_date("measure_datetime").alias("day"))
        .agg(avg("value").alias("flow"))
        .join(_get_water_sensors(registry), "point_id")
        .groupBy("subnet", "day")
        .agg(count("*").alias("meters"), F.sum("flow").alias("night_flow"))
    )
    baseline_window = (
        Window.partitionBy("subnet")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    flows_with_baseline = night_flows.withColumn(
        "baseline", percentile("night_flow", 0.5).over(baseline_window)
    )
    return flows_with_baseline.withColumn("ratio", try_divide("night_flow", "baseline"))


def compute_water_balance(
    measurements: DataFrame,
    points: DataFrame,
    registry: DataFrame,
    consumption: DataFrame,
) -> DataFrame:
    """Compute each water subnet's monthly supply from its flow meters, and the share recorded by customer meters.

    Flows are averaged per hour first so that bursts of high-frequency sampling do not bias the mean.
    """
    month_seconds = dayofmonth(last_day("month")) * DAY.total_seconds()
    monthly_supply = (
        compute_hourly_means(get_readings_by_kind(measurements, points, ["flow"]))
        .groupBy("point_id", truncate_to_month("hour_start").alias("month"))
        .agg(avg("value").alias("flow"))
        .join(_get_water_sensors(registry), "point_id")
        .groupBy("subnet", "month")
        .agg(F.sum(col("flow") * month_seconds / LITRES_PER_M3).alias("supplied_m3"))
    )
    monthly_usage = (
        compute_monthly_usage(consumption)
        .groupBy(substring_index("tag", "/", 1).alias("subnet"), "month")
        .agg(F.sum("used_m3").alias("metered_m3"))
    )
    balance = monthly_supply.join(monthly_usage, ["subnet", "month"], "left")
    return balance.withColumn("metered_share", try_divide("metered_m3", "supplied_m3"))


def assign_zones(registry: DataFrame) -> DataFrame:
    """Assign each subnet to a ``zone``.

    A zone is a connected component of subnets linked by shared boundary sensors, labelled with its minimum subnet ID.
    """
    links = _build_graph_links(registry)
    components = materialize(find_connected_components(links))
    component_keys = ["graph", "component"]
    subnet_counts = components.groupBy(component_keys).agg(
        count("*").alias("zone_subnets")
    )
    deduplicated_links = links.groupBy("graph", "link").agg(F.min("node").alias("node"))
    sensor_counts = (
        deduplicated_links.join(components, ["graph", "node"])
        .groupBy(component_keys)
        .agg(count("*").alias("zone_sensors"))
    )
    return (
        lookup_join(
            components,
            subnet_counts.join(sensor_counts, component_keys),
            component_keys,
        )
        .select("graph", "node", "component", "zone_subnets", "zone_sensors")
        .withColumnsRenamed({"graph": "network", "node": "subnet", "component": "zone"})
    )


def compute_hops_to_live_meter(
    registry: DataFrame,
    points: DataFrame,
    measurements: DataFrame,
    as_of: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute the hop count from each subnet to the nearest subnet with an actively reporting flow meter."""
    recent_readings = point_readings(filter_by_lookback(measurements, as_of, lookback))
    active_points = (
        recent_readings.filter(col("calculated_measure").isNotNull())
        .select("point_id")
        .distinct()
    )
    active_meters = active_points.join(
        get_point_details(points).filter(col("kind") == "flow"), "point_id"
    )
    links = _build_graph_links(registry)
    nearest_sources = find_nearest_sources(
        links, links.join(active_meters.select(col("point_id").alias("link")), "link")
    )
    return (
        links.select("graph", "node")
        .distinct()
        .join(nearest_sources, ["graph", "node"], "left")
        .withColumnsRenamed(
            {"graph": "network", "node": "subnet", "source": "nearest_subnet"}
        )
    )


def _get_water_sensors(registry: DataFrame) -> DataFrame:
    return get_subnet_sensors(registry).filter(col("network") == WATER).drop("network")


def _build_graph_links(registry: DataFrame) -> DataFrame:
    return materialize(
        get_subnet_sensors(registry).withColumnsRenamed(_GRAPH_COLUMN_MAPPING)
    )
