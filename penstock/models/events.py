"""Detection of network events and classification by cause.

* ``burst``: a station's pressure falls and its flow rises.
* ``blockage``: a station's level rises and its flow falls, while it is not raining.
* ``slow_leak``: a water meter shows constant excess flow at all hours, for a week or more.
* ``storm``: levels and flows rise simultaneously across much of a sewage subnet or the whole sewage network.
* ``sensor_fault``: a sensor freezes, sends error codes, changes its scale, or indicates a burst or blockage
  that the station's other sensors contradict and no neighbouring station confirms.

Anomalies that start and end together at stations in the same subnet are merged into one event. Stations are
compared using hourly counts and sorted episodes, never pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    median,
    min_by,
    mode,
    percentile,
    percentile_approx,
    struct,
    to_date,
    to_timestamp_ntz,
    try_divide,
    unix_date,
    when,
)

from penstock.functions.times import DAY, HOUR, seconds_between, time_bucket
from penstock.models.deviations import PLAUSIBLE_RANGE, compute_hourly_deviations
from penstock.operators.readings import is_future_dated
from penstock.operators.registry import get_valid_entries
from penstock.operators.signals import LITRES_PER_M3
from penstock.scaling.joins import lookup_join
from penstock.schemas import SEWAGE, WATER
from penstock.session import materialize

_STATION_KEYS = ("network", "subnet", "equipment_id")
_EVENT_COLUMNS = (
    "event_type",
    *_STATION_KEYS,
    "point_id",
    "started_at",
    "ended_at",
    "sensors",
    "neighbours",
    "deviation",
)


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds. Changes are relative to the sensor's baseline."""

    plausible_range: tuple[float, float] = PLAUSIBLE_RANGE
    pressure_drop: float = 0.10
    flow_change: float = 0.20
    level_rise: float = 0.35
    min_evidence: float = 8.0
    min_clarity: float = 1.3
    longest_pause: timedelta = 6 * HOUR
    same_onset: timedelta = HOUR
    lasting_days: int = 5
    storm_rise: float = 0.20
    storm_share: float = 0.50
    storm_stations: int = 3
    leak_onset: float = 0.04
    leak_size: float = 0.12
    leak_days: int = 7
    frozen_hours: int = 6
    report_tolerance: timedelta = 12 * HOUR


def detect_events(
    measurements: DataFrame,
    installed_points: DataFrame,
    registry: DataFrame,
    incidents: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per event with its type, location, time range and magnitude.

    ``point_id`` is the sensor with the strongest signal, ``sensors`` the peak number of sensors affected at once,
    and ``neighbours`` the number of other affected stations in the subnet. ``deviation`` is the relative magnitude
    and ``volume_m3`` the volume above baseline, negative if below. ``incident_id`` identifies a matching field
    report. Reports are not used for detection, so an unmatched event is either unreported or a false positive.
    """
    readings = measurements.filter(~is_future_dated())
    deviations = compute_hourly_deviations(
        readings, installed_points, lit(True), thresholds.plausible_range
    )
    hourly = materialize(
        _with_fault_flag(deviations, thresholds).join(
            _locate_stations(installed_points, registry), "equipment_id"
        )
    )
    valid_hours = hourly.filter(
        ~col("faulty") & col("deviation").isNotNull()
    ).withColumn("day", to_date("hour_start"))
    daily_trends = materialize(_smooth_daily_deviations(valid_hours, thresholds))
    station_hours = materialize(
        _aggregate_station_hours(valid_hours, daily_trends, thresholds)
    )
    network_rain = materialize(
        _detect_storm_hours(station_hours, ["network"], thresholds)
    )
    subnet_rain = materialize(
        _detect_storm_hours(
            station_hours.dropna(subset="subnet"), ["network", "subnet"], thresholds
        )
    )
    dry_hours = station_hours.join(network_rain, ["network", "hour_start"], "anti")
    dry_hours = dry_hours.join(subnet_rain, ["network", "subnet", "hour_start"], "anti")

    event_dfs = [
        _merge_concurrent_episodes(
            _with_incident_reports(
                _detect_station_episodes(dry_hours, thresholds), incidents, thresholds
            ),
            thresholds,
        ),
        _detect_slow_leaks(daily_trends, thresholds),
        _detect_storms(network_rain, subnet_rain),
        _detect_sensor_faults(hourly, thresholds),
    ]
    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), event_dfs
    )
    volume = (
        col("extra_flow")
        * seconds_between(col("started_at"), col("ended_at"))
        / LITRES_PER_M3
    )
    return events.select(*_EVENT_COLUMNS, volume.alias("volume_m3"), "incident_id")


def _locate_stations(installed_points: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign each station the ``network`` and ``subnet`` in which most of its points are registered.

    An unregistered station defaults to sewage if it has a level sensor and to water otherwise.
    """
    votes = (
        get_valid_entries(registry)
        .distinct()
        .join(installed_points, "point_id")
        .groupBy(*_STATION_KEYS)
        .count()
    )
    registered = votes.groupBy("equipment_id").agg(
        F.max(struct("count", "network", "subnet")).alias("place")
    )
    default_network = when(bool_or(col("kind") == "level"), SEWAGE).otherwise(WATER)
    stations = installed_points.groupBy("equipment_id").agg(
        default_network.alias("guess")
    )
    return stations.join(registered, "equipment_id", "left").select(
        "equipment_id",
        coalesce("place.network", "guess").alias("network"),
        "place.subnet",
    )


def _with_fault_flag(hourly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag an hour as ``faulty`` if it has only error codes or is part of a long run of identical values.

    Zero is exempt, since a drained pipe or a closed valve legitimately reads zero for hours.
    """
    value = col("value")
    window = Window.partitionBy("point_id").orderBy("hour_start")
    runs = hourly.withColumn(
        "run", count_if(~value.eqNullSafe(lag(value).over(window))).over(window)
    )
    run_window = Window.partitionBy("point_id", "run")
    should_vary = F.max("usual").over(run_window) > F.min("usual").over(run_window)
    is_frozen = (
        (count("*").over(run_window) >= thresholds.frozen_hours)
        & should_vary
        & (value > 0)
    )
    return runs.withColumn(
        "faulty", value.isNull() | coalesce(is_frozen, lit(False))
    ).drop("run")


def _smooth_daily_deviations(
    valid_hours: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Smooth each sensor's daily deviation with a rolling median to remove short events.

    ``offset`` is the smoothed deviation. ``quiet`` and ``busy`` are the smoothed excess, in the sensor's own
    unit, during its off-peak and peak hours. These are null for an isolated day, such as one caused by a
    logger clock reset.
    """
    excess = col("value") - col("usual")
    is_quiet = col("usual") <= col("typical")
    metrics = {
        "offset": col("deviation"),
        "quiet": when(is_quiet, excess),
        "busy": when(~is_quiet, excess),
    }
    daily = valid_hours.groupBy(
        *_STATION_KEYS, "point_id", "kind", "typical", "day"
    ).agg(*(median(metric).alias(name) for name, metric in metrics.items()))
    by_day = Window.partitionBy("point_id").orderBy(unix_date("day"))
    window = by_day.rangeBetween(-thresholds.lasting_days, thresholds.lasting_days)
    has_nearby_days = count("*").over(window) > 1
    return daily.withColumns(
        {
            name: when(has_nearby_days, percentile(name, 0.5).over(window))
            for name in metrics
        }
    )


def _aggregate_station_hours(
    valid_hours: DataFrame, daily_trends: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Aggregate sensor deviations by station and hour.

    A sensor's ``evidence`` is its detrended deviation in multiples of its threshold. It is positive in the
    direction of its network's failure mode: a burst for water and a blockage for sewage.
    """
    kind = col("kind")
    detrended = col("swing")
    evidence = col("evidence")
    is_flow = kind == "flow"
    is_water = col("network") == WATER
    is_anomalous = evidence >= 1
    signed_threshold = (
        when(
            is_flow,
            when(is_water, thresholds.flow_change).otherwise(-thresholds.flow_change),
        )
        .when(kind == "pressure", -thresholds.pressure_drop)
        .otherwise(thresholds.level_rise)
    )
    rain_signal = when(kind != "pressure", detrended)
    extra_flow = col("value") - col("usual") - coalesce("quiet", lit(0.0))
    return (
        valid_hours.join(
            daily_trends.select("point_id", "day", "offset", "quiet"),
            ["point_id", "day"],
        )
        .withColumn("swing", try_divide(1 + col("deviation"), 1 + col("offset")) - 1)
        .withColumn("evidence", detrended / signed_threshold)
        .groupBy(*_STATION_KEYS, "hour_start")
        .agg(
            F.max(evidence).alias("strongest"),
            count_if(is_anomalous).alias("sensors"),
            count_if(evidence >= 0.4).alias("supporters"),
            count(evidence).alias("witnesses"),
            max_by("point_id", evidence).alias("point_id"),
            F.max(when(is_anomalous, F.abs(detrended))).alias("deviation"),
            F.sum(when(is_flow, extra_flow)).alias("extra_flow"),
            bool_or(when(~is_flow, kind == "level")).alias("measures_level"),
            avg(rain_signal).alias("wetness"),
            bool_or(is_flow & (detrended <= -thresholds.flow_change)).alias(
                "flow_fell"
            ),
            count_if(rain_signal >= thresholds.storm_rise).alias("wet_sensors"),
        )
    )


def _detect_storm_hours(
    station_hours: DataFrame, area_keys: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Return the hours with rain in each area. A rising level with falling flow does not count as rain."""
    is_wet = (col("wetness") >= thresholds.storm_rise) & ~coalesce(
        "flow_fell", lit(False)
    )
    is_raining = count_if(is_wet) >= greatest(
        lit(thresholds.storm_stations), thresholds.storm_share * count("wetness")
    )
    return (
        station_hours.filter(col("network") == SEWAGE)
        .groupBy(*area_keys, "hour_start")
        .agg(
            is_raining.alias("raining"),
            F.sum("wet_sensors").alias("sensors"),
            percentile_approx("wetness", 0.5).alias("deviation"),
            F.sum("extra_flow").alias("extra_flow"),
        )
        .filter("raining")
    )


def _detect_storms(network_rain: DataFrame, subnet_rain: DataFrame) -> DataFrame:
    """Return network-wide storms, plus the subnet storms that do not overlap any of them."""
    network_storms = _sessionize(network_rain, ["network"], 3 * HOUR).filter(
        col("steps") >= 2
    )
    subnet_storms = _sessionize(subnet_rain, ["network", "subnet"], 3 * HOUR).filter(
        col("steps") >= 2
    )
    spans = network_storms.select(
        "network",
        col("started_at").alias("rain_from"),
        col("ended_at").alias("rain_until"),
    )
    overlaps = (col("rain_from") <= col("ended_at")) & (
        col("rain_until") >= col("started_at")
    )
    storms = network_storms.unionByName(
        lookup_join(subnet_storms, spans, ["network"], "anti", overlaps),
        allowMissingColumns=True,
    )
    return storms.withColumn("event_type", lit("storm"))


def _detect_station_episodes(
    station_hours: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each station's burst and blockage episodes, flagged ``denied`` if its other sensors show no anomaly.

    Evidence is capped at three units per sensor and hour, so that isolated spikes do not trigger an event.
    The ``clarity`` filter excludes a single sensor that only fluctuates around its threshold.
    """
    cause = when(
        coalesce("measures_level", col("network") == SEWAGE), "blockage"
    ).otherwise("burst")
    is_contradicted = (col("witnesses") > 1) & (col("supporters") == 1)
    episodes = _sessionize(
        station_hours.filter(col("sensors") > 0).withColumns(
            {"cause": cause, "denied": is_contradicted}
        ),
        [*_STATION_KEYS, "denied"],
        thresholds.longest_pause,
        mode("point_id", deterministic=True).alias("point_id"),
        mode("cause", deterministic=True).alias("cause"),
        (F.sum("sensors") * least(median("strongest"), lit(3.0))).alias("evidence"),
        median(col("strongest") * col("supporters")).alias("clarity"),
    )
    return episodes.filter(
        (col("steps") >= 2) & (col("clarity") >= thresholds.min_clarity)
    )


def _merge_concurrent_episodes(
    episodes: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Merge a subnet's episodes that start and end together into one event at the station with the best evidence.

    Evidence is summed, and neighbouring stations confirm each other. A ``denied`` episode is classified as a
    sensor fault only if no other episode confirms it.
    """
    episodes = episodes.withColumn(
        "lone_station", when(col("subnet").isNull(), col("equipment_id"))
    )
    keys = ["network", "subnet", "lone_station", "cause"]
    for time_col, tolerance in (
        ("started_at", thresholds.same_onset),
        ("ended_at", thresholds.longest_pause),
    ):
        window = Window.partitionBy(*keys).orderBy(time_col)
        is_new_group = col(time_col) > lag(time_col).over(window) + lit(tolerance)
        episodes = episodes.withColumn(
            f"{time_col}_group", count_if(is_new_group).over(window)
        )
        keys.append(f"{time_col}_group")

    rank_key = struct(
        (~col("denied")).alias("supported"), "evidence", "clarity", "equipment_id"
    )
    events = episodes.groupBy(*keys).agg(
        *(
            max_by(name, rank_key).alias(name)
            for name in ("equipment_id", "point_id", "deviation", "extra_flow")
        ),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("sensors").alias("sensors"),
        (count_distinct("equipment_id") - 1).alias("neighbours"),
        F.sum("evidence").alias("evidence"),
        bool_and("denied").alias("denied"),
        F.min("incident_id").alias("incident_id"),
    )
    is_fault = col("denied") & (col("neighbours") == 0)
    return events.filter(col("evidence") >= thresholds.min_evidence).withColumns(
        {
            "event_type": when(is_fault, "sensor_fault").otherwise(col("cause")),
            "incident_id": when(~is_fault, col("incident_id")),
        }
    )


def _detect_slow_leaks(daily_trends: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Detect multi-day periods in which a water meter's off-peak flow stays above its initial level.

    A leak adds similar flow in off-peak and peak hours. A sensor scale change adds far more in peak hours.
    """
    window = Window.partitionBy("point_id").orderBy("day")

    def net_change(name: str) -> Column:
        return col(name) - first(name, ignorenulls=True).over(window)

    elevated_days = (
        daily_trends.filter((col("kind") == "flow") & (col("network") == WATER))
        .withColumns(
            {
                "extra_flow": net_change("quiet"),
                "busy": net_change("busy"),
                "sensors": lit(1).cast("bigint"),
            }
        )
        .withColumns(
            {
                "deviation": try_divide("extra_flow", "typical"),
                "hour_start": to_timestamp_ntz("day"),
            }
        )
        .filter(col("deviation") >= thresholds.leak_onset)
    )
    extra_aggs = (F.max("deviation").alias("peak"), median("busy").alias("busy"))
    episodes = _sessionize(
        elevated_days,
        [*_STATION_KEYS, "point_id"],
        thresholds.lasting_days * DAY,
        *extra_aggs,
        step=DAY,
    )
    event_type = when(col("busy") > 2 * col("extra_flow"), "sensor_fault").otherwise(
        "slow_leak"
    )
    sustained = episodes.filter(
        (col("steps") >= thresholds.leak_days) & (col("peak") >= thresholds.leak_size)
    )
    return sustained.withColumn("event_type", event_type)


def _detect_sensor_faults(hourly: DataFrame, thresholds: Thresholds) -> DataFrame:
    faulty_hours = hourly.filter("faulty").withColumns(
        {
            "sensors": lit(1).cast("bigint"),
            "deviation": F.abs("deviation"),
            "extra_flow": lit(None).cast("double"),
        }
    )
    episodes = _sessionize(
        faulty_hours, [*_STATION_KEYS, "point_id"], thresholds.longest_pause
    )
    return episodes.filter(col("steps") >= 3).withColumn(
        "event_type", lit("sensor_fault")
    )


def _sessionize(
    flagged: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    *extra_aggs: Column,
    step: timedelta = HOUR,
) -> DataFrame:
    """Group flagged intervals of length ``step`` into episodes, splitting where starts are over ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("hour_start")
    is_new_episode = col("hour_start") > lag("hour_start").over(window) + lit(max_gap)
    return (
        flagged.withColumn("episode", count_if(is_new_episode).over(window))
        .groupBy(*keys, "episode")
        .agg(
            F.min("hour_start").alias("started_at"),
            (F.max("hour_start") + lit(step)).alias("ended_at"),
            count("*").alias("steps"),
            F.max("sensors").alias("sensors"),
            median("deviation").alias("deviation"),
            median("extra_flow").alias("extra_flow"),
            *extra_aggs,
        )
    )


def _with_incident_reports(
    events: DataFrame, incidents: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Add the earliest incident report that started during a station's episode, within the report tolerance.

    Reports are first deduplicated to one per station and hour, since an event may be reported many times.
    """
    reported_at = col("reported_at")
    tolerance = lit(thresholds.report_tolerance)
    station_hour = (
        col("equipment_id").alias("station"),
        time_bucket("started_at", HOUR).alias("reported_at"),
    )
    reports = incidents.groupBy(*station_hour).agg(
        F.min("incident_id").alias("incident_id")
    )
    in_time_range = reported_at.between(
        col("started_at") - tolerance, col("ended_at") + tolerance
    )
    join_condition = (col("station") == col("equipment_id")) & in_time_range
    first_report = min_by("incident_id", reported_at).alias("incident_id")
    return (
        events.join(reports, join_condition, "left")
        .groupBy(events.columns)
        .agg(first_report)
    )
