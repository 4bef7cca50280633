"""Evaluate the models on held-out data."""

import math
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, to_date, when

from penstock.functions.times import DAY, HOUR, timestamp_ntz_literal
from penstock.models import events, forecasts, incidents, point_kinds
from penstock.plans import learning
from penstock.plans.defaults import (
    CONSUMPTION_FORECAST_START,
    FLOW_FORECAST_START,
    INCIDENT_SCORING_START,
)
from penstock.plans.sql import with_shared_ctes
from penstock.sources.tables import Tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.worked_example import make_reading

LABELLED_DAYS_SQL = """
SELECT DISTINCT equipment_id, day,
       EXISTS (SELECT 1 FROM incidents i
               WHERE i.equipment_id = installed.equipment_id
                 AND day BETWEEN started_at::DATE AND coalesce(ended_at, started_at)::DATE) AS label
FROM usable_readings JOIN installed USING (point_id)
WHERE day BETWEEN '2024-02-15' AND '2024-03-04'
"""


@pytest.fixture
def sample(spark, sample_folder):
    return Tables(spark, sample_folder)


def query_to_pandas(folder: str, sql: str) -> pd.DataFrame:
    return run_sql(folder, with_shared_ctes(sql)).to_pandas()


def test_flow_forecast_beats_per_meter_median_baseline(spark, sample_folder):
    hourly_flow = query_to_pandas(
        sample_folder,
        "SELECT point_id, hour_start, avg(clamped) AS flow FROM usable_readings WHERE kind = 'flow' GROUP BY ALL",
    )
    train_stats = (
        hourly_flow[hourly_flow.hour_start < FLOW_FORECAST_START]
        .groupby("point_id")
        .flow.agg(["size", "median"])
    )
    result = (
        learning.flow_forecast(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .merge(hourly_flow, how="left")
    )
    eligible_ids = train_stats.query("size >= 168").index
    assert result.groupby("point_id").hour_start.nunique().to_dict() == dict.fromkeys(
        eligible_ids, 168
    )
    np.testing.assert_allclose(result.actual, result.flow)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    baseline = result.point_id.map(train_stats["median"])
    assert (result.actual - result.forecast).abs().median() <= 0.25 * (
        result.actual - baseline
    ).abs().median()


def test_consumption_forecast_beats_per_tag_median_baseline(spark, sample_folder):
    monthly_usage = query_to_pandas(sample_folder, "SELECT * FROM monthly_use")
    train_stats = (
        monthly_usage[monthly_usage.month < CONSUMPTION_FORECAST_START]
        .groupby("tag")
        .used_m3.agg(["size", "median"])
    )
    result = (
        learning.consumption_forecast(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .merge(monthly_usage, how="left")
    )
    assert result.groupby("tag").month.nunique().to_dict() == dict.fromkeys(
        train_stats.query("size >= 24").index, 3
    )
    np.testing.assert_allclose(result.actual, result.used_m3)
    result = result[result.actual > 0]
    baseline = result.tag.map(train_stats["median"])
    assert (result.forecast / result.actual - 1).abs().median() <= 0.35 * (
        baseline / result.actual - 1
    ).abs().median()


def test_forecasts_do_not_leak_future_data(sample):
    full_df = sample.measurements()
    history_df = full_df.where(
        col("measure_datetime") < timestamp_ntz_literal(FLOW_FORECAST_START)
    )
    flow_forecasts = [
        forecasts.forecast_flow(df, sample.points(), FLOW_FORECAST_START)
        for df in (history_df, full_df)
    ]
    assert_same_rows(*(df.drop("actual") for df in flow_forecasts))

    history_df = sample.consumption().where(
        col("ref_date") < CONSUMPTION_FORECAST_START
    )
    usage_forecasts = [
        forecasts.forecast_consumption(df, CONSUMPTION_FORECAST_START)
        for df in (history_df, sample.consumption())
    ]
    assert_same_rows(*(df.drop("actual") for df in usage_forecasts))


def test_forecasts_are_finite_for_extreme_histories(tables_of):
    histories = {
        "zero": lambda _: 0.0,
        "credit": lambda _: -5.0,
        "explosive": lambda i: 1e13**i,
    }
    months = [date(year, month, 1) for year in (2021, 2022) for month in range(1, 13)]
    rows = [
        (None, tag, usage_fn(i), None, None, month)
        for tag, usage_fn in histories.items()
        for i, month in enumerate(months)
    ]
    result = collect_sorted_rows(
        forecasts.forecast_consumption(
            tables_of(consumption=rows).consumption(), date(2023, 12, 1)
        )
    )
    assert len(result) == 9 and all(0 <= forecast < math.inf for *_, forecast in result)


def test_demand_clusters_are_compact_and_assign_meters_to_nearest_centroid(
    spark, sample_folder
):
    medians = query_to_pandas(
        sample_folder,
        "SELECT point_id, hour(measure_datetime) AS h, median(clamped) AS flow FROM usable_readings"
        " WHERE kind = 'flow' GROUP BY ALL",
    )
    medians = medians.pivot(index="point_id", columns="h", values="flow").dropna()
    profiles = medians.div(medians.mean(axis=1), axis=0).dropna()
    result = (
        learning.demand_pattern_clusters(spark, sample_folder)
        .toPandas()
        .set_index("point_id")
        .sort_index()
    )
    assert result.peak_hour.to_dict() == profiles.idxmax(axis=1).to_dict() and set(
        result.cluster
    ) == {0, 1, 2}

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.2 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("peaks", [[], [5] * 3, [5] * 40 + [6, 7]])
def test_cluster_count_matches_distinct_profile_count(spark, tables_of, peaks):
    start = datetime(2024, 1, 1)
    rows = [
        make_reading(point_id, start + h * HOUR, 1 + (h == peak))
        for point_id, peak in enumerate(peaks)
        for h in range(24)
    ]
    tables = tables_of(
        measurements=rows,
        pointconfig=[(point_id, None, None, "flow") for point_id in range(len(peaks))],
    )
    result = set(
        collect_sorted_rows(
            learning.demand_pattern_clusters(spark, tables.folder),
            "peak_hour",
            "cluster",
        )
    )
    assert len(result) == len({cluster for _, cluster in result}) == len(set(peaks))


def test_incident_scores_rank_reported_days_higher(spark, sample_folder):
    result = learning.incident_day_classifier(spark, sample_folder).toArrow()
    assert_same_rows(
        result.drop_columns("score"),
        run_sql(sample_folder, with_shared_ctes(LABELLED_DAYS_SQL)),
    )
    scores = result["score"].to_numpy()
    labels = result["label"].to_numpy()
    assert 0 <= scores.min() and scores.max() <= 1
    assert (scores[labels][:, None] > scores[~labels]).mean() >= 0.85


def test_incident_labels_match_sql_on_edge_cases(spark, odd_folder):
    result_df = learning.incident_day_classifier(spark, odd_folder).where(
        col("score").between(0, 1)
    )
    assert_same_rows(
        result_df.drop("score"),
        run_sql(odd_folder, with_shared_ctes(LABELLED_DAYS_SQL)),
    )


def test_incident_scores_do_not_leak_future_readings_or_reports(sample):
    start = INCIDENT_SCORING_START
    readings_df = sample.measurements()
    installed_df = sample.installed()
    reports_df = sample.incidents()
    past_reports_df = reports_df.where(to_date("started_at") < start)
    without_future_df = incidents.score_days(
        readings_df, installed_df, past_reports_df, start, start + DAY
    )
    with_future_df = incidents.score_days(
        readings_df, installed_df, reports_df, start, start + 15 * DAY
    )
    assert_same_rows(
        without_future_df.drop("label"),
        with_future_df.where(col("day") <= start + DAY).drop("label"),
    )


def test_point_kinds_are_learned_from_training_split_only(sample):
    predictions = point_kinds.classify_points(
        sample.measurements(), sample.points()
    ).toPandas()
    held_out = predictions[predictions.split == "test"]
    assert (
        len(held_out) >= 15
        and (held_out.kind == held_out.predicted_kind).mean() >= 0.85
    )
    assert (
        predictions.kind[predictions.split == "unlabelled"].isna().all()
        and predictions.predicted_kind.notna().all()
    )

    relabelled_df = sample.points().withColumn(
        "kind", when(col("id") % 5 == 0, "test only").otherwise("train only")
    )
    predictions = point_kinds.classify_points(sample.measurements(), relabelled_df)
    assert set(collect_sorted_rows(predictions, "predicted_kind")) == {("train only",)}


def test_predicted_kind_is_null_without_training_data(spark, tables_of):
    rows = [
        make_reading(point_id, datetime(2024, 1, 1), 1)
        for point_id, count in [(5, 50), (6, 49), (7, 50)]
        for _ in range(count)
    ]
    tables = tables_of(
        measurements=rows,
        pointconfig=[(5, "", 1, "pump"), (6, "", 1, "pump"), (7, "", 1, None)],
    )
    assert collect_sorted_rows(
        learning.point_kind_classifier(spark, tables.folder)
    ) == [
        (5, "test", "pump", None),
        (7, "unlabelled", None, None),
    ]


def test_detected_events_match_field_reports(spark, sample):
    detected = (
        learning.network_event_detection(spark, sample.folder).toArrow().to_pandas()
    )
    alarms = detected[detected.event_type.isin(["burst", "blockage"])]
    reports = (
        sample.incidents()
        .dropna(subset=["equipment_id", "cause"])
        .toArrow()
        .to_pandas()
    )
    matched = alarms.merge(reports, on="incident_id", suffixes=("", "_reported"))
    assert (
        alarms.incident_id.notna().mean() >= 0.75
        and matched.incident_id.nunique() >= 0.65 * len(reports)
    )
    assert (matched.event_type == matched.cause).mean() >= 0.95
    assert (matched.started_at - matched.started_at_reported).abs().median() <= 2 * HOUR


@pytest.mark.parametrize("start", [datetime(2024, 1, 1), datetime(2021, 1, 4)])
def test_event_detection_distinguishes_event_types(spark, tables_of, start):
    """Use six weeks of synthetic data, with water stations 1 to 4 and sewage stations 5 to 8."""
    rng = random.Random(3)

    def simulate_value(station, kind, day, hour):
        baseline = {
            "pressure": 40 - 3 * math.sin(hour / 4),
            "flow": 20 + 12 * math.sin(hour / 4),
            "level": 1.0,
        }[kind]
        anomaly_factors = {
            (1, "pressure", 10): 0.6,
            (1, "flow", 10): 1.7,
            (3, "pressure", 15): 0.5,
            (5, "level", 17): 2.5,
            (5, "flow", 17): 0.4,
        }
        if (station, kind, day) == (4, "pressure", 30):
            return 39.0
        rain_factor = 1.8 if station > 4 and day == 24 and 6 <= hour < 12 else 1
        leak_flow = 6 if (station, kind) == (2, "flow") and day >= 28 else 0
        return (
            (baseline + leak_flow)
            * anomaly_factors.get((station, kind, day), 1)
            * rain_factor
            * rng.gauss(1, 0.01)
        )

    points = [
        (10 * station + i, None, station, kind)
        for station in range(1, 9)
        for i, kind in enumerate(["pressure" if station <= 4 else "level", "flow"])
    ]
    tables = tables_of(
        pointconfig=points,
        equipmentinstallation=[(station, None) for station in range(1, 9)],
        sensor_registry=[
            ("AGUA" if station <= 4 else "ESGOTO", "S", str(point_id))
            for point_id, _, station, _ in points
        ],
        incidents=[(77, 1, start + 10 * DAY + 3 * HOUR, None, "burst")],
        measurements=[
            make_reading(
                point_id,
                start + step * HOUR,
                simulate_value(station, kind, *divmod(step, 24)),
            )
            for point_id, _, station, kind in points
            for step in range(42 * 24)
        ]
        + [make_reading(21, datetime(2000, 1, 1, 20), 0)],
    )
    detected = (
        learning.network_event_detection(spark, tables.folder)
        .orderBy("started_at")
        .collect()
    )
    assert [
        (row.event_type, row.equipment_id, row.started_at - start, row.incident_id)
        for row in detected
    ] == [
        ("burst", 1, 10 * DAY, 77),
        ("sensor_fault", 3, 15 * DAY, None),
        ("blockage", 5, 17 * DAY, None),
        ("storm", None, 24 * DAY + 6 * HOUR, None),
        ("slow_leak", 2, 28 * DAY, None),
        ("sensor_fault", 4, 30 * DAY, None),
    ]
    assert detected[4].volume_m3 == pytest.approx(6 * 14 * 86.4, rel=0.1)


def test_events_are_grouped_and_confirmed_across_neighbouring_stations(tables_of):
    """Use four weeks of high-magnitude synthetic data: three sewage and two water subnets of four stations each."""
    start = datetime(2024, 1, 1)
    rng = random.Random(4)
    stations = range(20)
    anomaly_factors = {
        **{
            (station, kind, 8): 1.8
            for station in (4, 5, 6, 7)
            for kind in ("level", "flow")
        },
        **{
            (station, "pressure", 11): 0.7 - (station == 13) / 4
            for station in (12, 13, 14)
        },
        **{(station, "flow", 11): 1.7 for station in (12, 13, 14)},
        **{(station, "pressure", 16): 0.6 for station in (15, 16, 17)},
        **{
            (station, kind, 21): factor
            for station in (0, 1, 2)
            for kind, factor in (("level", 2.5), ("flow", 0.4))
        },
    }
    points = [
        (10 * station + i, None, station, kind)
        for station in stations
        for i, kind in enumerate(["level" if station < 12 else "pressure", "flow"])
    ]
    tables = tables_of(
        pointconfig=points,
        equipmentinstallation=[(station, None) for station in stations],
        sensor_registry=[
            ("ESGOTO" if station < 12 else "AGUA", f"S{station // 4}", str(point_id))
            for point_id, _, station, _ in points
        ],
        measurements=[
            make_reading(
                point_id,
                start + step * HOUR,
                1e5
                * anomaly_factors.get((station, kind, step // 24), 1)
                * rng.gauss(1, 0.01),
            )
            for point_id, _, station, kind in points
            for step in range(28 * 24)
        ],
    )
    inputs = (
        tables.measurements(),
        tables.installed(),
        tables.registry(),
        tables.incidents(),
    )
    thresholds = events.Thresholds(plausible_range=(0, 1e6))
    detected = (
        events.detect_events(*inputs, thresholds).sort("started_at", "subnet").collect()
    )
    assert [
        (row.started_at - start, row.event_type, row.subnet, row.neighbours)
        for row in detected
    ] == [
        (8 * DAY, "storm", "S1", None),
        (11 * DAY, "burst", "S3", 2),
        (16 * DAY, "sensor_fault", "S3", 0),
        (16 * DAY, "burst", "S4", 1),
        (21 * DAY, "blockage", "S0", 2),
    ]
    assert detected[1].equipment_id == 13
