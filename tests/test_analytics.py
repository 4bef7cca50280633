"""Test analytics that SQL cannot express against brute-force references, error bounds or hand-computed results."""

import math
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, median, pstdev

import numpy as np
import pytest

from penstock.functions.times import HOUR, MINUTE
from penstock.operators import coverage, profiles, registry, schedule, signals, sketches
from penstock.operators.readings import HISTORY_START
from penstock.plans import analytics
from penstock.plans.sql import with_shared_ctes
from penstock.session import settings
from penstock.sources.tables import Tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.worked_example import AS_OF, TABLES, make_timestamp, make_reading


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(folder: str, sql: str) -> dict[tuple, list]:
    """Run the query and return the values of its last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in zip(
        *run_sql(folder, with_shared_ctes(sql)).to_pydict().values()
    ):
        groups[tuple(key)].append(value)
    return groups


def reference_sigma_clip(values: list[float], max_passes: int) -> tuple:
    inliers, passes = values, 0
    while passes < max_passes:
        mean, threshold = fmean(inliers), 3 * pstdev(inliers) + 1e-6
        next_inliers = [value for value in inliers if abs(value - mean) <= threshold]
        if len(next_inliers) == len(inliers):
            break
        inliers, passes = next_inliers, passes + 1
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        min(inliers),
        max(inliers),
        pytest.approx(fmean(inliers)),
    )


def reference_segmentation(daily_values: list[tuple]) -> list[tuple]:
    values = [value for _, value in daily_values]

    def compute_split_cost(split):
        return sum(
            (value - fmean(segment)) ** 2
            for segment in (values[:split], values[split:])
            for value in segment
        )

    costs = {split: compute_split_cost(split) for split in range(5, len(values) - 4)}
    split = next(
        (split for split in costs if costs[split] <= min(costs.values()) + 1e-9), None
    )
    if (
        split
        and abs(fmean(values[:split]) - fmean(values[split:]))
        > 0.1 * fmean(values) + 0.001
    ):
        return reference_segmentation(daily_values[:split]) + reference_segmentation(
            daily_values[split:]
        )
    return [
        (
            daily_values[0][0],
            daily_values[-1][0],
            len(daily_values),
            pytest.approx(fmean(values)),
        )
    ]


def assert_within_rank_error(estimates, values, quantiles, rank_error):
    values = np.array(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


ANALOG_VALUES_SQL = "SELECT point_id, clamped FROM usable_readings WHERE kind IN ('pressure', 'flow', 'level')"


def test_operating_ranges(spark, folder):
    expected = [
        (*key, *reference_sigma_clip(values, 10))
        for key, values in sorted(
            query_grouped_values(folder, ANALOG_VALUES_SQL).items()
        )
    ]
    assert (
        collect_sorted_rows(analytics.clipped_operating_range(spark, folder))
        == expected
    )


def test_operating_ranges_for_points_exceeding_memory_limit(
    spark, odd_folder, monkeypatch
):
    groups = sorted(query_grouped_values(odd_folder, ANALOG_VALUES_SQL).items())
    monkeypatch.setattr(
        profiles, "VALUES_IN_MEMORY", min(len(set(values)) for _, values in groups)
    )
    tables = Tables(spark, odd_folder)
    actual = collect_sorted_rows(
        profiles.compute_operating_ranges(
            tables.measurements(), tables.points(), max_passes=3
        )
    )
    assert actual == [
        (*key, *reference_sigma_clip(values, 3)) for key, values in groups
    ]


def test_level_shifts(spark, folder):
    daily_values = query_grouped_values(
        folder,
        "SELECT point_id, day, clamped FROM usable_readings WHERE kind IN ('pressure', 'level')",
    )
    medians = defaultdict(list)
    for (point_id, day), values in sorted(daily_values.items()):
        medians[point_id].append((day, median(values)))
    expected = [
        (point_id, *segment)
        for point_id, series in medians.items()
        for segment in reference_segmentation(series)
    ]
    assert len(expected) > len(medians)
    assert (
        collect_sorted_rows(analytics.level_shift_segments(spark, folder)) == expected
    )


def test_series_compression_respects_size_and_error_bounds(spark, folder):
    compressed = defaultdict(list)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        for point_id, time, value in collect_sorted_rows(
            analytics.series_compression(spark, folder)
        ):
            compressed[point_id, time.date()].append({"time": time, "value": value})
    daily_readings = query_grouped_values(
        folder,
        "SELECT point_id, day, {time: measure_datetime, value: value} FROM sequences WHERE kind = 'pressure'",
    )
    assert compressed.keys() == daily_readings.keys()
    for key, readings in daily_readings.items():
        readings.sort(key=lambda reading: reading["time"])
        indices = [readings.index(reading) for reading in compressed[key]]
        assert (indices[0], indices[-1]) == (0, len(readings) - 1) and len(
            set(indices)
        ) == len(indices)
        for start, end in pairwise(indices):
            first, *dropped, last = readings[start : end + 1]
            for reading in dropped:
                fraction = (reading["time"] - first["time"]) / (
                    last["time"] - first["time"]
                )
                assert (
                    abs(
                        first["value"]
                        + fraction * (last["value"] - first["value"])
                        - reading["value"]
                    )
                    <= 1.0
                )
        deadband_values = [readings[0]["value"]]
        deadband_values.extend(
            reading["value"]
            for reading in readings
            if abs(reading["value"] - deadband_values[-1]) > 0.5
        )
        assert len(indices) <= 2 * len(deadband_values)


def test_value_quantiles(spark, folder):
    values = query_grouped_values(
        folder, "SELECT point_id, clamped FROM usable_readings"
    )
    actual = analytics.approx_value_quantiles(spark, folder).collect()
    assert {(row.point_id,): row.readings for row in actual} == {
        key: len(group) for key, group in values.items()
    }
    for row in actual:
        assert_within_rank_error(
            [row.p05, row.p50, row.p95], values[row.point_id,], [0.05, 0.5, 0.95], 0.01
        )


def test_arrival_delays(spark, folder):
    delays = query_grouped_values(
        folder,
        "SELECT equipment_id, date_trunc('week', received_at)::DATE,"
        " date_diff('microsecond', measure_datetime, received_at) / 1e6"
        " FROM point_readings JOIN installed USING (point_id)",
    )
    actual = analytics.approx_arrival_delay(spark, folder).collect()
    assert {row[:2]: row.readings for row in actual} == {
        key: len(group) for key, group in delays.items()
    }
    for row in actual:
        assert_within_rank_error(
            [row.p50_seconds, row.p90_seconds, row.p99_seconds],
            delays[row[:2]],
            [0.5, 0.9, 0.99],
            0.005,
        )


def test_active_points(spark, folder):
    exact_counts = query_grouped_values(
        folder,
        "SELECT grain, date_trunc(grain, day)::DATE,"
        " [count(*), count(DISTINCT point_id), count(DISTINCT (point_id, timestamp))]"
        " FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM point_readings) GROUP BY ALL",
    )
    assert collect_sorted_rows(analytics.approx_active_points(spark, folder)) == [
        (
            *key,
            readings,
            pytest.approx(points, rel=0.05),
            pytest.approx(buckets, rel=0.05),
        )
        for key, [(readings, points, buckets)] in sorted(exact_counts.items())
    ]


def test_activity_estimates_ignore_duplicates_and_row_order(spark, sample_folder):
    original_df = Tables(spark, sample_folder).measurements()
    duplicated_df = original_df.union(original_df).repartition(5)
    estimates = [
        sketches.estimate_activity_by_period(sketches.build_daily_activity_sketches(df))
        for df in (original_df, duplicated_df)
    ]
    assert_same_rows(*(df.drop("readings") for df in estimates))


def test_heavy_hitter_points(spark, folder):
    exact_counts = query_grouped_values(
        folder,
        "SELECT received_at::DATE AS arrival, point_id, [count(*), sum(count(*)) OVER (PARTITION BY arrival)::BIGINT]"
        " FROM point_readings GROUP BY arrival, point_id",
    )
    actual = {
        row[:2]: row[2:]
        for row in analytics.approx_chatty_points(spark, folder).collect()
    }
    assert actual.keys() >= {
        key
        for key, [(point_count, total)] in exact_counts.items()
        if point_count >= 0.02 * total
    }
    for key, counts in actual.items():
        [(point_count, total)] = exact_counts[key]
        assert point_count >= 0.01 * total and counts == (
            pytest.approx(point_count, abs=0.01 * total),
            total,
        )


def test_correlation_is_exact_with_low_variance_in_overlapping_hours(spark, tables_of):
    sine_wave = [math.sin(hour) for hour in range(30)]
    values_by_point = {
        1: sine_wave,
        2: [0.1] * 30 + [7.0] * 60,
        3: [1e6 - 1e-3 * x for x in sine_wave] + [0.0] * 60,
    }
    tables = tables_of(
        sensor_registry=[("AGUA", "S", str(point_id)) for point_id in values_by_point],
        measurements=[
            make_reading(point_id, make_timestamp("00:00") + hour * HOUR, 2 + value)
            for point_id, values in values_by_point.items()
            for hour, value in enumerate(values)
        ],
    )
    actual_df = analytics.subnet_sensor_correlation(spark, tables.folder).drop("subnet")
    assert collect_sorted_rows(actual_df) == [
        (1, 2, 30, None),
        (1, 3, 30, pytest.approx(-1)),
        (2, 3, 90, pytest.approx(-1)),
    ]


def test_coverage_filters_by_equipment_or_point(tables_of):
    tables = tables_of(**TABLES)

    def collect_report(**filters):
        inputs = (
            tables.measurements(),
            tables.points(),
            tables.equipment(),
            HISTORY_START,
            AS_OF,
        )
        return collect_sorted_rows(
            coverage.build_coverage_report(*inputs, **filters),
            "position",
            "point_name",
            "first_reading",
            "last_reading",
        )

    assert collect_report(equipment_ids=[1]) == [
        (1, "flow", make_timestamp("11:00"), make_timestamp("11:00")),
        (2, "pressure", make_timestamp("10:00:10"), make_timestamp("10:03")),
    ]
    assert collect_report(point_ids=[20, 30]) == [(1, "level", AS_OF, AS_OF)]


def test_onboarding_reports_first_failed_check(tables_of):
    tables = tables_of(**TABLES)
    inputs = (
        tables.registry(),
        tables.points(),
        tables.equipment(),
        tables.measurements(),
    )
    assert set(
        collect_sorted_rows(
            registry.check_onboarding(*inputs, AS_OF, 90 * MINUTE), "sensor", "status"
        )
    ) == {
        ("SEN_10", "silent"),
        ("SEN_11", "active"),
        ("SEN_20", "active"),
        ("SEN_20", "bad_type"),
        ("SEN_30", "no_equipment"),
        ("SEN_40", "silent"),
        ("SEN_99", "unknown_point"),
    }


def test_lookback_shorter_than_period_skips_readings(tables_of):
    readings = [
        make_reading(10, make_timestamp(time_of_day), 1)
        for time_of_day in ("10:10", "10:45", "11:00")
    ]
    tables = tables_of(**{**TABLES, "measurements": readings})
    sent_df = schedule.simulate_series_per_run(
        tables.measurements(), tables.exported(), period=HOUR, lookback=15 * MINUTE
    )
    assert collect_sorted_rows(sent_df, "run_at", "timestamp") == [
        (make_timestamp("11:00"), make_timestamp("10:44")),
        (make_timestamp("11:00"), make_timestamp("11:00")),
    ]


def test_flow_is_forward_filled_up_to_two_hours_and_split_at_midnight(tables_of):
    tables = tables_of(
        **{
            **TABLES,
            "measurements": [
                make_reading(11, make_timestamp("23:30"), 10),
                make_reading(11, make_timestamp("09:00", 5), 99),
            ],
        }
    )
    volumes_df = signals.compute_flow_volumes(tables.measurements(), tables.points())
    assert collect_sorted_rows(volumes_df, "day", "covered_seconds", "volume_m3") == [
        (make_timestamp("00:00").date(), 1800.0, 18.0),
        (make_timestamp("00:00", 2).date(), 5400.0, 54.0),
    ]
