"""Boundary-case tests that check each query against hand-calculated results on small datasets."""

import math
from datetime import date, datetime

import pytest

from penstock.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from penstock.plans import analytics, audits, learning, registry, steps
from tests.compare import collect_sorted_rows
from tests.worked_example import TABLES, make_timestamp, make_reading

DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def result(spark, tables_of):
    """Return a function that runs a query on the worked example and collects its sorted rows.

    Extra positional arguments are passed to the query; keyword arguments override input tables.
    """
    return lambda query, *args, **overrides: collect_sorted_rows(
        query(spark, tables_of(**{**TABLES, **overrides}).folder, *args)
    )


def readings(point_id, values_by_time):
    return [
        make_reading(point_id, make_timestamp(time_str), value)
        for time_str, value in values_by_time.items()
    ]


def make_usage_row(tag, value, month, profit=None, connections=None):
    return None, tag, value, profit, connections, month


def test_consumption_requests_handle_all_date_formats_and_invalid_dates(result):
    consumption_rows = [
        make_usage_row(str(day), None, date(2024, 1, day)) for day in range(1, 6)
    ]
    date_strings = [
        "1/2024",
        "2024-1-2",
        "2024-01-03 23:59:59",
        "4/1/2024",
        "31/2/2024",
        " 5/1/2024",
    ]
    tables = {
        "consumption": consumption_rows,
        "consumption_requests": [
            (request_id, make_timestamp("00:00"), date_str)
            for request_id, date_str in enumerate(date_strings)
        ],
    }
    assert result(steps.consumption_of_typed_dates, **tables) == consumption_rows[1:4]
    invalid_rows = [
        (None,) * 6 + (request_id, date_strings[request_id]) for request_id in (4, 5)
    ]
    assert result(steps.consumption_of_requests, **tables) == invalid_rows + [
        (*row, None, None) for row in consumption_rows[:4]
    ]


def test_extraction_and_backfill_cover_multi_year_history(result):
    history = [
        make_reading(10, datetime(2021, 1, 1, 5), 1),
        make_reading(20, datetime(2021, 1, 1) + 1980 * DAY, 2),
    ]
    assert [
        row[4] for row in result(steps.extracted_readings, measurements=history)
    ] == [row[1] for row in history]
    outcomes = result(steps.backfill_outcomes, measurements=history)
    assert len(outcomes) == 24
    delivered = [row for row in outcomes if row[3] != "empty"]
    assert delivered == [("AGUA", 0, 1, "delivered"), ("ESGOTO", 11, 1, "delivered")]


def test_registry_load_falls_back_to_local_only_when_remote_has_no_rows(result):
    remote_contents = [
        None,
        "type;Sensor\r\n\r\n",
        "type;sensor\nAGUA;1",
        '\ufeffSensor;x;type\n"a;""b";;AGUA\n\n 7',
    ]
    files = [
        (
            file_id,
            "list",
            make_timestamp("00:00"),
            content,
            "type;Subnet;Sensor\nESGOTO;S;9",
        )
        for file_id, content in enumerate(remote_contents)
    ]
    assert result(registry.registry_file_load, registry_files=files) == [
        (0, 0, "remote", "unreadable", None, None, None),
        (1, 1, "local", "ok", "ESGOTO", "S", "9"),
        (2, 0, "remote", "missing_column", None, None, None),
        (3, 1, "remote", "ok", "AGUA", None, 'a;"b'),
        (3, 2, "remote", "ok", None, None, " 7"),
    ]


def test_export_window_starts_on_whole_second_and_excludes_late_arrivals(result):
    started_at = make_timestamp("12:00:30.5")
    tables = {
        "export_runs": [
            (1, started_at, 2, True),
            (2, make_timestamp("13:00"), 9, False),
        ],
        "measurements": [
            make_reading(10, make_timestamp("10:00:30") - MICROSECOND, 1),
            make_reading(10, make_timestamp("10:00:30"), None, started_at),
            make_reading(10, make_timestamp("11:00"), 1, started_at + MICROSECOND),
            make_reading(10, started_at, 1),
            make_reading(10, started_at + MICROSECOND, 1),
        ],
    }
    assert result(audits.unsent_readings, **tables) == [(10, DAY_1, 5, 2, 1, 2)]
    assert result(audits.export_freshness, **tables) == [
        ("AGUA", DAY_1, 2, 3630.5, 7230.5)
    ]
    assert result(audits.export_run_manifest, **tables) == [
        (1, "AGUA", 2, "written", "AGUA-TELEMETRY_20240101120030.zip"),
        (1, "ESGOTO", 0, "empty", None),
        (2, "AGUA", 0, "failed", None),
        (2, "ESGOTO", 0, "failed", None),
    ]


def test_last_simultaneous_run_overwrites_bucket_with_partial_data(result):
    runs = [
        (1, make_timestamp("11:00"), 2, True),
        (3, make_timestamp("12:00:30"), 2, True),
        (2, make_timestamp("12:00:30"), 9, True),
    ]
    assert result(audits.partial_bucket_audit, export_runs=runs) == [
        (10, make_timestamp("10:00"), 3, 2, 3.0, 3)
    ]


def test_reading_on_half_hour_boundary_is_exported_one_extra_time(result):
    measurements = [
        make_reading(10, make_timestamp("10:00"), 1),
        make_reading(10, make_timestamp("10:01"), 3),
        make_reading(None, make_timestamp("01:00"), None, make_timestamp("05:00")),
    ]
    assert [
        row[2:]
        for row in result(audits.lookback_tradeoff, measurements=measurements)[:3]
    ] == [
        (3, 2, 3 + 2, 2 / 3),
        (3, 2, 5 + 4, 2 / 3),
        (3, 3, 9 + 8 + 1, 1.0),
    ]
    exported = [
        (row[0], row[4])
        for row in result(audits.overlapping_runs, measurements=measurements)
    ]
    assert exported == [
        (make_timestamp("10:00"), 1.0),
        *(
            (make_timestamp(time_str), 2.0)
            for time_str in ("10:30", "11:00", "11:30", "12:00")
        ),
    ]


def test_gaps_of_up_to_twenty_minutes_are_filled(result):
    measurements = readings(
        10, {"10:01": -5, "10:10": math.nan, "10:21:59": 20, "10:42": 7}
    )
    filled_rows = [
        (10, make_timestamp("10:00") + minute * MINUTE, minute, 0 < minute < 20)
        for minute in range(0, 21, 2)
    ]
    assert result(analytics.series_gap_fill, measurements=measurements) == [
        *filled_rows,
        (10, make_timestamp("10:42"), 7.0, False),
    ]


def test_pump_cycle_ends_only_at_non_superseded_off_reading(result):
    measurements = readings(
        30, {"10:00": 1, "11:00": 0, "12:00": None, "13:00:00.5": -1, "14:00": 0.1}
    )
    correction = make_reading(30, make_timestamp("11:00"), 1, make_timestamp("15:00"))
    assert result(
        analytics.pump_run_cycles, measurements=[*measurements, correction]
    ) == [
        (30, make_timestamp("10:00"), make_timestamp("13:00:00.5"), 2, 10800.5),
        (30, make_timestamp("14:00"), None, 1, None),
    ]


def test_asof_join_has_one_hour_tolerance_and_breaks_ties_by_lowest_point_id(result):
    measurements = readings(
        10, {"09:59": 1, "10:00": 2, "11:00": 3, "11:00:00.000001": 4}
    )
    measurements += readings(12, {"10:00": 8}) + readings(11, {"10:00": -9})
    points = [*TABLES["pointconfig"], (12, "second flow", 1, "flow")]
    actual = result(
        analytics.pressure_flow_asof, measurements=measurements, pointconfig=points
    )
    matched = (11, make_timestamp("10:00"), 0.0)
    unmatched = (None, None, None)
    assert [row[3:] for row in actual] == [
        (1.0, *unmatched),
        (2.0, *matched),
        (3.0, *matched),
        (4.0, *unmatched),
    ]


def test_local_dates_respect_historical_daylight_saving_time(result):
    dst_start = datetime(2018, 11, 4, 3)
    local_before = datetime(2018, 11, 3, 23, 59)
    local_after = datetime(2018, 11, 4, 1)
    measurements = [
        make_reading(1, dst_start - MINUTE, -2),
        make_reading(1, dst_start, None),
    ]
    assert result(analytics.local_time_series, measurements=measurements) == [
        (1, local_before.date(), 1, local_before, local_before, 0.0),
        (1, local_after.date(), 1, local_after, local_after, None),
    ]


def test_weekly_rollup_starts_on_monday_and_weights_means_by_count(result):
    measurements = readings(1, {"00:00": 1, "00:59": -1})
    measurements += [
        make_reading(1, make_timestamp("23:59", 7), 8),
        make_reading(1, make_timestamp("00:00", 8), None),
    ]
    weekly_rows = [
        row[2:]
        for row in result(analytics.merge_stats_rollup, measurements=measurements)
        if row[0] == "week"
    ]
    assert weekly_rows == [
        (make_timestamp("00:00"), 3, 9.0, 3.0),
        (make_timestamp("00:00", 8), 0, 0.0, None),
    ]


def test_totalizer_detects_resets_and_reconciles_with_meter_on_complete_days(result):
    flow_readings = [
        make_reading(11, make_timestamp("00:00") + hour * HOUR, 10)
        for hour in range(0, 73, 2)
    ]
    counter_readings = [
        make_reading(12, make_timestamp("12:00", day), value)
        for day, value in [(1, 100), (2, 532), (3, 5)]
    ]
    tables = {
        "measurements": flow_readings + counter_readings,
        "pointconfig": [*TABLES["pointconfig"], (12, "counter", 1, "volume")],
    }
    assert result(analytics.totalizer_daily_volume, **tables) == [
        (12, DAY_2, 1, 0, 432, 532),
        (12, DAY_3, 1, 1, 0, 5),
    ]
    assert result(analytics.meter_counter_agreement, **tables) == [
        (1, DAY_2, 864.0, 432.0, 2.0)
    ]


def test_stuck_sensor_detection_requires_ten_readings_spanning_one_hour(result):
    def make_stuck_readings(point_id, count, end_time_str):
        initial_readings = [
            make_reading(point_id, make_timestamp("10:00") + minute * MINUTE, -minute)
            for minute in range(count - 1)
        ]
        return [
            *initial_readings,
            make_reading(point_id, make_timestamp(end_time_str), 0),
        ]

    measurements = (
        make_stuck_readings(10, 10, "11:00")
        + make_stuck_readings(11, 9, "11:00")
        + make_stuck_readings(20, 10, "10:59:59")
    )
    assert result(analytics.stuck_sensor_runs, measurements=measurements) == [
        (10, make_timestamp("10:00"), make_timestamp("11:00"), 10, 0.0)
    ]


def test_outage_requires_gap_longer_than_two_hours(result):
    measurements = (
        readings(10, {"01:00": 1, "05:00:01": None})
        + readings(11, {"03:00": 1})
        + readings(20, {"05:00": 1})
    )
    assert result(
        audits.equipment_outages,
        make_timestamp("00:00"),
        make_timestamp("07:00:01"),
        measurements=measurements,
    ) == [
        (1, make_timestamp("03:00"), make_timestamp("05:00:01"), 7201.0),
        (2, make_timestamp("05:00"), None, 7201.0),
    ]


def test_rolling_availability_includes_six_preceding_days(result):
    measurements = readings(99, {"01:00": 1, "01:59": 1, "02:00": 1, "03:00": None})
    actual = result(
        audits.sensor_availability,
        make_timestamp("00:00"),
        make_timestamp("00:00", 9),
        measurements=measurements,
    )
    expected = [
        (2 * (day == 1), pytest.approx(2 / 24 / day * (day < 8))) for day in range(1, 9)
    ]
    assert [row[3:] for row in actual if row[1] == 99] == expected


def test_legacy_backfill_skips_thirtieth_day(result):
    start = make_timestamp("00:00")
    microsecond = MICROSECOND
    boundary_offsets = [(29, 0), (29, 1), (30, -1), (30, 0), (59, 0), (59, 1)]
    timestamps = [
        start + days * DAY + micros * microsecond for days, micros in boundary_offsets
    ]
    actual = result(
        audits.backfill_gap_audit,
        start,
        start + 40 * DAY,
        measurements=[make_reading(1, ts, 1) for ts in timestamps],
    )
    assert actual == [(1, 4, 2, 1, timestamps[1], timestamps[2])]


def test_audits_report_quality_counts_and_first_matching_drop_reason(result):
    arrivals = [(1, "12:00"), (-1, "12:00:01"), (None, "09:59")]
    measurements = [
        make_reading(10, make_timestamp("10:00"), value, make_timestamp(time_str))
        for value, time_str in arrivals
    ]
    assert result(audits.reading_quality_daily, measurements=measurements) == [
        (10, DAY_1, 3, 1, 1, 2, 1, 1, 1)
    ]
    measurements += [
        make_reading(point_id, make_timestamp("10:00"), None)
        for point_id in (None, 99, 30, 12)
    ]
    points = [*TABLES["pointconfig"], (12, "unlisted", 1, None)]
    actual = result(
        audits.export_drop_reasons, measurements=measurements, pointconfig=points
    )
    reasons = [
        "clamped",
        "exported",
        "no_equipment",
        "no_point",
        "null_value",
        "unknown_point",
        "unregistered",
    ]
    assert actual == [(DAY_1, reason, 1, reason != "no_point") for reason in reasons]


def test_sensor_in_multiple_subnets_is_counted_once_per_rollup_group(result):
    registry_rows = [
        ("AGUA", "A", "SEN_10"),
        ("AGUA", "B", "010"),
        ("ESGOTO", None, "10"),
        *[("AGUA", "A", "SEN_7")] * 2,
    ]
    groups = [
        ("all", None, None),
        ("network", "AGUA", None),
        ("network", "ESGOTO", None),
    ]
    groups += [("subnet", "AGUA", "A"), ("subnet", "AGUA", "B")]
    rollup = result(audits.network_subnet_rollup, sensor_registry=registry_rows)
    assert rollup == [(DAY_1, *group, 1, 5, 1, 1) for group in groups]
    assert result(registry.registry_conflicts, sensor_registry=registry_rows) == [
        (7, 2, 1, 1, "A", "repeated"),
        (10, 3, 2, 2, "A,B", "both_networks"),
    ]


def test_sensor_removal_matches_raw_strings_but_flags_points_by_id(result):
    tables = {
        "sensor_registry": [
            ("AGUA", None, "SEN_10"),
            ("AGUA", "A", "SEN_10"),
            ("AGUA", "A", "SEN_11"),
        ],
        "sensor_removed": [
            ("AGUA", None, "SEN_10"),
            ("AGUA", "A", "11"),
            ("ESGOTO", "A", " 20"),
            ("agua", "A", "30"),
        ],
    }
    assert (
        result(registry.registry_minus_removed, **tables)
        == tables["sensor_registry"][1:]
    )
    assert result(registry.unregistered_active_points, **tables) == [
        (20, "level", True, True, 2, make_timestamp("12:00:31")),
        (30, "orphan", True, False, 1, make_timestamp("11:00")),
    ]


def test_hourly_pivot_and_interpolated_quantiles(result):
    measurements = readings(
        10, {"10:00": -4, "10:30": 10, "10:59": 20, "11:00": math.inf}
    ) + readings(11, {"10:10": 3})
    wide_rows = result(analytics.equipment_hourly_wide, measurements=measurements)
    assert wide_rows == [
        (1, make_timestamp("10:00"), 4, 10.0, 3.0, None, None, None, None)
    ]
    assert result(analytics.weekly_profile, measurements=measurements)[
        0
    ] == pytest.approx((10, 1, 10, 3, 1, 2, 10, 18))


def test_minimum_night_flow_and_monthly_water_balance(result):
    measurements = readings(11, {"01:59": 9, "02:00": 1, "02:30": 3, "04:00": 3}) + [
        make_reading(11, make_timestamp("03:59", 8), 6)
    ]
    assert result(analytics.minimum_night_flow, measurements=measurements) == [
        ("SUB_1", DAY_1, 1, 2.0, None, None),
        ("SUB_1", date(2024, 1, 8), 1, 6.0, 2.0, 3.0),
    ]
    consumption_rows = [make_usage_row("SUB_1/R1", 7000.0, DAY_1)] * 2 + [
        make_usage_row("SUB_1", -304.0, DAY_3),
        make_usage_row("SUB_10/R1", 1.0, DAY_1),
    ]
    balance = result(
        analytics.subnet_water_balance,
        measurements=measurements,
        consumption=consumption_rows,
    )
    assert balance == [
        ("SUB_1", DAY_1, pytest.approx(5 * 31 * 86.4), 6696.0, pytest.approx(0.5))
    ]


def test_monthly_consumption_summary_top_tags_and_changes(result):
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    consumption_rows = [make_usage_row("a", 6.0, DAY_1, 3.0, 2)] * 2 + [
        make_usage_row("B", 6.0, DAY_2, math.nan, 0),
        make_usage_row(None, -2.0, DAY_1, 1.0),
    ]
    consumption_rows += [
        make_usage_row("a", 3.0, march),
        make_usage_row("B", 3.0, february),
    ]
    assert result(analytics.consumption_monthly_summary, consumption=consumption_rows)[
        0
    ] == (DAY_1, 3, 2, 10.0, 4.0, 2, 3.0, 0.5)
    top_tags = result(analytics.consumption_top_tags, consumption=consumption_rows)
    assert top_tags[:2] == [(DAY_1, 1, "B", 6, 0.5), (DAY_1, 2, "a", 6, 0.5)]
    assert result(analytics.consumption_tag_changes, consumption=consumption_rows) == [
        ("B", DAY_1, False, 6.0, None, None),
        ("B", february, False, 3.0, 0.5, None),
        ("a", DAY_1, False, 6.0, None, None),
        ("a", february, True, None, None, None),
        ("a", march, False, 3.0, None, None),
    ]


@pytest.mark.parametrize("hours", [23, 24])
def test_regression_requires_24_hours_of_data(result, hours):
    value_fns = {10: lambda hour: 50 - hour / 2, 11: lambda hour: hour}
    measurements = [
        make_reading(
            point_id, make_timestamp("00:00") + hour * HOUR, value_fns[point_id](hour)
        )
        for point_id in value_fns
        for hour in range(hours)
    ]
    expected = [pytest.approx((1, 24, -0.5, 50, 1))] if hours == 24 else []
    assert (
        result(learning.pressure_flow_regression, measurements=measurements) == expected
    )
