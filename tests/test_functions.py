import csv
import io
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from penstock.functions.csv_text import csv_fields, csv_lines, format_csv_record
from penstock.functions.dates import parse_date, previous_month, time_stamp
from penstock.functions.labels import sensor_id
from penstock.functions.times import (
    BUCKET_ORIGIN,
    ntz_to_instant,
    instant_to_ntz,
    floor_time,
    time_bucket,
    timestamp_ntz_literal,
)
from penstock.functions.values import clamp_negative, is_finite
from penstock.schemas import CONSUMPTION_FILE, DOUBLE, TEXT, TIME, schema_of
from penstock.session import create_small_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, column_fn, data_type, values):
    df = create_small_df(spark, [(value,) for value in values], schema_of(x=data_type))
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), min_size=5),
    st.integers(1, 10**6),
)
def test_buckets_are_aligned_before_and_after_origin(spark, times, seconds):
    width = timedelta(seconds=seconds)
    expected = [time - (time - BUCKET_ORIGIN) % width for time in times]
    assert (
        evaluate_column_function(
            spark, lambda time: time_bucket(time, width), TIME, times
        )
        == expected
    )
    assert (
        evaluate_column_function(
            spark, lambda time: floor_time(time, width), TIME, times
        )
        == expected
    )


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2024, 3, 10, 0, 30, 5, 9)
    assert evaluate_column_function(spark, time_stamp, TIME, [dst_gap_time]) == [
        "20240310003005"
    ]
    assert evaluate_column_function(
        spark, lambda time: instant_to_ntz(ntz_to_instant(time)), TIME, [dst_gap_time]
    ) == [dst_gap_time]


def test_rejects_timezone_aware_timestamps_and_zero_width_buckets(spark):
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_ntz_literal(datetime(2024, 1, 1, tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="positive"):
        time_bucket("x", timedelta(0))


def test_clamp_negative_preserves_null_and_is_finite_excludes_nan(spark):
    assert evaluate_column_function(
        spark, clamp_negative, DOUBLE, [-1.0, -math.inf, 2.0, None]
    ) == [0.0, 0.0, 2.0, None]
    assert evaluate_column_function(
        spark, is_finite, DOUBLE, [-1.0, math.nan, -math.inf, None]
    ) == [True, False, False, False]


def test_parses_sensor_labels(spark):
    valid_cases = {
        "SEN_7": 7,
        "7": 7,
        " SEN_007 ": 7,
        "SEN_SEN_7": 7,
        f"SEN_{2**63 - 1}": 2**63 - 1,
        "0" * 30 + "7": 7,
    }
    cases = {
        **valid_cases,
        **dict.fromkeys(
            [None, "", "sen_7", "SEN_-7", "+7", "7.0", "7\n", "\t7", "٧", f"{2**63}"]
        ),
    }
    assert evaluate_column_function(spark, sensor_id, TEXT, cases) == list(
        cases.values()
    )


def test_parses_user_entered_dates(spark):
    cases = {
        **dict.fromkeys(
            ["2024-03-15", "2024-3-15 10:11:12", "2024-03-15 7:5:0", "15/03/2024"],
            date(2024, 3, 15),
        ),
        **dict.fromkeys(["03/2024", "3/2024", "1/3/2024"], date(2024, 3, 1)),
        **dict.fromkeys(
            [
                "31/02/2024",
                "x",
                "2024-03",
                " 3/2024",
                "3/24",
                "2024-03-15 24:00:00",
                "1/0000",
                "",
                None,
            ]
        ),
    }
    assert evaluate_column_function(spark, parse_date, TEXT, cases) == list(
        cases.values()
    )


def test_previous_month_handles_year_boundary(spark):
    times = [datetime(2024, 1, 31), datetime(2024, 3, 31, 23, 59)]
    assert evaluate_column_function(spark, previous_month, TIME, times) == [
        date(2023, 12, 1),
        date(2024, 2, 1),
    ]


def test_csv_record_format_matches_python_csv_writer(spark):
    tags = [None, "", " a ", "a;b", 'a"b', "a\nb", "a\rb", "\\", "é", "a,b", "'", "x"]
    numbers = [
        None,
        0.0,
        -0.0,
        1.25e7,
        -1e-4,
        1.5e-5,
        1e16,
        123456789.125,
        1 / 3,
        math.nan,
        math.inf,
        -math.inf,
    ]
    times = [None, datetime(2024, 1, 2), datetime(2024, 1, 2, 3, 4, 5, 120000)] * 4
    rows = list(zip(times, tags, numbers, reversed(numbers), [None, -1, 2**62] * 4))
    expected = io.StringIO()
    csv.writer(expected, delimiter=";").writerows(rows)
    records_df = create_small_df(spark, rows, CONSUMPTION_FILE.schema).select(
        format_csv_record(CONSUMPTION_FILE.schema)
    )
    assert (
        "".join(f"{row[0]}\r\n" for row in records_df.collect()) == expected.getvalue()
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(allow_nan=False), min_size=30))
def test_csv_formatting_preserves_float_precision(spark, numbers):
    formatted = evaluate_column_function(
        spark, lambda _: format_csv_record(schema_of(x=DOUBLE)), DOUBLE, numbers
    )
    assert [float(text) for text in formatted] == numbers


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.text('a ;"\\é'), min_size=2), min_size=5))
def test_csv_fields_round_trip_across_quoting_modes(spark, quoting, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    assert (
        evaluate_column_function(
            spark, csv_fields, TEXT, buffer.getvalue().splitlines()
        )
        == records
    )


def test_csv_lines_strips_bom_and_empty_lines(spark):
    assert evaluate_column_function(
        spark, csv_lines, TEXT, ["\ufeffa\r\n\r\n \nb", "", None]
    ) == [["a", " ", "b"], [], None]
