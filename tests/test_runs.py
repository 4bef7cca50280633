"""Tests for detecting constant-state runs in a frequently changing signal."""

from pyspark.sql.functions import col, lit

from penstock.functions.times import DAY, MINUTE
from penstock.scaling import slices
from penstock.schemas import DOUBLE, LONG, TIME, schema_of
from penstock.session import create_small_df
from tests.compare import collect_sorted_rows
from tests.worked_example import make_timestamp


def create_sequence_df(spark, values):
    rows = [
        (1, make_timestamp("22:00") + step * MINUTE, float(value))
        for step, value in enumerate(values)
    ]
    df = create_small_df(
        spark, rows, schema_of(point_id=LONG, measure_datetime=TIME, value=DOUBLE)
    )
    return df.withColumn("slice_width", lit(DAY))


def test_single_reading_runs_failing_filter_are_dropped_before_grouping(
    spark, monkeypatch
):
    captured_dfs = []
    original_merge_runs = slices._merge_runs

    def merge_runs_spy(partial_runs_df, *args):
        captured_dfs.append(partial_runs_df)
        return original_merge_runs(partial_runs_df, *args)

    monkeypatch.setattr(slices, "_merge_runs", merge_runs_spy)
    sequence_df = create_sequence_df(spark, [*range(119), *[500] * 12, *range(200)])
    runs_df = slices.find_state_runs(
        sequence_df, col("value"), keep=col("readings") >= 10
    )
    assert collect_sorted_rows(
        runs_df, "state", "started_at", "ended_at", "readings"
    ) == [(500.0, make_timestamp("23:59"), make_timestamp("00:10", 2), 12)]
    assert captured_dfs[0].count() == 12 + 2


def test_single_reading_runs_matching_filter_are_kept(spark):
    runs_df = slices.find_state_runs(
        create_sequence_df(spark, [0, 1, 0, 1, 1, 0]),
        col("value") > 0,
        keep=col("state"),
    )
    expected = [
        (make_timestamp("22:01"), make_timestamp("22:02"), 1),
        (make_timestamp("22:03"), make_timestamp("22:05"), 2),
    ]
    assert collect_sorted_rows(runs_df, "started_at", "next_at", "readings") == expected
