"""Test how partition sizes and shuffles scale as the history grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from penstock.functions.times import MINUTE
from penstock.operators.run_log import last_sent_series, get_run_ranges
from penstock.plans.steps import daily_summaries
from penstock.sources.tables import Tables
from tests.compare import collect_sorted_rows
from tests.odd_tables import write_tables
from tests.worked_example import make_timestamp, make_reading

POINTS_PER_FILE = 40
READINGS_PER_POINT = 30


@pytest.fixture
def history(spark, tmp_path_factory):
    """Return a factory for tables with `num_files` measurement files, in a separate session with one task per file."""

    def build_tables(num_files):
        point_ids = range(num_files * POINTS_PER_FILE)
        times = [
            make_timestamp("10:00") + 2 * step * MINUTE
            for step in range(READINGS_PER_POINT)
        ]
        tables = {
            "measurements": [
                make_reading(point_id, time, time.minute)
                for point_id in point_ids
                for time in times
            ],
            "pointconfig": [(point_id, "Flow", 1, "flow") for point_id in point_ids],
            "equipmentinstallation": [(1, "Station")],
            "sensor_registry": [("AGUA", "S", str(point_id)) for point_id in point_ids],
            "export_runs": [(1, make_timestamp("11:30"), 2, True)],
        }
        staging_folder = write_tables(tmp_path_factory.mktemp("whole"), **tables)
        folder = tmp_path_factory.mktemp("history")
        for name in tables:
            df = spark.read.parquet(f"{staging_folder}/{name}.parquet")
            df.repartition(num_files if name == "measurements" else 1).write.parquet(
                f"{folder}/{name}.parquet"
            )
        session = spark.newSession()
        session.conf.set("spark.sql.files.openCostInBytes", "16m")
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return Tables(session, folder)

    return build_tables


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_last_sent_series_partition_size_stays_bounded_as_history_grows(history):
    def get_series_partition_sizes(tables):
        readings_df = tables.measurements()
        return get_partition_sizes(
            last_sent_series(
                readings_df,
                tables.exported(),
                get_run_ranges(tables.export_runs(), readings_df),
            )
        )

    small_sizes = get_series_partition_sizes(history(2))
    large_sizes = get_series_partition_sizes(history(8))
    assert (
        sum(large_sizes)
        == 4 * sum(small_sizes)
        == 8 * POINTS_PER_FILE * READINGS_PER_POINT
    )
    assert max(large_sizes) < 1.5 * max(small_sizes)


def test_daily_summaries_partition_size_stays_bounded_as_history_grows(history):
    small_sizes, large_sizes = (
        get_partition_sizes(daily_summaries(tables.spark, tables.folder))
        for tables in (history(2), history(8))
    )
    assert sum(large_sizes) == 4 * sum(small_sizes) == 8 * POINTS_PER_FILE
    assert max(large_sizes) < 1.5 * max(small_sizes)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_daily_summaries_merge_in_points_join_stage_without_sort(
    history, broadcast_limit, capsys
):
    tables = history(2)
    tables.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    summaries_df = daily_summaries(tables.spark, tables.folder)
    summaries_df.explain()
    plan = capsys.readouterr().out
    last_stage = plan.partition("Exchange")[0]
    assert "Join" in last_stage and "Sort [point_id" not in plan
    total = sum(2 * step for step in range(READINGS_PER_POINT))
    expected = [
        (point_id, make_timestamp("00:00"), READINGS_PER_POINT, total)
        for point_id in range(2 * POINTS_PER_FILE)
    ]
    assert sorted(collect_sorted_rows(summaries_df)) == expected
