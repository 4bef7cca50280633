from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from penstock.functions.times import SECOND
from penstock.jobs import upserts
from penstock.operators.registry_files import ENTRY_KEY
from penstock.operators.sketches import estimate_activity_by_period
from penstock.plans import sql
from penstock.scaling.batches import split_into_batches
from penstock.schemas import DATE, LONG, schema_of
from penstock.session import create_small_df
from penstock.sinks import stored_table
from penstock.sinks.merges import MergeRule
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.sources.tables import Tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.worked_example import TABLES, make_timestamp, make_reading

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SUM_MERGE = MergeRule(["day"], {"n": "sum(n)"})


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_df(spark, rows, schema_of(day=DATE, n=LONG))


def assert_table_matches_query(table, folder, query_name):
    expected = run_sql(folder, sql.get_query_sql(query_name))
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_compaction_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_BEFORE_COMPACTING", 1)
    table = StoredTable(spark, tmp_path)
    table.upsert(counts((MONDAY, 1), (TUESDAY, 2)), SUM_MERGE)
    snapshot_df = table.read()
    table.upsert(counts((TUESDAY, 5), (None, 9)), SUM_MERGE)
    assert collect_sorted_rows(table.read()) == [(None, 9), (MONDAY, 1), (TUESDAY, 7)]
    assert collect_sorted_rows(snapshot_df) == [(MONDAY, 1), (TUESDAY, 2)]
    assert [
        str(MONDAY) in path
        for path in set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    ] == [True]
    assert {folder.uri.rsplit("/", 1)[1] for folder in table.superseded()} == {
        f"day={TUESDAY}"
    }


def test_small_late_batches_do_not_rewrite_large_partition(
    spark, tables_of, tmp_path, monkeypatch
):
    def get_bytes_written():
        return sum(path.stat().st_size for path in tmp_path.rglob("part-*"))

    monkeypatch.setattr(stored_table, "FOLDERS_BEFORE_COMPACTING", 2)
    initial_rows = [
        make_reading(
            point_id, make_timestamp("00:00") + point_id * SECOND, point_id / 7
        )
        for point_id in range(80_000)
    ]
    upserts.upsert_readings(
        tables_of(measurements=initial_rows).measurements(), tmp_path
    )
    initial_bytes = get_bytes_written()
    for value in (1, 2, 3):
        late_tables = tables_of(
            measurements=[
                make_reading(
                    0,
                    make_timestamp("00:00"),
                    value,
                    make_timestamp("00:00", 5 + value),
                )
            ]
        )
        upserts.upsert_readings(late_tables.measurements(), tmp_path)
    current_df = StoredTable(spark, tmp_path).read()
    assert (
        get_bytes_written() < 1.02 * initial_bytes and len(current_df.inputFiles()) == 2
    )
    assert current_df.count() == len(initial_rows) and collect_sorted_rows(
        current_df.filter("point_id = 0"), "calculated_measure"
    ) == [(3.0,)]


def test_upsert_rejects_merge_rule_that_changes_schema(spark, counts, tmp_path):
    with pytest.raises(ValueError, match="give back the columns"):
        StoredTable(spark, tmp_path).upsert(
            counts((MONDAY, 1)), MergeRule(["day"], {"n": "avg(n)"})
        )


def test_latest_version_is_found_for_any_manifest_count(spark, tmp_path):
    (tmp_path / "manifests").mkdir()
    for version in range(40):
        assert StoredTable(spark, tmp_path).version == version
        (tmp_path / "manifests" / f"{version + 1:012d}.json").touch()


def test_batch_is_applied_exactly_once_after_failed_attempt(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_BEFORE_COMPACTING", 1)
    failing_rule = MergeRule(["day"], {"n": "sum(bigint(raise_error('stopped')))"})
    table = StoredTable(spark, tmp_path)
    table.upsert(counts((MONDAY, 1)), SUM_MERGE, BatchId("stream", 0))
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            counts((MONDAY, 2), (TUESDAY, 4)), failing_rule, BatchId("stream", 1)
        )
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]
    for _ in range(2):
        StoredTable(spark, tmp_path).upsert(
            counts((MONDAY, 2), (TUESDAY, 4)), SUM_MERGE, BatchId("stream", 1)
        )
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3), (TUESDAY, 4)]


def test_append_compacts_partition_only_above_threshold(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLDERS_BEFORE_COMPACTING", 2)
    table = StoredTable(spark, tmp_path)
    file_counts = []
    for batch_number in (0, 1, 1, 2):
        table.append(counts((MONDAY, 7)), BatchId("stream", batch_number))
        file_counts.append(len(table.read().inputFiles()))
    assert (
        file_counts == [1, 2, 2, 1]
        and collect_sorted_rows(table.read()) == [(MONDAY, 7)] * 3
    )


def test_concurrent_write_is_detected(spark, counts, tmp_path):
    class ConflictingTable(StoredTable):
        def _write(self, df):
            table.upsert(counts((TUESDAY, 1)), SUM_MERGE)
            return super()._write(df)

    table = StoredTable(spark, tmp_path)
    table.upsert(counts((MONDAY, 1)), SUM_MERGE)
    with pytest.raises(RuntimeError, match="another job"):
        ConflictingTable(spark, tmp_path).upsert(counts((MONDAY, 1)), SUM_MERGE)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 1)]


def test_reading_corrections_are_idempotent_and_order_independent(tables_of, tmp_path):
    versions = [(5, "10:00"), (None, "10:05"), (-1, "10:05"), (7, "10:01")]
    tables = tables_of(
        measurements=[
            make_reading(
                1, make_timestamp("10:00"), value, make_timestamp(received_time)
            )
            for value, received_time in versions
        ]
    )
    early_df, late_df = split_into_batches(tables.measurements(), "received_at", 2)
    for batch_df in (late_df, early_df, late_df):
        table = upserts.upsert_readings(batch_df, tmp_path)
    result = collect_sorted_rows(
        table.read(), "calculated_measure", "received_at", "first_received_at"
    )
    assert result == [(-1.0, make_timestamp("10:05"), make_timestamp("10:00"))]


def test_consumption_restatements_are_idempotent_and_order_independent(
    spark, odd_folder, tmp_path
):
    early_df, late_df = split_into_batches(
        Tables(spark, odd_folder).consumption(), "ref_date", 2
    )
    for batch_df in (late_df, early_df, late_df):
        table = upserts.upsert_consumption(batch_df, tmp_path)
    assert_table_matches_query(table, odd_folder, "consumption_restatement_upsert")


def test_bucket_stats_are_weighted_by_count_and_skip_duplicate_batches(
    tables_of, tmp_path
):
    for batch_name, values in [
        ("first", [1, 2, 3]),
        ("second", [10, None]),
        ("first", [1, 2, 3]),
    ]:
        tables = tables_of(
            **{
                **TABLES,
                "measurements": [
                    make_reading(10, make_timestamp("10:01"), value) for value in values
                ],
            }
        )
        table = upserts.merge_bucket_stats(
            tables.measurements(), tables.installed(), tmp_path, batch_name
        )
    assert collect_sorted_rows(
        table.read(), "equipment_name", "n", "total", "value"
    ) == [("Station A", 4, 16.0, 4.0)]


def test_daily_sketches_deduplicate_points_across_batches(tables_of, tmp_path):
    for batch_name, point_ids in [
        ("first", [1, 2]),
        ("second", [2, 3]),
        ("second", [2, 3]),
    ]:
        tables = tables_of(
            measurements=[
                make_reading(point_id, make_timestamp("10:00"), 1)
                for point_id in point_ids
            ]
        )
        table = upserts.merge_daily_activity(
            tables.measurements(), tmp_path, batch_name
        )
    assert collect_sorted_rows(estimate_activity_by_period(table.read())) == [
        (grain, MONDAY, 4, 3, 3) for grain in ("day", "month", "week")
    ]


def test_export_runs_are_applied_exactly_once_despite_reordering_and_interruption(
    tables_of, tmp_path, monkeypatch
):
    runs = [
        (run_id, make_timestamp(run_time), 2, True)
        for run_id, run_time in enumerate(["10:30", "11:30", "12:00:30"])
    ]
    tables = tables_of(**TABLES, export_runs=runs)

    def apply_runs(*run_ids):
        runs_df = tables.export_runs().filter(col("run_id").isin(*run_ids))
        return upserts.apply_export_runs(
            tables.measurements(), tables.exported(), runs_df, tmp_path
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    apply_runs(2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(upserts, "last_sent_series", raise_interrupt)
        apply_runs(1)
    assert_table_matches_query(
        apply_runs(0, 2), tables.folder, "receiver_series_upsert"
    )
    assert_table_matches_query(
        apply_runs(0, 1), tables.folder, "receiver_series_upsert"
    )


def test_registry_entry_expires_on_removal_but_not_on_failed_download(
    tables_of, tmp_path, caplog
):
    one_sensor_csv = "type;Subnet;Sensor\nAGUA;S;1"
    two_sensor_csv = "type;Subnet;Sensor\nAGUA;S;1\nAGUA;S;2"
    downloads = [
        two_sensor_csv,
        None,
        "type;Subnet;Sensor",
        one_sensor_csv,
        two_sensor_csv,
    ]
    tables = tables_of(
        registry_files=[
            (day, "list", make_timestamp("00:00", day), text, one_sensor_csv)
            for day, text in enumerate(downloads, 1)
        ]
    )
    for fetch_ids in [(1, 2), (3, 4), (1, 4, 5)]:
        table = upserts.merge_registry_fetches(
            tables.registry_files().filter(col("fetch_id").isin(*fetch_ids)), tmp_path
        )
    assert collect_sorted_rows(
        table.read(), ENTRY_KEY[-1], "first_fetch_id", "valid_to"
    ) == [
        ("1", 1, None),
        ("2", 1, make_timestamp("00:00", 4)),
        ("2", 5, None),
    ]
    assert "2 fetch(es) are repeats or out of order" in caplog.text


@pytest.fixture
def plan_of_upsert(tmp_path, monkeypatch, capsys):
    """Return a function that upserts readings into a table at ``tmp_path`` and returns the write's query plan."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain()
        original_parquet(writer, *args)

    def upsert_and_get_plan(readings_df, rows_per_task):
        monkeypatch.setattr(stored_table, "ROWS_PER_TASK", rows_per_task, raising=False)
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        upserts.upsert_readings(readings_df, tmp_path)
        return capsys.readouterr().out

    return upsert_and_get_plan


@pytest.mark.parametrize("rows_per_task", [100, 10_000])
def test_correction_batch_is_shuffled_once(
    spark, tables_of, plan_of_upsert, tmp_path, rows_per_task
):
    versions = [
        make_reading(
            i % 70,
            make_timestamp("10:00", 1 + i % 3),
            i,
            make_timestamp("11:00", 1 + i % 4),
        )
        for i in range(900)
    ]
    tables = tables_of(measurements=versions)
    assert plan_of_upsert(tables.measurements(), rows_per_task).count("Exchange") == 1
    assert_table_matches_query(
        StoredTable(spark, tmp_path), tables.folder, "reading_correction_upsert"
    )


def test_hot_key_versions_are_partially_aggregated_before_shuffle(
    spark, tables_of, plan_of_upsert, tmp_path
):
    hot_key_rows = [
        make_reading(
            1,
            make_timestamp("10:00"),
            i % 7 or None,
            make_timestamp("10:00") + i % 5 * SECOND,
        )
        for i in range(900)
    ]
    tables = tables_of(
        measurements=[
            *hot_key_rows,
            *(
                make_reading(point_id, make_timestamp("10:00"), 3)
                for point_id in range(50)
            ),
        ]
    )
    plan = plan_of_upsert(tables.measurements(), 100)
    assert "partial_max" in plan[plan.index("Exchange rangepartitioning") :]
    assert_table_matches_query(
        StoredTable(spark, tmp_path), tables.folder, "reading_correction_upsert"
    )
