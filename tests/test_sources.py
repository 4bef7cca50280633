from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from penstock import schemas
from penstock.operators import readings
from penstock.session import settings
from penstock.sources.registry import read_registry
from penstock.sources.tables import SchemaError, Tables, conform_to_schema
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.worked_example import TABLES, make_timestamp


def write_list_file(folder, filename, text):
    (folder / filename).write_bytes(text.encode())
    return folder / filename


@pytest.mark.parametrize("start", ["Sensor", "\ufeffSensor", '\ufeff"Sensor"'])
def test_registry_columns_are_resolved_by_name(spark, tmp_path, start):
    path = write_list_file(
        tmp_path,
        "list.csv",
        f'{start};note;type\r\n SEN_1;"a;""b""";AGUA\r\n\r\nSEN_2;;ESGOTO',
    )
    assert collect_sorted_rows(read_registry(spark, path)) == [
        ("AGUA", None, " SEN_1"),
        ("ESGOTO", None, "SEN_2"),
    ]


def test_registry_falls_back_when_empty_but_raises_when_invalid_or_missing(
    spark, tmp_path
):
    fallback_path = write_list_file(
        tmp_path, "local.csv", "type;Subnet;Sensor\nAGUA;SUB_1;SEN_1"
    )
    empty_path = write_list_file(tmp_path, "empty.csv", "type;Subnet;Sensor\n")
    assert collect_sorted_rows(read_registry(spark, empty_path, fallback_path)) == [
        ("AGUA", "SUB_1", "SEN_1")
    ]
    with pytest.raises(SchemaError, match="sensor"):
        read_registry(
            spark,
            write_list_file(tmp_path, "misspelt.csv", "type;Subnet;Sensors\nAGUA;a;b"),
            fallback_path,
        )
    with pytest.raises(SchemaError):
        read_registry(
            spark, write_list_file(tmp_path, "nothing.csv", ""), fallback_path
        )
    with pytest.raises(AnalysisException):
        read_registry(spark, tmp_path / "absent.csv", fallback_path)


@pytest.mark.parametrize(
    "stored",
    ["20240201", "'20240201'", "'2024-02-01'", "TIMESTAMP_NTZ '2024-02-01 09:00:00'"],
)
def test_reference_dates_are_parsed_from_multiple_source_types(spark, stored):
    result_df = conform_to_schema(
        spark.sql(f"SELECT {stored} AS REF_DATE"),
        schemas.schema_of(ref_date=schemas.DATE),
        "mart",
    )
    assert result_df.columns == ["ref_date"] and collect_sorted_rows(result_df) == [
        (date(2024, 2, 1),)
    ]


def test_timestamps_are_read_as_utc_and_narrow_types_are_widened(spark):
    source_df = spark.sql(
        "SELECT 7 AS pointconfig_id, TIMESTAMP '2024-01-01 10:00:00Z' AS measure_datetime, 1.5 AS value"
    )
    result_df = conform_to_schema(
        source_df.withColumnRenamed("value", "calculated_measure"),
        schemas.MEASUREMENTS,
        "x",
        ["received_at"],
    )
    assert result_df.dtypes[0] == ("pointconfig_id", "bigint") and collect_sorted_rows(
        result_df
    ) == [(7, make_timestamp("10:00"), 1.5)]


def test_missing_columns_and_type_mismatches_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="stations lacks the column.* name"):
        conform_to_schema(spark.range(1), schemas.EQUIPMENT, "stations")
    with pytest.raises(SchemaError, match="stations.id is double"):
        conform_to_schema(
            spark.sql("SELECT 1.5d AS id, 'a' AS name"), schemas.EQUIPMENT, "stations"
        )


def test_parquet_read_casts_compatible_types_and_rejects_missing_columns(
    spark, tmp_path
):
    stations = pa.table({"Name": ["a"], "id": pa.array([7], pa.int16())})
    pq.write_table(stations, tmp_path / "equipmentinstallation.parquet")
    pq.write_table(
        pa.table({"type": ["AGUA"], "subnet": ["S"]}),
        tmp_path / "sensor_registry.parquet",
    )
    assert_same_rows(
        Tables(spark, tmp_path).equipment(), pa.table({"id": [7], "name": ["a"]})
    )
    with pytest.raises(SchemaError, match="lacks the column.* sensor"):
        Tables(spark, tmp_path).registry()


def test_point_filter_is_pushed_down_and_falls_back_to_semi_join_for_many_ids(
    spark, tables_of, monkeypatch, capsys
):
    tables = tables_of(**TABLES)
    points_df = spark.range(11, 26).toDF("point_id")

    def get_plan_and_point_ids():
        filtered_df = tables.measurements(points=points_df)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            filtered_df.explain()
        return capsys.readouterr().out, collect_sorted_rows(
            filtered_df, "pointconfig_id"
        )

    plan, pushdown_ids = get_plan_and_point_ids()
    assert (
        "PushedFilters: [In(pointconfig_id" in plan
        and "Join" not in plan
        and pushdown_ids == [(11,), (20,), (20,)]
    )
    monkeypatch.setattr(readings, "MAX_PUSHED_IDS", 14)
    plan, semi_join_ids = get_plan_and_point_ids()
    assert "LeftSemi" in plan and semi_join_ids == pushdown_ids
    assert tables.measurements(points=points_df.limit(0)).isEmpty()
