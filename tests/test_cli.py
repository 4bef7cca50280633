import inspect
from datetime import date, datetime

import pytest

from penstock import cli
from penstock.functions.times import DAY
from tests.compare import collect_sorted_rows
from tests.worked_example import AS_OF, TABLES, make_timestamp, make_reading

ARCHIVE = "AGUA-TELEMETRY_20240101120030.zip"


@pytest.fixture
def run(spark, tables_of, tmp_path):
    """Return a CLI runner that expands {data} to the worked example's folder and {out} to a temporary folder."""
    export_runs = [
        (1, make_timestamp("09:00"), 2, False),
        (2, make_timestamp("13:00"), 2, False),
    ]
    registry_files = [(1, "list", AS_OF, "type;Sensor\nAGUA;10", None)]
    tables = tables_of(
        **TABLES,
        consumption_requests=[(1, AS_OF, "11/2023")],
        export_runs=export_runs,
        registry_files=registry_files
    )
    placeholders = {"data": tables.folder, "out": tmp_path, "now": AS_OF.isoformat()}
    return lambda line: cli.main(
        [arg.format(**placeholders) for arg in line.split()], spark
    )


@pytest.mark.parametrize(
    ("line", "made"),
    [
        (
            "export-telemetry --source {data} --destination {out} --as-of {now} --lookback 3 --width 5",
            ARCHIVE,
        ),
        (
            "backfill --source {data} --destination {out} --since 2024-01-01 --as-of {now} --prefix B",
            "AGUA-B_2024*",
        ),
        (
            "export-telemetry-csv --source {data} --destination {out} --end {now}",
            "network=AGUA/part-*",
        ),
        (
            "export-consumption --source {data} --destination {out} --month 15/12/2023",
            "*/CONSUMPTION_2023_12_15.zip",
        ),
        (
            "export-requests --tables {data} --destination {out}",
            "*/CONSUMPTION_2023_11_01.zip",
        ),
        (
            "export-consumption-csv --source {data} --destination {out} --date 2023-11-01",
            "ref_date=2023-11-01",
        ),
        (
            "publish --source {data} --consumption-source {data} --destination {out} --as-of {now}",
            ARCHIVE,
        ),
        (
            "catch-up --tables {data} --destination {out} --ledger {out}/ledger --as-of {now}",
            "AGUA-*CATCHUP1_*.zip",
        ),
        (
            "onboard --tables {data} --destination {out} --ledger {out}/ledger",
            "AGUA-TELEMETRY-HISTORY_*1.zip",
        ),
        (
            "sync --source {data} --equipment 1 --table {out}/copy",
            "copy/readings/data/*/day=2024-01-01",
        ),
        (
            "reconcile --source {data} --destination {out} --output {out}/result",
            "result/part-*",
        ),
        ("check-sensors --source {data} --output {out}/result", "result/part-*"),
        ("extract --source {data} --output {out}/result", "result/part-*"),
        (
            "land-telemetry --source {data} --table {out}/t --quarantine {out}/q",
            "t/data/*/day=2024-01-01",
        ),
        (
            "land-consumption --source {data} --table {out}/t --quarantine {out}/q",
            "t/data/*/ref_date=2023-11-01",
        ),
        (
            "stream-telemetry --source {data} --inbox {data}/measure* --destination {out} --checkpoint {out}/c --once",
            "AGUA-TELEMETRY_00000000000000.zip",
        ),
        (
            "stream-consumption --inbox {data}/consumption.* --destination {out} --history {out}/h"
            " --checkpoint {out}/c --once",
            "*/CONSUMPTION_2023_12_01.zip",
        ),
        (
            "query registry_conflicts --tables {data} --output {out}/result",
            "result/part-*",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_each_job_runs(run, tmp_path, line, made):
    run(line)
    assert list(tmp_path.glob(made))


def test_coverage_filters_by_equipment(spark, run, tmp_path):
    run("coverage --source {data} --equipment 2 7 --output {out}/result")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "point_name"
    ) == [("level",)]


def test_jdbc_source_requires_credentials_from_environment(run, monkeypatch):
    monkeypatch.delenv(cli.DB_PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="password"):
        run("extract --source jdbc:derby:memory:none")


def test_queries_use_explicit_dates_or_default_to_current_time(
    spark, tables_of, tmp_path
):
    times = [datetime(2019, 5, 1), datetime.now() - DAY]
    folder = tables_of(
        **{**TABLES, "measurements": [make_reading(10, time, 1) for time in times]}
    ).folder
    for time, date_args in zip(
        times, [["--since", "2019-01-01", "--as-of", "2020-01-01"], []]
    ):
        output = str(tmp_path / str(time.year))
        cli.main(
            [
                "query",
                "coverage_report",
                "--tables",
                folder,
                "--output",
                output,
                *date_args,
            ],
            spark,
        )
        assert collect_sorted_rows(
            spark.read.parquet(output), "first_reading", "last_reading"
        ) == [(time, time)]


def test_cli_overrides_all_default_query_dates():
    parameters = [
        param
        for query in cli.QUERIES.values()
        for param in inspect.signature(query).parameters.values()
    ]
    date_param_names = {
        param.name for param in parameters if isinstance(param.default, date)
    }
    assert date_param_names == cli.resolve_query_dates(AS_OF, AS_OF, None).keys()
