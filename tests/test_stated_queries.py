"""Check each query against its reference SQL, where one exists."""

import random
from datetime import date

import pytest

from penstock.cli import QUERIES
from penstock.plans import sql
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_tables


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_sql_on_edge_cases(spark, odd_folder, name):
    expected = run_sql(odd_folder, sql.get_query_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_folder), expected)


@pytest.mark.parametrize(
    "name",
    [
        "telemetry_export",
        "backfill_export",
        "consumption_request_export",
        "coverage_report",
        "registry_file_load",
    ],
)
def test_query_matches_sql_on_sample_data(spark, sample_folder, name):
    assert_same_rows(
        QUERIES[name](spark, sample_folder),
        run_sql(sample_folder, sql.get_query_sql(name)),
    )


@pytest.mark.parametrize(
    "name",
    ["consumption_archives", "consumption_csv_export", "stream_consumption_export"],
)
def test_query_matches_sql_on_random_text_and_extreme_dates(spark, tmp_path, name):
    # The malformed tags are synthetic fuzz data.
    rng, characters = random.Random(5), '"";\\\r\n \t\x00\x01\x03\ufeff\u2028#aé'
    dates = [date.min, date(1582, 10, 10), date.max]
    tags = [
        "".join(rng.choices(characters, k=rng.randrange(90))) for _ in range(30_000)
    ]
    rows = [
        (None, tag, 10 ** rng.uniform(-320, 20), 0.5, 1, rng.choice(dates))
        for tag in tags
    ]
    folder = write_tables(tmp_path, consumption=rows)
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, sql.get_query_sql(name))
    )
