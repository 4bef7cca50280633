import csv
import zipfile
from datetime import date
from pathlib import Path

import pytest

from penstock.functions.times import MINUTE
from penstock.operators.backfill import backfill_series
from penstock.operators.series import build_telemetry_series
from tests.compare import collect_sorted_rows
from tests.worked_example import TABLES, make_timestamp, make_reading


def read_archive_members(folder: Path) -> dict[tuple[str, str], str]:
    """Return member contents by (archive path, member name). Every file under the folder must be a deflated ZIP."""
    contents = {}
    for path in filter(Path.is_file, folder.rglob("*")):
        with zipfile.ZipFile(path) as archive:
            for member in archive.infolist():
                assert member.compress_type == zipfile.ZIP_DEFLATED
                contents[str(path.relative_to(folder)), member.filename] = archive.read(
                    member
                ).decode()
    return contents


def read_csv_files(folder: Path) -> dict[Path, list[list[str]]]:
    rows_by_path = {}
    for path in folder.rglob("part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_by_path[path] = list(csv.reader(csv_file, delimiter=";"))
    return rows_by_path


@pytest.fixture
def example(tables_of):
    return tables_of(**TABLES)


@pytest.fixture
def fortnight(tables_of):
    times = [make_timestamp("00:00") + step * 40 * MINUTE for step in range(14 * 36)]
    readings = [make_reading(10, time, step) for step, time in enumerate(times)] + [
        make_reading(20, make_timestamp("09:00"), 1)
    ]
    return tables_of(**{**TABLES, "measurements": readings})


def test_legacy_backfill_skips_one_day_per_chunk_and_exceeds_end_date(fortnight):
    inputs = (
        fortnight.measurements(),
        fortnight.exported(),
        make_timestamp("00:00"),
        make_timestamp("00:00", day=6),
    )
    noon_df = backfill_series(*inputs, days=4, legacy=True).filter(
        "hour(timestamp) = 12 AND minute(timestamp) = 0"
    )
    chunk_days = [
        (chunk, time.day)
        for chunk, time in collect_sorted_rows(noon_df, "chunk", "timestamp")
    ]
    assert chunk_days == [(0, 1), (0, 2), (0, 3), (1, 5), (1, 6), (1, 7)]
