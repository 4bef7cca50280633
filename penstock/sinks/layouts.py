"""Partitioning and file naming for exported archives."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from penstock.functions.dates import format_date_key
from penstock.schemas import CONSUMPTION_FILE, TELEMETRY_FILE, FileFormat

TELEMETRY_PREFIX = "TELEMETRY"
CONSUMPTION_PREFIX = "CONSUMPTION"
CONSUMPTION_FOLDER = "consumption"


@dataclass(frozen=True, eq=False)
class ArchiveLayout:
    """Output layout with one archive per distinct combination of ``keys``.

    ``archive``, ``member``, and the optional ``note`` and time ``span`` for the archive comment are expressions
    over the key columns, so they are evaluated once per file rather than stored on every row.
    """

    file_format: FileFormat
    keys: tuple[str, ...]
    archive: Column
    member: Column
    note: Column | None = None
    span: tuple[Column, Column] | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``archive`` and ``member`` columns with each row's output file names."""
        return df.withColumns({"archive": self.archive, "member": self.member})


def network_layout(
    suffix: Column, prefix: str = TELEMETRY_PREFIX, extra_keys: tuple[str, ...] = ()
) -> ArchiveLayout:
    """Return the layout for ``<network>-<prefix>_<suffix>.zip``, containing ``<prefix>_<suffix>.csv``.

    ``extra_keys`` lists the columns that ``suffix`` depends on, if it is not a constant.
    """
    stem = _file_stem(prefix, suffix)
    archive = concat("network", lit("-"), stem, lit(".zip"))
    return ArchiveLayout(
        TELEMETRY_FILE, ("network", *extra_keys), archive, concat(stem, lit(".csv"))
    )


def ref_date_layout(prefix: str = CONSUMPTION_PREFIX) -> ArchiveLayout:
    """Return the layout for ``<prefix>_<yyyy_MM_dd>.zip``, containing a CSV with the same base name."""
    stem = _file_stem(prefix, format_date_key(col("ref_date"), "_"))
    return ArchiveLayout(
        CONSUMPTION_FILE,
        ("ref_date",),
        concat(stem, lit(".zip")),
        concat(stem, lit(".csv")),
    )


def _file_stem(prefix: str, suffix: Column) -> Column:
    if not re.fullmatch(r"[\w.-]+", prefix):
        raise ValueError(
            f"a file prefix may hold only letters, digits, '_', '.' and '-': {prefix!r}"
        )
    return concat(lit(f"{prefix}_"), suffix)
