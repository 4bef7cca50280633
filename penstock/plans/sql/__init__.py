"""Reference DuckDB SQL that defines each query's expected result over the input tables.

Each file is named after its query and written for clarity rather than speed. The tests validate the Spark
plans against them. The files in ``shared`` define CTEs used by multiple queries.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)

# Listed in dependency order.
_SHARED_CTES = (
    "listings",
    "installed",
    "exported",
    "point_readings",
    "usable_readings",
    "exported_readings",
    "sequences",
    "flow_days",
    "counter_days",
    "full_series",
    "run_ranges",
    "requested_readings",
    "requested_dates",
    "monthly_use",
    "subnet_borders",
)


def get_query_sql(query: str) -> str:
    """Return the full SQL for a query, including its shared CTEs."""
    return with_shared_ctes((_SQL_FILES / f"{query}.sql").read_text(encoding="utf-8"))


def list_sql_queries() -> list[str]:
    """List the queries that have an exact SQL reference implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` depends on."""
    ctes = []
    for cte_name in reversed(_SHARED_CTES):
        if any(re.search(rf"(FROM|JOIN) {cte_name}\b", text) for text in (sql, *ctes)):
            body = (_SQL_FILES / "shared" / f"{cte_name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{cte_name} AS (\n{body})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
