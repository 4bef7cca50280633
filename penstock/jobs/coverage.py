"""Build the coverage report directly from a source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from penstock.operators.coverage import rank_by_name, get_reading_span
from penstock.operators.readings import Ids, get_installed_points, select_points
from penstock.session import materialize
from penstock.sources.tables import Source


def report_coverage(
    source: Source,
    since: datetime,
    as_of: datetime,
    equipment_ids: Ids | None = None,
    point_ids: Ids | None = None,
) -> DataFrame:
    """Return the first and last reading of each point. The optional id filters are pushed down to the source."""
    points = select_points(source.points(), equipment_ids, point_ids)
    installed_points = materialize(get_installed_points(points, source.equipment()))
    point_filter = (
        None if equipment_ids is None and point_ids is None else installed_points
    )
    return rank_by_name(
        get_reading_span(
            source.measurements(since, as_of, point_filter), installed_points
        )
    )
