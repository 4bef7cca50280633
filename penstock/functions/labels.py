"""Conversions between point ids and sensor labels, e.g. point 7 and ``SEN_7``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, trim, when

LABEL_PREFIX = "SEN_"


def sensor_id(label: Column) -> Column:
    """Parse the point id from a manually entered label, returning null if the label is malformed.

    All occurrences of the prefix and any surrounding spaces are removed; the rest must be digits that fit a bigint.
    """
    digits = trim(replace(label, lit(LABEL_PREFIX), lit("")))
    return when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def sensor_label(point_id: Column) -> Column:
    """Format a point id as the sensor label used in exports."""
    return concat(lit(LABEL_PREFIX), point_id.cast("string"))
