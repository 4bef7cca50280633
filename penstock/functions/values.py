"""Column expressions for cleaning and aggregating measured values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when


def clamp_negative(value: Column) -> Column:
    """Clamp negative readings to 0, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def summary_aggs(value: Column) -> list[Column]:
    """Return the partial aggregates ``n`` (count) and ``total`` (sum) of the clamped readings, ignoring nulls."""
    return [
        count(value).alias("n"),
        coalesce(F.sum(clamp_negative(value)), lit(0.0)).alias("total"),
    ]


def merge_summary_aggs() -> list[Column]:
    """Return expressions that merge the partial aggregates ``n`` and ``total``."""
    return [F.sum("n").alias("n"), F.sum("total").alias("total")]


def summary_mean() -> Column:
    """Return the count-weighted mean ``total / n``, or null if there are no values."""
    return try_divide("total", "n")
