"""Linear regression of pressure on flow for each piece of equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop, when

from penstock.operators.profiles import pivot_hourly_by_equipment


def regress_pressure_on_flow(
    measurements: DataFrame, installed_points: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a least-squares regression of hourly mean pressure on hourly mean flow, to impute a failed sensor's values.

    ``slope`` and ``intercept`` are null if flow is constant. ``r2`` is null if either variable is constant.
    """
    flow = col("mean_flow")
    pressure = col("mean_pressure")
    hourly_means = pivot_hourly_by_equipment(
        measurements, installed_points.filter(col("kind").isin("pressure", "flow"))
    )
    covariance = covar_pop(flow, pressure)
    slope = when(F.min(flow) < F.max(flow), try_divide(covariance, var_pop(flow)))
    inverse_slope = when(
        F.min(pressure) < F.max(pressure), try_divide(covariance, var_pop(pressure))
    )
    return (
        hourly_means.filter(flow.isNotNull() & pressure.isNotNull())
        .groupBy("equipment_id")
        .agg(
            count("*").alias("hours"),
            slope.alias("slope"),
            (avg(pressure) - slope * avg(flow)).alias("intercept"),
            (slope * inverse_slope).alias("r2"),
        )
        .filter(col("hours") >= min_hours)
    )
