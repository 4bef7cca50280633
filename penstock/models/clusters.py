"""Clustering of flow meters by daily demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    hour,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from penstock.operators.readings import get_readings_by_kind
from penstock.scaling.quantiles import exact_quantiles
from penstock.session import materialize

_HOURS = range(24)


def build_demand_profiles(measurements: DataFrame, points: DataFrame) -> DataFrame:
    """Return each flow meter's ``profile`` (24 hourly medians normalised by their mean) and ``peak_hour``.

    Meters with a missing hour of the day or no flow are excluded.
    """
    readings = get_readings_by_kind(measurements, points, ["flow"]).withColumn(
        "hour", hour("measure_datetime")
    )
    medians = col("medians")
    return (
        exact_quantiles(readings, ["point_id", "hour"], {"median": 0.5})
        .groupBy("point_id")
        .agg(
            sort_array(collect_list(struct("hour", "median")))["median"].alias(
                "medians"
            )
        )
        .withColumn("mean", _array_sum(medians) / len(_HOURS))
        .filter((size(medians) == len(_HOURS)) & (col("mean") > 0))
        .select(
            "point_id",
            (array_position(medians, array_max(medians)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(medians, lambda median: median / col("mean")).alias("profile"),
        )
    )


def cluster_demand_profiles(
    measurements: DataFrame, points: DataFrame, k: int = 3, n_init: int = 3
) -> DataFrame:
    """Return each meter's ``cluster`` and its Euclidean ``distance`` from the cluster centroid.

    Runs k-means to convergence with ``n_init`` different seeds and keeps the model with the lowest training cost.
    """
    profiles = materialize(build_demand_profiles(measurements, points)).withColumn(
        "features", array_to_vector("profile")
    )
    if len(profiles.select("profile").distinct().take(2)) < 2:
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(k=k, predictionCol="cluster", maxIter=200, tol=1e-9)
        models = [kmeans.setSeed(seed).fit(profiles) for seed in range(n_init)]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )
    centroids = clustered.groupBy("cluster").agg(
        array(*(avg(col("profile")[h]) for h in _HOURS)).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    # The centroids are safe to broadcast: there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster").select(
        "point_id",
        "peak_hour",
        "cluster",
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
