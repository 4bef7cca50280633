"""Daily burst and blockage scores per piece of equipment, from a model trained on field reports."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    least,
    lit,
    percentile,
    to_date,
    when,
)

from penstock.models.deviations import PLAUSIBLE_RANGE, compute_hourly_deviations
from penstock.operators.readings import (
    ANALOG_KINDS,
    filter_by_time_range,
    usable_readings,
    join_point_details,
)
from penstock.scaling.groups import order_deterministically
from penstock.session import materialize

_EQUIPMENT_DAY_KEYS = ["equipment_id", "day"]
_MAX_DEVIATION = 3.0


def build_daily_features(
    measurements: DataFrame,
    installed_points: DataFrame,
    train_cutoff: date,
    plausible_range: tuple[float, float],
) -> DataFrame:
    """Build one feature row per piece of equipment and day with usable readings.

    For each sensor kind, the features are the daily min, mean and max deviation, plus the change in the mean
    from the prior week, which distinguishes an incident from a permanent recalibration. Logger activity is included
    because sampling rates rise during incidents. Features have no look-ahead from ``train_cutoff`` onward.
    """
    deviations = compute_hourly_deviations(
        measurements,
        installed_points,
        to_date("hour_start") < train_cutoff,
        plausible_range,
    )
    agg_exprs = []
    for kind in ANALOG_KINDS:
        deviation = when(col("kind") == kind, least("deviation", lit(_MAX_DEVIATION)))
        agg_exprs += [
            agg_func(deviation).alias(f"{kind}_{agg_func.__name__}")
            for agg_func in (F.min, avg, F.max)
        ]
    daily_deviations = (
        deviations.filter(col("deviation").isNotNull())
        .groupBy("equipment_id", to_date("hour_start").alias("day"))
        .agg(*agg_exprs)
    )
    daily_counts = (
        join_point_details(
            usable_readings(measurements), installed_points, "equipment_id"
        )
        .groupBy("equipment_id", to_date("measure_datetime").alias("day"))
        .count()
    )
    prior_week = Window.partitionBy("equipment_id").orderBy("day").rowsBetween(-7, -1)
    changes = {
        f"{kind}_change": col(f"{kind}_avg") - avg(f"{kind}_avg").over(prior_week)
        for kind in ANALOG_KINDS
    }
    activity = col("count") / percentile("count", 0.5).over(prior_week) - 1
    return (
        daily_counts.join(daily_deviations, _EQUIPMENT_DAY_KEYS, "left")
        .withColumns({**changes, "activity": activity})
        .drop("count")
        .fillna(0.0)
    )


def with_labels(daily_features: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``, true if an incident report covers the day. A report with no end time covers only its first day."""
    first_day = to_date("started_at")
    reports = incidents.groupBy("equipment_id", first_day.alias("day")).agg(
        F.max(coalesce(to_date("ended_at"), first_day)).alias("last_day")
    )
    reported_until = F.max("last_day").over(
        Window.partitionBy("equipment_id").orderBy("day")
    )
    return (
        daily_features.unionByName(reports, allowMissingColumns=True)
        .withColumn("label", coalesce(reported_until >= col("day"), lit(False)))
        .filter(col("last_day").isNull())
        .drop("last_day")
    )


def score_days(
    measurements: DataFrame,
    installed_points: DataFrame,
    incidents: DataFrame,
    first_day: date,
    last_day: date,
    plausible_range: tuple[float, float] = PLAUSIBLE_RANGE,
) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each day in the range, using a random forest trained on earlier days.

    If the training data does not contain both classes, no model is fitted and all scores are 0.5.
    """
    history = filter_by_time_range(
        measurements, None, datetime.combine(last_day, time.max)
    )
    features = build_daily_features(
        history, installed_points, first_day, plausible_range
    )
    examples = materialize(with_labels(features, incidents))
    train_df = examples.filter(col("day") < first_day).withColumn(
        "target", col("label").cast("double")
    )
    scoring_df = examples.filter(col("day") >= first_day)
    if train_df.select("label").distinct().count() < 2:
        return scoring_df.select(*_EQUIPMENT_DAY_KEYS, "label", lit(0.5).alias("score"))

    assembler = VectorAssembler(
        inputCols=features.drop(*_EQUIPMENT_DAY_KEYS).columns, outputCol="features"
    )
    classifier = RandomForestClassifier(
        labelCol="target", numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=1
    )
    model = Pipeline(stages=[assembler, classifier]).fit(
        order_deterministically(train_df)
    )
    return model.transform(scoring_df).select(
        *_EQUIPMENT_DAY_KEYS, "label", vector_to_array("probability")[1].alias("score")
    )
