"""Classification of each point's measurement kind using only its readings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    log1p,
    percentile_approx,
    rint,
    stddev_pop,
    try_divide,
    when,
)

from penstock.functions.times import (
    BUCKET_ORIGIN,
    seconds_between,
    timestamp_ntz_literal,
)
from penstock.functions.values import finite_or_null
from penstock.operators.readings import get_point_details, usable_readings
from penstock.scaling.groups import order_deterministically
from penstock.session import materialize

_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def build_reading_features(measurements: DataFrame, min_readings: int) -> DataFrame:
    """Compute magnitude, spread, quantization and drift features for each point in a single aggregation."""
    value = col("value")
    log_value = log1p(value)
    elapsed_seconds = seconds_between(
        timestamp_ntz_literal(BUCKET_ORIGIN), col("received_at")
    )
    point_stats = (
        usable_readings(measurements)
        .groupBy("point_id")
        .agg(
            count("*").alias("readings"),
            percentile_approx(value, list(_QUANTILES), 200).alias("quantiles"),
            avg((value == 0).cast("double")).alias("zero_share"),
            avg((value == rint(value)).cast("double")).alias("whole_share"),
            try_divide(
                covar_pop(log_value, elapsed_seconds),
                stddev_pop(log_value) * stddev_pop(elapsed_seconds),
            ).alias("drift"),
        )
        .filter(col("readings") >= min_readings)
    )
    p05, p25, median, p75, p95 = (col("quantiles")[i] for i in range(len(_QUANTILES)))
    features = {
        "low": log1p(p05),
        "median": log1p(median),
        "high": log1p(p95),
        "inner_spread": try_divide(p75 - p25, p75 + p25),
        "outer_spread": try_divide(p95 - p05, p95 + p05),
        **{name: col(name) for name in ("zero_share", "whole_share", "drift")},
    }
    return point_stats.select(
        "point_id",
        *(
            coalesce(finite_or_null(feature), lit(0.0)).alias(name)
            for name, feature in features.items()
        ),
    )


def classify_points(
    measurements: DataFrame,
    points: DataFrame,
    min_readings: int = 50,
    hold_out_every: int = 5,
) -> DataFrame:
    """Return each point's ``predicted_kind`` from a random forest, along with its stored ``kind``.

    Points without a kind are ``unlabelled``. Labelled points whose id is divisible by ``hold_out_every``
    form the ``test`` split, and the model is fitted only on the remaining ``train`` split.
    """
    features = build_reading_features(measurements, min_readings)
    split = (
        when(col("kind").isNull(), "unlabelled")
        .when(col("point_id") % hold_out_every == 0, "test")
        .otherwise("train")
    )
    point_labels = get_point_details(points).select(
        "point_id", split.alias("split"), "kind"
    )
    examples = materialize(point_labels.join(features, "point_id"))
    train_df = examples.filter(col("split") == "train").drop("point_id")
    if train_df.isEmpty():
        return examples.select(
            *point_labels.columns, lit(None).cast("string").alias("predicted_kind")
        )

    indexer = StringIndexer(
        inputCol="kind", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    classifier = RandomForestClassifier(numTrees=40, maxDepth=7, seed=1)
    model = Pipeline(stages=[assembler, classifier]).fit(
        indexer.transform(order_deterministically(train_df))
    )
    predicted_kind = lit(indexer.labels)[col("prediction").cast("int")]
    return model.transform(examples).select(
        *point_labels.columns, predicted_kind.alias("predicted_kind")
    )
