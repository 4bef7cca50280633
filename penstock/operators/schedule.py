"""Simulate the output of a fixed-interval export schedule arithmetically, without replaying each run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from penstock.functions.times import (
    HOUR,
    MICROSECOND,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from penstock.functions.values import summary_aggs
from penstock.operators.readings import LOOKBACK
from penstock.operators.series import (
    BUCKET_WIDTH,
    SERIES_KEY,
    to_series,
    bucket,
    merge_stats,
    filter_registered_readings,
    with_mean,
)

RUN_PERIOD = timedelta(minutes=30)
LOOKBACK_CHOICES = (1, 2, 4, 8, 24, 72)


def simulate_series_per_run(
    measurements: DataFrame,
    exported_points: DataFrame,
    period: timedelta = RUN_PERIOD,
    lookback: timedelta = LOOKBACK,
    width: timedelta = BUCKET_WIDTH,
) -> DataFrame:
    """Simulate each run's series, assuming one run every ``period`` and no late-arriving data.

    A run reads only its own inclusive time range, so its boundary buckets can be partial. Readings that
    share a bucket and set of runs are pre-aggregated, then exploded per run only after the last shuffle.
    """
    measured_at = col("measure_datetime")
    run_bounds = {
        "first_run": _next_run_index(measured_at, period),
        "last_run": time_bucket_index(measured_at + lit(lookback), period),
    }
    partial_stats = (
        filter_registered_readings(measurements, exported_points)
        .withColumns(run_bounds)
        .groupBy("point_id", bucket(width), *run_bounds)
        .agg(*summary_aggs(col("calculated_measure")))
    )
    first_run = col("first_run")
    last_run = col("last_run")
    per_run_stats = partial_stats.repartition("point_id", "timestamp").withColumn(
        "run", explode(when(first_run <= last_run, sequence(first_run, last_run)))
    )
    series = to_series(
        with_mean(merge_stats(per_run_stats, ["point_id", "timestamp", "run"])),
        exported_points,
    )
    return series.select(
        time_bucket_start(col("run"), period).alias("run_at"), *SERIES_KEY, "value"
    )


def compare_lookbacks(
    measurements: DataFrame,
    lookback_hours: Sequence[int] = LOOKBACK_CHOICES,
    period: timedelta = RUN_PERIOD,
) -> DataFrame:
    """Count the readings that would be ``sent`` and their total ``transmissions`` per lookback and arrival day."""
    measured_at = col("measure_datetime")
    earliest_run_at = time_bucket_start(
        _next_run_index(greatest(measured_at, "received_at"), period), period
    )
    delays = measurements.select(
        to_date("received_at").alias("day"),
        micros_between(measured_at, earliest_run_at).alias("wait"),
    )

    def build_lookback_metrics(lookback: int) -> Column:
        remaining_micros = lookback * HOUR // MICROSECOND - col("wait")
        send_count = when(
            remaining_micros >= 0,
            call_function("div", remaining_micros, lit(period // MICROSECOND)) + 1,
        ).otherwise(0)
        return struct(
            lit(lookback).alias("lookback_hours"),
            count_if(remaining_micros >= 0).alias("sent"),
            F.sum(send_count).alias("transmissions"),
        )

    daily_metrics = delays.groupBy("day").agg(
        count("*").alias("readings"),
        array(*map(build_lookback_metrics, lookback_hours)).alias("outcomes"),
    )
    return (
        daily_metrics.select("day", "readings", inline("outcomes"))
        .select("lookback_hours", "day", "readings", "sent", "transmissions")
        .withColumn("sent_share", col("sent") / col("readings"))
    )


def _next_run_index(timestamp: Column, period: timedelta) -> Column:
    """Return the index of the first run at or after ``timestamp``."""
    return time_bucket_index(timestamp - lit(MICROSECOND), period) + 1
