"""Reconstruct what each export run sent from the run log.

A successful run *covers* the readings measured in its lookback window. A covered reading is *visible*
to the run if it was received by the time the run started. Runs are matched to readings with an
equi-join on the hour bucket, and readings are aggregated before any per-run fan-out.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from penstock.functions.dates import time_stamp
from penstock.functions.times import (
    HOUR,
    SECOND,
    WEEK,
    floor_time,
    time_bucket_index,
    time_bucket_start,
    seconds_between,
    time_bucket,
)
from penstock.operators.readings import point_readings
from penstock.operators.series import BUCKET_WIDTH, to_series, bucket, mean_reading
from penstock.scaling.joins import lookup_join
from penstock.schemas import NETWORKS
from penstock.session import materialize
from penstock.sinks.layouts import TELEMETRY_PREFIX, network_layout

_LONG_LOOKBACK_HOURS = 24 * 366
_RANGE_KEY = ("started_at", "lookback_hours")


def get_run_ranges(export_runs: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return the time ranges covered by successful runs, from ``covers_from`` to ``started_at``.

    Identical runs are deduplicated to one row with the highest ``run_id`` and their count in ``runs``.
    A very long lookback, entered to mean "all history", is clipped to the first week with readings.
    """
    started_at = col("started_at")
    covers_from = col("covers_from")
    successful_runs = export_runs.filter(
        col("succeeded") & (col("lookback_hours") >= 0)
    )
    ranges = (
        successful_runs.groupBy(*_RANGE_KEY)
        .agg(F.max("run_id").alias("run_id"), count("*").alias("runs"))
        .withColumn(
            "covers_from",
            floor_time(started_at, SECOND) - lit(HOUR) * col("lookback_hours"),
        )
    )
    if successful_runs.filter(col("lookback_hours") > _LONG_LOOKBACK_HOURS).isEmpty():
        return ranges
    first_week = measurements.agg(floor_time(F.min("measure_datetime"), WEEK)).scalar()
    clipped_ranges = ranges.withColumn(
        "covers_from", greatest(covers_from, coalesce(first_week, started_at))
    )
    return materialize(clipped_ranges).filter(covers_from <= started_at)


def with_last_run(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``run_id`` and ``started_at`` of the last run covering each reading, and a ``seen`` visibility flag.

    A reading visible to any run is also visible to the last run that covers it. Each hour is therefore
    split into non-overlapping intervals with one last run each, so a reading matches at most one interval.
    """
    interval_start = greatest("covers_from", "hour").alias("since")
    runs_by_start = (
        _explode_by_hour(ranges)
        .groupBy("hour", interval_start)
        .agg(F.max(struct("started_at", "run_id")).alias("run"))
    )
    hour_window = Window.partitionBy("hour").orderBy("since")
    intervals = runs_by_start.select(
        "hour",
        "since",
        lead("since").over(hour_window).alias("until"),
        F.max("run").over(hour_window).alias("run"),
    ).select("hour", "since", "until", "run.*")

    measured_at = col("measure_datetime")
    interval_end = col("until")
    in_interval = measured_at.between(col("since"), col("started_at")) & (
        interval_end.isNull() | (measured_at < interval_end)
    )
    joined = lookup_join(
        readings.withColumn("hour", time_bucket(measured_at, HOUR)),
        intervals,
        ["hour"],
        "left",
        in_interval,
    )
    is_visible = coalesce(col("received_at") <= col("started_at"), lit(False))
    return joined.drop("hour", "since", "until").withColumn("seen", is_visible)


def get_sent_buckets(
    readings: DataFrame, ranges: DataFrame, width: timedelta = BUCKET_WIDTH
) -> DataFrame:
    """Return one row per run range, ``point_id`` and bucket ``timestamp`` with at least one visible reading.

    A run that covers a bucket from its start sends it if any of its readings was available in time.
    Only the bucket in which the run's range starts needs a per-reading check.
    """
    buckets = readings.groupBy("point_id", bucket(width)).agg(
        F.min(_visible_at()).alias("visible_at")
    )
    is_bucket_visible = (col("covers_from") <= col("timestamp")) & (
        col("visible_at") <= col("started_at")
    )
    buckets_with_hour = buckets.withColumn("hour", time_bucket("timestamp", HOUR))
    covered_from_start = lookup_join(
        buckets_with_hour,
        _explode_by_hour(ranges),
        ["hour"],
        condition=is_bucket_visible,
    )

    bucketed_readings = readings.select("*", bucket(width))
    covered_from_mid_bucket = lookup_join(
        bucketed_readings,
        _get_unaligned_ranges(ranges, width),
        ["timestamp"],
        condition=_is_visible_to_run(),
    )
    columns = [*ranges.columns, "point_id", "timestamp"]
    return covered_from_start.select(columns).union(
        covered_from_mid_bucket.select(columns).distinct()
    )


def build_run_manifest(
    measurements: DataFrame,
    exported_points: DataFrame,
    export_runs: DataFrame,
    prefix: str = TELEMETRY_PREFIX,
) -> DataFrame:
    """Return the exported row count and file status (``written``, ``empty`` or ``failed``) per run and network."""
    sent_buckets = get_sent_buckets(
        point_readings(measurements), get_run_ranges(export_runs, measurements)
    )
    row_counts = (
        lookup_join(sent_buckets, exported_points, ["point_id"])
        .groupBy(*_RANGE_KEY, "network")
        .count()
    )
    is_written = col("succeeded") & col("count").isNotNull()
    return (
        export_runs.withColumn("network", explode(lit(list(NETWORKS))))
        .join(row_counts, [*_RANGE_KEY, "network"], "left")
        .select(
            "run_id",
            "network",
            when(is_written, col("count")).otherwise(0).alias("row_count"),
            when(~col("succeeded"), "failed")
            .when(is_written, "written")
            .otherwise("empty")
            .alias("status"),
            when(
                is_written,
                network_layout(time_stamp(col("started_at")), prefix).archive,
            ).alias("archive"),
        )
    )


def compute_freshness(
    measurements: DataFrame, exported_points: DataFrame, export_runs: DataFrame
) -> DataFrame:
    """Compute the sent bucket count and the latency from bucket start to first export, per network and day."""
    first_exports = (
        get_sent_buckets(
            point_readings(measurements), get_run_ranges(export_runs, measurements)
        )
        .groupBy("point_id", "timestamp")
        .agg(F.min("started_at").alias("first_sent_at"))
    )
    age_seconds = seconds_between(col("timestamp"), col("first_sent_at"))
    return (
        to_series(first_exports, exported_points)
        .groupBy("network", to_date("timestamp").alias("day"))
        .agg(
            count("*").alias("buckets"),
            avg(age_seconds).alias("mean_age_seconds"),
            F.max(age_seconds).alias("max_age_seconds"),
        )
    )


def count_by_delivery_status(
    measurements: DataFrame, export_runs: DataFrame
) -> DataFrame:
    """Count readings per point and day that were ``seen``, arrived ``too_late`` or were ``uncovered`` by any run."""
    is_covered = col("run_id").isNotNull()
    is_visible = col("seen")
    return (
        with_last_run(
            point_readings(measurements), get_run_ranges(export_runs, measurements)
        )
        .groupBy("point_id", to_date("measure_datetime").alias("day"))
        .agg(
            count("*").alias("readings"),
            count_if(is_visible).alias("seen"),
            count_if(is_covered & ~is_visible).alias("too_late"),
            count_if(~is_covered).alias("uncovered"),
        )
    )


def find_missed_series(
    measurements: DataFrame, exported_points: DataFrame, export_runs: DataFrame
) -> DataFrame:
    """Return series rows, computed from all readings, for buckets that have ``missed_readings``.

    A reading is missed if it was measured between the first and last logged runs but was visible to none.
    """
    first_run_at, last_run_at = (
        export_runs.agg(agg_func("started_at")).scalar() for agg_func in (F.min, F.max)
    )
    is_missed = ~col("seen") & col("measure_datetime").between(
        first_run_at, last_run_at
    )
    buckets = (
        with_last_run(
            point_readings(measurements), get_run_ranges(export_runs, measurements)
        )
        .withColumn("missed", is_missed)
        .groupBy("point_id", bucket())
        .agg(mean_reading(), count_if("missed").alias("missed_readings"))
    )
    return to_series(buckets.filter(col("missed_readings") > 0), exported_points)


def last_sent_series(
    measurements: DataFrame, exported_points: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the latest version of each series row sent by the runs in ``ranges``, with its run and ``times_sent``.

    The last run to send a bucket includes exactly the visible readings for which it is also the last run.
    """
    readings = point_readings(measurements)
    versions = (
        with_last_run(readings, ranges)
        .filter("seen")
        .groupBy("point_id", bucket(), "started_at", "run_id")
        .agg(mean_reading())
    )
    send_counts = (
        get_sent_buckets(readings, ranges)
        .groupBy("point_id", "timestamp")
        .agg(F.sum("runs").alias("times_sent"))
    )
    latest_versions = versions.groupBy("point_id", "timestamp").agg(
        F.max(struct("started_at", "run_id", "value")).alias("last")
    )
    buckets = latest_versions.join(send_counts, ["point_id", "timestamp"]).select(
        "point_id", "timestamp", "last.*", "times_sent"
    )
    return to_series(buckets, exported_points)


def find_overwritten_buckets(
    measurements: DataFrame, export_runs: DataFrame
) -> DataFrame:
    """Find buckets whose last run had fewer visible values than an earlier run.

    This can only happen when the last run's range starts mid-bucket, so other buckets are skipped.
    """
    ranges = get_run_ranges(export_runs, measurements)
    non_null_readings = (
        point_readings(measurements)
        .filter(col("calculated_measure").isNotNull())
        .select("*", bucket())
    )
    partial_buckets = (
        _get_unaligned_ranges(ranges, BUCKET_WIDTH).select("timestamp").distinct()
    )
    candidates = lookup_join(non_null_readings, partial_buckets, ["timestamp"], "semi")
    candidates_with_hour = candidates.withColumn(
        "hour", time_bucket("measure_datetime", HOUR)
    )
    versions = (
        lookup_join(
            candidates_with_hour,
            _explode_by_hour(ranges),
            ["hour"],
            condition=_is_visible_to_run(),
        )
        .groupBy("point_id", "timestamp", "started_at", "run_id")
        .agg(count("*").alias("count"), mean_reading())
    )
    bucket_stats = versions.groupBy("point_id", "timestamp").agg(
        F.max(struct("started_at", "run_id", "count", "value")).alias("last"),
        F.max("count").alias("best_count"),
    )
    return bucket_stats.filter(col("last.count") < col("best_count")).select(
        "point_id",
        "timestamp",
        col("last.run_id").alias("last_run_id"),
        col("last.count").alias("last_count"),
        col("last.value").alias("last_value"),
        "best_count",
    )


def _explode_by_hour(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``hour`` bucket it overlaps."""
    hour_indices = sequence(
        time_bucket_index(col("covers_from"), HOUR),
        time_bucket_index(col("started_at"), HOUR),
    )
    return ranges.withColumn("hour", explode(hour_indices)).withColumn(
        "hour", time_bucket_start(col("hour"), HOUR)
    )


def _get_unaligned_ranges(ranges: DataFrame, width: timedelta) -> DataFrame:
    """Return ranges that start mid-bucket, with that bucket's ``timestamp``."""
    bucketed_ranges = ranges.withColumn("timestamp", time_bucket("covers_from", width))
    return bucketed_ranges.filter(col("covers_from") > col("timestamp"))


def _visible_at() -> Column:
    return greatest("measure_datetime", "received_at")


def _is_visible_to_run() -> Column:
    return (col("covers_from") <= col("measure_datetime")) & (
        _visible_at() <= col("started_at")
    )
