"""Streaming services that compute and export mean readings per time bucket."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from penstock.functions.dates import truncate_to_month
from penstock.functions.times import timestamp_ntz_literal
from penstock.locations import PathLike
from penstock.operators.readings import LOOKBACK, point_readings
from penstock.operators.series import (
    BUCKET_WIDTH,
    SERIES_KEY,
    to_series,
    bucket,
    compute_bucket_stats,
    mean_reading,
    with_mean,
)
from penstock.session import cached, settings, snapshot, temporary_scratch
from penstock.sinks.archives import write_archives
from penstock.sinks.layouts import TELEMETRY_PREFIX, network_layout
from penstock.sinks.merges import SUMMED_STATS, MergeRule, max_by_rule
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.streaming.lateness import accepted, rejection, with_event_time
from penstock.streaming.queries import (
    TRIGGER_INTERVAL,
    start_parquet_sink,
    start_foreach_batch,
)

# An empty micro-batch would not change the output; the next batch with data evicts expired state.
NO_EMPTY_TRIGGERS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def compute_watermarked_bucket_means(
    stream: DataFrame, lateness: timedelta = LOOKBACK, width: timedelta = BUCKET_WIDTH
) -> DataFrame:
    """Average accepted readings per point and bucket. A bucket's state is evicted once it can no longer change."""
    readings = with_event_time(
        accepted(stream, lateness).select("*", bucket(width)),
        "timestamp",
        lateness + width,
    )
    buckets = readings.groupBy("point_id", "timestamp", "event_time").agg(
        count("*").alias("readings"),
        mean_reading(),
        F.max("received_at").alias("last_received_at"),
    )
    return buckets.drop("event_time")


def start_series_table(
    stream: DataFrame,
    exported: DataFrame,
    path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    width: timedelta = BUCKET_WIDTH,
) -> StreamingQuery:
    """Maintain the series in a table partitioned by ``day``, with no limit on lateness.

    Any bucket may still change, so Spark's state store would grow without bound. The aggregates are stored in
    the table instead, and each micro-batch writes only the partial aggregates of its own readings.
    """
    table = StoredTable(stream.sparkSession, path, "day")
    merge_rule = MergeRule(["day", *SERIES_KEY], SUMMED_STATS)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stats = with_mean(to_series(compute_bucket_stats(batch_df, width), exported))
        table.upsert(
            stats.withColumn("day", to_date("timestamp")), merge_rule, batch_id
        )

    return start_foreach_batch(stream, upsert_batch, checkpoint, interval)


def start_recent_means(
    stream: DataFrame,
    path: PathLike,
    rejected_path: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    lateness: timedelta = LOOKBACK,
) -> list[StreamingQuery]:
    """Upsert ``compute_watermarked_bucket_means`` into a table and quarantine rejected readings with a ``reason``."""
    table = StoredTable(stream.sparkSession, path, "day")
    keep_highest_count = max_by_rule(
        ["day", "point_id", "timestamp"], ["readings", "value", "last_received_at"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(
            batch_df.withColumn("day", to_date("timestamp")), keep_highest_count
        )

    rejected = (
        point_readings(stream)
        .withColumn("reason", rejection(lateness))
        .filter(col("reason").isNotNull())
    )
    with settings(stream.sparkSession, NO_EMPTY_TRIGGERS):
        return [
            start_foreach_batch(
                compute_watermarked_bucket_means(stream, lateness),
                upsert_batch,
                f"{checkpoint}/means",
                interval,
            ),
            start_parquet_sink(
                rejected, rejected_path, f"{checkpoint}/rejected", interval
            ),
        ]


def start_export(
    stream: DataFrame,
    exported: Callable[[], DataFrame],
    destination: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    lateness: timedelta = LOOKBACK,
    width: timedelta = BUCKET_WIDTH,
    prefix: str = TELEMETRY_PREFIX,
) -> StreamingQuery:
    """Export each network's new and changed buckets on every trigger, for the consumer to upsert.

    ``exported`` is called on every trigger, so registry changes take effect without a restart.
    Archive names include the batch number, so they sort in delivery order and a replayed
    micro-batch overwrites its own archives. A new checkpoint requires a new prefix or destination.

    A duplicate or null reading can re-emit a bucket without changing its mean. To skip these, the exported values
    of open buckets are stored with the checkpoint. They are updated after the export, at most once per micro-batch.
    """
    sent_table = StoredTable(stream.sparkSession, f"{checkpoint}/sent", "month")

    def export_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with temporary_scratch(), cached(
            batch_df.select("point_id", "timestamp", "value")
        ) as updated_buckets:
            # This action evaluates every partition of the aggregation, which is required to commit its state.
            max_timestamp = updated_buckets.agg(F.max("timestamp")).first()[0]
            if max_timestamp is None or sent_table.holds(batch_id):
                return
            changed_df = current_df = to_series(updated_buckets, snapshot(exported()))
            if sent_table.version:
                previous_df = sent_table.read().drop("month")
                changed_df = current_df.join(
                    previous_df,
                    [
                        current_df[name].eqNullSafe(previous_df[name])
                        for name in current_df.columns
                    ],
                    "anti",
                )
                current_df = current_df.unionByName(
                    previous_df.join(current_df, list(SERIES_KEY), "anti")
                )
            write_archives(
                changed_df,
                network_layout(lit(f"{batch_id.number:014d}"), prefix),
                destination,
            )
            watermark = timestamp_ntz_literal(max_timestamp) - lit(lateness + width)
            sent_table.overwrite(
                current_df.filter(col("timestamp") >= watermark).withColumn(
                    "month", truncate_to_month(watermark)
                ),
                batch_id,
            )

    with settings(stream.sparkSession, NO_EMPTY_TRIGGERS):
        return start_foreach_batch(
            compute_watermarked_bucket_means(stream, lateness, width),
            export_batch,
            checkpoint,
            interval,
        )
