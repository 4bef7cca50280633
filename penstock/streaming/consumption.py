"""Streaming consumption export."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from penstock.functions.times import date_literal
from penstock.jobs.consumption import consumption_folder
from penstock.locations import PathLike
from penstock.sinks.archives import write_archives
from penstock.sinks.layouts import CONSUMPTION_PREFIX, ref_date_layout
from penstock.sinks.stored_table import BatchId, StoredTable
from penstock.streaming.queries import TRIGGER_INTERVAL, start_foreach_batch


def start_consumption_export(
    stream: DataFrame,
    destination: PathLike,
    history: PathLike,
    checkpoint: PathLike,
    interval: timedelta | None = TRIGGER_INTERVAL,
    prefix: str = CONSUMPTION_PREFIX,
) -> StreamingQuery:
    """Rewrite the full archive for each reference date that receives new rows.

    Rows accumulate in the ``history`` table, partitioned by ``ref_date``. Only affected partitions are read.
    """
    table = StoredTable(stream.sparkSession, history, "ref_date")
    folder = consumption_folder(stream.sparkSession, destination)

    def export_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if ref_dates := [
            date_literal(row.ref_date)
            for row in batch_df.select("ref_date").distinct().collect()
        ]:
            table.append(batch_df, batch_id)
            write_archives(
                table.read().filter(col("ref_date").isin(ref_dates)),
                ref_date_layout(prefix),
                folder,
            )

    return start_foreach_batch(
        stream.filter(col("ref_date").isNotNull()), export_batch, checkpoint, interval
    )
