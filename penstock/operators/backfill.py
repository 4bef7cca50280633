"""Chunking of long time ranges for backfills.

A range of up to ``days`` whole days is a single chunk; longer ranges are split every ``days`` days. The
legacy chunking logic ended each chunk one day early and ignored the requested end. It is retained to find
gaps in the backfills that used it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from penstock.functions.times import DAY, timestamp_ntz_literal
from penstock.operators.readings import filter_by_time_range, point_readings
from penstock.operators.series import BUCKET_WIDTH, build_telemetry_series

CHUNK_DAYS = 30


def last_chunk_index(start: Column, end: Column, days: int = CHUNK_DAYS) -> Column:
    """Return the zero-based index of the last chunk in a range."""
    if days < 1:
        raise ValueError(f"a chunk must span at least one day, got {days}")
    return when(
        _count_periods(start, end, 1) > days, _count_periods(start, end, days)
    ).otherwise(0)


def chunk_start(start: Column, chunk: Column, days: int = CHUNK_DAYS) -> Column:
    return start + lit(days * DAY) * chunk


def chunk_end(
    start: Column, end: Column, chunk: Column, days: int = CHUNK_DAYS
) -> Column:
    return when(chunk == last_chunk_index(start, end, days), end).otherwise(
        chunk_start(start, chunk + 1, days)
    )


def plan_chunks(ranges: DataFrame, days: int = CHUNK_DAYS) -> DataFrame:
    """Explode each valid ``start_at`` to ``end_at`` range into one row per chunk, preserving other columns.

    Chunks are contiguous and half-open, except that the last includes its end (``end_included``).
    """
    start = col("start_at")
    end = col("end_at")
    chunk = col("chunk")
    last_chunk = last_chunk_index(start, end, days)
    chunks = ranges.filter(start <= end).withColumn(
        "chunk", explode(sequence(lit(0), last_chunk))
    )
    return chunks.withColumns(
        {
            "chunk_start": chunk_start(start, chunk, days),
            "chunk_end": chunk_end(start, end, chunk, days),
            "end_included": chunk == last_chunk,
            "legacy_end": _legacy_chunk_end(start, end, chunk, days),
        }
    )


def backfill_series(
    measurements: DataFrame,
    exported_sensors: DataFrame,
    start: datetime,
    end: datetime,
    days: int = CHUNK_DAYS,
    bucket_width: timedelta = BUCKET_WIDTH,
    legacy: bool = False,
) -> DataFrame:
    """Build the series for a range and assign each row a ``chunk``. Bucketing runs first, so buckets are never split.

    Set ``legacy`` to reproduce the legacy chunking output, including its gaps and readings past ``end``.
    """
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(end)
    if legacy:
        readings = filter_by_time_range(measurements, start, end + days * DAY).filter(
            _is_read_by_legacy(start_ts, end_ts, days)
        )
    else:
        readings = filter_by_time_range(measurements, start, end)
    series = build_telemetry_series(readings, exported_sensors, bucket_width)
    return series.withColumn(
        "chunk", _chunk_index(col("timestamp"), start_ts, end_ts, days)
    )


def audit_legacy_gaps(
    measurements: DataFrame, start: datetime, end: datetime, days: int = CHUNK_DAYS
) -> DataFrame:
    """Count each point's ``requested`` readings and those legacy chunking ``skipped`` or read past the end (``overshoot``)."""
    reading_ts = col("measure_datetime")
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(end)
    is_requested = reading_ts <= end_ts
    was_read = _is_read_by_legacy(start_ts, end_ts, days)
    skipped_ts = when(is_requested & ~was_read, reading_ts)
    return (
        point_readings(filter_by_time_range(measurements, start, end + days * DAY))
        .filter(is_requested | was_read)
        .select(
            "point_id", is_requested.alias("requested"), skipped_ts.alias("skipped")
        )
        .groupBy("point_id")
        .agg(
            count_if("requested").alias("requested"),
            count("skipped").alias("skipped"),
            count_if(~col("requested")).alias("overshoot"),
            F.min("skipped").alias("first_skipped"),
            F.max("skipped").alias("last_skipped"),
        )
    )


def _count_periods(start: Column, end: Column, days: int) -> Column:
    """Count the complete periods of ``days`` days between ``start`` and ``end``."""
    return call_function("div", end - start, lit(days * DAY)).cast("int")


def _chunk_index(timestamp: Column, start: Column, end: Column, days: int) -> Column:
    return least(
        _count_periods(start, greatest(timestamp, start), days),
        last_chunk_index(start, end, days),
    )


def _is_read_by_legacy(start: Column, end: Column, days: int) -> Column:
    """Check whether legacy chunking included a reading. Assumes it was measured at or after ``start``."""
    reading_ts = col("measure_datetime")
    return reading_ts <= _legacy_chunk_end(
        start, end, _chunk_index(reading_ts, start, end, days), days
    )


def _legacy_chunk_end(start: Column, end: Column, chunk: Column, days: int) -> Column:
    truncated_end = chunk_start(start, chunk, days) + lit((days - 1) * DAY)
    return when(last_chunk_index(start, end, days) == 0, end).otherwise(truncated_end)
