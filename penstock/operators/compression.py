"""Time series downsampling with a guaranteed error bound."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date, unix_date

from penstock.operators.readings import current_readings, get_readings_by_kind


def downsample_series(
    measurements: DataFrame,
    points: DataFrame,
    kinds: Collection[str] = ("pressure",),
    max_error: float = 1.0,
) -> DataFrame:
    """Downsample readings so that linear interpolation stays within ``max_error`` of every dropped reading.

    Each point's daily series is split into segments that stay within ``max_error / 2`` of their first value,
    and only the segment endpoints are kept. Each segment depends on the previous one, so work is
    parallelized by point and day. Rows are streamed in batches rather than buffering whole days in memory.
    """

    def downsample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_segment_endpoints(batches, max_error / 2)

    columns = ["point_id", "measure_datetime", "value"]
    readings = current_readings(get_readings_by_kind(measurements, points, kinds))
    readings_with_day = readings.select(
        *columns, unix_date(to_date("measure_datetime")).alias("day")
    )
    sorted_readings = readings_with_day.repartition(
        "point_id", "day"
    ).sortWithinPartitions("point_id", "measure_datetime")
    return sorted_readings.mapInArrow(
        downsample_partition, sorted_readings.schema
    ).select(columns)


def _iter_segment_endpoints(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Yield segment endpoints, carrying over those of each batch's last segment since the next batch may extend it."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        point_ids = rows["point_id"].to_numpy()
        days = rows["day"].to_numpy()
        is_day_start = np.append(
            True, (point_ids[1:] != point_ids[:-1]) | (days[1:] != days[:-1])
        )
        starts = _reachable_from_first(
            _next_segment_starts(rows["value"].to_numpy(), is_day_start, tolerance)
        )
        yield rows.take(np.union1d(starts[:-1], starts[1:] - 1))
        carryover = [rows.take(np.union1d(starts[-1:], [len(rows) - 1]))]
    yield from carryover


def _next_segment_starts(
    values: np.ndarray, is_day_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """For a segment starting at each row, return the start index of the next segment.

    A sparse table stores the min and max over spans of 1, 2, 4, ... rows. Each row tries the spans from longest
    to shortest, advancing whenever a span stays within ``tolerance``. A day boundary always ends a segment.
    """
    with_sentinels = np.append(np.where(is_day_start, np.inf, values), np.inf)
    sparse_table = [(1, with_sentinels, with_sentinels)]
    while 2 * sparse_table[-1][0] <= len(values):
        span, range_min, range_max = sparse_table[-1]
        shifted_idx = np.minimum(np.arange(len(with_sentinels)) + span, len(values))
        sparse_table.append(
            (
                2 * span,
                np.minimum(range_min, range_min[shifted_idx]),
                np.maximum(range_max, range_max[shifted_idx]),
            )
        )
    next_starts = np.arange(1, len(values) + 1)
    for span, range_min, range_max in reversed(sparse_table):
        next_starts += span * (
            (range_max[next_starts] - values <= tolerance)
            & (values - range_min[next_starts] <= tolerance)
        )
    return next_starts


def _reachable_from_first(next_starts: np.ndarray) -> np.ndarray:
    """Return the row indices reachable from row 0, using pointer doubling."""
    jumps = np.append(next_starts, len(next_starts))
    reached = np.zeros(1, np.int64)
    while reached[-1] < len(next_starts):
        reached = np.concatenate([reached, jumps[reached]])
        jumps = jumps[jumps]
    return reached[reached < len(next_starts)]
