"""Pairwise sensor correlations within each subnet."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    xxhash64,
)

from penstock.functions.times import HOUR, time_bucket_index
from penstock.operators.profiles import compute_hourly_means
from penstock.operators.readings import usable_readings
from penstock.operators.registry import get_subnet_sensors
from penstock.scaling.groups import apply_per_group
from penstock.schemas import DOUBLE, LONG, schema_of

SENSORS_PER_BLOCK = 256

_CANCELLATION_THRESHOLD = 1e-4
_CORRELATION_SCHEMA = schema_of(
    point_a=LONG, point_b=LONG, shared_hours=LONG, correlation=DOUBLE
)


def compute_subnet_correlations(
    measurements: DataFrame, registry: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly means for sensor pairs in a subnet that share at least ``min_hours``.

    To avoid a self-join on readings, each sensor is aggregated into one vector of hourly means. A subnet's
    sensors are hash-partitioned into blocks, and each task computes one matrix tile from two blocks. Task
    size is therefore independent of subnet size, and only the output has one row per sensor pair.
    """
    hour = time_bucket_index(col("hour_start"), HOUR).alias("hour")
    vectors = (
        compute_hourly_means(usable_readings(measurements))
        .groupBy("point_id")
        .agg(collect_list(struct(hour, "value")).alias("means"))
        .filter(size("means") >= min_hours)
        .select(
            "point_id",
            col("means.hour").alias("hours"),
            col("means.value").alias("values"),
        )
    )
    subnet_sensors = (
        get_subnet_sensors(registry).select("subnet", "point_id").distinct()
    )
    subnet_sizes = subnet_sensors.groupBy("subnet").count().filter(col("count") > 1)
    num_blocks = ceil(col("count") / SENSORS_PER_BLOCK)
    block = pmod(xxhash64("point_id"), num_blocks)
    other_block = col("other")
    tiles = (
        subnet_sensors.join(subnet_sizes, "subnet")
        .join(vectors, "point_id")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "subnet",
            least(block, other_block).alias("tile_row"),
            greatest(block, other_block).alias("tile_column"),
            signum(block - other_block).alias("side"),
            *vectors.columns,
        )
    )

    def correlate(
        side: np.ndarray, point_id: np.ndarray, hours: np.ndarray, values: np.ndarray
    ) -> dict:
        return _correlate_tile(side, point_id, _align_by_hour(hours, values), min_hours)

    group_keys = ["subnet", "tile_row", "tile_column"]
    return apply_per_group(tiles, group_keys, correlate, _CORRELATION_SCHEMA).drop(
        "tile_row", "tile_column"
    )


def _align_by_hour(hours: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a sensor-by-hour matrix over the union of all sensors' hours, with NaN for missing values."""
    unique_hours, columns = np.unique(np.concatenate(hours), return_inverse=True)
    matrix = np.full((len(hours), len(unique_hours)), np.nan)
    matrix[np.repeat(np.arange(len(hours)), [len(row) for row in hours]), columns] = (
        np.concatenate(values)
    )
    return matrix


def _correlate_tile(
    sides: np.ndarray, ids: np.ndarray, matrix: np.ndarray, min_hours: int
) -> dict[str, np.ndarray]:
    """Compute one tile's correlations. ``sides`` is -1 and 1 for its two blocks, or all 0 for a diagonal tile.

    Matrix products give the sums over each pair's shared hours. The correlation is null if a sensor equals its
    median throughout those hours. If a sensor is nearly constant away from its median, the sums suffer
    catastrophic cancellation, so that entry is recomputed directly from the values.
    """
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    present = (~np.isnan(matrix)).astype(float)
    centred = np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
    shared_hours = present[left] @ present[right].T
    rows, columns = np.nonzero(
        (shared_hours >= max(min_hours, 1)) & (sides.any() | (left[:, None] < right))
    )
    count = shared_hours[rows, columns]
    idx_a = left[rows]
    idx_b = right[columns]

    def pairwise_dot(left_terms: np.ndarray, right_terms: np.ndarray) -> np.ndarray:
        return (left_terms[left] @ right_terms[right].T)[rows, columns]

    with np.errstate(all="ignore"):
        sum_x = pairwise_dot(centred, present)
        sum_y = pairwise_dot(present, centred)
        sum_xx = pairwise_dot(centred**2, present)
        sum_yy = pairwise_dot(present, centred**2)
        ss_x = sum_xx - sum_x * sum_x / count
        ss_y = sum_yy - sum_y * sum_y / count
        correlation = (
            (pairwise_dot(centred, centred) - sum_x * sum_y / count)
            / np.sqrt(ss_x)
            / np.sqrt(ss_y)
        )
        off_median = (centred != 0).astype(float)
        is_constant = (pairwise_dot(off_median, present) == 0) | (
            pairwise_dot(present, off_median) == 0
        )
        is_accurate = (ss_x > _CANCELLATION_THRESHOLD * sum_xx) & (
            ss_y > _CANCELLATION_THRESHOLD * sum_yy
        )
        correlation[is_constant] = np.nan
        for i in np.flatnonzero(~is_constant & ~is_accurate):
            correlation[i] = _pearson(matrix[[idx_a[i], idx_b[i]]])
    return {
        "point_a": np.minimum(ids[idx_a], ids[idx_b]),
        "point_b": np.maximum(ids[idx_a], ids[idx_b]),
        "shared_hours": count.astype(np.int64),
        "correlation": np.ma.masked_invalid(np.clip(correlation, -1, 1)),
    }


def _pearson(series_pair: np.ndarray) -> float:
    """Return the correlation of two series over their shared hours, or NaN if either is constant over them."""
    values = series_pair[:, ~np.isnan(series_pair).any(axis=0)]
    return np.corrcoef(values)[0, 1] if np.ptp(values, axis=1).all() else np.nan
