"""Utilities for splitting historical data into ordered batches and detecting hot keys."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

# Expected number of sampled rows for a key that just meets the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size, ordered by a date or timestamp column.

    Every row is in exactly one batch. Equal values share a batch and nulls go in the first one.
    """
    if num_batches < 1:
        raise ValueError(f"the number of parts must be positive, got {num_batches}")
    if num_batches == 1:
        return [df]
    value = col(column)
    quantiles = percentile_approx(
        value, [i / num_batches for i in range(1, num_batches)], 100
    )
    bound_strings = df.agg(quantiles.cast("array<string>")).collect()[0][0] or [
        None
    ] * (num_batches - 1)
    bounds = [lit(bound).cast(df.schema[column].dataType) for bound in bound_strings]
    range_filters = [(value > low) & (value <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in (
            value.isNull() | (value <= bounds[0]),
            *range_filters,
            value > bounds[-1],
        )
    ]


def find_hot_keys(df: DataFrame, key: Column, min_rows: int) -> list:
    """Return the values of ``key`` that occur in approximately ``min_rows`` or more rows.

    Counts are estimated from a random sample, so use them to distribute work, not to compute results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts_df = (
        df.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    return [
        row.key
        for row in counts_df.filter(col("count") >= min_rows * fraction).collect()
    ]
