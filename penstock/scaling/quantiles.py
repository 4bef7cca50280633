"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    inline,
    lit,
    percentile,
    percentile_approx,
    struct,
    when,
)

from penstock.scaling.joins import lookup_join
from penstock.session import materialize

ROWS_IN_MEMORY = 100_000

_SKETCH_ACCURACY = 10_000


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``extra_aggs`` and the named quantiles of the ``value`` column per group. Values must be finite.

    Quantile q lies at position q * (n - 1) of the sorted values, interpolated linearly. Spark's
    ``percentile`` holds a whole group in memory, so groups above ``ROWS_IN_MEMORY`` use sketch-based selection.
    """
    large_keys_df = (
        rows.groupBy(*keys).count().filter(col("count") > ROWS_IN_MEMORY).select(*keys)
    )
    if large_keys_df.isEmpty():
        return _quantiles_in_memory(rows, keys, levels, extra_aggs)
    large_keys_df = materialize(large_keys_df)
    small_groups_df = _quantiles_in_memory(
        lookup_join(rows, large_keys_df, keys, "anti"), keys, levels, extra_aggs
    )
    return small_groups_df.unionByName(
        _quantiles_by_selection(
            lookup_join(rows, large_keys_df, keys, "semi"), keys, levels, extra_aggs
        )
    )


def _quantiles_in_memory(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    stats_df = rows.groupBy(*keys).agg(
        *extra_aggs, percentile("value", list(levels.values())).alias("_quantiles")
    )
    return stats_df.withColumns(
        {name: col("_quantiles")[i] for i, name in enumerate(levels)}
    ).drop("_quantiles")


def _quantiles_by_selection(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, float],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Bound each quantile using a sketch with guaranteed rank error, then rank only the values within the bounds.

    Values below the lower bound are only counted, so roughly 0.1% of each group needs sorting.
    """
    margin = 2 / _SKETCH_ACCURACY + 3 / ROWS_IN_MEMORY
    bound_levels = [
        min(1.0, max(0.0, level + sign * margin))
        for level in levels.values()
        for sign in (-1, 1)
    ]
    sketch = percentile_approx("value", bound_levels, _SKETCH_ACCURACY)
    stats_df = materialize(
        rows.groupBy(*keys).agg(
            *extra_aggs, count("*").alias("_n"), sketch.alias("_bounds")
        )
    )

    bounds = col("_bounds")
    intervals = [
        struct(
            lit(name).alias("level"),
            ((col("_n") - 1) * level).alias("position"),
            bounds[2 * i].alias("low"),
            bounds[2 * i + 1].alias("high"),
        )
        for i, (name, level) in enumerate(levels.items())
    ]
    value = col("value")
    position = col("position")
    counts_df = (
        lookup_join(
            rows,
            stats_df.select(*keys, inline(array(*intervals))),
            keys,
            condition=value <= col("high"),
        )
        .groupBy(
            *keys, "level", "position", when(value >= col("low"), value).alias("value")
        )
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "level").orderBy(value.asc_nulls_first())
    )
    lower = F.min(when(col("passed") > floor(position), value))
    upper = F.min(when(col("passed") > ceil(position), value))
    quantiles_df = (
        counts_df.withColumn("passed", cumulative_count)
        .groupBy(*keys, "level", "position")
        .agg((lower + (position - floor(position)) * (upper - lower)).alias("value"))
        .groupBy(*keys)
        .agg(*[F.max(when(col("level") == name, value)).alias(name) for name in levels])
    )
    return stats_df.drop("_n", "_bounds").join(quantiles_df, list(keys))
