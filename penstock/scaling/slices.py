"""Order-dependent time series operations, partitioned by time slice to avoid skew.

A window partitioned only by point would process the largest point's entire history in one task. Instead,
each series is split into time slices that are processed independently. Only the slice boundary rows,
whose count is bounded by the time range, are shuffled again to merge results across slices.

A *sequence* is a DataFrame with ``point_id``, ``measure_datetime`` (unique per point), ``value`` and
``slice_width``. If it also has ``slice``, it is already partitioned by point and slice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from penstock.functions.times import (
    DAY,
    MICROSECOND,
    floor_time,
    time_bucket_index,
    time_bucket,
)

ROWS_PER_SLICE = 2_000_000

_FINE_SLICES = 1440
_MAX_HOT_KEYS = 1000
_TIME_COLUMN = "measure_datetime"


def slice_width(rows: DataFrame, key: str, max_width: timedelta = DAY) -> Column:
    """Return an expression for each key's slice width. Requires one pass over the data to count rows.

    The width is ``max_width``, or 1/1440 of it (a minute instead of a day) for hot keys that exceed ``ROWS_PER_SLICE``.
    """
    return _slice_width(key, _find_hot_keys(rows, key, max_width), max_width)


def to_deduplicated_sequence(
    readings: DataFrame, max_width: timedelta = DAY
) -> DataFrame:
    """Deduplicate readings by point and timestamp, keeping the latest received and breaking ties by largest value.

    Without hot keys, no reading has enough duplicates to cause skew, so deduplication and slice processing share
    one shuffle and sort. Otherwise an aggregation reduces the duplicates map-side, before the shuffle.
    """
    hot_keys = _find_hot_keys(readings, "point_id", max_width)
    width = _slice_width("point_id", hot_keys, max_width).alias("slice_width")
    if hot_keys:
        latest_value = F.max(struct("received_at", "value"))["value"].alias("value")
        return (
            readings.groupBy("point_id", _TIME_COLUMN)
            .agg(latest_value)
            .select("*", width)
        )
    sliced_df = _repartition_by_slice(
        readings.select("point_id", _TIME_COLUMN, "received_at", "value", width)
    )
    dedup_window = Window.partitionBy("point_id", "slice").orderBy(
        _TIME_COLUMN, desc("received_at"), desc("value")
    )
    flagged_df = sliced_df.withColumn(
        "is_outdated",
        lag(_TIME_COLUMN).over(dedup_window).eqNullSafe(col(_TIME_COLUMN)),
    )
    return flagged_df.filter(~col("is_outdated")).select(
        "point_id", "slice", _TIME_COLUMN, "value", width
    )


def _find_hot_keys(rows: DataFrame, key: str, max_width: timedelta) -> list[int]:
    slice_counts_df = rows.groupBy(key, time_bucket(_TIME_COLUMN, max_width)).count()
    hot_keys_df = (
        slice_counts_df.filter(col("count") > ROWS_PER_SLICE).select(key).distinct()
    )
    return [row[key] for row in hot_keys_df.take(_MAX_HOT_KEYS + 1)]


def _slice_width(key: str, busy: list[int], max_width: timedelta) -> Column:
    if max_width % (_FINE_SLICES * MICROSECOND):
        raise ValueError(
            f"slices of {max_width} cannot be divided into {_FINE_SLICES} equal parts"
        )
    is_hot_key = lit(True) if len(busy) > _MAX_HOT_KEYS else col(key).isin(busy)
    return (
        when(is_hot_key, lit(max_width / _FINE_SLICES)).otherwise(lit(max_width))
        if busy
        else lit(max_width)
    )


def slice_index(time: Column) -> Column:
    """Return the index of the slice that contains ``time``."""
    return time_bucket_index(time, col("slice_width"))


def pair_consecutive_readings(sequence_df: DataFrame) -> DataFrame:
    """Pair each reading with the next one as ``next_at`` and ``next_value``, dropping each point's last reading."""
    sliced_df = _repartition_by_slice(sequence_df)
    slice_window = _slice_window()
    within_slice_df = sliced_df.select(
        "point_id",
        _TIME_COLUMN,
        "value",
        lead(_TIME_COLUMN).over(slice_window).alias("next_at"),
        lead("value").over(slice_window).alias("next_value"),
    )
    boundaries_df = sliced_df.groupBy("point_id", "slice").agg(
        F.max(_TIME_COLUMN).alias(_TIME_COLUMN),
        max_by("value", _TIME_COLUMN).alias("value"),
        F.min(_TIME_COLUMN).alias("first_at"),
        min_by("value", _TIME_COLUMN).alias("first_value"),
    )
    point_window = Window.partitionBy("point_id").orderBy("slice")
    cross_slice_df = boundaries_df.select(
        "point_id",
        _TIME_COLUMN,
        "value",
        lead("first_at").over(point_window),
        lead("first_value").over(point_window),
    )
    return within_slice_df.union(cross_slice_df).filter(col("next_at").isNotNull())


def find_state_runs(
    sequence_df: DataFrame, state: Column, keep: Column, weight: Column | None = None
) -> DataFrame:
    """Group consecutive readings with the same ``state`` into runs (gaps and islands), forward-filling null states.

    Each run has ``state``, ``started_at``, ``ended_at`` (time of its last reading), ``next_at`` (time of the next
    reading), ``readings`` (sum of ``weight``) and ``lowest`` (minimum value). ``keep`` is a filter on those
    columns, applied as soon as a run is known to be complete.
    """
    window = _slice_window()
    prev_state = lag("state").over(window)
    next_state = lead("state").over(window)
    readings_df = (
        _repartition_by_slice(sequence_df)
        .withColumn(
            "state", last(state, ignorenulls=True).over(_cumulative_window(window))
        )
        .select(
            "point_id",
            "slice",
            "state",
            col(_TIME_COLUMN).alias("started_at"),
            col(_TIME_COLUMN).alias("ended_at"),
            lead(_TIME_COLUMN).over(window).alias("next_at"),
            (lit(1) if weight is None else weight).alias("readings"),
            col("value").alias("lowest"),
            prev_state.isNull().alias("may_continue"),
            count_if(~col("state").eqNullSafe(prev_state))
            .over(_cumulative_window(window))
            .alias("run"),
            ((col("state") != prev_state) & (col("state") != next_state))
            .eqNullSafe(True)
            .alias("alone"),
        )
    )
    # Filter single-reading runs before aggregating, or a varying signal would create nearly one group per reading.
    partial_runs_df = _merge_runs(
        readings_df.filter(~col("alone") | keep),
        bool_or("may_continue").alias("may_continue"),
    )

    # Complete runs stay partitioned by slice; the rest are merged in one window partition per point.
    is_complete = ~col("may_continue") & col("next_at").isNotNull()
    window = Window.partitionBy("point_id", "slice").orderBy("started_at")
    continues_run = col("may_continue") & col("state").eqNullSafe(
        lag("state").over(window)
    )
    numbered_runs_df = (
        partial_runs_df.filter(~is_complete | keep)
        .withColumn("slice", when(is_complete, col("slice")))
        .withColumns(
            {
                "state": last("state", ignorenulls=True).over(
                    _cumulative_window(window)
                ),
                "next_at": coalesce("next_at", lead("started_at").over(window)),
            }
        )
        .withColumn("run", count_if(~continues_run).over(_cumulative_window(window)))
    )
    return _merge_runs(numbered_runs_df).filter(keep).drop("slice", "run")


def with_rolling_moments(sequence_df: DataFrame, length: timedelta) -> DataFrame:
    """Add the rolling ``count``, ``mean`` and standard ``deviation`` over ``[t - length, t)`` for each reading
    at time ``t``. The sequence's slice widths must have been computed with ``max_width=length``.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense point. Each frame is
    therefore built from cumulative aggregates: the head of the current slice, the tail of the slice
    ``length`` earlier, and the full slices in between. Values are never subtracted from a running sum,
    so a large outlier leaves no rounding error after it exits the frame.
    """

    def compute_moments(condition: Column, window: WindowSpec) -> Column:
        value = when(condition, col("value"))
        return _moments_struct(
            *(agg_func(value).over(window) for agg_func in (F.count, avg, var_pop))
        )

    events_df = _explode_frame_events(
        sequence_df.select("point_id", _TIME_COLUMN, "value", "slice_width"), length
    )
    events_df = events_df.unionByName(
        _aggregate_preceding_slices(sequence_df, length), allowMissingColumns=True
    )
    is_original = col("own")
    partial_moments = {
        "head": compute_moments(is_original, _preceding_rows_window()),
        "middle": first("middle").over(_preceding_rows_window()),
        "tail": compute_moments(~is_original, _following_rows_window(same_time=True)),
    }
    moments_df = (
        events_df.repartition("point_id", "slice")
        .withColumns(partial_moments)
        .filter(is_original)
        .withColumn("frame", _merge_moments(*partial_moments))
    )
    stddev = sqrt("frame.variance").alias("deviation")
    return moments_df.select(
        "point_id", _TIME_COLUMN, "value", "frame.count", "frame.mean", stddev
    )


def _aggregate_preceding_slices(sequence_df: DataFrame, length: timedelta) -> DataFrame:
    """Compute each narrow slice's ``middle`` moments by applying the head/tail method to per-slice aggregates."""
    width = col("slice_width")
    value = col("value")
    narrow_df = sequence_df.filter(width < lit(length))
    slice_moments_df = narrow_df.groupBy(
        "point_id",
        width.alias("own_width"),
        floor_time(col(_TIME_COLUMN), width).alias(_TIME_COLUMN),
    ).agg(_moments_struct(F.count(value), avg(value), var_pop(value)).alias("part"))

    def compute_moments(condition: Column, window: WindowSpec) -> Column:
        """Combine slice moments, centering on the mean of the frame's first slice to avoid catastrophic cancellation."""
        part = when(condition, col("part"))
        center = first(part["mean"], ignorenulls=True).over(window)
        count = F.sum(part["count"]).over(window)
        delta = coalesce(part["mean"] - center, lit(0.0))
        mean_delta = F.sum(part["count"] * delta).over(window) / count
        mean_square = (
            F.sum(part["count"] * (part["variance"] + delta * delta)).over(window)
            / count
        )
        return _moments_struct(
            count,
            center + mean_delta,
            greatest(mean_square - mean_delta * mean_delta, lit(0.0)),
        )

    is_original = col("own")
    original_slice = time_bucket_index(col(_TIME_COLUMN), col("own_width")).alias(
        "slice"
    )
    partial_moments = {
        "head": compute_moments(is_original, _preceding_rows_window()),
        "tail": compute_moments(~is_original, _following_rows_window(same_time=False)),
    }
    events_df = _explode_frame_events(
        slice_moments_df.withColumn("slice_width", lit(length)), length
    )
    return (
        events_df.withColumns(partial_moments)
        .filter(is_original)
        .select(
            "point_id", original_slice, _merge_moments(*partial_moments).alias("middle")
        )
    )


def _explode_frame_events(rows: DataFrame, length: timedelta) -> DataFrame:
    """Emit each row twice: at its original time (``own``), and ``length`` later, the last time it is in a frame."""
    time = col(_TIME_COLUMN)
    exploded_df = rows.withColumn("own", explode(array(lit(True), lit(False))))
    shifted_df = exploded_df.withColumn(
        _TIME_COLUMN, when(col("own"), time).otherwise(time + lit(length))
    )
    return shifted_df.withColumn("slice", slice_index(time)).drop("slice_width")


def _moments_struct(count: Column, mean: Column, variance: Column) -> Column:
    return struct(count.alias("count"), mean.alias("mean"), variance.alias("variance"))


def _merge_moments(*names: str) -> Column:
    """Merge the partial count, mean and variance in the named columns. Each may be empty or null."""

    def sum_over_parts(term: Callable[[Column], Column]) -> Column:
        return sum(coalesce(term(col(name)), lit(0)) for name in names)

    count = sum_over_parts(lambda part: part["count"])
    mean = try_divide(sum_over_parts(lambda part: part["count"] * part["mean"]), count)
    sum_of_squares = sum_over_parts(
        lambda part: part["count"] * (part["variance"] + F.pow(part["mean"] - mean, 2))
    )
    return _moments_struct(count, mean, try_divide(sum_of_squares, count))


def _merge_runs(pieces: DataFrame, *extras: Column) -> DataFrame:
    return pieces.groupBy("point_id", "slice", "run", "state").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        max_by("next_at", "started_at").alias("next_at"),
        F.sum("readings").alias("readings"),
        F.min("lowest").alias("lowest"),
        *extras,
    )


def _repartition_by_slice(sequence_df: DataFrame) -> DataFrame:
    if "slice" in sequence_df.columns:
        return sequence_df.drop("slice_width")
    return (
        sequence_df.withColumn("slice", slice_index(col(_TIME_COLUMN)))
        .drop("slice_width")
        .repartition("point_id", "slice")
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("point_id", "slice").orderBy(_TIME_COLUMN)


def _preceding_rows_window() -> WindowSpec:
    return _slice_window().rowsBetween(Window.unboundedPreceding, -1)


def _following_rows_window(same_time: bool) -> WindowSpec:
    """Return a window over the rows after an original row; ``same_time`` includes the shifted row at its timestamp."""
    tiebreaker = asc("own") if same_time else desc("own")
    return _cumulative_window(
        Window.partitionBy("point_id", "slice").orderBy(desc(_TIME_COLUMN), tiebreaker)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
