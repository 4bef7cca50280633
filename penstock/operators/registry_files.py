"""Parse raw sensor list downloads and track the history of their entries across fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lead,
    least,
    lit,
    posexplode_outer,
    stack,
    struct,
    when,
)

from penstock.functions.csv_text import csv_fields, csv_lines
from penstock.functions.times import HOUR, time_bucket

# Maps each registry column to its CSV header name.
HEADER_NAMES = {"type": "type", "subnet": "Subnet", "sensor": "Sensor"}

ENTRY_KEY = ("list_name", *HEADER_NAMES)


def parse_sensor_lists(registry_files: DataFrame) -> DataFrame:
    """Parse each fetch into one row per data line, or a single status row with ``line_no`` 0 if it yields none.

    Falls back to the local copy only when the download has a header and no rows. A failed download
    stays ``unreadable``; the other statuses are ``missing_column``, ``empty`` and ``ok``.
    """
    header_only = array_size("remote") == 1
    selected_files = registry_files.withColumn(
        "remote", csv_lines(col("remote_text"))
    ).select(
        "fetch_id",
        when(header_only, "local").otherwise("remote").alias("origin"),
        when(header_only, csv_lines(col("local_text")))
        .otherwise(col("remote"))
        .alias("lines"),
    )
    status = (
        when(get("lines", 0).isNull(), "unreadable")
        .when(~_has_columns("type", "sensor"), "missing_column")
        .when(array_size("lines") == 1, "empty")
        .otherwise("ok")
    )
    files_with_status = _with_column_positions(selected_files).withColumn(
        "status", status
    )
    lines = files_with_status.select(
        "fetch_id",
        "origin",
        "status",
        "positions",
        posexplode_outer(when(col("status") == "ok", _data_lines())).alias(
            "index", "line"
        ),
    )
    return lines.withColumn("fields", csv_fields(col("line"))).select(
        "fetch_id",
        coalesce(col("index") + 1, lit(0)).alias("line_no"),
        "origin",
        "status",
        *_entry_columns(),
    )


def get_complete_fetches(registry_files: DataFrame) -> DataFrame:
    """Return downloads with all three columns and at least one data row; only these determine entry validity.

    ``fetch`` is a struct of ``fetched_at`` and ``fetch_id``, used as the sort key within each list.
    """
    fetches = registry_files.select(
        "list_name",
        struct("fetched_at", "fetch_id").alias("fetch"),
        csv_lines(col("remote_text")).alias("lines"),
    )
    return _with_column_positions(fetches).filter(
        (array_size("lines") > 1) & _has_columns(*HEADER_NAMES)
    )


def build_validity_periods(
    fetches: DataFrame, open_periods: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 history with one row per entry and run of consecutive ``fetches`` containing it.

    ``valid_to`` is null while a period is open. ``open_periods`` from earlier fetches are extended or
    closed for the lists in ``fetches``. ``merged_through`` records the last fetch processed for the list.

    An entry contributes +1 at each fetch containing it and -1 at the next fetch. The sum is non-zero
    only where the entry is added or removed, so only those changes need to be sorted.
    """
    fetch = col("fetch")
    fetch_bounds = fetches.groupBy("list_name").agg(
        F.min(fetch).alias("first_fetch"), F.max(fetch).alias("merged_through")
    )
    entries = _parse_distinct_entries(
        fetches.join(
            _get_next_fetches(fetches), fetch["fetch_id"] == col("previous_id")
        )
    )
    if open_periods is not None:
        start_fetch = struct(
            col("valid_from").alias("fetched_at"),
            col("first_fetch_id").alias("fetch_id"),
        )
        entries = entries.union(
            open_periods.join(fetch_bounds, "list_name").select(
                *ENTRY_KEY, start_fetch, "first_fetch"
            )
        )

    deltas = entries.select(
        *ENTRY_KEY,
        stack(lit(2), fetch, lit(1), "next_fetch", lit(-1)).alias("fetch", "step"),
    )
    changes = (
        deltas.filter(fetch.isNotNull())
        .groupBy(*ENTRY_KEY, "fetch")
        .agg(F.sum("step").alias("step"))
    )
    valid_to = lead(fetch["fetched_at"]).over(
        Window.partitionBy(*ENTRY_KEY).orderBy(fetch)
    )
    periods = (
        changes.filter(col("step") != 0)
        .withColumn("valid_to", valid_to)
        .filter(col("step") > 0)
    )
    return periods.join(fetch_bounds, "list_name").select(
        *ENTRY_KEY,
        fetch["fetch_id"].alias("first_fetch_id"),
        fetch["fetched_at"].alias("valid_from"),
        "valid_to",
        "merged_through",
    )


def _get_next_fetches(fetches: DataFrame) -> DataFrame:
    """Map each ``previous_id`` to its list's ``next_fetch``, partitioning by hour to scale to frequently fetched lists."""
    hourly_fetches = fetches.select(
        "list_name", "fetch", time_bucket(col("fetch.fetched_at"), HOUR).alias("hour")
    )
    first_per_hour = hourly_fetches.groupBy("list_name", "hour").agg(
        F.min("fetch").alias("opening")
    )
    first_in_next_hour = lead("opening").over(
        Window.partitionBy("list_name").orderBy("hour")
    )
    next_in_hour = lead("fetch").over(
        Window.partitionBy("list_name", "hour").orderBy("fetch")
    )
    return hourly_fetches.join(
        first_per_hour.withColumn("after_hour", first_in_next_hour),
        ["list_name", "hour"],
    ).select(
        col("fetch.fetch_id").alias("previous_id"),
        coalesce(next_in_hour, "after_hour").alias("next_fetch"),
    )


def _parse_distinct_entries(fetches: DataFrame) -> DataFrame:
    lines = fetches.select(
        "list_name",
        "fetch",
        "next_fetch",
        "positions",
        explode(_data_lines()).alias("line"),
    )
    entries = lines.withColumn("fields", csv_fields(col("line"))).select(
        "list_name", *_entry_columns(), "fetch", "next_fetch"
    )
    return entries.dropna(subset=list(HEADER_NAMES)).distinct()


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Add a ``positions`` struct with each column's zero-based index in the header, or -1 if missing."""
    positions = [
        (array_position("header", header_name) - 1).cast("int").alias(name)
        for name, header_name in HEADER_NAMES.items()
    ]
    files_with_header = files.withColumn("header", csv_fields(get("lines", 0)))
    return files_with_header.withColumn("positions", struct(*positions)).drop("header")


def _has_columns(*names: str) -> Column:
    return least(*(col("positions")[name] for name in names)) >= 0


def _data_lines() -> Column:
    return F.slice("lines", 2, array_size("lines"))


def _entry_columns() -> list[Column]:
    fields = {name: get("fields", col("positions")[name]) for name in HEADER_NAMES}
    return [when(field != "", field).alias(name) for name, field in fields.items()]
