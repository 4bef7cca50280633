"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Data loggers record local time without a time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert such values through the session time zone, which shifts them around daylight-saving transitions, so the
library uses these expressions instead.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1)
# The origin is a Monday, so that weekly buckets start on Mondays.
BUCKET_ORIGIN = datetime(2000, 1, 3)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports any year, including those of sentinel dates."""
    return lit(value.isoformat()).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    return call_function("div", end - start, lit(MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the start of the half-open bucket containing ``time``.

    Uses Spark's tumbling window, which is the fastest way to bucket. Only one is allowed per ``select`` or
    ``groupBy``, and rows with a null timestamp are dropped; ``floor_time`` has neither limitation.
    """
    if width <= timedelta(0):
        raise ValueError(f"the bucket width must be positive, got {width}")
    duration = f"{width // MICROSECOND} microseconds"
    offset = f"{(BUCKET_ORIGIN - EPOCH) % width // MICROSECOND} microseconds"
    return window(time, duration, duration, offset).start


def time_bucket_index(time: Column, width: timedelta | Column) -> Column:
    """Return the index of the bucket containing ``time``. Indexes before the origin are negative."""
    width_micros = call_function("div", lit(width), lit(MICROSECOND))
    elapsed_micros = micros_between(timestamp_ntz_literal(BUCKET_ORIGIN), time)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: Column, width: timedelta | Column) -> Column:
    """Return the start of the bucket with the given index."""
    return timestamp_ntz_literal(BUCKET_ORIGIN) + lit(width) * bucket_index


def floor_time(time: Column, width: timedelta | Column) -> Column:
    """Like ``time_bucket``, but usable in any expression and with a different width in each row."""
    return time_bucket_start(time_bucket_index(time, width), width)


def ntz_to_instant(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to an instant, interpreting it as UTC. Watermarks accept only instants."""
    return timestamp_micros(micros_between(timestamp_ntz_literal(EPOCH), time))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of ``ntz_to_instant``."""
    return timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)


def utc_to_local(utc_time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, using the offset in effect at that instant."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)
