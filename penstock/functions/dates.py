"""Column expressions for parsing user-entered dates and formatting dates for file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    lit,
    month,
    regexp_replace,
    replace,
    substring_index,
    to_date,
    translate,
    trunc,
    when,
    year,
)

# Accepted request formats: year-month-day with an optional time of day, day/month/year, and month/year.
_YEAR_FIRST_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_MONTH_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{4})\z"
_DAY_TO_ISO_REPLACEMENTS = {
    _YEAR_FIRST_PATTERN: "$1-$2-$3",
    _DAY_FIRST_PATTERN: "$3-$2-$1",
}
_MONTH_TO_ISO_REPLACEMENTS = {_MONTH_YEAR_PATTERN: "$2-$1-1"}


def truncate_to_month(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def previous_month(time: Column) -> Column:
    """Return the first day of the previous month, relative to ``time``."""
    return add_months(truncate_to_month(time), -1)


def parse_date(text: Column, months: bool = True) -> Column:
    """Parse a date string, returning null for unsupported formats and invalid dates.

    If ``months`` is true, month/year parses to the first of the month. Any time of day is dropped; input is not trimmed.
    """
    formats = (
        _DAY_TO_ISO_REPLACEMENTS | _MONTH_TO_ISO_REPLACEMENTS
        if months
        else _DAY_TO_ISO_REPLACEMENTS
    )
    iso_candidates = [
        when(text.rlike(pattern), regexp_replace(text, pattern, repl))
        for pattern, repl in formats.items()
    ]
    parsed_date = coalesce(*iso_candidates).try_cast("date")
    return when(year(parsed_date) > 0, parsed_date)


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def resolve_ref_date(text: Column, requested_at: Column) -> Column:
    """Parse a request's reference date, defaulting to the previous month if ``text`` is null or empty."""
    return when(is_blank(text), previous_month(requested_at)).otherwise(
        parse_date(text)
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(time.cast("string"), ".", 1)


def time_stamp(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``, as used in telemetry file names."""
    return translate(format_timestamp(time), "-: ", "")


def format_date_key(day: Column, separator: str = "") -> Column:
    """Format a date as year, month and day joined by ``separator``, as used in consumption file names."""
    return replace(to_date(day).cast("string"), lit("-"), lit(separator))
