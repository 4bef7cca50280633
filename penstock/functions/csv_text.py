"""Column expressions for parsing and formatting semicolon-delimited CSV stored in string columns."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    isnan,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from penstock.schemas import SEPARATOR

_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_CHARS_REQUIRING_QUOTES = (SEPARATOR, '"', "\r", "\n")


def csv_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping any leading byte order mark."""
    return array_remove(split(regexp_replace(text, r"\A\uFEFF", ""), r"\r?\n"), "")


def csv_fields(line: Column) -> Column:
    """Split a line into fields and unquote them, without trimming whitespace."""

    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    pattern = lit(f"({_QUOTED_FIELD_PATTERN}|[^{SEPARATOR}]*){SEPARATOR}")
    fields = regexp_extract_all(concat(line, lit(SEPARATOR)), pattern, 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, SEPARATOR)
    )


def format_csv_field(field: StructField) -> Column:
    """Format a column as unquoted text in the receiver's expected format, without losing precision."""
    value = col(field.name)
    if isinstance(field.dataType, DoubleType):
        return _format_number(value)
    text = value.cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        return when(
            text.contains("."), rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
        ).otherwise(text)
    return text


def format_csv_record(schema: StructType) -> Column:
    """Format the columns of ``schema`` as a CSV record: minimal quoting, nulls as empty, no line terminator."""
    fields = []
    for field in schema:
        text = format_csv_field(field)
        if isinstance(field.dataType, StringType):
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            text = when(
                reduce(or_, map(text.contains, _CHARS_REQUIRING_QUOTES)), quoted
            ).otherwise(text)
        fields.append(coalesce(text, lit("")))
    return concat_ws(SEPARATOR, *fields)


def _format_number(value: Column) -> Column:
    """Format a double, using decimal notation from 1e-4 up to 1e16. Spark's cast uses exponents much sooner."""
    text = value.cast("string")
    magnitude = F.abs(value)
    decimal_text = regexp_replace(
        text.cast("decimal(38,21)").cast("string"), r"(\.[0-9]+?)0*\z", "$1"
    )
    mantissa = regexp_replace(text, r"(\.0)?E.*", "")
    exponent = substring_index(text, "E", -1).cast("int")
    return (
        when(
            value.isNull()
            | (magnitude == 0)
            | ((magnitude >= 1e-3) & (magnitude < 1e7)),
            text,
        )
        .when((magnitude >= 1e-4) & (magnitude < 1e16), decimal_text)
        .when(isnan(value), "nan")
        .when(magnitude == float("inf"), when(value > 0, "inf").otherwise("-inf"))
        .otherwise(format_string("%se%+03d", mantissa, exponent))
    )
