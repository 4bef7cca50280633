"""Read input tables from a Parquet directory and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Protocol

from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from penstock import schemas
from penstock.functions.times import instant_to_ntz, timestamp_ntz_literal
from penstock.locations import Location, PathLike
from penstock.operators.consumption import filter_by_ref_date
from penstock.operators.readings import (
    filter_by_time_range,
    get_installed_points,
    filter_by_points,
)
from penstock.operators.registry import get_exported_points
from penstock.session import tune_shuffle_partitions, limit_task_sizes
from penstock.sinks.stored_table import StoredTable

# Some sources omit these columns, and the exports do not require them.
OPTIONAL_COLUMNS = ("received_at", "kind", "day")


class SchemaError(ValueError):
    """Raised when a source is missing a required column or stores it in an incompatible type."""


class Source(Protocol):
    """Data source for the export and landing jobs, implemented by ``Tables`` and ``Database``."""

    spark: SparkSession

    def measurements(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        points: DataFrame | None = None,
    ) -> DataFrame: ...

    def arrivals(
        self, after: datetime | None, until: datetime, points: DataFrame
    ) -> DataFrame: ...

    def points(self) -> DataFrame: ...

    def equipment(self) -> DataFrame: ...

    def consumption(self, ref_date: date | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class Tables:
    """Parquet source that reads each table from ``<name>.parquet``: a file, a directory, or a ``StoredTable``.

    Partition large histories by ``day``, as the landing job does, so time range queries can prune partitions.
    """

    spark: SparkSession
    folder: PathLike

    def measurements(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        points: DataFrame | None = None,
    ) -> DataFrame:
        """Return readings from ``start`` to ``end`` inclusive, optionally filtered to the IDs in ``points``."""
        limit_task_sizes(self.spark)
        schema_with_day = StructType(
            [*schemas.MEASUREMENTS, StructField("day", schemas.DATE)]
        )
        readings = filter_by_time_range(
            self._read("measurements", schema_with_day), start, end
        ).drop("day")
        tune_shuffle_partitions(readings)
        return readings if points is None else filter_by_points(readings, points)

    def arrivals(
        self, after: datetime | None, until: datetime, points: DataFrame
    ) -> DataFrame:
        """Return readings for ``points`` where ``after < received_at <= until``."""
        readings = self.measurements(points=points).where(
            col("received_at") <= timestamp_ntz_literal(until)
        )
        return (
            readings
            if after is None
            else readings.where(col("received_at") > timestamp_ntz_literal(after))
        )

    def points(self) -> DataFrame:
        return self._read("pointconfig", schemas.POINTS)

    def equipment(self) -> DataFrame:
        return self._read("equipmentinstallation", schemas.EQUIPMENT)

    def registry(self) -> DataFrame:
        return self._read("sensor_registry", schemas.REGISTRY)

    def removed(self) -> DataFrame:
        return self._read("sensor_removed", schemas.REGISTRY)

    def registry_files(self) -> DataFrame:
        return self._read("registry_files", schemas.REGISTRY_FILES)

    def consumption(self, ref_date: date | None = None) -> DataFrame:
        """Return the consumption mart, optionally filtered to one reference date."""
        mart = self._read("consumption", schemas.CONSUMPTION)
        return mart if ref_date is None else filter_by_ref_date(mart, ref_date)

    def consumption_requests(self) -> DataFrame:
        return self._read("consumption_requests", schemas.CONSUMPTION_REQUESTS)

    def extract_requests(self) -> DataFrame:
        return self._read("extract_requests", schemas.EXTRACT_REQUESTS)

    def export_runs(self) -> DataFrame:
        return self._read("export_runs", schemas.EXPORT_RUNS)

    def incidents(self) -> DataFrame:
        return self._read("incidents", schemas.INCIDENTS)

    def installed(self) -> DataFrame:
        """Return the points installed on known equipment."""
        return get_installed_points(self.points(), self.equipment())

    def exported(self) -> DataFrame:
        """Return the installed points that the registry selects for export, per network."""
        return get_exported_points(self.points(), self.equipment(), self.registry())

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        path = self._location / f"{table_name}.parquet"
        if path.is_file() and (read_schema := _get_matching_schema(path, schema)):
            return conform_to_schema(
                self.spark.read.schema(read_schema).parquet(path.uri),
                schema,
                table_name,
                OPTIONAL_COLUMNS,
            )
        stored_table = StoredTable(self.spark, path)
        df = (
            stored_table.read()
            if stored_table.version
            else self.spark.read.parquet(path.uri)
        )
        return conform_to_schema(df, schema, table_name, OPTIONAL_COLUMNS)

    @cached_property
    def _location(self) -> Location:
        return Location.of(self.spark, self.folder)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_name: str,
    optional_columns: Collection[str] = (),
) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types, or raise ``SchemaError``.

    Passing the schema to Spark's reader without validation would silently fill missing columns with nulls.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if missing := [
        name
        for name in schema.names
        if name not in source_fields and name not in optional_columns
    ]:
        raise SchemaError(f"{source_name} lacks the column(s) {', '.join(missing)}")

    def conform_column(
        source_field: StructField, declared_field: StructField
    ) -> Column:
        # Even a redundant alias can prevent Spark from reusing a scan across two branches of a plan.
        if (source_field.name, source_field.dataType) == (
            declared_field.name,
            declared_field.dataType,
        ):
            return col(source_field.name)
        return _cast_to_declared_type(
            source_field, declared_field.dataType, source_name
        ).alias(declared_field.name)

    return df.select(
        [
            conform_column(source_fields[field.name], field)
            for field in schema
            if field.name in source_fields
        ]
    )


def _get_matching_schema(file: Location, schema: StructType) -> StructType | None:
    """Return the declared fields in the file, or None on a type mismatch. Avoids a Spark schema inference job."""
    with file.open_read() as handle:
        file_types = {
            field.name.lower(): field.type for field in parquet.read_schema(handle)
        }
    read_schema = StructType([field for field in schema if field.name in file_types])
    return (
        read_schema
        if all(
            field.type == file_types[field.name]
            for field in to_arrow_schema(read_schema)
        )
        else None
    )


def _cast_to_declared_type(
    source_field: StructField, declared_type: DataType, source_name: str
) -> Column:
    column = col(source_field.name)
    source_type = source_field.dataType
    is_string = isinstance(source_type, (StringType, VarcharType, CharType))
    is_integral = isinstance(source_type, IntegralType) or (
        isinstance(source_type, DecimalType) and source_type.scale == 0
    )
    if source_type == declared_type:
        return column
    if declared_type == schemas.TIME and isinstance(source_type, TimestampType):
        return instant_to_ntz(column)
    if declared_type == schemas.DATE and (is_string or is_integral):
        return regexp_replace(
            column.cast("string"), r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3"
        ).cast(declared_type)
    castable = {
        schemas.TEXT: is_string,
        schemas.INT: is_integral,
        schemas.LONG: is_integral,
        schemas.DOUBLE: is_string or isinstance(source_type, NumericType),
        schemas.DATE: source_type == schemas.TIME,
        schemas.TIME: source_type == schemas.DATE,
    }
    if not castable.get(declared_type) and not isinstance(source_type, NullType):
        raise SchemaError(
            f"{source_name}.{source_field.name} is {source_type.simpleString()}, not {declared_type.simpleString()}"
        )
    return column.cast(declared_type)
