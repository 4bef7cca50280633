"""Schemas for the input tables and exported files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WATER = "AGUA"
SEWAGE = "ESGOTO"
NETWORKS = (WATER, SEWAGE)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASUREMENTS = schema_of(
    pointconfig_id=LONG,
    measure_datetime=TIME,
    calculated_measure=DOUBLE,
    received_at=TIME,
)
POINTS = schema_of(id=LONG, name=TEXT, equipmentinstallation_id=LONG, kind=TEXT)
EQUIPMENT = schema_of(id=LONG, name=TEXT)
REGISTRY = schema_of(type=TEXT, subnet=TEXT, sensor=TEXT)
REGISTRY_FILES = schema_of(
    fetch_id=LONG, list_name=TEXT, fetched_at=TIME, remote_text=TEXT, local_text=TEXT
)
CONSUMPTION = schema_of(
    datetime=TIME,
    tag=TEXT,
    value=DOUBLE,
    profit=DOUBLE,
    connections=LONG,
    ref_date=DATE,
)
CONSUMPTION_REQUESTS = schema_of(request_id=LONG, requested_at=TIME, month_text=TEXT)
EXTRACT_REQUESTS = schema_of(
    request_id=LONG,
    equipment_id=LONG,
    point_id=LONG,
    start_at=TIME,
    end_at=TIME,
    bucket_minutes=INT,
)
EXPORT_RUNS = schema_of(
    run_id=LONG, started_at=TIME, lookback_hours=INT, succeeded=BOOLEAN
)
INCIDENTS = schema_of(
    incident_id=LONG, equipment_id=LONG, started_at=TIME, ended_at=TIME, cause=TEXT
)

SEPARATOR = ";"
LINE_END = "\r\n"


@dataclass(frozen=True)
class FileFormat:
    """Format of an exported CSV file.

    ``header`` is the exact header line the consumer expects, ``order_by`` is the sort order within a file,
    and ``free_text`` indicates that fields may contain line breaks.
    """

    schema: StructType
    header: str
    order_by: tuple[str, ...] = ()
    free_text: bool = False


TELEMETRY_FILE = FileFormat(
    schema_of(name=TEXT, timestamp=TIME, value=DOUBLE),
    header="name;timestamp;Value",
    order_by=("timestamp", "name"),
)
CONSUMPTION_FILE = FileFormat(
    schema_of(datetime=TIME, tag=TEXT, value=DOUBLE, profit=DOUBLE, connections=LONG),
    header="datetime;tag;value;profit;connections",
    free_text=True,
)
