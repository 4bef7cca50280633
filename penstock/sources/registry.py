"""Read the manually maintained registry of sensors to export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from penstock import schemas
from penstock.locations import PathLike
from penstock.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

RegistryInput = DataFrame | PathLike


def read_registry(
    spark: SparkSession, registry: RegistryInput, fallback: RegistryInput | None = None
) -> DataFrame:
    """Load the sensor registry from a DataFrame, a ``.parquet`` table or a semicolon-delimited CSV with a header.

    Columns are resolved by name; ``type`` and ``sensor`` are required and ``subnet`` is optional.
    ``fallback`` is used when the registry has a header but no rows. An unreadable registry raises an
    error instead, so that an outage does not silently export a stale set of sensors.
    """
    registry_df = _open(spark, registry)
    if fallback is not None and registry_df.columns and registry_df.isEmpty():
        log.warning("the sensor registry has no rows; using the fallback list")
        registry_df = _open(spark, fallback)
    if "subnet" not in map(str.lower, registry_df.columns):
        registry_df = registry_df.withColumn("subnet", lit(None).cast("string"))
    return conform_to_schema(registry_df, schemas.REGISTRY, "the sensor registry")


def _open(spark: SparkSession, registry: RegistryInput) -> DataFrame:
    if isinstance(registry, DataFrame):
        return registry
    path = str(registry)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    registry_df = spark.read.csv(
        path, sep=schemas.SEPARATOR, header=True, escape='"', multiLine=True
    )
    # If the file starts with a byte order mark (BOM), Spark leaves it and any quotes in the first column name.
    return registry_df.toDF(*(name.strip('\ufeff"') for name in registry_df.columns))
