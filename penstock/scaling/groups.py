"""Utilities for applying NumPy functions to many small groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Mapping[str, Sequence]],
    result_schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group, passing each non-key column as a NumPy array keyword argument.

    ``func`` must return equal-length sequences for the columns of ``result_schema``; the keys are prepended.
    Each group is loaded into one task's memory, so the caller must first reduce it to a bounded size.
    """
    input_cols = [name for name in df.columns if name not in keys]
    schema = StructType([*df.select(*keys).schema, *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        result = func(**{name: np.asarray(group[name]) for name in input_cols})
        columns = [
            pa.array(result[name], arrow_schema.field(name).type)
            for name in result_schema.names
        ]
        return pa.table(
            [*(pa.repeat(key_value, len(columns[0])) for key_value in key), *columns],
            schema=arrow_schema,
        )

    return (
        repartition_across_cores(df, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort by all columns so that seeded model training always draws the same samples."""
    return repartition_across_cores(df, *df.columns).sortWithinPartitions(*df.columns)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores. Spark sizes tasks by bytes, which is too coarse for Python UDFs."""
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        spark.sparkContext.defaultParallelism,
        int(configured) if configured.isdigit() else 0,
    )
