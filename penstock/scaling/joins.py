"""Skew-resistant joins between unaggregated fact tables and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 64 * 1024**2

_HOT_KEY_FRACTION = 0.001
_NUM_SALT_BUCKETS = 512


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    salt: bool = True,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra ``condition``; ``how`` is inner, left, semi or anti.

    If the dimension's estimated size is at most ``BROADCAST_BYTES``, it is broadcast to avoid shuffling the
    facts. Otherwise a sort-merge join is used, with hot keys salted. Detecting hot keys evaluates ``fact_df``
    an extra time, so disable ``salt`` when the join keys are evenly distributed by design.
    """
    if _estimate_size_in_bytes(dim_df) <= BROADCAST_BYTES:
        return _join(fact_df, broadcast(dim_df), keys, how, condition)
    if fact_df.isStreaming or not salt:
        return _join(fact_df, dim_df.hint("merge"), keys, how, condition)
    key_hash = xxhash64(*keys)
    is_hot = key_hash.isin(
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    salted_fact_df = fact_df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % _NUM_SALT_BUCKETS).otherwise(0)
    )
    salt_values = explode(
        sequence(lit(0), when(is_hot, _NUM_SALT_BUCKETS - 1).otherwise(0))
    )
    salted_dim_df = dim_df.withColumn("_salt", salt_values).hint("merge")
    return _join(salted_fact_df, salted_dim_df, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    row_size = sum(
        (
            _estimate_value_size(col(field.name), field.dataType)
            for field in rows.schema
        ),
        lit(8),
    )
    return rows.agg(F.sum(row_size)).collect()[0][0] or 0


def _estimate_value_size(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 24 + 8 * coalesce(array_size(value), lit(0))
    if isinstance(kind, ArrayType | MapType | StructType):
        raise TypeError(f"cannot measure a column of type {kind.simpleString()}")
    return 8


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    join_condition = reduce(
        and_, key_conditions if condition is None else [*key_conditions, condition]
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
