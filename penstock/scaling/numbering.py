"""Global row numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from penstock.schemas import INT, LONG, schema_of
from penstock.session import materialize, create_small_df


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position``, a 1-based row number in the given sort order.

    Rows are sorted in parallel and materialized with their partition ID and a monotonically increasing ID.
    The per-partition row counts are then collected to compute each partition's starting offset.
    """
    id_cols = {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_cols)
    )
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )

    offsets, position = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, position - min_row_id))
        position += row_count
    offsets_df = create_small_df(
        df.sparkSession, offsets, schema_of(_part=INT, _shift=LONG)
    )
    return indexed_df.join(offsets_df, "_part").select(
        *df.columns, (col("_place") + col("_shift")).alias("position")
    )
