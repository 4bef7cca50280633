"""Rules for merging existing and incoming rows into one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

NUM_SHARDS = 16

# SQL expressions that merge a bucket's partial aggregates and recompute its mean.
SUMMED_STATS = {
    "n": "sum(n)",
    "total": "sum(total)",
    "value": "try_divide(sum(total), sum(n))",
}


@dataclass(frozen=True)
class MergeRule:
    """Group rows by ``keys`` and compute the remaining ``columns`` with the given SQL aggregates.

    The rule is serializable, so it can be stored with a table and applied by any reader. Pre-merging a subset
    of the rows must not change the result.
    """

    keys: list[str]
    columns: dict[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(expr(sql).alias(name) for name, sql in self.columns.items())
        )


def max_by_rule(
    keys: Sequence[str], order_cols: Sequence[str], **extra_aggs: str
) -> MergeRule:
    """Build a rule that keeps the greatest ``order_cols`` tuple per key and computes ``extra_aggs``.

    Null sorts lowest and NaN highest. The selected tuple is unaffected by load order or repeated loads.
    Using an aggregate rather than a window reduces duplicates map-side, before the shuffle.
    """
    max_struct_sql = f"max(struct({', '.join(order_cols)}))"
    return MergeRule(
        list(keys),
        {**{name: f"{max_struct_sql}.{name}" for name in order_cols}, **extra_aggs},
    )


def shard_id(key: str) -> Column:
    """Return a deterministic hash bucket for partitioning tables whose key has no time component."""
    return pmod(xxhash64(key), lit(NUM_SHARDS)).cast("int")
