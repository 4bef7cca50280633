"""Mixing sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its size. The
cumulative sum of those expectations is shifted by one random offset per source, and a document is emitted once
for every integer in its interval. Its copy count is therefore its expectation rounded up or down, and because
documents are sorted by size, a source deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from penstock.llm.texts import text_or_empty, row_struct, word_count
from penstock.llm.training import hash_to_uniform
from penstock.scaling.joins import lookup_join
from penstock.scaling.numbering import with_position
from penstock.session import materialize

# Prefix sums use decimals so that they stay exact however many documents a source has.
_EXPECTATION_TYPE = "decimal(20, 13)"
_COUNT_TYPE = "decimal(16, 0)"


@dataclass(frozen=True)
class MixRecipe:
    """Allocates a budget of ``share`` times the corpus word count across sources in proportion to ``weight``.

    Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed by weight.
    The weight is an expression over ``source``, ``source_size`` and ``source_rank`` (1-based, in code point
    order, nulls last). A source without a positive weight is excluded.
    """

    weight: Column
    share: float
    max_epochs: float
    seed: int = 0


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    weight_map = create_map(
        *(
            lit(value)
            for name, weight in weights.items()
            for value in (name, float(weight))
        )
    )
    return coalesce(
        try_element_at(weight_map.cast("map<string,double>"), col("source")),
        lit(default),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` to sources round-robin, in ``source_rank`` order."""
    return get(
        array(*map(lit, weights)), ((col("source_rank") - 1) % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    recipe: MixRecipe,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    Sizes and targets are in words. A null or empty text has size 0, and a null source is treated as its own source.
    Ties on size are broken by a hash of ID, text and seed, so results are deterministic regardless of partitioning.
    Duplicate rows are separate documents. IDs may be null, and other columns are ignored.
    """
    sized_df = docs.select(
        struct(*passthrough_cols).alias("carried"),
        "source",
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(recipe.seed), "doc_id", "text").alias("lot"),
    )
    ranked_df = with_position(sized_df, "source", "size", "lot")
    sources_df = ranked_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    targets_df = _with_targets(materialize(sources_df), recipe)
    join_keys = {
        "is_named": col("source").isNotNull(),
        "name": coalesce(col("source").cast("string"), lit("")),
    }
    joined_df = lookup_join(
        ranked_df.withColumns(join_keys),
        targets_df.withColumns(join_keys).drop("source"),
        list(join_keys),
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _EXPECTATION_TYPE
    )
    offset = hash_to_uniform(lit(recipe.seed), *join_keys).cast(_EXPECTATION_TYPE)
    interval_start = (col("position") - col("first")).cast(
        _COUNT_TYPE
    ) * expected_copies + offset
    copies = (floor(interval_start + expected_copies) - floor(interval_start)).cast(
        "int"
    )
    return joined_df.select(
        "carried.*", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Resample ``docs``, emitting each row with its original columns as many times as ``plan_mix`` specifies."""
    plan_df = plan_mix(docs, recipe, [row_struct()])
    return plan_df.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )


def _with_targets(sources_df: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute targets by water-filling until no further source reaches its cap. Only aggregates reach the driver."""
    ranked_df = with_position(
        sources_df, col("source").asc_nulls_last()
    ).withColumnRenamed("position", "source_rank")
    weighted_df = ranked_df.withColumn(
        "weight", greatest(recipe.weight.cast("double"), lit(0.0))
    )
    weight = col("weight")
    cap = col("source_size") * float(recipe.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = weighted_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        next_words_per_weight = (
            (recipe.share * total_words - recipe.max_epochs * capped_words)
            / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return weighted_df.select(
                "source",
                "source_size",
                "first",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight
