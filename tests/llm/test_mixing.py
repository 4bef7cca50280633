from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from penstock.llm.mixing import MixRecipe, mix_sources, plan_mix, weights_by_name
from penstock.llm.queries import source_mix, standard_recipe
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    with_colliding_columns,
    split_words,
)


def compute_reference_targets(docs):
    """Allocate the word budget by weight, cap each source at two epochs, and redistribute the excess."""
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc.source] += len(split_words(doc.text))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return {
                source: (
                    source_sizes[source],
                    pytest.approx((targets | allocations)[source]),
                )
                for source in sources
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(rows, docs):
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    assert {
        row.source: (row.source_size, row.target) for row in rows
    } == compute_reference_targets(docs)
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        expected_copies = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_skewed_docs():
    # The emoji sorts after U+FFFD by code point, but before it in UTF-16.
    sources = ["hot"] * 6 + ["Z", "a", "\ufffd", "😀", None]
    return [
        Doc(100 + seed, generate_text(seed, 200 * (seed % 7)), None, sources[seed % 11])
        for seed in range(330)
    ]


def test_edge_cases_and_skewed_sources_meet_targets_regardless_of_partitioning(corpus):
    docs = [*make_edge_case_docs(), *make_skewed_docs(), Doc(5, None, None, "wordless")]
    rows = plan_mix(with_colliding_columns(corpus(docs)), standard_recipe()).collect()
    assert_meets_targets(rows, docs)
    assert collect_row_counts(
        plan_mix(corpus(docs[::-1]).repartition(7), standard_recipe())
    ) == Counter(map(tuple, rows))


def test_different_seed_produces_different_sample(corpus):
    docs_df = corpus(make_skewed_docs())
    recipe = standard_recipe()
    assert collect_row_counts(plan_mix(docs_df, recipe)) != collect_row_counts(
        plan_mix(docs_df, replace(recipe, seed=1))
    )


def test_mix_replicates_and_drops_whole_rows(corpus):
    upsampled_docs = [Doc(1, "a b", "aa", "small"), Doc(None, None, None, "small")]
    single_copy_docs = [Doc(2, "a b c d", None, "large")] * 2
    recipe = MixRecipe(
        weights_by_name({"small": 9, "large": 1}), share=1.0, max_epochs=2
    )
    dropped_docs = [Doc(3, "a", None, "unnamed"), Doc(4, "a")]
    mixed_df = mix_sources(
        with_colliding_columns(
            corpus(upsampled_docs + single_copy_docs + dropped_docs)
        ),
        recipe,
    )
    expected_df = with_colliding_columns(corpus(2 * upsampled_docs + single_copy_docs))
    assert (mixed_df.columns, collect_row_counts(mixed_df)) == (
        expected_df.columns,
        collect_row_counts(expected_df),
    )


def test_handles_null_text_and_empty_input(corpus):
    assert collect_row_counts(
        plan_mix(corpus([Doc(1, None)]), standard_recipe())
    ) == Counter([(1, None, 0, 0, 0.0, 0)])
    assert plan_mix(corpus([]), standard_recipe()).collect() == []


def test_query_meets_source_targets(spark, sample_folder, sample_docs):
    rows = source_mix(spark, sample_folder).collect()
    assert_meets_targets(rows, sample_docs)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
