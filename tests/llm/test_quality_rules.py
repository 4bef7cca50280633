from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import raise_error, when

from penstock.llm.quality_rules import (
    STANDARD_RULES,
    TOO_SHORT,
    RuleEstimate,
    Rule,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from penstock.llm.queries import rule_verdicts
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    with_colliding_columns,
    split_words,
)

REPORT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured_by_hand(doc):
    text = doc.text or ""
    words = split_words(doc.text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_uniform_estimates(*rules):
    return [RuleEstimate(rule, 1.0, 0.0) for rule in rules]


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(corpus):
    rng = random.Random(0)
    docs = (
        make_edge_case_docs()
        + [Doc(count, "a " * count) for count in (7, 8, 9)]
        + [Doc(10, "a\r\na\n\n \n \na\na ")]
    )
    docs += [
        Doc(
            length,
            "".join(rng.choices(["a ", "b ", "a\n", "#😀 "], [9, 3, 2, 1], k=length)),
        )
        for length in range(90)
    ]
    result_df = apply_cascade(
        with_colliding_columns(corpus(docs)),
        make_uniform_estimates(*STANDARD_RULES),
        REPORT_COLUMNS,
    )
    assert collect_row_counts(result_df.select("doc_id", *REPORT_COLUMNS)) == Counter(
        map(measured_by_hand, docs)
    )


def test_each_rule_rejects_its_target_defect_regardless_of_order(corpus):
    clean_text = generate_text(1, 60)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(1, 19),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": "\nmenu\n".join(generate_text(seed, 12) for seed in range(6)),
        "symbols": clean_text.replace(" ", "# "),
        "word_length": " ".join(word * 9 for word in clean_text.split()),
        "few_letters": clean_text.replace(" ", " 1234567"),
        "shouting": clean_text.upper(),
    }
    docs_df = with_colliding_columns(
        corpus([Doc(doc_id, text) for doc_id, text in enumerate(text_by_rule.values())])
    )
    for cascade in (
        plan_cascade(docs_df),
        make_uniform_estimates(*STANDARD_RULES[::-1]),
    ):
        assert [row[1:] for row in apply_cascade(docs_df, cascade).collect()] == [
            (name, name is None) for name in text_by_rule
        ]


def test_length_and_repetition_thresholds_are_exact(corpus):
    def make_text(n_unique_words):
        return " ".join(
            [
                generate_text(2, 15),
                *(f"word{i}" for i in range(n_unique_words)),
                generate_text(2, 15),
            ]
        )

    docs_df = corpus(
        [
            Doc(1, generate_text(1, 20)),
            Doc(2, make_text(70)),
            Doc(3, make_text(69)),
            Doc(4, None),
        ]
    )
    assert [
        row.kept
        for row in apply_cascade(
            docs_df, make_uniform_estimates(*STANDARD_RULES)
        ).collect()
    ] == [True, True, False, False]


def test_cascade_short_circuits_after_first_rejection(corpus):
    raising_rule = Rule(
        "trap",
        lambda metrics: when(metrics["n_words"] < 20, raise_error("reached")).cast(
            "boolean"
        ),
    )
    result_df = apply_cascade(
        corpus([Doc(1, "short"), Doc(2, generate_text(1, 30))]).repartition(2),
        make_uniform_estimates(TOO_SHORT, raising_rule),
    )
    assert collect_row_counts(result_df) == Counter(
        [(1, "too_short", False), (2, None, True)]
    )


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [
        Rule(name, None)
        for name in ("dear", "cheap", "same_as_cheap", "idle", "idle_too")
    ]
    outcome_counts = Counter(
        {(1, 0, 0, 0, 0): 50, (0, 1, 1, 0, 0): 20, (0, 0, 0, 0, 0): 30}
    )
    cascade = order_rules(rules, [10, 1, 2, 0.5, 0.5], outcome_counts)
    assert [estimate.rule.name for estimate in cascade] == [
        "cheap",
        "dear",
        "idle",
        "idle_too",
        "same_as_cheap",
    ]
    assert [estimate.rejects for estimate in cascade] == [0.2, 50 / 80, 0, 0, 0]


def test_handles_empty_input_and_empty_cascade(corpus):
    assert (
        apply_cascade(
            corpus([]), plan_cascade(corpus([]), STANDARD_RULES[:2])
        ).collect()
        == []
    )
    assert apply_cascade(corpus([Doc(1, None)]), []).first().kept


def test_query_keeps_high_quality_documents_without_python_udfs_or_shuffles(
    spark, sample_folder, sample_docs, capsys
):
    result_df = rule_verdicts(spark, sample_folder)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "CASE WHEN" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert sorted(row[:6] for row in rows_by_id.values()) == sorted(
        map(measured_by_hand, sample_docs)
    )
    for row in rows_by_id.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]].kept == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.95
        )
