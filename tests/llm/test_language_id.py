from __future__ import annotations

import numpy as np
import pytest

from penstock.llm import language_id
from penstock.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from penstock.llm.queries import document_languages
from tests.llm.corpora import (
    Doc,
    assign_fold,
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    with_colliding_columns,
)
from tests.llm.gradients import assert_gradients

# Two of the synthetic languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu we",
    "bb": "ak ol im un ep ar is ot uv ew",
    "cc": "да не то ми ру",
}


def make_labelled_docs(docs_per_language):
    return [
        Doc(seed, generate_text(seed, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(docs_per_language)
    ]


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(
        with_colliding_columns(corpus(make_labelled_docs(30) + make_edge_case_docs())),
        steps=150,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    data = rng.integers(256, size=300).astype(np.uint8)
    windows = language_id._build_windows(data, np.array([0, 150]), np.array([128, 9]))
    labels = np.array([0, 2])

    def compute_loss(weights):
        features = language_id._max_pool(
            weights, language_id._convolve(weights, windows)
        )
        return -np.log(language_id._classify(weights, features)[[0, 1], labels]).mean()

    weights = language_id._init_weights(rng, 3)
    assert_gradients(
        compute_loss, weights, language_id._compute_gradients(weights, windows, labels)
    )


def test_prediction_on_unseen_docs_uses_full_text_and_ignores_label(corpus, model):
    docs = [
        Doc(doc_id, generate_text(99, 30, SYLLABLES[lang]), "aa")
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    docs.append(
        Doc(
            3,
            generate_text(98, 2_000, SYLLABLES["aa"])
            + " "
            + generate_text(97, 6_000, SYLLABLES["bb"]),
        )
    )
    rows = sorted(identify_languages(corpus(docs), model).collect())
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc", "bb"]
    assert rows[3].score == pytest.approx(0.75, abs=0.05)


def test_returns_prediction_for_every_edge_case_row(corpus, model):
    rows = identify_languages(
        with_colliding_columns(corpus(make_edge_case_docs())), model
    ).collect()
    assert [row.doc_id for row in rows] == [doc.doc_id for doc in make_edge_case_docs()]
    for doc, (_, language, score) in zip(make_edge_case_docs(), rows):
        if any(map(str.isalpha, doc.text or "")):
            assert language in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_keeps_matching_rows_unchanged(corpus, model):
    matching_docs = [
        Doc(None, generate_text(50, 30)),
        Doc(1, generate_text(51, 30), "cc"),
        Doc(1, generate_text(51, 30), "cc"),
    ]
    excluded_docs = [
        Doc(2, generate_text(52, 30, SYLLABLES["cc"]), "aa"),
        Doc(3, None),
        Doc(4, "42"),
    ]
    filtered_df = filter_by_language(
        with_colliding_columns(corpus(matching_docs + excluded_docs)),
        model,
        ["aa", "und"],
    )
    expected_df = with_colliding_columns(corpus(matching_docs))
    assert (filtered_df.columns, collect_row_counts(filtered_df)) == (
        expected_df.columns,
        collect_row_counts(expected_df),
    )


def test_capped_sample_includes_rare_language_and_is_independent_of_partitioning(
    corpus,
):
    docs_df = corpus(
        [Doc(0, generate_text(seed % 300, 9), "aa") for seed in range(900)]
        + [Doc(0, "да", "cc")]
    )
    base_model, repartitioned_model = (
        train_language_model(df, max_examples=10, steps=3)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert base_model.languages == ("aa", "cc")
    assert all(
        np.array_equal(base_model.weights[name], repartitioned_model.weights[name])
        for name in base_model.weights
    )


def test_tie_resolves_to_first_language(corpus, model):
    zero_weight_model = language_id.LanguageModel(
        model.languages, {name: 0 * value for name, value in model.weights.items()}
    )
    assert (
        identify_languages(corpus([Doc(1, "да")]), zero_weight_model).first().lang_pred
        == "aa"
    )


def test_handles_empty_training_and_inference_input(corpus, model):
    untrained_model = train_language_model(corpus([]))
    assert tuple(
        identify_languages(corpus([Doc(1, "word")]), untrained_model).first()
    ) == (1, "und", 0)
    assert filter_by_language(corpus([Doc(1, "word")]), untrained_model).collect() == []
    assert identify_languages(corpus([]), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_folder, sample_docs):
    rows_by_id = {
        row.doc_id: row for row in document_languages(spark, sample_folder).collect()
    }
    assert {doc.doc_id: assign_fold(doc.doc_id, 4) == 2 for doc in sample_docs} == {
        doc_id: rows_by_id[doc_id].held_out for doc_id in rows_by_id
    }
    is_correct = [
        rows_by_id[doc.doc_id].lang_pred == doc.lang
        for doc in sample_docs
        if rows_by_id[doc.doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.97
