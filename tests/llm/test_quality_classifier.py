from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from penstock.llm import quality_classifier
from penstock.llm.quality_classifier import score_quality, train_quality_model
from penstock.llm.queries import document_quality
from penstock.llm.texts import Texts
from penstock.schemas import INT, LONG, schema_of
from penstock.session import create_small_df
from tests.llm.corpora import (
    Doc,
    assign_fold,
    make_edge_case_docs,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.gradients import assert_gradients


def make_passages(seed, count, spam_index=None):
    """Generate a text of ``count`` passages, with synthetic spam at ``spam_index`` if given."""
    return " ".join(
        generate_text(
            seed * 1000 + i, 64, "$$ W1N ##" if i == spam_index else "ka lo mi nu"
        )
        for i in range(count)
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, schema_of(doc_id=LONG, quality=INT))


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs = [
        Doc(
            100 + seed,
            make_passages(seed, 2 + seed % 19, None if seed % 2 else seed % 4 // 2),
        )
        for seed in range(120)
    ]
    labels = [(doc.doc_id, doc.doc_id % 2) for doc in docs] + [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (999, 0),
    ]
    docs_df = with_colliding_columns(corpus(docs + make_edge_case_docs()))
    return train_quality_model(
        docs_df, make_labels_df(spark, labels), max_documents=100, steps=300
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = quality_classifier._PassageBags.of(
        Texts.of(pa.array([make_passages(1, 3, 1), "", make_passages(2, 2)]))
    )
    targets = np.array([0.0, 0.0, 1.0])
    weights = quality_classifier._init_weights(rng)
    weights = {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in weights.items()
    }

    def compute_loss(weights):
        scores = quality_classifier._forward(weights, bags).score
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    assert_gradients(
        compute_loss,
        weights,
        quality_classifier._compute_gradients(weights, bags, targets),
    )


def test_attention_finds_single_spam_passage_near_end_of_long_text(corpus, model):
    clean_row, spam_row = score_quality(
        corpus([Doc(1, make_passages(500, 40)), Doc(2, make_passages(500, 40, 38))]),
        model,
    ).collect()
    assert clean_row.score > 0.9 and spam_row.score < 0.1
    assert (spam_row.n_passages, spam_row.top_passage) == (40, 38)


def test_edge_case_rows_are_scored_independently(corpus, model):
    rows = score_quality(
        with_colliding_columns(corpus(make_edge_case_docs())).coalesce(1), model
    ).collect()
    assert [row.doc_id for row in rows] == [doc.doc_id for doc in make_edge_case_docs()]
    for doc, row in zip(make_edge_case_docs(), rows):
        assert 0 <= row.score <= 1 and row.n_passages == max(
            1, -(-len(split_words(doc.text)) // 64)
        )
        assert row.score == pytest.approx(
            model.score(Texts.of(pa.array([doc.text or ""])))[0][0], abs=1e-5
        )


def test_scores_default_to_one_half_without_labels(spark, corpus):
    untrained_model = train_quality_model(corpus([]), make_labels_df(spark, []))
    assert [
        row.score
        for row in score_quality(
            corpus([Doc(1, "a"), Doc(2, None)]), untrained_model
        ).collect()
    ] == [0.5, 0.5]
    assert score_quality(corpus([]), untrained_model).collect() == []


def test_query_is_accurate_on_both_held_out_classes(spark, sample_folder, sample_docs):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_folder).collect()
    }
    assert {doc.doc_id: assign_fold(doc.doc_id, 4) == 2 for doc in sample_docs} == {
        doc_id: rows_by_id[doc_id].held_out for doc_id in rows_by_id
    }
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    labels = [row for row in labels if rows_by_id[row["doc_id"]].held_out]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row["doc_id"]].predicted == quality
                    for row in labels
                    if row["quality"] == quality
                ]
            )
            > 0.9
        )
