from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from penstock.session import materialize
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    with_colliding_columns,
)

PASSAGE = generate_text(900, 70)
CLEAN = [
    Doc(100 + seed, generate_text(100 + seed, 120), "aa", f"source{seed % 3}")
    for seed in range(12)
]
DEFECTIVE_DOCS = [
    Doc(200, CLEAN[0].text, "aa", "source1"),
    Doc(201, CLEAN[1].text + " kalo", None, "source2"),
    Doc(202, f"{generate_text(901, 90)}.{PASSAGE}", "aa", "source0"),
    Doc(203, f"{PASSAGE}!{generate_text(902, 90)}", "aa", "source0"),
    Doc(204, "404", "aa", "source0"),
]


def test_each_stage_handles_edge_case_rows_with_extra_columns(spark, corpus):
    docs_df = with_colliding_columns(
        corpus([*make_edge_case_docs(), *CLEAN, *DEFECTIVE_DOCS])
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    language_filtered, deduplicated, repeats_removed, mixed, segments = stage_outputs

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids([*make_edge_case_docs(), *CLEAN, *DEFECTIVE_DOCS]) - count_ids(
        language_filtered
    ) == Counter([2, 3, 4, None, 9, 204])
    assert count_ids(language_filtered) - count_ids(deduplicated) == Counter(
        [1, None, 200, 201]
    )
    edited_docs = {
        (row.doc_id, row.text) for row in set(repeats_removed) - set(deduplicated)
    }
    assert edited_docs == {(203, f"!{generate_text(902, 90)}")} and all(
        row.n_chars == len(row.text) for row in repeats_removed
    )
    assert set(mixed) <= set(repeats_removed) and max(Counter(mixed).values()) == 2
    assert count_ids(
        segment for segment in segments if segment.start == 0
    ) == count_ids(mixed)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_and_all_null_input(spark, corpus, stage):
    assert stage(spark, corpus([]), "").collect() == []
    assert {
        row.doc_id for row in stage(spark, corpus([Doc(None, None)] * 2), "").collect()
    } <= {None}


def test_pipeline_output_decodes_to_cleaned_texts(spark, corpus, tokenizer, tmp_path):
    corpus(CLEAN + DEFECTIVE_DOCS).withColumn("source", lit("one")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {
        (
            segment.doc_id,
            tokenizer.decode(np.frombuffer(segment.ids, "<u4")[:-1].tolist()),
        )
        for segment in segments
    }
    assert decoded == {
        doc[:2]
        for doc in [*CLEAN, DEFECTIVE_DOCS[2], Doc(203, f"!{generate_text(902, 90)}")]
    }
    assert len(segments) == 1.5 * len(decoded)
