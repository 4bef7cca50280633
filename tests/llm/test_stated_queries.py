"""Compare queries that have exact results against their reference SQL."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from penstock.llm import queries, sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import make_edge_case_docs, generate_text

SQL_BY_QUERY = {
    queries.embedding_neighbours: sql.EMBEDDING_NEIGHBOURS_SQL,
    queries.repeated_passages: sql.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES_SQL,
    queries.rule_verdicts: sql.RULE_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    passage = generate_text(50, 30)
    texts = [doc.text for doc in make_edge_case_docs()]
    texts += [
        passage,
        f"{passage} é {passage}",
        f"{generate_text(51, 40)} {passage}",
        f"{passage} kalo",
        f"{passage}\n" * 3,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 2, 3],
    ]
    vectors += [[rng.randrange(3), rng.randrange(3)] for _ in range(40)]
    embeddings = {
        "vec_id": range(0, 50 * len(vectors), 50),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), folder / "embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_corpus_folder"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), run_sql(folder, SQL_BY_QUERY[query]))
