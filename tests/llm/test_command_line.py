from __future__ import annotations

from penstock.llm.__main__ import main
from penstock.session import get_scratch_root
from tests.llm.corpora import Doc


def test_query_writes_result_and_cleans_up_scratch_tables(spark, corpus, tmp_path):
    corpus([Doc(1, "x" * 60), Doc(2, "x" * 50 + "y")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    initial_scratch_entries = get_scratch_root(spark).names()
    main(
        [
            "repeated_passages",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "result"))
        .select("doc_id", "n_removed")
        .collect()
    ) == {1: 0, 2: 50}
    assert get_scratch_root(spark).names() == initial_scratch_entries
