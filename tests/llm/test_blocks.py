from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from penstock.llm import blocks
from penstock.llm.arrays import dense_rank_hashes, segment_sums
from penstock.llm.blocks import Blocks
from penstock.llm.texts import Texts
from penstock.schemas import LONG, schema_of
from tests.llm.corpora import Doc, generate_text, split_words

# Every other word is "the", which creates a hot key.
DOCS = [
    Doc(seed, generate_text(seed, 200).replace(" ", " the ")) for seed in range(120)
]


def test_counts_are_correct_after_task_retries_and_hot_key_does_not_skew_shards(
    corpus, monkeypatch
):
    original_add_up = blocks._add_up

    def fail_first_attempt(keys, counts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")
        if len(keys) > 2_000:
            raise MemoryError("an overloaded shard")
        return original_add_up(keys, counts)

    def extract_word_keys(block):
        fingerprints = Texts.of(block["text"]).words().fingerprints
        return fingerprints, np.ones(len(fingerprints), bool)

    def sum_counts_per_doc(block, counts):
        words = Texts.of(block["text"]).words()
        totals = segment_sums(
            counts[dense_rank_hashes(words.fingerprints)], words.offsets
        )
        return pa.table({"doc_id": block["doc_id"], "total": totals})

    monkeypatch.setattr(blocks, "_add_up", fail_first_attempt)
    doc_blocks = Blocks(corpus(DOCS), block_bytes=10_000)
    actual_df = doc_blocks.map(
        sum_counts_per_doc,
        schema_of(doc_id=LONG, total=LONG),
        doc_blocks.count(extract_word_keys, shard_bytes=10_000),
    )
    counts = Counter(word for doc in DOCS for word in split_words(doc.text))
    assert counts["the"] > 20_000
    assert dict(actual_df.collect()) == {
        doc.doc_id: sum(map(counts.get, split_words(doc.text))) for doc in DOCS
    }
    assert doc_blocks.count_distinct(
        lambda block: extract_word_keys(block)[0], 10_000
    ) == (counts.total(), len(counts))
