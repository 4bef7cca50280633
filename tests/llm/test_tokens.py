from __future__ import annotations

import json
import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from penstock.llm.queries import document_token_counts
from penstock.llm.texts import Texts
from penstock.llm.tokens import Vocabulary, count_tokens
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    collect_row_counts,
    with_colliding_columns,
)

FRAGMENTS = (
    *(
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "l",
        "e",
        "the",
        "aaaa",
        "7",
        "٣",
        "²",
        "!",
        "..",
        "é",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2028",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "\u0301",
        "😀",
        "漢",
    ),
    *("<|endoftext|>", "<|endof", "text|>"),
)
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def encode(vocabulary, texts):
    token_ids, token_counts = vocabulary.encode(Texts.of(pa.array(texts, pa.string())))
    return [
        token_ids[start:end].tolist()
        for start, end in pairwise([0, *np.cumsum(token_counts)])
    ]


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=8))
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    assert encode(vocabulary, texts) == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


def test_all_fragment_triples_match_reference_tokenizer(vocabulary, tokenizer):
    texts = [
        first + second + third
        for first in FRAGMENTS
        for second in FRAGMENTS
        for third in FRAGMENTS
    ]
    assert encode(vocabulary, texts) == [
        encode_with_reference(tokenizer, text) for text in texts
    ]


def test_fast_path_excludes_tokens_unreachable_by_merges(vocabulary, tmp_path):
    definition = json.loads(vocabulary.definition)
    byte_tokens = {
        token: token_id
        for token, token_id in definition["model"]["vocab"].items()
        if token_id < 256
    }
    definition["model"]["vocab"] = byte_tokens | {"bc": 256, "ab": 257, "abc": 258}
    definition["model"]["merges"], definition["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    (tmp_path / "small.json").write_text(json.dumps(definition))
    small_vocabulary = Vocabulary.load(tmp_path / "small.json")
    assert {b"ab", b"bc", b"abc"} & set(small_vocabulary.proven.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert (
        encode(small_vocabulary, ["abc"])
        == [
            encode_with_reference(
                Tokenizer.from_str(small_vocabulary.definition), "abc"
            )
        ]
        != [[258]]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_counts_tokens_for_every_edge_case_row(corpus, vocabulary, tokenizer):
    docs = make_edge_case_docs()
    expected = [
        (
            doc.doc_id,
            len((doc.text or "").encode()),
            len(encode_with_reference(tokenizer, doc.text)),
        )
        for doc in docs
    ]
    assert collect_row_counts(
        count_tokens(with_colliding_columns(corpus(docs)), vocabulary)
    ) == Counter(expected)
    assert count_tokens(corpus([]), vocabulary).collect() == []


def test_invalid_bytes_count_as_replacement_characters(corpus, vocabulary, tokenizer):
    # Deliberately inject invalid UTF-8 into the text column.
    malformed_df = corpus([Doc(1, "")]).withColumn(
        "text", lit(b"a\xffb").cast("string")
    )
    assert count_tokens(malformed_df, vocabulary).first().n_tokens == len(
        encode_with_reference(tokenizer, "a\ufffdb")
    )


def test_query_token_counts_match_reference_tokenizer(
    spark, sample_folder, sample_docs, tokenizer
):
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            len(encode_with_reference(tokenizer, doc.text)),
        )
        for doc in sample_docs
    ]
    assert collect_row_counts(document_token_counts(spark, sample_folder)) == Counter(
        (*row, row[2] > 1024) for row in expected
    )
