from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from penstock.llm import repeats
from penstock.llm.queries import repeated_passages
from penstock.llm.repeats import ShardingConfig, find_repeats, remove_repeats
from penstock.llm.suffix_sort import Suffixes
from tests.llm.corpora import (
    Doc,
    make_edge_case_docs,
    generate_text,
    collect_row_counts,
    with_colliding_columns,
)


def find_repeats_brute_force(docs, length):
    """Yield each document's ID, byte size, repeated spans and retained bytes by indexing all ``length``-byte substrings."""
    ranked_texts = [
        (2**63 - 1 if doc.doc_id is None else doc.doc_id, (doc.text or "").encode())
        for doc in docs
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[start : start + length], rank)
    for doc, (rank, data) in zip(docs, ranked_texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank:
                repeat_mask[start : start + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", repeat_mask))
        yield doc.doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def collect_repeats(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"\x7f", b"a" * 11, b"ab" * 9, b"\xff" * 9])
        | st.binary(max_size=2)
    ),
    st.integers(1, 60),
    st.integers(1, 20),
)
def test_suffix_array_is_sorted_with_correct_lcp_lengths(parts, depth, shallow_depth):
    data = b"".join(parts * 2)
    suffixes = Suffixes(np.frombuffer(data, np.uint8), depth)
    starts = np.arange(max(0, len(data) - depth + 1))
    suffix_array = suffixes.sort(starts, shallow_depth)
    substrings = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == starts.tolist() and substrings == sorted(substrings)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(substrings, substrings[1:])
    ]
    assert suffixes.common_prefixes(suffix_array).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(50, 10**6), (50, 3), (7, 20), (1, 5), (120, 8)]
)
def test_overlapping_texts_and_edge_cases_match_brute_force_across_shards(
    corpus, length, hot_anchor
):
    rng = random.Random(length)
    passages = [generate_text(seed, 60, "a é 漢 b") for seed in range(5)] + [
        "z" * 300,
        "ab" * 150,
    ]
    fragments = [
        passage[rng.randrange(90) :][: rng.randrange(200)] for passage in passages * 8
    ]
    docs = [doc for doc in make_edge_case_docs() if doc.doc_id != 7] + [
        Doc(7, generate_text(3, 9_000)),
        Doc(70, generate_text(3, 8_000) + "!"),
    ]
    docs += [
        Doc(rng.randrange(100, 150), "".join(rng.choices(fragments, k=3)))
        for _ in range(80)
    ]
    sharding = ShardingConfig(
        block_bytes=5_000, shard_bytes=10_000, hot_anchor=hot_anchor
    )
    repeats_df = find_repeats(with_colliding_columns(corpus(docs)), length, sharding)
    assert collect_repeats(repeats_df) == Counter(
        find_repeats_brute_force(docs, length)
    )


def test_minimum_length_is_exact_and_matches_do_not_cross_document_boundaries(corpus):
    passage = generate_text(5, 40)[:100]
    texts = [passage[:30], passage[30:60], passage, passage[:49] + "#", passage[7:57]]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts, 1)]
    repeats_df = find_repeats(corpus(docs).coalesce(1))
    assert {row.doc_id: row.spans for row in repeats_df.collect() if row.spans} == {
        5: [(0, 50)]
    }


def test_removal_preserves_columns_and_character_boundaries_and_drops_emptied_documents(
    corpus,
):
    passage = generate_text(6, 20)
    # The characters around the passage share one of their two UTF-8 bytes with those in the first document.
    unchanged_docs = [
        Doc(1, f"é{passage}é"),
        Doc(1, f"é{passage}é"),
        Doc(4, None, "aa"),
        Doc(5, "", None, "web"),
    ]
    docs = [
        *unchanged_docs,
        Doc(2, f"before ©{passage}è after", "aa", "web"),
        Doc(None, passage),
    ]
    cleaned_df = remove_repeats(with_colliding_columns(corpus(docs)))
    expected_df = with_colliding_columns(
        corpus([*unchanged_docs, Doc(2, "before  after", "aa", "web")])
    )
    assert (cleaned_df.columns, collect_row_counts(cleaned_df)) == (
        expected_df.columns,
        collect_row_counts(expected_df),
    )


def test_handles_null_text_and_empty_input(corpus):
    assert collect_repeats(find_repeats(corpus([Doc(1, None)]))) == Counter(
        [(1, 0, (), b"")]
    )
    assert find_repeats(corpus([])).collect() == []


def test_query_matches_brute_force(spark, sample_folder, sample_docs):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in find_repeats_brute_force(
            sample_docs, 50
        )
    )
    assert collect_row_counts(repeated_passages(spark, sample_folder)) == expected


def test_windows_sharing_only_a_phrase_are_not_sorted(monkeypatch):
    class SizeLimitedSuffixes(Suffixes):
        def sort(self, starts):
            if len(starts) > 500:
                raise MemoryError("too many suffixes")
            return super().sort(starts)

    monkeypatch.setattr(repeats, "Suffixes", SizeLimitedSuffixes)
    monkeypatch.setattr(repeats, "_PART_EXCERPTS", 100)
    # Synthetic data: random bytes around a shared phrase, plus an exact copy and a shifted copy of the first excerpt.
    excerpts = np.random.default_rng(1).integers(256, size=(300, 77), dtype=np.uint8)
    excerpts[:, 26:51], excerpts[:, -1] = ord("a"), 27
    excerpts[100], excerpts[200, :70] = excerpts[0], excerpts[0, 6:76]
    masks, _ = repeats._find_shard_repeats(
        excerpts, np.arange(300), (np.arange(300) % 100).astype(np.uint8)
    )
    assert {i: masks[i] for i in np.flatnonzero(masks)} == {
        100: 2**27 - 1,
        200: 2**21 - 1,
    }


def test_shard_fan_out_stays_constant_as_corpus_grows_tenfold():
    small_corpus_shards, large_corpus_shards = (
        size / ShardingConfig().bytes_per_shard(size)
        for size in (400 * 1024**2, 4000 * 1024**2)
    )
    assert small_corpus_shards == large_corpus_shards
    assert ShardingConfig().bytes_per_shard(1024**4) == 16 * 1024**2
