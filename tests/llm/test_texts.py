from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from penstock.llm.arrays import dense_rank_hashes
from penstock.llm.texts import Texts, iter_text_slices
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAZ[@ \t\n\x08\x0e\x00É", "abcdefgh"])).map("".join)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_fingerprints_match_if_and_only_if_words_match(texts):
    lowercased = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).lower()
    words = lowercased.words()
    expected = [word.encode().lower() for text in texts for word in split_words(text)]
    assert [
        lowercased.data[start : start + size].tobytes()
        for start, size in zip(words.starts, words.sizes)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.fingerprints)))
        == len(set(expected))
        == len(set(words.fingerprints))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_dense_rank_distinguishes_hashes_differing_only_in_low_bits(hashes):
    assert dense_rank_hashes(np.array(hashes, np.uint64)).tolist() == list(
        map(sorted(set(hashes)).index, hashes)
    )


def test_slices_preserve_all_rows_and_stay_bounded_with_null_text():
    texts = [None] * 100 + ["x" * 5_000] + ["abc"] * 100
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(slices, []) == texts and max(map(len, slices)) <= 16
