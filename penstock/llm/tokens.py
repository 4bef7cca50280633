"""Byte-level BPE token counting and encoding, with a fast path for single-token pre-tokens.

Before any text is read, the merges are applied to each vocabulary entry in isolation. Entries that encode
to their own single token are stored in ``proven``, and matching pre-tokens skip merging. Vocabulary
membership alone is not enough, since the merges may produce other tokens from the same bytes. Only the
remaining pre-tokens are merged, after deduplication within each slice of texts.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from penstock.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from penstock.llm.pretokens import PreTokenizer
from penstock.llm.texts import Texts, map_texts
from penstock.schemas import LONG, schema_of

SLICE_BYTES = 4 * 1024**2

# Vectorized merging takes one iteration per byte, so longer pre-tokens use the library's priority queue.
_MAX_VECTORIZED_LENGTH = 64
_NO_MERGE = 2**24


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the tokenizer library exactly.

    No special tokens are added, and one that appears in a text counts as one token. Null and empty texts have
    zero tokens, long texts are never truncated, and invalid UTF-8 counts as replacement characters. Duplicate
    rows are counted separately, ``doc_id`` is passed through unchanged, and other columns are ignored.
    """
    return map_texts(
        sanitize_utf8(docs),
        ["doc_id"],
        lambda texts: (texts.sizes, vocabulary.count(texts)),
        schema_of(n_bytes=LONG, n_tokens=LONG),
        SLICE_BYTES,
    )


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", make_valid_utf8("text").alias("text"))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer and its ``proven`` fast-path lookup. Its size depends only on the tokenizer file."""

    definition: str
    pre_tokenizer: PreTokenizer
    proven: pa.Array
    proven_ids: np.ndarray
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray

    @staticmethod
    def load(path: str | os.PathLike) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        tokenizer = Tokenizer.from_file(os.fspath(path))
        definition = tokenizer.to_str()
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_level_alphabet()
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        single_token_ids = {
            token_str.translate(byte_decoder).encode("latin-1"): token_id
            for token_str, token_id in vocab.items()
            if [token.id for token in tokenizer.model.tokenize(token_str)] == [token_id]
        } | special_tokens
        return Vocabulary(
            definition,
            PreTokenizer(special_tokens),
            pa.array(list(single_token_ids), pa.large_binary()),
            np.array(list(single_token_ids.values())),
            np.array([vocab[char] for char in alphabet], np.int32),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
        )

    def count(self, texts: Texts) -> np.ndarray:
        distinct, indices, offsets = self._distinct_pretokens(texts)
        return segment_sums(self._tokenize(distinct)[1][indices], offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        distinct, indices, offsets = self._distinct_pretokens(texts)
        ids, counts = self._tokenize(distinct)
        return ids[
            concat_ranges(distinct.offsets[indices], counts[indices])
        ], segment_sums(counts[indices], offsets)

    def _distinct_pretokens(self, texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's dictionary index, and per-text offsets into the indices."""
        pretokens = self.pre_tokenizer.split(texts)
        encoded = pretokens.to_arrow().dictionary_encode()
        offsets = np.searchsorted(pretokens.offsets, texts.offsets)
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy(), offsets

    def _tokenize(self, pretokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids, stored starting at each pre-token's byte offset, and the token count per pre-token."""
        ids = np.zeros(len(pretokens.data), np.int32)
        counts = np.ones(len(pretokens), np.int64)
        match_idx = (
            pc.index_in(pretokens.to_arrow(), value_set=self.proven)
            .fill_null(-1)
            .to_numpy()
        )
        ids[pretokens.offsets[:-1][match_idx >= 0]] = self.proven_ids[
            match_idx[match_idx >= 0]
        ]
        is_long = pretokens.sizes > _MAX_VECTORIZED_LENGTH
        self._merge_in_step(
            pretokens, np.flatnonzero((match_idx < 0) & ~is_long), ids, counts
        )
        self._merge_singly(
            pretokens, np.flatnonzero((match_idx < 0) & is_long), ids, counts
        )
        return ids, counts

    def _merge_in_step(
        self, pretokens: Texts, indices: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Run vectorized BPE: each pass merges every unfinished pre-token's lowest-rank pair, leftmost on ties."""
        sizes = pretokens.sizes[indices]
        symbols = self.byte_ids[
            pretokens.data[concat_ranges(pretokens.offsets[indices], sizes)]
        ]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(indices):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                2**32,
            )
            done = best_rank == _NO_MERGE
            done_positions = concat_ranges(offsets[:-1][done], sizes[done])
            ids[concat_ranges(pretokens.offsets[indices[done]], sizes[done])] = symbols[
                done_positions
            ]
            counts[indices[done]] = sizes[done]

            indices = indices[~done]
            sizes = sizes[~done] - 1
            pos = pos[~done]
            symbols[pos] = merged = self.merge_results[best_rank[~done]]
            ranks[pos - 1] = self._ranks(symbols[pos - 1], merged)
            ranks[pos] = self._ranks(merged, symbols.take(pos + 2, mode="clip"))
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_positions] = keep_mask[pos + 1] = False
            keep_positions = np.flatnonzero(keep_mask)
            symbols = symbols[keep_positions]
            ranks = ranks[keep_positions]

    def _merge_singly(
        self, pretokens: Texts, indices: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        if not len(indices):
            return
        model = Tokenizer.from_str(self.definition).model
        alphabet = _byte_level_alphabet()
        for index in indices:
            start, end = pretokens.offsets[index : index + 2]
            tokens = model.tokenize(
                pretokens.data[start:end]
                .tobytes()
                .decode("latin-1")
                .translate(alphabet)
            )
            ids[start : start + len(tokens)] = [token.id for token in tokens]
            counts[index] = len(tokens)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merge_pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _byte_level_alphabet() -> str:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest in order from U+0100."""
    substitutes = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    )


def _validate_byte_level_bpe(config: dict) -> None:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], splitter.get("type"), splitter.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
