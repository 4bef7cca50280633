"""Vectorised pre-tokenisation for byte-level BPE.

A pre-token is a run of letters, digits or other symbols, each with one optional leading space; a
run of whitespace; or an English contraction. BPE merges never cross pre-token boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from penstock.llm.arrays import concat_ranges
from penstock.llm.texts import Texts

_LETTER, _DIGIT, _MARK, _SPACE = range(4)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _MARK: "!"}

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits valid UTF-8 into pre-tokens. Each special token is its own pre-token wherever it appears."""

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._kinds: dict[int, int] = {}
        self._byte_kinds = np.array(
            [self._kind(code_point) for code_point in range(128)] + [_MARK] * 128,
            np.uint8,
        )

    def split(self, texts: Texts) -> Texts:
        """Return the same byte buffer with offsets at every pre-token boundary."""
        data = texts.data
        char_classes = self._kinds_of(texts.data)
        special_starts, special_ends = self._find_special(texts)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[
            np.concatenate([texts.offsets, special_starts, special_ends])
        ] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
        _detach_last_white_space(
            data, char_classes == _SPACE, hard_boundaries, boundaries
        )
        _split_contractions(data, hard_boundaries, boundaries)
        boundaries[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return Texts(data, np.flatnonzero(boundaries))

    def _find_special(self, texts: Texts) -> np.ndarray:
        spans, data = [], memoryview(texts.data)
        if self._special and self._special.search(data):
            bounds = pairwise(texts.offsets.tolist())
            spans = [
                match.span()
                for start, end in bounds
                for match in self._special.finditer(data, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = self._byte_kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        characters = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points, inverse = np.unique(characters, return_inverse=True)
        class_lookup = np.array(
            [self._kind(code_point) for code_point in code_points.tolist()], np.uint8
        )
        char_classes[non_ascii] = class_lookup[inverse][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point by probing the tokenizer library, so the result matches its Unicode version."""
        if code_point not in self._kinds:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds[code_point]


def _detach_last_white_space(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    hard_boundaries: np.ndarray,
    boundaries: np.ndarray,
) -> None:
    """Split off the last whitespace character before other text; a plain space becomes that text's prefix."""
    last_idx = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    boundaries[last_idx[data[last_idx] == 0x20] + 1] = False
    while (is_continuation := (data[last_idx] & 0xC0) == 0x80).any():
        last_idx -= is_continuation
    boundaries[last_idx] = True


def _split_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
