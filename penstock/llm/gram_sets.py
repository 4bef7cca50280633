"""Task-local operations on word n-gram sets: MinHash LSH bands, Jaccard similarity and consensus sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from penstock.llm.arrays import (
    GOLDEN_RATIO_64,
    dense_rank_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64_mix,
)
from penstock.llm.texts import Texts

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class NgramSets:
    """The 64-bit n-gram fingerprints of a batch of texts, including duplicates, and the n-gram ``counts`` per text."""

    grams: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: Texts, ngram_size: int) -> NgramSets:
        """Fingerprint each text's n-grams. A text shorter than ``ngram_size`` words is padded to exactly one n-gram."""
        words = texts.words()
        lengths = np.maximum(words.counts, ngram_size)
        padded = np.insert(
            words.fingerprints, np.repeat(words.offsets[1:], lengths - words.counts), 0
        )
        ngrams = padded[: len(padded) - ngram_size + 1]
        for shift in range(1, ngram_size):
            ngrams = ngrams * GOLDEN_RATIO_64 + padded[shift : shift + len(ngrams)]
        counts = lengths - ngram_size + 1
        return NgramSets(
            splitmix64_mix(
                ngrams[concat_ranges(sizes_to_offsets(lengths)[:-1], counts)]
            ),
            counts,
        )

    def band_hashes(self, bands: int, rows: int) -> np.ndarray:
        """Return one hash per text and LSH band, combining the band index with its ``rows`` MinHash values."""
        values = (self.grams >> np.uint64(32)).astype(np.uint32)
        starts = sizes_to_offsets(self.counts)[:-1]
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = (
            splitmix64_mix(
                np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        signature = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        hashes = np.arange(1, bands + 1, dtype=np.uint64)
        for row in range(rows):
            hashes = splitmix64_mix(hashes * GOLDEN_RATIO_64 + signature[:, row::rows])
        return hashes.view(np.int64)

    def jaccards(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities between the texts indexed by ``left`` and ``right``.

        Intersection sizes are products of the binary incidence matrix (texts by shared n-grams), in column chunks.
        """
        ngrams, text_ids = self.cells()
        set_sizes = np.bincount(text_ids)
        doc_freqs = np.diff(run_offsets(ngrams))
        text_ids = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
        column_ids = segment_ids(doc_freqs[doc_freqs > 1])

        intersections = np.zeros((len(left), len(right)))
        num_columns = np.count_nonzero(doc_freqs > 1)
        for start in range(0, num_columns, _MATRIX_COLUMNS):
            chunk = slice(
                *np.searchsorted(column_ids, [start, start + _MATRIX_COLUMNS])
            )
            incidence = np.zeros(
                (len(set_sizes), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
            )
            incidence[text_ids[chunk], column_ids[chunk] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (
            set_sizes[left, None] + set_sizes[right] - intersections
        )

    def centre(self) -> np.ndarray:
        """Return the consensus set: the n-grams that occur in more than half of the texts."""
        ngrams, doc_freqs = np.unique(self.cells()[0], return_counts=True)
        return ngrams[2 * doc_freqs > len(self.counts)]

    def jaccards_with(self, reference_ngrams: np.ndarray) -> np.ndarray:
        """Return each text's exact Jaccard similarity to ``reference_ngrams``, which must be distinct."""
        ngrams, text_ids = self.cells()
        intersections = np.bincount(text_ids, np.isin(ngrams, reference_ngrams))
        return intersections / (
            np.bincount(text_ids) + len(reference_ngrams) - intersections
        )

    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (n-gram, text index) pairs as two arrays, sorted by n-gram."""
        ranks = dense_rank_hashes(self.grams)
        ngram_by_rank = np.empty_like(self.grams)
        ngram_by_rank[ranks] = self.grams
        pair_keys = np.sort(ranks * len(self.counts) + segment_ids(self.counts))
        pair_ranks, text_ids = np.divmod(
            pair_keys[run_offsets(pair_keys)[:-1]], len(self.counts)
        )
        return ngram_by_rank[pair_ranks], text_ids
