"""Prefix filtering on rare word n-grams, to separate near duplicates from texts that only share boilerplate.

Two sets with Jaccard similarity of at least t share at least a fraction t of their n-grams. Under a global
ordering, their first common n-gram is therefore within the first 1 - t of both (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006). Sorting rarest first pushes boilerplate out of that prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from penstock.llm.arrays import dense_rank_hashes, sizes_to_offsets, concat_ranges
from penstock.llm.blocks import Blocks
from penstock.llm.gram_sets import NgramSets
from penstock.llm.texts import Texts
from penstock.schemas import LONG, schema_of

_RARE_NGRAMS_SCHEMA = schema_of(node=LONG, gram=LONG)


def find_rarest_ngrams(
    nodes: DataFrame, ngram_size: int, threshold: float, block_bytes: int = 2 * 1024**2
) -> DataFrame:
    """Return (``node``, ``gram``) rows such that nodes whose ``text`` similarity reaches ``threshold`` share a gram.

    N-grams of ``ngram_size`` words are counted over the full texts of all ``nodes``. Those found in only one text
    cannot match in a join and are dropped, so a text with enough unique content produces no rows.
    """

    def extract_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return NgramSets.of(Texts.of(block["text"]), ngram_size).cells()

    def get_count_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngrams, _ = extract_ngrams(block)
        return ngrams, np.ones(len(ngrams), bool)

    def select_rarest(block: pa.Table, counts: np.ndarray) -> pa.Table:
        ngrams, text_idx = extract_ngrams(block)
        doc_freqs = counts[dense_rank_hashes(ngrams)]
        sizes = np.bincount(text_idx)
        min_overlap = np.maximum((threshold * sizes).astype(np.int64), 1)
        selected = np.lexsort((ngrams, doc_freqs, text_idx))[
            concat_ranges(sizes_to_offsets(sizes)[:-1], sizes - min_overlap + 1)
        ]
        selected = selected[doc_freqs[selected] > 1]
        return pa.table(
            [block["node"].take(text_idx[selected]), ngrams[selected].view(np.int64)],
            names=_RARE_NGRAMS_SCHEMA.names,
        )

    blocks = Blocks(nodes.select("node", "text"), block_bytes)
    return blocks.map(
        select_rarest,
        _RARE_NGRAMS_SCHEMA,
        blocks.count(get_count_keys, shard_bytes=4 * block_bytes),
    )
