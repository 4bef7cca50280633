"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

The model holds every n-gram of the training texts, unpruned, so it grows with the corpus and is never collected
on one node. Its counts are sharded. Each block of documents fetches the counts for its own n-grams,
compiles them into states, arcs and failure arcs, and scores its tokens in a single left-to-right pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from penstock.llm.arrays import (
    GOLDEN_RATIO_64,
    dense_rank_hashes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
)
from penstock.llm.blocks import Blocks
from penstock.llm.texts import Texts
from penstock.schemas import DOUBLE, LONG, schema_of

_END_TOKEN = np.uint64(0)
_LANE_TOKENS = 48
_SCORES_SCHEMA = schema_of(
    n_tokens=LONG, n_known=LONG, train_tokens=LONG, base_score=DOUBLE, score=DOUBLE
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    Unigrams use additive smoothing: (count + ``added``) / (N + ``added`` * (V + 1)), for N training tokens, a
    vocabulary of size V and one out-of-vocabulary token. A word seen c times after a history seen h times has
    probability (c + s * p) / (h + s), where p is its probability given the history without its oldest word. The
    backoff mass s = ``reserve`` * h ** ``growth`` models the growth in the number of distinct continuations.
    """

    added: float = 0.1
    reserve: float = 8.0
    growth: float = 0.75

    def reserved(self, history_counts: np.ndarray) -> np.ndarray:
        return self.reserve * history_counts**self.growth


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Train an n-gram model of the given ``order`` on all rows that are not ``held_out``, and score every row.

    Tokens are the ASCII-lowercased words followed by one end token, and are identified by 64-bit
    fingerprints. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under the unigram (``base_score``) and full (``score``) models.

    A null or empty text is just the end token. A null ``held_out`` is treated as false. Duplicate
    rows are each counted and scored, IDs are only passed through, and other columns are ignored. Texts are
    never truncated. Without training rows, all tokens are out of vocabulary and both scores are 0.
    """
    if order < 1:
        raise ValueError(f"the order must be positive, got {order}")
    input_df = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    blocks = Blocks(input_df, block_bytes)
    train_tokens, vocab_size = blocks.count_distinct(
        _training_words, shard_bytes=8 * block_bytes
    )
    unigram_total = train_tokens + smoothing.added * (vocab_size + 1)

    def extract_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens.of(block)
        return tokens.grams(order), tokens.learned & tokens.has_room_for(order)

    def score_block(block: pa.Table, counts: np.ndarray) -> pa.Table:
        tokens = Tokens.of(block)
        ngram_ids = dense_rank_hashes(tokens.grams(order))
        automaton = BackoffAutomaton.compile(
            ngram_ids, counts, unigram_total, smoothing
        )
        word_counts = counts[ngram_ids[0]]
        scores = [
            np.diff(tokens.offsets),
            segment_sums(word_counts > 0, tokens.offsets),
            np.full(len(block), train_tokens),
            segment_sums(
                np.log10((word_counts + smoothing.added) / unigram_total),
                tokens.offsets,
            ),
            segment_sums(automaton.traverse(ngram_ids[0]), tokens.offsets),
        ]
        return pa.table(
            [block["doc_id"], block["held_out"], *scores],
            names=["doc_id", "held_out", *_SCORES_SCHEMA.names],
        )

    counts_df = blocks.count(extract_ngrams, shard_bytes=block_bytes)
    return blocks.map(
        score_block, StructType([*input_df.schema[:2], *_SCORES_SCHEMA]), counts_df
    )


def _training_words(block: pa.Table) -> np.ndarray:
    tokens = Tokens.of(block)
    return tokens.words[tokens.learned]


@dataclass(frozen=True)
class Tokens:
    """A block's tokens as a circular sequence: each text's end token is also the next text's start token."""

    words: np.ndarray
    offsets: np.ndarray
    learned: np.ndarray

    @staticmethod
    def of(block: pa.Table) -> Tokens:
        words = Texts.of(block["text"]).lower().words()
        sizes = words.counts + 1
        is_training = np.repeat(~block["held_out"].to_numpy(), sizes)
        return Tokens(
            np.insert(words.fingerprints, words.offsets[1:], _END_TOKEN),
            sizes_to_offsets(sizes),
            is_training,
        )

    def grams(self, order: int) -> np.ndarray:
        """Return n-gram fingerprints, where row k holds the (k + 1)-gram ending at each position."""
        ngrams = [self.words]
        while len(ngrams) < order:
            ngrams.append(
                splitmix64_mix(
                    (np.roll(ngrams[-1], 1) + np.uint64(1)) * GOLDEN_RATIO_64
                    + self.words
                )
            )
        return np.stack(ngrams)

    def has_room_for(self, order: int) -> np.ndarray:
        """Return a mask of the ``grams`` that start no earlier than the end token preceding their text."""
        return concat_ranges(1, np.diff(self.offsets)) >= np.arange(order)[:, None]


@dataclass(frozen=True)
class BackoffAutomaton:
    """A weighted automaton with one state per training history, indexed by n-gram ID, and the root state last.

    Each training n-gram is an arc from its history, labelled with its last word. If a state has no arc for
    a word, its failure arc backs off by dropping the oldest word. The root (the empty history) has an arc for
    every word, so backoff ends there. Weights are log10 probabilities.
    """

    order: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @staticmethod
    def compile(
        ngram_ids: np.ndarray,
        counts: np.ndarray,
        unigram_total: float,
        smoothing: Smoothing,
    ) -> BackoffAutomaton:
        """Build the part of the model reachable from a block's ``ngram_ids``, given their ``counts``."""
        order = len(ngram_ids)
        root = len(counts)
        end_token_id = ngram_ids[0, -1]
        probability = np.zeros(root)
        target = np.full(root, root)
        mass_by_state = np.zeros(root)
        failure_weight = np.zeros(root)
        failure_target = np.full(root, root)

        unigrams = ngram_ids[0][_mark_one_occurrence(ngram_ids[0], root)]
        probability[unigrams] = (counts[unigrams] + smoothing.added) / unigram_total
        arcs = [unigrams]
        keys = [root * root + unigrams]
        states = unigrams[counts[unigrams] > 0]
        for depth in range(1, order):
            target[states], history_counts = states, counts[states]
            mass_by_state[states] = backoff_mass = smoothing.reserved(history_counts)
            failure_weight[states] = np.log10(
                backoff_mass / (history_counts + backoff_mass)
            )

            positions = np.flatnonzero(
                _mark_one_occurrence(ngram_ids[depth], root)
                & (counts > 0)[ngram_ids[depth]]
            )
            observed = ngram_ids[depth][positions]
            word = ngram_ids[0][positions]
            history = ngram_ids[depth - 1][positions - 1]
            suffix = ngram_ids[depth - 1][positions]
            backoff_mass = mass_by_state[history]
            probability[observed] = (
                counts[observed] + backoff_mass * probability[suffix]
            ) / (counts[history] + backoff_mass)
            target[observed], failure_target[observed] = target[suffix], suffix
            arcs.append(observed)
            keys.append(history * root + word)
            states = observed[word != end_token_id]

        arcs = np.concatenate(arcs)
        index = pd.Index(np.concatenate(keys))
        return BackoffAutomaton(
            order,
            index,
            np.log10(probability[arcs]),
            target[arcs],
            failure_weight,
            failure_target,
        )

    @property
    def root(self) -> int:
        return len(self.failure_target)

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Traverse a circular sequence of words from left to right and return each word's log10 probability.

        The sequence is split into lanes that advance in lockstep. A state depends on fewer than ``order`` words, so
        after warming up on the preceding ``order - 1`` words, a lane is in the same state as a sequential traversal.
        """
        lane_starts = np.arange(0, len(words), _LANE_TOKENS)
        states = np.full(len(lane_starts), self.root)
        weights = []
        for step in range(1 - self.order, _LANE_TOKENS):
            weights.append(
                self.advance(states, words.take(lane_starts + step, mode="wrap"))
            )
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(words)]

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Transition each of ``states`` on its word, in place, and return the summed weights of the arcs taken."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] * self.root + words[pending])
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self.arc_weight[matched_arcs]
            states[matched] = self.arc_target[matched_arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights


def _mark_one_occurrence(ids: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return a mask selecting exactly one occurrence of each ID. All IDs must be less than ``upper_bound``."""
    positions = np.arange(len(ids), dtype=np.int32)
    position_by_id = np.empty(upper_bound, np.int32)
    position_by_id[ids] = positions
    return position_by_id[ids] == positions
