"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated attention
network assigns it a weight, and the weighted mean of the encodings is scored. The model can therefore
learn that one bad passage makes a document low quality without needing passage-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import BinaryType

from penstock.llm.arrays import (
    GOLDEN_RATIO_64,
    dense_rank_hashes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
)
from penstock.llm.texts import Texts, Words, map_texts
from penstock.llm.training import (
    Weights,
    bounded_sample,
    minimize_with_adam,
    random_matrix,
    sigmoid,
)
from penstock.schemas import DOUBLE, LONG, schema_of

_PASSAGE_WORDS = 64
_WORD_BUCKETS = 128
_PHRASE_WORDS = 4
_FEATURE_DIM = 256 + _WORD_BUCKETS + 4
_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BATCH_DOCUMENTS = 64
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, passage count and the index of the first passage with the highest attention."""
        bags = _PassageBags.of(texts)
        activations = _forward(self.weights, bags)
        attention_order = np.lexsort([-activations.attention, segment_ids(bags.sizes)])
        return (
            activations.score.astype(np.float64),
            bags.sizes,
            attention_order[bags.offsets[:-1]] - bags.offsets[:-1],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_passages: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``quality`` (0 or 1) in ``labels`` from ``text`` in ``docs``, joined on ``doc_id``.

    Training uses at most ``max_documents`` labelled documents and ``max_passages`` evenly spaced passages from
    each. Null or invalid labels and labels with no matching document are dropped, and rows are deduplicated.
    If no labels remain, the model scores everything 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        max_documents,
        "doc_id",
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    encoded = map_texts(
        labelled,
        ["doc_id", "quality"],
        lambda texts: [_PassageBags.of(texts).thinned(max_passages).to_arrow()],
        schema_of(bag=BinaryType()),
    )
    examples = encoded.orderBy(*encoded.columns).limit(max_documents).toArrow()
    bags = _PassageBags.from_arrow(examples["bag"])
    targets = examples["quality"].to_numpy().astype(np.float32)
    rng = np.random.default_rng(seed)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(targets), size=_BATCH_DOCUMENTS)
        gradients = _compute_gradients(weights, bags.take(batch), targets[batch])
        return {
            name: gradient + _WEIGHT_DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return QualityModel(
        minimize_with_adam(
            _init_weights(rng),
            compute_batch_gradients,
            steps if len(targets) else 0,
            rate=0.02,
        )
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its label is 1, based only on ``text``.

    All ``n_passages`` passages contribute to the score. ``top_passage`` is the 0-based index of the first with the
    highest attention. A null or empty text is treated as one empty passage. Duplicate rows are scored separately.
    """
    return map_texts(
        docs,
        ["doc_id"],
        model.score,
        schema_of(score=DOUBLE, n_passages=LONG, top_passage=LONG),
    )


@dataclass(frozen=True)
class _PassageBags:
    """One row of ``features`` per passage, with ``offsets`` delimiting each document's rows. No bag is empty."""

    features: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: Texts) -> _PassageBags:
        """Split texts evenly into passages of at most 64 words and extract byte, word and repetition features."""
        words = texts.lower().words()
        sizes = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
        offsets = sizes_to_offsets(sizes)
        bag_idx = segment_ids(sizes)
        first_words = (
            words.offsets[bag_idx]
            + concat_ranges(0, sizes) * words.counts[bag_idx] // sizes[bag_idx]
        )
        word_offsets = np.append(first_words, len(words.starts))
        byte_offsets = np.append(words.starts, len(texts.data))[word_offsets]
        byte_offsets[offsets] = texts.offsets

        word_counts = np.diff(word_offsets)
        inv_word_counts = 1 / np.maximum(word_counts, 1)
        features = [
            _sqrt_frequencies(texts.data, np.diff(byte_offsets), 256),
            _sqrt_frequencies(
                (words.fingerprints % np.uint64(_WORD_BUCKETS)).astype(np.int64),
                word_counts,
                _WORD_BUCKETS,
            ),
            word_counts / _PASSAGE_WORDS,
            np.log1p(segment_sums(words.sizes, word_offsets) * inv_word_counts) / 4,
            segment_sums(
                _is_repeated(words.fingerprints, segment_ids(word_counts)), word_offsets
            )
            * inv_word_counts,
            segment_sums(_ends_repeated_phrase(words), word_offsets) * inv_word_counts,
        ]
        return _PassageBags(
            np.column_stack(
                [feature.astype(np.float32, copy=False) for feature in features]
            ),
            offsets,
        )

    @staticmethod
    def from_arrow(column: pa.ChunkedArray) -> _PassageBags:
        raw = Texts.of(column)
        return _PassageBags(
            raw.data.view("<f2").reshape(-1, _FEATURE_DIM),
            raw.offsets // (2 * _FEATURE_DIM),
        )

    def to_arrow(self) -> pa.BinaryArray:
        raw = Texts(
            self.features.astype("<f2").ravel().view(np.uint8),
            self.offsets * 2 * _FEATURE_DIM,
        )
        return raw.to_arrow().cast(pa.binary())

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> _PassageBags:
        sizes = self.sizes[indices]
        return _PassageBags(
            self.features[concat_ranges(self.offsets[indices], sizes)].astype(
                np.float32
            ),
            sizes_to_offsets(sizes),
        )

    def thinned(self, max_passages: int) -> _PassageBags:
        sizes = np.minimum(self.sizes, max_passages)
        bag_idx = segment_ids(sizes)
        sample_idx = (
            self.offsets[bag_idx]
            + concat_ranges(0, sizes) * self.sizes[bag_idx] // sizes[bag_idx]
        )
        return _PassageBags(self.features[sample_idx], sizes_to_offsets(sizes))


def _sqrt_frequencies(
    symbols: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square root of each symbol's relative frequency per passage, giving vectors with unit L2 norm."""
    counts = np.bincount(
        np.repeat(np.arange(len(sizes)) * n_bins, sizes) + symbols,
        minlength=len(sizes) * n_bins,
    )
    return np.sqrt(
        counts.reshape(-1, n_bins).astype(np.float32)
        / np.maximum(sizes, 1).astype(np.float32)[:, None]
    )


def _is_repeated(fingerprints: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the fingerprints that occur more than once within their group."""
    ranks = dense_rank_hashes(
        fingerprints + group_ids.astype(np.uint64) * GOLDEN_RATIO_64
    )
    return np.bincount(ranks)[ranks] > 1


def _ends_repeated_phrase(words: Words) -> np.ndarray:
    phrase_hashes = words.fingerprints
    is_first = concat_ranges(0, words.counts) == 0
    for _ in range(1, _PHRASE_WORDS):
        phrase_hashes = splitmix64_mix(
            np.roll(phrase_hashes, 1) * ~is_first * GOLDEN_RATIO_64 + words.fingerprints
        )
    return _is_repeated(phrase_hashes, segment_ids(words.counts))


@dataclass(frozen=True)
class _Activations:
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _init_weights(rng: np.random.Generator) -> Weights:
    return {
        "encoder": random_matrix(rng, _FEATURE_DIM, _ENCODING_DIM),
        "encoder_bias": np.zeros(_ENCODING_DIM),
        "content": random_matrix(rng, _ENCODING_DIM, _ATTENTION_DIM),
        "gate": random_matrix(rng, _ENCODING_DIM, _ATTENTION_DIM),
        "attention": random_matrix(rng, _ATTENTION_DIM, 1)[:, 0],
        "output": np.zeros(_ENCODING_DIM),
        "output_bias": np.zeros(1),
    }


def _forward(weights: Weights, bags: _PassageBags) -> _Activations:
    bag_idx = segment_ids(bags.sizes)
    encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bags.offsets[:-1])[bag_idx]
    )
    attention = exp_logits / segment_sums(exp_logits, bags.offsets)[bag_idx]
    pooled = segment_sums(attention[:, None] * encoded, bags.offsets)
    score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(encoded, content, gate, attention, pooled, score)


def _compute_gradients(
    weights: Weights, bags: _PassageBags, targets: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy loss over documents with respect to the weights."""
    activations = _forward(weights, bags)
    bag_idx = segment_ids(bags.sizes)
    grad_output = (activations.score - targets) / len(targets)
    grad_pooled = np.outer(grad_output, weights["output"])[bag_idx]
    grad_attn_logits = activations.attention * (
        (activations.encoded - activations.pooled[bag_idx]) * grad_pooled
    ).sum(axis=1)
    grad_gated = np.outer(grad_attn_logits, weights["attention"])
    grad_content = grad_gated * activations.gate * (1 - activations.content**2)
    grad_gate = (
        grad_gated * activations.content * activations.gate * (1 - activations.gate)
    )
    grad_encoded = (
        activations.attention[:, None] * grad_pooled
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoder = grad_encoded * (1 - activations.encoded**2)
    return {
        "encoder": bags.features.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": activations.encoded.T @ grad_content,
        "gate": activations.encoded.T @ grad_gate,
        "attention": grad_attn_logits @ (activations.content * activations.gate),
        "output": grad_output @ activations.pooled,
        "output_bias": grad_output.sum(keepdims=True),
    }
