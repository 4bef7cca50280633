"""Language identification with a byte-level convolutional neural network.

The network embeds a fixed-length window of bytes, applies convolutional filters of several widths, max-pools
each filter's activations, and predicts the language with a softmax layer. It is trained on a bounded
sample and has a few thousand weights; tasks apply it to every window of every text.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    substring,
    when,
)

from penstock.llm.arrays import split_ranges, segment_sums
from penstock.llm.texts import (
    Texts,
    map_texts,
    row_struct_without_text,
    text_or_empty,
    with_text_restored,
)
from penstock.llm.training import (
    Weights,
    minimize_with_adam,
    hash_to_uniform,
    random_matrix,
    softmax,
)
from penstock.schemas import DOUBLE, TEXT, schema_of

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_EXCERPT_BYTES = 4 * _WINDOW_BYTES
_WIDTHS = (2, 3, 5)
_FILTERS = 24
_CHANNELS = 8
_PADDING = 256
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights

    def predict(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability, a byte-weighted average over all windows."""
        data = texts.lower().data
        text_ids, starts, sizes = split_ranges(
            texts.offsets[:-1], texts.sizes, _WINDOW_BYTES
        )
        weighted_probs = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            feature_maps = _convolve(
                self.weights, _build_windows(data, starts[batch], sizes[batch])
            )
            weighted_probs[batch] = (
                _classify(self.weights, _max_pool(self.weights, feature_maps))
                * sizes[batch, None]
            )
        totals = segment_sums(
            weighted_probs, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )
        scores = totals.max(axis=1) / np.maximum(texts.sizes, 1)
        return pa.array(self.languages).take(totals.argmax(axis=1)), np.minimum(
            scores, 1.0
        )


def train_language_model(
    docs: DataFrame, max_examples: int = 20_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, on 512-byte excerpts of at most ``max_examples`` documents.

    The sample is stratified equally by language, selected by text hash and deduplicated. Rows without a
    language label or without a letter are excluded; if none remain, the model always predicts ``und``.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    examples = _sample_excerpts(labelled_df, max_examples)
    class_names, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    if not len(labels):
        log.warning(
            "no text has both a language and a letter, so no language can be identified"
        )
    languages = tuple(class_names) or (UNDETERMINED,)
    excerpts = Texts.of(examples["excerpt"]).lower()
    rng = np.random.default_rng(seed)
    lengths = excerpts.sizes

    def compute_batch_gradients(weights: Weights) -> Weights:
        indices = rng.integers(len(labels), size=_BATCH_WINDOWS)
        # Truncate half of the windows to mimic the partial window at the end of a text.
        sizes = rng.integers(4, 2 * _WINDOW_BYTES, len(indices)).clip(
            max=np.minimum(lengths[indices], _WINDOW_BYTES)
        )
        starts = excerpts.offsets[indices] + rng.integers(lengths[indices] - sizes + 1)
        return _compute_gradients(
            weights, _build_windows(excerpts.data, starts, sizes), labels[indices]
        )

    weights = minimize_with_adam(
        _init_weights(rng, len(languages)),
        compute_batch_gradients,
        steps if len(labels) else 0,
        rate=0.02,
    )
    return LanguageModel(languages, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang_pred`` and its ``score`` (0 to 1) per row, predicted from ``text`` alone.

    A text that is null, empty or without a letter gets ``und`` with score 0. Texts are never truncated,
    duplicate rows each get a prediction, and ties go to the language that sorts first.
    """
    prediction_schema = schema_of(lang_pred=TEXT, score=DOUBLE)
    predictions_df = map_texts(
        docs,
        [*passthrough_cols, _has_letter().alias("has_letter")],
        model.predict,
        prediction_schema,
    )
    is_known = col("has_letter") & (col("lang_pred") != UNDETERMINED)
    output_cols = {
        "lang_pred": when(is_known, col("lang_pred")).otherwise(UNDETERMINED),
        "score": when(is_known, col("score")).otherwise(0.0),
    }
    return predictions_df.withColumns(output_cols).drop("has_letter")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: all the model's languages) with at least ``min_score``.

    Columns are unchanged. Rows whose text is null or has no letter are always dropped.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predictions_df = identify_languages(
        docs, model, [row_struct_without_text(), "text"]
    )
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return with_text_restored(predictions_df.filter(is_accepted), col("text"))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(labelled_df: DataFrame, max_examples: int) -> pa.Table:
    lang_counts = labelled_df.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"{max_examples} examples cannot cover more than {max_examples} languages"
        )
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string,long>")
    # Approximate rank of each row in a random ordering within its language.
    approx_rank = hash_to_uniform("text") * count_by_lang[col("lang")]
    max_offset = greatest(octet_length("text") - _EXCERPT_BYTES, lit(0))
    start = (hash_to_uniform("text", lit("start")) * (max_offset + 1)).cast("int") + 1
    excerpt = substring(col("text").cast("binary"), start, _EXCERPT_BYTES)
    sampled_df = labelled_df.filter(
        (approx_rank * len(lang_counts) < max_examples) & _has_letter()
    )
    excerpts_df = sampled_df.select(
        approx_rank.alias("place"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return excerpts_df.orderBy(*excerpts_df.columns).limit(max_examples).toArrow()


def _init_weights(rng: np.random.Generator, num_languages: int) -> Weights:
    num_features = len(_WIDTHS) * _FILTERS
    return {
        "embedding": rng.normal(0, 0.3, (_PADDING + 1, _CHANNELS)),
        **{
            f"filters_{width}": random_matrix(rng, width * _CHANNELS, _FILTERS)
            for width in _WIDTHS
        },
        "filter_bias": np.zeros(num_features),
        "output": random_matrix(rng, num_features, num_languages),
        "output_bias": np.zeros(num_languages),
    }


def _build_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return one row of byte token IDs per window, padded so that the widest filter also fits at the last byte."""
    positions = np.arange(_WINDOW_BYTES + max(_WIDTHS) - 1)
    token_ids = data.take(starts[:, None] + positions, mode="clip").astype(np.intp)
    token_ids[positions >= sizes[:, None]] = _PADDING
    return token_ids


def _convolve(weights: Weights, windows: np.ndarray) -> list[np.ndarray]:
    """Return a feature map of shape (position, window, filter) for each filter width."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    patch_size = max(_WIDTHS) * _CHANNELS
    patches = (
        sliding_window_view(embedded, patch_size, axis=1)[:, ::_CHANNELS]
        .swapaxes(0, 1)
        .reshape(-1, patch_size)
    )
    shape = (_WINDOW_BYTES, len(windows), _FILTERS)
    return [
        (patches[:, : width * _CHANNELS] @ weights[f"filters_{width}"]).reshape(shape)
        for width in _WIDTHS
    ]


def _max_pool(weights: Weights, feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.maximum(
        np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        + weights["filter_bias"],
        0,
    )


def _classify(weights: Weights, features: np.ndarray) -> np.ndarray:
    return softmax(features @ weights["output"] + weights["output_bias"])


def _compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss. Max pooling passes gradients only to the bytes at a filter's argmax."""
    feature_maps = _convolve(weights, windows)
    features = _max_pool(weights, feature_maps)
    rows = np.arange(len(windows))
    grad_logits = _classify(weights, features)
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    grad_features = (grad_logits @ weights["output"].T) * (features > 0)
    gradients = {
        "output": features.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
        "filter_bias": grad_features.sum(axis=0),
    }

    grad_embedding = np.zeros(weights["embedding"].size)
    for width, feature_map, grad_pooled in zip(
        _WIDTHS, feature_maps, np.hsplit(grad_features, len(_WIDTHS))
    ):
        token_ids = windows[
            rows[:, None, None],
            feature_map.argmax(axis=0)[:, :, None] + np.arange(width),
        ]
        flat_indices = (
            token_ids[..., None] * _CHANNELS + np.arange(_CHANNELS)
        ).reshape(len(windows), _FILTERS, -1)
        gradients[f"filters_{width}"] = np.einsum(
            "wf,wfc->cf", grad_pooled, weights["embedding"].take(flat_indices)
        )
        grad_patches = grad_pooled[:, :, None] * weights[f"filters_{width}"].T
        grad_embedding += np.bincount(
            flat_indices.ravel(), grad_patches.ravel(), len(grad_embedding)
        )
    return {
        **gradients,
        "embedding": grad_embedding.reshape(weights["embedding"].shape),
    }
