"""Shared training utilities for the small models: bounded sampling, an optimiser and activation functions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

Weights = dict[str, np.ndarray]

_HASH_RANGE = 2**52


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudo-random value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows from across ``df`` by hashing ``keys``."""
    candidates = df.filter(hash_to_uniform(*keys) * df.count() < 2 * max_rows)
    return (
        candidates.distinct()
        .orderBy(hash_to_uniform(*keys), *df.columns)
        .limit(max_rows)
    )


def minimize_with_adam(
    weights: Weights, grad_fn: Callable[[Weights], Weights], num_steps: int, rate: float
) -> Weights:
    """Minimise a loss with Adam (Kingma and Ba, 2015), decaying the learning ``rate`` linearly to zero."""
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in grad_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def random_matrix(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    """Initialise a weight matrix that preserves input variance (LeCun normal)."""
    return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
