from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from penstock.llm.training import Weights


def assert_gradients(
    loss_fn: Callable[[Weights], float], weights: Weights, gradients: Weights
) -> None:
    """Check each weight array's gradient against a central finite difference along a random direction."""
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        step = 1e-7 * np.random.default_rng(1).normal(size=value.shape)
        loss_delta = loss_fn({**weights, name: value + step}) - loss_fn(
            {**weights, name: value - step}
        )
        assert loss_delta != 0 and loss_delta == pytest.approx(
            2 * (gradients[name] * step).sum(), rel=1e-3, abs=0
        ), name
