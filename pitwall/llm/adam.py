"""Adam optimiser (Kingma and Ba, 2015) for small models trained in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates weight arrays in place."""

    def __init__(self, params: Sequence[np.ndarray]):
        self._parts = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to each weight array."""
        self._steps += 1
        learning_rate *= np.sqrt(1 - _SQUARE_DECAY**self._steps) / (
            1 - _MEAN_DECAY**self._steps
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._parts, gradients
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
