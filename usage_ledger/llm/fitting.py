"""Optimization helpers for fitting small models to a bounded sample."""

from collections.abc import Callable

import numpy as np

NUM_STEPS = 400
INITIAL_LEARNING_RATE = 0.3
MOMENTUM, SCALE_MEMORY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimize a convex loss subject to ``lower_bounds``, using Adam with linear learning rate decay."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, NUM_STEPS + 1):
        gradient = gradient_fn(weights)
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MEMORY) * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - INITIAL_LEARNING_RATE * (1 - step / NUM_STEPS) * update,
            lower_bounds,
        )
    return weights
