"""Utilities for fitting small classifiers on size-limited samples."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically, ordering by the hash of ``keys``."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(max_rows)


def bounded_sample_large(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Take a ``bounded_sample`` from a table of any size. ``key`` must be unique.

    Prefilters to a hash range expected to contain about twice ``max_rows`` rows before sorting.
    Otherwise every task would send its own ``max_rows`` rows to the task that selects the sample.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return bounded_sample(
        df.filter(F.xxhash64(key) / 2.0**64 + 0.5 <= fraction), max_rows, key
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def minimize(
    loss: Objective,
    n_weights: int,
    penalty: float | np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Find the weights minimising a convex ``loss`` plus ``penalty * weight ** 2 / 2`` with L-BFGS.

    ``loss`` returns its value and gradient. Iteration stops when a step improves the objective by
    no more than ``tolerance`` times its value.
    """

    def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return value + np.sum(penalty * weights**2) / 2, gradient + penalty * weights

    weights, history = np.zeros(n_weights), deque(maxlen=8)
    value, gradient = regularised_loss(weights)
    while gradient.any():
        step = -_lbfgs_direction(gradient, history)
        while (trial := regularised_loss(weights + step))[0] > value + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        if _dot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        weights, improvement, (value, gradient) = (
            weights + step,
            value - trial[0],
            trial,
        )
        if improvement <= tolerance * abs(value):
            break
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimate, using the two-loop recursion."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Return the inner product. Unlike ``@``, the result does not depend on the thread count."""
    return np.einsum("i,i", a, b)
