"""Exact Shapley values of a forest's features, against one baseline row (Lundberg et al., 2020).

Each leaf defines an interval for every feature on its path. A hybrid of a row and the baseline
reaches the leaf only if it uses the row's value for every feature where the baseline is out of
bounds (required features), and for none where the row is out of bounds (blocking features). The
fraction of permutations in which a given feature changes that outcome has a closed form.
"""

import math
from collections.abc import Iterator

import numpy as np

from wordwing.llm.boosting import Forest


def shapley_values(
    forest: Forest, rows: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Return per-feature contributions that sum to each row's log odds minus those of ``baseline``."""
    values = np.zeros(rows.shape)
    for leaf_value, features, low, high in _leaf_bounds(forest):
        in_bounds = (rows[:, features] > low) & (rows[:, features] <= high)
        required = (baseline[features] <= low) | (baseline[features] > high)
        n_required, n_blocking = int(required.sum()), (~in_bounds).sum(
            axis=1, keepdims=True
        )
        n_orderings = np.array(
            [math.comb(n_required + n, n) for n in range(len(features) + 1)]
        )
        weighted_value = (
            leaf_value
            * in_bounds[:, required].all(axis=1, keepdims=True)
            / n_orderings[n_blocking]
        )
        feature_weights = required / max(n_required, 1) - ~in_bounds / np.maximum(
            n_blocking, 1
        )
        values[:, features] += weighted_value * feature_weights
    return values


def _leaf_bounds(
    forest: Forest,
) -> Iterator[tuple[float, list[int], np.ndarray, np.ndarray]]:
    """Yield each non-zero leaf's value, the features on its path and their ``(low, high]`` bounds."""
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        for leaf_index in np.flatnonzero(leaves):
            node, bounds = leaf_index + len(features), {}
            while node:
                node, is_right_child = divmod(node - 1, 2)
                feature = features[node]
                threshold = thresholds[node]
                low, high = bounds.get(feature, (-np.inf, np.inf))
                bounds[feature] = (
                    (max(low, threshold), high)
                    if is_right_child
                    else (low, min(high, threshold))
                )
            yield leaves[leaf_index], list(bounds), *np.array(list(bounds.values())).T
