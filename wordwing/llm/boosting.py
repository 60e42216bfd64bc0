"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Splits maximise the second-order gain of the logistic loss (Chen and Guestrin, 2016). Features are
quantile-binned once, so finding the best splits for a whole level takes one pass over the rows.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np

from wordwing.llm.fitting import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    ``penalty`` is the L2 regularisation on leaf values. A split must reduce the loss by more than
    ``min_gain`` and leave at least ``min_leaf_rows`` in each child. Boosting stops early, before
    ``n_trees``, if no such split remains.
    """

    n_trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    n_bins: int = 128
    penalty: float = 1.0
    min_gain: float = 0.5
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row; node i has children 2i+1 and 2i+2.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that
    did not split. ``leaves`` holds log odds that are added to ``prior``.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorised over rows and trees, level by level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))

    def to_json(self) -> str:
        """Serialise the forest to a JSON string."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        """Deserialise a forest from the output of ``to_json``."""
        prior, *arrays = json.loads(text).values()
        return cls(prior, *map(np.array, arrays))


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest to a feature matrix and ``labels`` in [0, 1]. With no rows, it always predicts 0.5."""
    bin_edges = np.array([_bin_edges(column, params.n_bins) for column in rows.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    log_odds, trees = np.full(len(labels), prior), []
    for _ in range(params.n_trees):
        probs = sigmoid(log_odds)
        features, split_bins, leaves, leaf_indices = _grow_tree(
            bins, probs, labels, params
        )
        trees.append((features, bin_edges[features, split_bins], leaves))
        log_odds += leaves[leaf_indices]
        if not leaf_indices.any():
            break
    return Forest(prior, *map(np.array, zip(*trees)))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values; unused edges are infinite.

    Each edge is placed in the widest gap within its quantile, where classes tend to separate.
    """
    values = np.unique(column).astype(float)
    gaps = np.diff(values)
    quantile_groups = np.array_split(np.arange(len(gaps)), n_bins - 1)
    widest_indices = [
        group[gaps[group].argmax()] for group in quantile_groups if len(group)
    ]
    edges = values[widest_indices] + gaps[widest_indices] / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, probs: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf index.

    A node's split bin is the last bin that goes to its left child.
    """
    row_stats = probs - labels, probs * (1 - probs), np.ones(len(labels))
    row_indices, nodes, level_splits = (
        np.arange(len(labels)),
        np.zeros(len(labels), np.intp),
        [],
    )
    for level in range(params.depth):
        n_cells, cells = 2**level * params.n_bins, bins + nodes * params.n_bins
        sums = [
            [np.bincount(cell, stat, n_cells) for cell in cells] for stat in row_stats
        ]
        histograms = np.reshape(
            sums, (len(row_stats), len(bins), 2**level, params.n_bins)
        )
        features, split_bins = _find_best_splits(histograms.swapaxes(1, 2), params)
        level_splits.append((features, split_bins))
        nodes = 2 * nodes + (bins[features[nodes], row_indices] > split_bins[nodes])
    gradient, hessian, _ = (
        np.bincount(nodes, stat, 2**params.depth) for stat in row_stats
    )
    leaves = -params.learning_rate * gradient / (hessian + params.penalty)
    return *np.concatenate(level_splits, axis=1), leaves, nodes


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best split from gradient, Hessian and row count sums by node, feature and bin."""

    def structure_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.penalty) / 2

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = (
        valid
        * (structure_score(left) + structure_score(right) - structure_score(parent))
    ).reshape(len(valid), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.n_bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.n_bins - 1
    )
