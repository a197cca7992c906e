"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001; Ke et al.,
2017).

All trees are complete and have the same depth, so a forest is stored as three arrays. The children
of node ``n`` are ``2n + 1`` and ``2n + 2``. Prediction is vectorised over all rows and trees, one
level at a time.
"""

from dataclasses import dataclass

import numpy as np

BINS = 128
RIDGE = 1.0
MIN_LEAF_WEIGHT = 0.5


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble.

    A row goes to the right child if its feature value exceeds the threshold. Nodes without a split
    have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _find_best_splits(
            self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> Forest:
    """Fit a forest by Newton steps on the logistic loss. With no rows, it always predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_internal = 2**depth - 1
    features = np.zeros((trees, n_internal), np.int64)
    thresholds = np.full((trees, n_internal), np.inf)
    forest = Forest(features, thresholds, np.zeros((trees, n_internal + 1)), bias)
    if not len(rows):
        return forest
    edges = np.stack([_bin_edges(column) for column in rows.T])
    binned = np.stack(
        [np.searchsorted(splits, column) for splits, column in zip(edges, rows.T)]
    )
    margins = np.full(len(rows), bias)
    row_indices = np.arange(len(rows))
    for tree in range(trees):
        predicted = _find_best_splits(margins)
        residuals, weights = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(rows), np.int64)
        for n_nodes in (2**level for level in range(depth)):
            split_features, splits = _best_splits(
                binned, nodes, n_nodes, residuals, weights
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_features, splits
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_indices] > splits[nodes]
            )
        residual_sums, weight_sums = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (residuals, weights)
        )
        forest.leaves[tree] = rate * residual_sums / (weight_sums + RIDGE)
        margins += forest.leaves[tree, nodes]
    return forest


def _find_best_splits(margins: np.ndarray) -> np.ndarray:
    return (
        1 + np.tanh(margins / 2)
    ) / 2  # Sigmoid: converts log-odds to probabilities.


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: the midpoint between a quantile and the next greater value."""
    quantiles = np.quantile(values, np.arange(1, BINS + 1) / BINS, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2


def _best_splits(
    binned, nodes, n_nodes: int, residuals, weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = np.empty((2, n_nodes, len(binned), BINS))
    node_offsets = nodes * BINS
    for feature, bins in enumerate(binned):
        indices = node_offsets + bins
        for histogram, values in zip(histograms, (residuals, weights)):
            histogram[:, feature] = np.bincount(
                indices, values, n_nodes * BINS
            ).reshape(n_nodes, BINS)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + RIDGE)

    is_valid = np.minimum(left[1], right[1]) >= MIN_LEAF_WEIGHT
    gains = np.where(is_valid, score(left) + score(right) - score(parent), 0).reshape(
        n_nodes, -1
    )
    features, splits = np.divmod(gains.argmax(axis=1), BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, splits, BINS - 1)
