"""Gradient-boosted trees for binary classification, trained on a sample that fits on one machine."""

from typing import NamedTuple

import numpy as np

BINS = 64
LEARNING_RATE = 0.2
# Added to each leaf's Hessian sum to shrink the values of small leaves toward 0.
L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """A complete binary tree stored by level. A row goes right when its feature exceeds the threshold."""

    features: list[np.ndarray]
    thresholds: list[np.ndarray]
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for features, thresholds in zip(self.features, self.thresholds):
            nodes = 2 * nodes + (rows[row_indices, features[nodes]] > thresholds[nodes])
        return self.leaves[nodes]


class BoostedTrees(NamedTuple):
    """An additive tree ensemble with its initial log-odds."""

    base_margin: float
    trees: list[Tree]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _logistic(
            sum(
                (tree.values(rows) for tree in self.trees),
                np.full(len(rows), self.base_margin),
            )
        )


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> BoostedTrees:
    """Minimize log loss with one Newton step per tree. With no training rows, the model always predicts 0.5."""
    model = BoostedTrees(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), []
    )
    if not len(rows):
        return model
    edges = np.quantile(rows, np.arange(1, BINS + 1) / BINS, axis=0, method="lower").T
    edges[:, -1] = np.inf
    bins = np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, rows.T)
        ]
    )
    margins = np.full(len(rows), model.base_margin)
    for _ in range(trees):
        probs = _logistic(margins)
        model.trees.append(
            _grow_tree(bins, edges, labels - probs, probs * (1 - probs), depth)
        )
        margins += model.trees[-1].values(rows)
    return model


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Split each node at the bin edge with the highest gain. The last edge sends all rows left."""
    nodes, row_indices = np.zeros(len(residuals), np.int64), np.arange(len(residuals))
    features, thresholds = [], []
    for level in range(depth):
        left_resid, left_hess = (
            _cumulative_bin_sums(nodes * BINS + bins, values, 2**level)
            for values in (residuals, hessians)
        )
        gains = left_resid**2 / (left_hess + L2_REGULARIZATION) + (
            left_resid[..., -1:] - left_resid
        ) ** 2 / (left_hess[..., -1:] - left_hess + L2_REGULARIZATION)
        best_feature, best_bin = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), BINS
        )
        features.append(best_feature)
        thresholds.append(edges[best_feature, best_bin])
        nodes = 2 * nodes + (bins[best_feature[nodes], row_indices] > best_bin[nodes])
    newton_steps = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + L2_REGULARIZATION
    )
    return Tree(features, thresholds, LEARNING_RATE * newton_steps)


def _cumulative_bin_sums(
    flat_bins: np.ndarray, values: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum ``values`` over the rows left of each bin edge. The result is indexed by node, feature and edge."""
    histograms = [
        np.bincount(feature_bins, values, n_nodes * BINS).reshape(n_nodes, BINS)
        for feature_bins in flat_bins
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
