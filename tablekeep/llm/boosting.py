"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `ridge` is the L2 penalty on leaf values; `leaf_rows` is the minimum rows per leaf."""

    trees: int = 100
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, in heap order: node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the node's threshold, which is infinite for nodes
    that do not split. The log-odds are `prior` plus one leaf value from each tree.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int32)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _logistic(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> Forest:
        """Minimize log loss for labels in [0, 1] using Newton steps. With no training samples, every score is 0.5."""
        num_internal = 2**params.depth - 1
        prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        features = np.zeros((params.trees, num_internal), np.int32)
        thresholds = np.full((params.trees, num_internal), np.inf)
        leaves = np.zeros((params.trees, num_internal + 1))
        margins = np.full(len(samples), prior)
        if not len(samples):
            return cls(prior, features, thresholds, leaves)
        edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        for tree in range(params.trees):
            scores, nodes = _logistic(margins), np.zeros(len(samples), np.int64)
            gradients, hessians = labels - scores, scores * (1 - scores)
            for level in range(params.depth):
                feature, split_bin = _best_splits(
                    binned, nodes, 2**level, gradients, hessians, params
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                features[tree, level_slice], thresholds[tree, level_slice] = (
                    feature,
                    edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
                )
            grad_sum, hess_sum = (
                np.bincount(nodes, weights, num_internal + 1)
                for weights in (gradients, hessians)
            )
            leaves[tree] = params.learning_rate * grad_sum / (hess_sum + params.ridge)
            margins += leaves[tree, nodes]
        return cls(prior, features, thresholds, leaves)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway to the next distinct value. The last edge is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    histograms = [
        [
            np.bincount(bin_indices, weights, num_nodes * params.bins)
            for weights in (gradients, hessians, None)
        ]
        for bin_indices in nodes * params.bins + binned
    ]
    left = (
        np.reshape(histograms, (len(binned), 3, num_nodes, params.bins))
        .transpose(1, 2, 0, 3)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    is_valid_split = np.minimum(left[2], right[2]) >= params.leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)
