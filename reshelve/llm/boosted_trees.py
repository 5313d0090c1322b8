"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays for vectorized batch scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Minimum number of training rows on each side of a split, and the L2 penalty on leaf values.
MIN_SAMPLES_LEAF = 5
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2; ``leaves`` is the last level.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes that do not split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray
    bias: float

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample by traversing all trees level by level."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return self.bias + self.leaves[tree, node - n_internal].sum(axis=1)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(samples))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    trends: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
    n_bins = int(bins.max(initial=0)) + 1
    histograms = [
        [np.bincount(column, weights, n_bins) for column in bins]
        for weights in (gradient, hessian, None)
    ]
    left_sums = np.cumsum(histograms, axis=2)
    gradient_sum, hessian_sum, counts = np.stack(
        [left_sums, left_sums[:, :, -1:] - left_sums], axis=1
    )
    value = np.clip(-gradient_sum / (hessian_sum + L2_REGULARIZATION), low, high)
    loss = gradient_sum * value + (hessian_sum + L2_REGULARIZATION) * value**2 / 2
    is_valid = (counts.min(axis=0) >= MIN_SAMPLES_LEAF) & (
        trends[:, None] * (value[1] - value[0]) >= 0
    )
    gain = np.where(is_valid, loss[0, :, -1:] - loss.sum(axis=0), 0)
    feature, split_bin = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (feature, split_bin, value[:, feature, split_bin].mean())
        if gain[feature, split_bin] > 1e-9
        else None
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trends: Sequence[int],
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
    max_bins: int = 255,
) -> Forest:
    """Fit the log odds of label 1 by Newton boosting on quantile bins.

    ``trends`` holds each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing and 0 for none. In
    a split on a constrained feature, the child values must follow that order, and their midpoint bounds all descendant
    leaves. With no training samples, every predicted probability is 0.5.
    """
    trends, n_internal = np.asarray(trends), (1 << depth) - 1
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, n_internal)
    forest = Forest(
        np.zeros(shape, np.int64),
        np.full(shape, np.inf),
        np.zeros((n_trees, n_internal + 1)),
        bias,
    )
    bins = np.array(
        [
            np.searchsorted(np.sort(column), column) * max_bins // max(len(samples), 1)
            for column in samples.T
        ]
    )
    log_odds = np.full(len(samples), bias)
    for tree in range(n_trees):
        predicted = _sigmoid(log_odds)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        nodes = [(np.arange(len(samples)), -np.inf, np.inf)]
        for node in range(n_internal):
            indices, low, high = nodes[node]
            split = _best_split(
                bins[:, indices], gradient[indices], hessian[indices], trends, low, high
            )
            if split is None:
                nodes += [(indices, low, high), (indices[:0], low, high)]
                continue
            feature, split_bin, mid = split
            left, right = (
                indices[bins[feature, indices] <= split_bin],
                indices[bins[feature, indices] > split_bin],
            )
            forest.feature[tree, node] = feature
            forest.threshold[tree, node] = (
                samples[left, feature].max() + samples[right, feature].min()
            ) / 2
            bounds = {
                0: [(low, high)] * 2,
                1: [(low, mid), (mid, high)],
                -1: [(mid, high), (low, mid)],
            }
            nodes += [
                (child, *bound)
                for child, bound in zip((left, right), bounds[trends[feature]])
            ]
        for leaf, (indices, low, high) in enumerate(nodes[n_internal:]):
            step = np.clip(
                -gradient[indices].sum() / (hessian[indices].sum() + L2_REGULARIZATION),
                low,
                high,
            )
            forest.leaves[tree, leaf] = learning_rate * step
            log_odds[indices] += learning_rate * step
    return forest
