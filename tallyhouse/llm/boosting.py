"""Gradient-boosted oblivious trees with logistic loss, calibrated with Platt scaling.

All nodes at the same level of an oblivious tree share one split condition, so the whole ensemble
is evaluated with one comparison and one lookup.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2 = 1.0


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(scores / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble storing a split feature and threshold per tree level, and leaf values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row of the feature matrix."""
        above_threshold = samples[:, self.features] > self.thresholds
        leaf_ids = above_threshold @ (1 << np.arange(self.features.shape[1]))
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble, growing each tree greedily from gradient and Hessian histograms."""
    bin_edges = np.quantile(
        samples, np.arange(_BINS - 1) / (_BINS - 1), axis=0, method="lower"
    ).T
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    scores, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = sigmoid(scores)
        gradient, hessian = labels - probs, probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            feature, split_bin = _find_best_split(
                binned, leaf_ids, 1 << level, gradient, hessian
            )
            leaf_ids += (binned[:, feature] > split_bin) << level
            splits.append((feature, bin_edges[feature, split_bin]))
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, values, 1 << depth) for values in (gradient, hessian)
        )
        leaf_values = learning_rate * grad_sum / (hess_sum + _L2)
        scores += leaf_values[leaf_ids]
        trees.append((*zip(*splits), leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_split(
    binned: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and bin with the highest split gain, summed over all leaves."""
    num_features = binned.shape[1]
    hist_indices = (
        (leaf_ids[:, None] * num_features + np.arange(num_features)) * _BINS + binned
    ).ravel()
    grad_sum, hess_sum = (
        np.bincount(
            hist_indices,
            np.repeat(values, num_features),
            num_leaves * num_features * _BINS,
        )
        .reshape(num_leaves, num_features, _BINS)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    left_gain = grad_sum**2 / (hess_sum + _L2)
    right_gain = (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2
    )
    gains = (left_gain + right_gain).sum(axis=0)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to held-out scores with Newton's method and return (slope, intercept)."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.stack([scores, np.ones(len(scores))], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])
