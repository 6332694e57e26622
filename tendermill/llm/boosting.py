"""Gradient-boosted decision trees for binary classification (Friedman, 2001), on binned features.

The trees are oblivious: all nodes at a level share the same split. Computing a row's leaf index
takes one comparison per level and no branching, so prediction vectorizes well over batches.
"""

from dataclasses import dataclass

import numpy as np

from tendermill.llm.arrays import sigmoid

_BINS = 32
_LEAF_PENALTY = 3.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level ``features`` and ``thresholds`` and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, columns: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class, given one array per feature."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf = np.zeros(len(total), np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf += leaf + (columns[feature] > threshold)
            total += leaf_values.take(leaf)
        return total


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 160,
    depth: int = 6,
    learning_rate: float = 0.25,
    feature_fraction: float = 0.15,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss, subsampling features at each level."""
    rng = np.random.default_rng(seed)
    thresholds = [_split_thresholds(column) for column in columns]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(thresholds, columns)
    ]
    num_candidates = max(round(feature_fraction * len(columns)), 1)
    model = BoostedTrees(
        features=np.zeros((num_trees, depth), int),
        thresholds=np.zeros((num_trees, depth), columns.dtype),
        leaves=np.zeros((num_trees, 2**depth)),
    )
    logits = np.zeros(len(labels))
    for tree in range(num_trees):
        probs = sigmoid(logits)
        derivatives = labels - probs, probs * (1 - probs)
        leaf = np.zeros(len(labels), np.intp)
        for level in range(depth):
            candidates = rng.permutation(len(columns))[:num_candidates]
            offsets, size = leaf * _BINS, _BINS << level
            gains = [
                _split_gains(offsets + bins[f], size, derivatives)[: len(thresholds[f])]
                for f in candidates
            ]
            best = np.argmax([gain.max() for gain in gains])
            feature = candidates[best]
            split = gains[best].argmax()
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                thresholds[feature][split],
            )
            leaf += leaf + (bins[feature] > split)
        neg_gradient, hessian = (
            np.bincount(leaf, weights, 2**depth) for weights in derivatives
        )
        model.leaves[tree] = learning_rate * neg_gradient / (hessian + _LEAF_PENALTY)
        logits += model.leaves[tree][leaf]
    return model


def _split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between a feature's distinct quantiles, followed by infinity."""
    quantiles = np.unique(np.quantile(column, np.linspace(0, 1, _BINS), method="lower"))
    return np.append((quantiles[:-1] + quantiles[1:]) / 2, np.inf).astype(column.dtype)


def _split_gains(
    bin_ids: np.ndarray, size: int, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the split gain for each threshold, summed over all leaves."""
    histograms = (
        np.bincount(bin_ids, weights, size).reshape(-1, _BINS)
        for weights in derivatives
    )
    neg_gradient, hessian = (histogram.cumsum(axis=1) for histogram in histograms)
    left = neg_gradient**2 / (hessian + _LEAF_PENALTY)
    right = (neg_gradient[:, -1:] - neg_gradient) ** 2 / (
        hessian[:, -1:] - hessian + _LEAF_PENALTY
    )
    return (left + right).sum(axis=0)
