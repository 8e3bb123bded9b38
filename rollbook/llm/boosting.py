"""Gradient-boosted trees for small training sets.

The trees are oblivious: all nodes at a level share the same split. The split outcomes form the bits
of a row's leaf index, so a whole batch can be scored with a few vectorized operations.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.fitting import sigmoid

_SPLITS_PER_FEATURE = 24
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level split features and thresholds, and its leaf values."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of the feature matrix."""
        leaf_ids = (samples[:, self.features] > self.cuts) @ (
            1 << np.arange(self.cuts.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def _find_best_split(bins, leaf_ids, gradient, hessian) -> tuple[int, int]:
    """Return the feature and threshold indices of the split with the highest gain over all leaves."""
    shape = (leaf_ids.max() + 1, bins.shape[1], _SPLITS_PER_FEATURE + 1)
    flat_indices = (
        (leaf_ids[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + bins
    ).ravel()
    weights = (np.repeat(values, shape[1]) for values in (gradient, hessian))
    histograms = [
        np.bincount(flat_indices, weight, np.prod(shape)) for weight in weights
    ]
    left_sums = np.reshape(histograms, (2, *shape)).cumsum(axis=3)
    gain = sum(
        g**2 / (h + _LEAF_PENALTY)
        for g, h in (left_sums, left_sums[..., -1:] - left_sums)
    ).sum(axis=0)
    return divmod(gain[:, :-1].argmax(), _SPLITS_PER_FEATURE)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees using histogram-based Newton boosting with logistic loss."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
    bin_edges = [
        np.quantile(np.unique(column), quantiles, method="lower")
        for column in samples.T
    ]
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    features = np.zeros((num_trees, depth), int)
    thresholds = np.zeros((num_trees, depth))
    leaf_values = np.zeros((num_trees, 1 << depth))
    margins = np.zeros(len(samples))
    for tree in range(num_trees):
        probabilities, leaf_ids = sigmoid(margins), np.zeros(len(samples), int)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        for level in range(depth):
            feature, split_bin = _find_best_split(bins, leaf_ids, gradient, hessian)
            features[tree, level], thresholds[tree, level] = (
                feature,
                bin_edges[feature][split_bin],
            )
            leaf_ids += (bins[:, feature] > split_bin) << level
        g, h = (
            np.bincount(leaf_ids, values, 1 << depth) for values in (gradient, hessian)
        )
        leaf_values[tree] = -learning_rate * g / (h + _LEAF_PENALTY)
        margins += leaf_values[tree, leaf_ids]
    return BoostedTrees(features, thresholds, leaf_values)
