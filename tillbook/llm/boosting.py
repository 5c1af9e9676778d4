"""Gradient-boosted decision trees for binary classification, with monotonic constraints.

Trees are grown on feature histograms with Newton steps on the logistic loss, as in Chen and Guestrin, "XGBoost: A
Scalable Tree Boosting System" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Model size and training hyperparameters. ``smoothing`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as flat node arrays. A row goes to ``children[node, 1]`` if its feature exceeds the threshold.

    Both children of a leaf point to the leaf itself, so every tree can be traversed in exactly ``depth`` steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability per row of ``features``, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Fit an ensemble to 0/1 labels. With an empty training set, the model always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint on the probability: 1 for non-decreasing,
    -1 for non-increasing and 0 for unconstrained.
    """
    builder = _TreeBuilder(features, np.array(directions), settings)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots = []
    for _ in range(settings.trees):
        probs = _sigmoid(prior + builder.margins)
        roots.append(
            builder.grow(np.arange(len(labels)), probs - labels, probs * (1 - probs))
        )
    feature, threshold, children, value = map(np.array, zip(*builder.nodes))
    return TreeEnsemble(
        np.array(roots), feature, threshold, children, value, settings.depth, prior
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _TreeBuilder:
    """Appends trees to ``nodes`` and accumulates their outputs for the training rows in ``margins``."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, settings: BoostingConfig
    ):
        self._directions = directions
        self._settings = settings
        self._thresholds = [_thresholds(column, settings.bins) for column in features.T]
        self._bins = np.array(
            [
                edges.searchsorted(column)
                for edges, column in zip(self._thresholds, features.T)
            ]
        )
        self.nodes: list[tuple[int, float, tuple[int, int], float]] = []
        self.margins = np.zeros(len(features))

    def grow(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int = 0,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Grow a subtree for ``row_indices`` with leaf values clipped to ``bounds``, and return its root index."""
        split = (
            self._best_split(row_indices, gradients, hessians, bounds)
            if depth < self._settings.depth
            else None
        )
        if split is None:
            value = (
                self._settings.learning_rate
                * self._leaf(gradients.sum(), hessians.sum(), bounds)[0]
            )
            self.margins[row_indices] += value
            self.nodes.append((0, np.inf, (len(self.nodes),) * 2, value))
            return len(self.nodes) - 1

        feature, split_bin, midpoint = split
        # To enforce monotonicity, the midpoint is the upper bound for one subtree and the lower bound for the other.
        direction = self._directions[feature]
        child_bounds = (
            [(bounds[0], midpoint), (midpoint, bounds[1])][::direction]
            if direction
            else [bounds, bounds]
        )
        goes_right = self._bins[feature, row_indices] > split_bin
        children = tuple(
            self.grow(
                row_indices[mask],
                gradients[mask],
                hessians[mask],
                depth + 1,
                subtree_bounds,
            )
            for mask, subtree_bounds in zip((~goes_right, goes_right), child_bounds)
        )
        self.nodes.append(
            (feature, self._thresholds[feature][split_bin], children, 0.0)
        )
        return len(self.nodes) - 1

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
        bins = self._bins[:, row_indices]
        num_bins = self._settings.bins
        stats = (gradients, hessians, None)
        left = np.cumsum(
            [
                [np.bincount(column, weights, num_bins) for column in bins]
                for weights in stats
            ],
            axis=2,
        )
        right = left[:, :, -1:] - left
        left_value, left_loss = self._leaf(left[0], left[1], bounds)
        right_value, right_loss = self._leaf(right[0], right[1], bounds)
        is_valid = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            self._leaf(gradients.sum(), hessians.sum(), bounds)[1]
            - left_loss
            - right_loss,
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _leaf(
        self,
        gradient_sum: np.ndarray,
        hessian_sum: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting change in loss."""
        curvature = hessian_sum + self._settings.smoothing
        value = np.clip(-gradient_sum / curvature, *bounds)
        return value, gradient_sum * value + curvature * value**2 / 2


def _thresholds(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return fewer than ``num_bins`` midpoints between adjacent values: half at quantiles, half in the widest gaps.

    Quantiles alone would miss the gap between two clusters, which is the most robust place to split.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.cumsum(counts).searchsorted(
        np.arange(1, num_bins // 2) * len(values) / (num_bins // 2)
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 2]
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
