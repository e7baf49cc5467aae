"""Small gradient-boosted tree models, trained on a bounded sample and evaluated as Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# L2 regularization strength for leaf values.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Split:
    """Internal tree node that routes rows with `feature` <= `limit` to `low`. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    """Fit a regression tree using greedy histogram-based splits and Newton-step leaf values."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + _L2_PENALTY) + 1e-3
    best_split = None
    for feature_index, values in enumerate(features.T if depth else ()):
        left_residual_sums = np.cumsum(np.bincount(values, residuals))[:-1]
        left_hessian_sums = np.cumsum(np.bincount(values, hessians))[:-1]
        scores = left_residual_sums**2 / (left_hessian_sums + _L2_PENALTY)
        scores += (residual_sum - left_residual_sums) ** 2 / (
            hessian_sum - left_hessian_sums + _L2_PENALTY
        )
        if len(scores) and scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature_index, int(scores.argmax()))
    if best_split is None:
        return float(residual_sum / (hessian_sum + _L2_PENALTY))
    left_mask = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return Split(*best_split, *subtrees)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.limit
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, feature_cols: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({feature_cols[tree.feature]} <= {tree.limit}, {_tree_to_sql(tree.low, feature_cols)}, {_tree_to_sql(tree.high, feature_cols)})"


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier that predicts `sigmoid(slope * sum of tree outputs + intercept)`."""

    trees: tuple[Split | float, ...]
    slope: float
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Minimize logistic loss. Features must be small non-negative integers and labels 0 or 1."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
            )
            margins += learning_rate * _predict_tree(trees[-1], features)
        return cls(tuple(trees), learning_rate)

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return the model with slope and intercept refitted on held-out rows by Platt scaling."""
        num_positives = labels.sum()
        num_negatives = len(labels) - labels.sum()
        if not num_positives or not num_negatives:
            return self
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        inputs = np.stack([self._sums(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(25):
            probs = sigmoid(coefficients @ inputs)
            hessian = inputs * (probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs @ (targets - probs))
        return BoostedTrees(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._sums(features) + self.intercept)

    def as_column(self, feature_cols: Sequence[str]) -> Column:
        """Return the equivalent of `probabilities` as a Spark expression over `feature_cols`."""
        raw_score = F.expr(
            " + ".join(_tree_to_sql(tree, feature_cols) for tree in self.trees)
        )
        return (1 + F.tanh((self.slope * raw_score + self.intercept) / 2)) / 2


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches `min_precision` or selects no rows."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities > threshold]
        if not len(selected_labels) or selected_labels.mean() >= min_precision:
            break
    return float(threshold)
