"""A small classification tree (CART), evaluated as nested Spark ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node: ``high`` if ``feature > threshold``, else ``low``. Leaves are bools."""

    feature: str
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    values: np.ndarray,
    labels: np.ndarray,
    features: Sequence[str],
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree by minimizing Gini impurity. ``values`` has shape (n_examples, n_features)."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    best_splits = (
        _find_best_split(feature_values, labels, min_leaf)
        for feature_values in values.T
    )
    splits = [
        (*split, feature_index)
        for feature_index, split in enumerate(best_splits)
        if split
    ]
    if not splits:
        return majority_class
    _, threshold, feature_index = min(splits)
    is_high = values[:, feature_index] > threshold
    low, high = (
        fit_tree(values[mask], labels[mask], features, max_depth - 1, min_leaf)
        for mask in (~is_high, is_high)
    )
    return low if low == high else Split(features[feature_index], threshold, low, high)


def predict_tree(tree: Tree, example: Column) -> Column:
    """Return the tree's prediction for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return lit(tree)
    high = predict_tree(tree.high, example)
    low = predict_tree(tree.low, example)
    return when(example[tree.feature] > tree.threshold, high).otherwise(low)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float] | None:
    """Return (impurity, threshold) of the best split with at least ``min_leaf`` examples per side."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    low_count = np.bincount(value_indices).cumsum()[:-1]
    low_positives = np.bincount(value_indices, weights=labels).cumsum()[:-1]
    high_count = len(labels) - low_count
    high_positives = labels.sum() - low_positives
    valid_splits = np.flatnonzero(np.minimum(low_count, high_count) >= min_leaf)
    if not valid_splits.size:
        return None
    impurity = low_positives * (1 - low_positives / low_count) + high_positives * (
        1 - high_positives / high_count
    )
    best = valid_splits[impurity[valid_splits].argmin()]
    return float(impurity[best]), float(unique_values[best : best + 2].mean())
