"""A binary decision tree (CART) for small labelled datasets, using Gini impurity as the split criterion."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to boolean ``labels``. Ties use the first feature and lowest threshold; empty input returns False."""
    majority_label = bool(2 * labels.sum() > len(labels))
    if (
        max_depth == 0
        or (best_split := _find_best_split(features, labels, min_samples_leaf)) is None
    ):
        return majority_label
    is_low = features[:, best_split[0]] <= best_split[1]
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(*best_split, low, high)


def classify(tree: Tree, features: Sequence[float]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[int, float] | None:
    num_rows, positives = len(labels), labels.sum()
    if num_rows < 2 * min_samples_leaf or positives in (0, num_rows):
        return None
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1)
    low_rows = np.arange(1, num_rows)
    low_positives = np.cumsum(labels[order], axis=1)[:, :-1]
    impurity = _weighted_gini_impurity(
        low_positives, low_rows
    ) + _weighted_gini_impurity(positives - low_positives, num_rows - low_rows)
    impurity[
        (values[:, :-1] == values[:, 1:])
        | (np.minimum(low_rows, num_rows - low_rows) < min_samples_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[feature, split_index] >= _weighted_gini_impurity(positives, num_rows):
        return None
    return int(feature), float(values[feature, split_index : split_index + 2].mean())


def _weighted_gini_impurity(positives: np.ndarray, num_rows: np.ndarray) -> np.ndarray:
    return positives * (num_rows - positives) / num_rows
