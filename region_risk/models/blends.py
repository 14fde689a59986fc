"""Evaluate a boosted model's probabilities for every feature coalition inside Python workers.

Arrays have one axis per feature, in reverse feature order, where index 0 selects the baseline
value and index 1 the row's actual value. The last axis indexes rows. Axes that do not affect a
result have length 1 and are broadcast, so a node's cost depends only on the features in its subtree.

This module is pickled by value for the workers, so it must not import from this package.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A weighted leaf value, or (feature index, threshold, left subtree for <=, right subtree for >).
Tree = float | tuple
# A binary classifier between two groups of classes: (trees, lower classes, upper classes).
BinarySplit = tuple[list[Tree], list[int], list[int]]

_MAX_VALUES_PER_CHUNK = 2**19


def weighted_coalition_sums(
    splits: Sequence[BinarySplit],
    baseline: Sequence[float],
    weights: np.ndarray,
    feature_values: np.ndarray,
    class_ids: np.ndarray,
) -> np.ndarray:
    """Sum each row's class probability over all coalitions, weighted by each column of ``weights``."""
    sums = np.empty((len(feature_values), weights.shape[1]))
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // len(weights))
    for class_id in np.unique(class_ids):
        row_idx = np.flatnonzero(class_ids == class_id)
        for chunk in np.split(row_idx, range(chunk_size, len(row_idx), chunk_size)):
            sums[chunk] = (
                _coalition_probabilities(
                    splits, baseline, feature_values[chunk], class_id
                ).T
                @ weights
            )
    return sums


def _coalition_probabilities(
    splits: Sequence[BinarySplit],
    baseline: Sequence[float],
    feature_values: np.ndarray,
    class_id: int,
) -> np.ndarray:
    """Return the class probability by coalition bitmask (set bits use actual values) and row."""
    n_rows, n_features = feature_values.shape
    coalition_inputs = []
    for feature_idx, actual in enumerate(feature_values.T):
        stacked = np.stack([np.full(n_rows, baseline[feature_idx]), actual])
        coalition_inputs.append(stacked.reshape(2, *[1] * feature_idx, n_rows))

    def evaluate_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, tuple):
            return tree
        feature_idx, threshold, left, right = tree
        return np.where(
            coalition_inputs[feature_idx] <= threshold,
            evaluate_tree(left),
            evaluate_tree(right),
        )

    probability = np.ones((*[2] * n_features, n_rows))
    for trees, lower_classes, upper_classes in splits:
        if class_id in lower_classes + upper_classes:
            margin = np.zeros_like(probability)
            for tree in trees:
                margin += evaluate_tree(tree)
            probability /= 1 + np.exp((-2 if class_id in upper_classes else 2) * margin)
    return probability.reshape(-1, n_rows)
