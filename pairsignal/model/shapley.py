"""Exact path-dependent Shapley values (TreeSHAP) of a tree ensemble, for one batch of rows.

The value function follows Lundberg, Erion and Lee (2018): a split on a known feature follows the row's
branch, and any other split takes the cover-weighted average of its children. A leaf's weight is then a
product with one factor per feature on its path: the cover ``share`` if the feature is unknown, and 1 or 0
if it is known. The Shapley value of such a game is an integral of a low-degree polynomial (Owen, 1972),
which Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pairsignal.model.forest import LEAF, Forest, Tree
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PADDING_CONDITION = (-np.inf, np.inf, 1.0)


@dataclass(frozen=True, eq=False)
class _LeafPaths:
    """Path conditions per leaf. A row reaches a leaf if ``low < input <= high`` for every feature on its path.

    Shorter paths are padded with conditions that are always true.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


class ShapleyExplainer:
    """Decomposes log-odds into ``base_value`` (the output with no feature known) and feature contributions."""

    def __init__(self, forest: Forest) -> None:
        self._trees = [(tree, _extract_leaf_paths(tree)) for tree in forest.trees]
        expected = (
            np.sum(paths.value * paths.share.prod(axis=1, keepdims=True))
            for _, paths in self._trees
        )
        self.base_value = float(sum(expected, forest.base_margin))
        max_path_length = max(
            [1, *(paths.feature.shape[1] for _, paths in self._trees)]
        )
        points, weights = np.polynomial.legendre.leggauss((max_path_length + 1) // 2)
        self._quadrature = list(zip((points + 1) / 2, weights / 2))

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Return contributions of shape (n_rows, n_features) for ``inputs`` of shape (n_features, n_rows)."""
        inputs = np.nan_to_num(inputs, nan=np.finfo(float).max)
        total = np.zeros(inputs.shape[::-1])
        for tree, paths in self._trees:
            if len(paths.value) > 1:
                representatives, group_ids = _group_rows_by_splits(tree, inputs)
                total += self._tree_contributions(
                    paths, inputs[:, representatives]
                ).take(group_ids, axis=0)
        return total

    def _tree_contributions(self, paths: _LeafPaths, inputs: np.ndarray) -> np.ndarray:
        n_features, n_rows = inputs.shape
        path_inputs = inputs[paths.feature]
        delta = ((path_inputs > paths.low) & (path_inputs <= paths.high)) - paths.share
        integral = np.zeros_like(delta)
        for point, weight in self._quadrature:
            factors = paths.share + delta * point
            integral += factors.prod(axis=1, keepdims=True) * weight / factors
        flat_indices = paths.feature[:, :, None] + np.arange(n_rows) * n_features
        sums = np.bincount(
            flat_indices.ravel(),
            (paths.value * delta * integral).ravel(),
            n_rows * n_features,
        )
        return sums.reshape(n_rows, n_features)


def _extract_leaf_paths(tree: Tree) -> _LeafPaths:
    paths = {0: {}}
    for node in np.flatnonzero(tree.feature != LEAF):
        parent_path = paths.pop(node)
        feature = tree.feature[node]
        threshold = tree.threshold[node]
        low, high, share = parent_path.get(feature, _PADDING_CONDITION)
        child_bounds = {
            tree.left[node]: (low, min(high, threshold)),
            tree.right[node]: (max(low, threshold), high),
        }
        for child, bounds in child_bounds.items():
            paths[child] = {
                **parent_path,
                feature: (*bounds, share * tree.cover[child] / tree.cover[node]),
            }
    table = np.tile(
        (0, *_PADDING_CONDITION), (len(paths), max(map(len, paths.values())), 1)
    )
    for leaf, path in enumerate(paths.values()):
        for position, (feature, condition) in enumerate(path.items()):
            table[leaf, position] = (feature, *condition)
    feature, low, high, share = np.split(table, 4, axis=2)
    return _LeafPaths(
        tree.value[list(paths), None, None],
        feature[:, :, 0].astype(int),
        low,
        high,
        share,
    )


def _group_rows_by_splits(
    tree: Tree, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows with identical split decisions. Return one row index per group, and each row's group ID."""
    group_ids = np.zeros(inputs.shape[1], np.int64)
    splits = np.flatnonzero(tree.feature != LEAF)
    for start in range(0, len(splits), 16):
        bitmask = np.zeros(len(group_ids), np.uint16)
        for node in splits[start : start + 16]:
            bitmask = bitmask * 2 + (inputs[tree.feature[node]] <= tree.threshold[node])
        group_ids = (
            pa.array(group_ids << 16 | bitmask)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    representatives = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return representatives, group_ids
