"""Compact array representation of a boosted tree ensemble for vectorized batch scoring."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF = -1

Node = Mapping[str, Any]
"""A row of a bundle's node table."""


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree stored as arrays with one entry per node. The root is first, and parents precede children."""

    number: int
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_root(cls, root: Node, nodes_by_id: Mapping[int, Node]) -> "Tree":
        """Build a tree by breadth-first traversal from ``root``."""
        nodes, depths, children = [root], [0], []
        while (index := len(children)) < len(nodes):
            node = nodes[index]
            if node["feature_no"] == LEAF:
                children.append((index, index))
            elif len(nodes) >= len(nodes_by_id):
                raise ValueError(f"Tree {root['tree_no']} has a cycle.")
            else:
                children.append((len(nodes), len(nodes) + 1))
                nodes += [nodes_by_id[node["left_id"]], nodes_by_id[node["right_id"]]]
                depths += [depths[index] + 1] * 2
        feature, threshold, value, cover = (
            np.array([node[name] for node in nodes])
            for name in ("feature_no", "threshold", "leaf_value", "cover")
        )
        return cls(
            root["tree_no"],
            np.array(depths),
            feature,
            threshold,
            *np.array(children).T,
            value,
            cover,
        )

    def leaf_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in ``inputs``, which has shape (n_features, n_samples).

        Splits are evaluated bottom-up. Each selects between its children's leaf indices using small-integer
        arithmetic, so the whole batch is scored without branching.
        """
        leaf_indices = list(
            np.arange(len(self.feature), dtype=np.min_scalar_type(-len(self.feature)))
        )
        for node in np.flatnonzero(self.feature != LEAF)[::-1]:
            left = leaf_indices[self.left[node]]
            right = leaf_indices[self.right[node]]
            leaf_indices[node] = right + (
                inputs[self.feature[node]] <= self.threshold[node]
            ) * (left - right)
        return self.value.take(leaf_indices[0])


@dataclass(frozen=True, eq=False)
class Forest:
    """A boosted tree ensemble. A row's log-odds are ``base_margin`` plus its leaf value from every tree."""

    feature_names: tuple[str, ...]
    base_margin: float
    trees: tuple[Tree, ...]

    @classmethod
    def from_nodes(
        cls, feature_names: Sequence[str], base_margin: float, nodes: Iterable[Node]
    ) -> "Forest":
        """Build the model from the rows of a node table, given in any order."""
        nodes_by_id = {node["node_id"]: node for node in nodes}
        trees = [
            Tree.from_root(node, nodes_by_id)
            for node in nodes_by_id.values()
            if node["node_depth"] == 0
        ]
        return cls(
            tuple(feature_names),
            base_margin,
            tuple(sorted(trees, key=lambda tree: tree.number)),
        )

    def to_nodes(self) -> Iterator[Node]:
        """Yield the rows of the model's node table."""
        root_id = 1
        for tree in self.trees:
            for node in range(len(tree.feature)):
                yield {
                    "node_id": root_id + node,
                    "tree_no": tree.number,
                    "node_depth": int(tree.depth[node]),
                    "feature_no": int(tree.feature[node]),
                    "threshold": float(tree.threshold[node]),
                    "left_id": root_id + int(tree.left[node]),
                    "right_id": root_id + int(tree.right[node]),
                    "leaf_value": float(tree.value[node]),
                    "cover": int(tree.cover[node]),
                }
            root_id += len(tree.feature)

    def first_trees(self, n_trees: int) -> "Forest":
        """Return the model truncated to its first ``n_trees`` boosting iterations."""
        return replace(self, trees=self.trees[:n_trees])

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds for each column of ``inputs``. Trees are summed in order, so equal leaves tie exactly."""
        base_margins = np.full(inputs.shape[1], self.base_margin)
        return sum((tree.leaf_values(inputs) for tree in self.trees), base_margins)
