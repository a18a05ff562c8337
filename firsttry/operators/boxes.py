"""Spatial partitioning with a k-d tree, stored in flat arrays for vectorised batch traversal."""

from collections.abc import Mapping

import numpy as np

from firsttry.operators.in_task import register_pickle_by_value

# A cell is a leaf node: it is its own left and right child, and its ID is its node index.
SPLIT_DTYPE = np.dtype(
    [("axis", int), ("threshold", float), ("left", int), ("right", int)]
)


class Boxes:
    """A k-d tree stored as a node array with the root first. It does not store the points."""

    def __init__(self, nodes: np.ndarray | None = None):
        self.nodes = (
            np.array([(0, np.inf, 0, 0)], dtype=SPLIT_DTYPE) if nodes is None else nodes
        )

    def divided(self, subtrees: Mapping[int, np.ndarray]) -> "Boxes":
        """Return a new tree with the given cells replaced by their subtrees."""
        node_arrays = [self.nodes.copy()]
        n_nodes = len(self.nodes)
        for cell in sorted(subtrees):
            subtree = subtrees[cell].copy()
            if len(subtree) > 1:
                subtree["left"] += n_nodes - 1
                subtree["right"] += n_nodes - 1
                node_arrays[0][cell] = subtree[0]
                node_arrays.append(subtree[1:])
                n_nodes += len(subtree) - 1
        return Boxes(np.concatenate(node_arrays))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows):
            nodes = self.nodes[node_ids[rows]]
            goes_left = points[rows, nodes["axis"]] <= nodes["threshold"]
            node_ids[rows] = np.where(goes_left, nodes["left"], nodes["right"])
            rows = rows[nodes["left"] != nodes["right"]]
        return node_ids

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (point index, cell ID, distance) arrays for cells within each point's radius."""
        matches, rows, offsets = [], np.arange(len(points)), np.zeros(points.shape)
        node_ids = np.zeros(len(points), dtype=np.int64)
        while len(rows):
            distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
            in_radius, is_leaf = (
                distances <= radius[rows],
                self.nodes["left"][node_ids] == node_ids,
            )
            matches.append(
                tuple(
                    values[in_radius & is_leaf]
                    for values in (rows, node_ids, distances)
                )
            )
            rows, node_ids, offsets = (
                values[in_radius & ~is_leaf] for values in (rows, node_ids, offsets)
            )
            nodes = self.nodes[node_ids]
            deltas = points[rows, nodes["axis"]] - nodes["threshold"]
            rows, offsets = np.tile(rows, 2), np.tile(offsets, (2, 1))
            axis_index = np.arange(len(rows)), np.tile(nodes["axis"], 2)
            offsets[axis_index] = np.maximum(
                offsets[axis_index], np.concatenate([deltas, -deltas])
            )
            node_ids = np.concatenate([nodes["left"], nodes["right"]])
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


register_pickle_by_value(__name__)
