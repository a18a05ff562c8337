"""A forest of random-projection trees: the small, shared part of the nearest-neighbour index."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from firsttry.operators.in_task import register_pickle_by_value


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of splitting hyperplanes, indexed by tree and node.

    The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. Leaves are numbered
    consecutively across all trees.
    """

    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Build the trees by median splits, projecting onto the line through two random points."""
        rng = np.random.default_rng(seed)
        n_leaves = 2**depth
        n_dims = sample.shape[1]
        normals = np.zeros((n_trees, n_leaves, n_dims), np.float32)
        thresholds = np.zeros((n_trees, n_leaves))
        for tree in range(n_trees):
            points_by_node = {1: sample}
            for node in range(1, n_leaves):
                points = points_by_node.pop(node)
                first, second = points[rng.integers(len(points), size=2)]
                direction = (
                    first - second
                    if (first != second).any()
                    else rng.normal(size=n_dims)
                )
                direction /= np.abs(direction).max()
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = points @ normals[tree, node]
                thresholds[tree, node] = np.median(projections)
                order = np.argsort(projections, kind="stable")
                half = (len(points) + 1) // 2
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[order[:half]],
                    points[order[-half:]],
                )
        return cls(normals, thresholds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        n_trees, n_leaves = self.thresholds.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaves[:, tree] = (tree - 1) * n_leaves + nodes
        return leaves

    def search_order(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes crossed
        to reach it.
        """
        n_trees, n_leaves = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(
                    query @ self.normals[tree, node] - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


register_pickle_by_value(__name__)
