"""Grow trees level by level, with one Spark aggregation over all training rows per level.

Histograms are built only for the smaller sibling; the other's are derived by subtraction from the
parent's. Per-row, per-tree state is kept only for the current block, so tasks need little memory.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np

from firsttry.models.binning import BinnedRows
from firsttry.models.forest_tasks import TreeLevel, SharedNode
from firsttry.models.tree_tasks import N_BINS, Route, find_best_splits, count_end_nodes

# A tree is an array of these records. Rows with a bin above ``bin`` go to node ``left + 1``. A leaf
# is its own left child, and no row exceeds its bin threshold.
NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("parent", "left")]
    + [(name, np.uint8) for name in ("depth", "feature", "bin")]
    + [(name, float) for name in ("weight", "total", "gain")]
)
PARTITIONS_PER_REDUCER = 4
# Minimum number of trees that must share a node for its histograms to be computed jointly.
MIN_SHARING_TREES = 4


@dataclass(frozen=True)
class GrowthLimits:
    """Stopping criteria. Minimum weights are ``min_split`` to split and ``min_leaf`` per child."""

    max_depth: int
    min_leaf: float = 1
    min_split: float = 2

    def allow(self, nodes: np.ndarray) -> np.ndarray:
        has_min_weight = nodes["weight"] >= max(self.min_split, 2 * self.min_leaf)
        return has_min_weight & (nodes["depth"] < self.max_depth)


class _GrowingTree:
    """A tree under construction. ``wanted`` indexes the ``nodes`` that need histograms next."""

    def __init__(self, limits: GrowthLimits):
        self.limits = limits
        self.nodes = _create_leaves(0, 1)
        self.wanted = np.zeros(1, dtype=int)
        self._parent_histograms = None

    def route(self) -> Route:
        levels, node_ids = [], self.wanted
        while node_ids[0]:
            parent_nodes = self.nodes[self.nodes["parent"][node_ids]]
            conditions = 2 * (
                parent_nodes["feature"].astype(int) * N_BINS + parent_nodes["bin"]
            )
            conditions += node_ids - parent_nodes["left"]
            node_ids, parents = np.unique(
                self.nodes["parent"][node_ids], return_inverse=True
            )
            levels.append((parents.astype(np.int32), conditions.astype(np.int16)))
        return levels[::-1]

    def extend(self, level_histograms: np.ndarray) -> None:
        nodes = self.nodes
        frontier = self.wanted
        histograms = level_histograms.astype(float)
        if self._parent_histograms is None:
            nodes["weight"], nodes["total"] = histograms[:, 0, 0].sum(axis=1)
        else:
            siblings = 2 * nodes["left"][nodes["parent"][frontier]] + 1 - frontier
            frontier = np.concatenate([frontier, siblings])
            histograms = np.concatenate(
                [histograms, self._parent_histograms - histograms], axis=1
            )
        gains, features, bins, left_totals = find_best_splits(
            histograms, self.limits.min_leaf
        )
        selected = np.flatnonzero((gains > 0) & self.limits.allow(nodes[frontier]))
        split_ids = frontier[selected]
        children = _create_leaves(len(nodes), 2 * len(selected)).reshape(-1, 2)

        for name, values in (("gain", gains), ("feature", features), ("bin", bins)):
            nodes[name][split_ids] = values[selected]
        nodes["left"][split_ids] = children["left"][:, 0]
        children["parent"], children["depth"] = (
            split_ids[:, None],
            nodes["depth"][split_ids, None] + 1,
        )
        for name, left in zip(
            ("weight", "total"), left_totals[:, selected], strict=True
        ):
            children[name] = np.column_stack([left, nodes[name][split_ids] - left])

        has_splittable_child = self.limits.allow(children).any(axis=1)
        self.nodes = np.concatenate([nodes, children.ravel()])
        self.wanted = (nodes["left"][split_ids] + children["weight"].argmin(axis=1))[
            has_splittable_child
        ]
        self._parent_histograms = histograms[:, selected[has_splittable_child]]


def grow_trees(
    compute_histograms: Callable[[Mapping[int, Route]], Mapping[int, np.ndarray]],
    numbers: Iterable[int],
    limits: GrowthLimits,
) -> list[np.ndarray]:
    """Grow one tree for each id in ``numbers``.

    ``compute_histograms`` returns the histograms for the end nodes of each tree's route.
    """
    trees = {tree_id: _GrowingTree(limits) for tree_id in numbers}
    while routes := {
        tree_id: tree.route() for tree_id, tree in trees.items() if len(tree.wanted)
    }:
        for tree_id, histograms in compute_histograms(routes).items():
            trees[tree_id].extend(histograms)
    return [tree.nodes for tree in trees.values()]


def grow_on_labels(
    binned: BinnedRows, seed: int | None, numbers: Iterable[int], limits: GrowthLimits
) -> list[np.ndarray]:
    """Fit trees to the label, each on its own bootstrap sample, or on all rows without a seed."""
    n_reducers = ceil(binned.blocks.getNumPartitions() / PARTITIONS_PER_REDUCER)

    def compute_histograms(routes: Mapping[int, Route]) -> dict[int, np.ndarray]:
        counts_rdd = binned.blocks.mapPartitions(
            partial(find_shared_nodes(routes).count_labels, seed)
        )
        return counts_rdd.reduceByKey(
            partial(np.add, dtype=np.int64), n_reducers
        ).collectAsMap()

    return grow_trees(compute_histograms, numbers, limits)


def find_shared_nodes(routes: Mapping[int, Route]) -> TreeLevel:
    """Find the routes' end nodes that select the same rows in several trees."""
    spans = {}
    nodes_by_conditions = defaultdict(list)
    n_slots = 0
    for tree_id, route in routes.items():
        spans[tree_id] = slice(n_slots, n_slots + count_end_nodes(route))
        for slot, conditions in enumerate(
            _get_tightest_conditions(route), start=n_slots
        ):
            nodes_by_conditions[conditions].append((tree_id, slot))
        n_slots = spans[tree_id].stop
    shared = []
    unshared = {}
    is_unshared = np.ones(n_slots, dtype=bool)
    for conditions, occurrences in nodes_by_conditions.items():
        if len(occurrences) >= MIN_SHARING_TREES:
            tree_ids, slots = np.array(occurrences).T
            shared.append(
                SharedNode(np.array(conditions, dtype=int), tree_ids.tolist(), slots)
            )
            is_unshared[slots] = False
    for tree_id, span in spans.items():
        if len(end_nodes := np.flatnonzero(is_unshared[span])):
            unshared[tree_id] = (
                _prune_route(routes[tree_id], end_nodes),
                span.start + end_nodes,
            )
    return TreeLevel(routes, spans, shared, unshared)


def _get_tightest_conditions(route: Route) -> list[tuple[int, ...]]:
    """Return each end node's tightest lower and upper bounds per feature, ignoring split order."""
    bounds = [{}]
    for parents, conditions in route:
        edges = zip(parents.tolist(), conditions.tolist(), strict=True)
        bounds = [
            bounds[parent] | {(cond // (2 * N_BINS), cond % 2): cond}
            for parent, cond in edges
        ]
    return [tuple(sorted(node_bounds.values())) for node_bounds in bounds]


def _prune_route(route: Route, node_ids: np.ndarray) -> Route:
    """Return the part of a route that leads to the given end nodes."""
    levels = []
    for parents, conditions in reversed(route):
        parent_ids, parent_idx = np.unique(parents[node_ids], return_inverse=True)
        levels.append((parent_idx.astype(np.int32), conditions[node_ids]))
        node_ids = parent_ids
    return levels[::-1]


def _create_leaves(start_id: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, dtype=NODE_DTYPE)
    leaves["left"], leaves["bin"] = np.arange(start_id, start_id + count), N_BINS
    return leaves
