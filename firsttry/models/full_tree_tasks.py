"""Executor-side tasks that extend partial trees (the upper levels of large nodes) to full depth.

Rows are shuffled to a partial tree's leaves in pieces: binary values that each pack many rows with
the same tree and leaf.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from firsttry.models.tree_tasks import (
    N_BINS,
    Block,
    bootstrap_weights,
    leaves_of,
    compute_split_gains,
    to_bins,
)
from firsttry.operators.in_task import register_pickle_by_value
from firsttry.schema import FEATURES

PIECE_SCHEMA = "tree int, leaf int, is_query boolean, rows binary"
PIECE_KEYS = ("tree", "leaf", "is_query")
# A training row stores its bins, label and weight. A query stores its bins and an 8-byte id.
TRAIN_BYTES = len(FEATURES) + 2
QUERY_BYTES = len(FEATURES) + 8
QUERIES_AT_ONCE = 2**18
# Node and row batch sizes for subtree histograms, chosen to fit in the CPU cache.
NODES_AT_ONCE, COUNTED_AT_ONCE = 2**8, 2**11


@dataclass(frozen=True)
class PartialTrees:
    """Trees keyed by id, grown until node weights fall below ``open_weight``."""

    trees: Mapping[int, np.ndarray]
    cuts: Mapping[str, np.ndarray]
    seed: int | None
    open_weight: float
    max_depth: int

    def train_pieces(self, block: Block) -> Iterator[tuple]:
        """Yield each tree's in-bag rows, packed by leaf, for leaves that may split further."""
        rows = np.empty((block[1].shape[1], TRAIN_BYTES), dtype=np.uint8)
        rows[:, :-1] = block[1].T
        for tree_id, nodes in self.trees.items():
            rows[:, -1] = bootstrap_weights(self.seed, tree_id, block)
            is_impure = (0 < nodes["total"]) & (nodes["total"] < nodes["weight"])
            is_splittable = is_impure & (nodes["weight"] < self.open_weight)
            leaves = leaves_of(nodes, block[1])
            selected = np.flatnonzero(is_splittable.take(leaves) & (rows[:, -1] > 0))
            for leaf, piece in _pack_rows_by_leaf(
                rows.take(selected, axis=0), leaves.take(selected)
            ):
                yield tree_id, leaf, False, piece

    def query_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all query rows, packed by leaf, for each tree."""
        for batch in filter(len, batches):
            bins = to_bins(batch, self.cuts)
            query_ids = batch["query_id"].to_numpy()
            rows = np.hstack([bins.T, query_ids.view(np.uint8).reshape(-1, 8)])
            for tree_id, nodes in self.trees.items():
                leaves, pieces = zip(
                    *_pack_rows_by_leaf(rows, leaves_of(nodes, bins)), strict=True
                )
                key_columns = (
                    pa.array(ids, pa.int32())
                    for ids in ([tree_id] * len(leaves), leaves)
                )
                columns = [
                    *key_columns,
                    pa.array([True] * len(leaves)),
                    pa.array(pieces),
                ]
                yield pa.record_batch(columns, names=[*PIECE_KEYS, "rows"])

    def finish(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Grow the subtrees and yield each query's probability of label 1 (``share``) per tree.

        The input must be sorted by ``PIECE_KEYS``.
        """
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for (tree_id, leaf), group in groupby(
            pieces, lambda piece: (piece["tree"], piece["leaf"])
        ):
            node = self.trees[tree_id][leaf]
            for train, queries in _unpack(group):
                probabilities = np.full(
                    queries.shape[1], node["total"] / node["weight"]
                )
                if train.size:
                    probabilities = grow_subtree(
                        train, queries, self.max_depth - int(node["depth"])
                    )
                query_ids = np.ascontiguousarray(queries[-8:].T).view(np.int64).ravel()
                yield pa.record_batch({"query_id": query_ids, "share": probabilities})


def grow_subtree(train: np.ndarray, queries: np.ndarray, n_levels: int) -> np.ndarray:
    """Grow a subtree of at most ``n_levels`` and return the mean label of each query's leaf.

    Splitting stops when there is no gain. Pure nodes and nodes without queries cannot affect the
    result, so they are not expanded. Histograms are built only for the lower-weight sibling; the
    other's are derived by subtraction from the parent's.
    """
    builder, train_rows, query_rows = (
        _HistogramBuilder(train),
        _Members.at_root(train),
        _Members.at_root(queries),
    )
    histograms, node_totals = builder.count(train_rows, 1)
    weight, label_sum = _unpack_words(node_totals)
    probabilities = np.full(queries.shape[1], label_sum / weight)
    stack = (
        [(n_levels, train_rows, query_rows, histograms, node_totals)]
        if n_levels
        else []
    )
    while stack:
        levels_left, train_rows, query_rows, histograms, node_totals = stack.pop()
        gains, features, thresholds, left_totals = _find_best_packed_splits(
            histograms, node_totals
        )
        child_totals = np.column_stack([left_totals, node_totals - left_totals]).ravel()
        weight, label_sum = _unpack_words(child_totals)
        query_rows = query_rows.descend(queries, features, thresholds)
        # With zero gain, each child either has its parent's mean label or is empty.
        means = np.divide(*_unpack_words(node_totals)[::-1]).repeat(2)
        has_gain = (gains > 0).repeat(2)
        probabilities[query_rows.rows] = np.divide(
            label_sum, weight, out=means, where=has_gain
        ).take(query_rows.nodes)
        has_queries = np.bincount(query_rows.nodes, minlength=len(child_totals)) > 0
        (to_expand,) = (
            has_gain & has_queries & (0 < label_sum) & (label_sum < weight)
        ).nonzero()
        if levels_left == 1 or not len(to_expand):
            continue
        train_rows = train_rows.descend(train, features, thresholds)
        for nodes in np.array_split(to_expand, -(-len(to_expand) // NODES_AT_ONCE)):
            parents = np.bincount(nodes >> 1).nonzero()[0]
            smaller = 2 * parents + (weight[1::2] < weight[::2]).take(parents)
            smaller_hists, _ = builder.count(
                train_rows.within(smaller, len(child_totals)), len(smaller)
            )
            parent_idx = parents.searchsorted(nodes >> 1)
            is_smaller = smaller.take(parent_idx) == nodes
            larger = nodes[~is_smaller]
            child_hists = smaller_hists.take(
                np.concatenate([parent_idx[~is_smaller], parent_idx[is_smaller]]),
                axis=0,
            )
            larger_hists = child_hists[: len(larger)]
            np.subtract(
                histograms.take(larger >> 1, axis=0), larger_hists, out=larger_hists
            )
            order = np.concatenate([larger, nodes[is_smaller]])
            members = (
                row_set.within(order, len(child_totals))
                for row_set in (train_rows, query_rows)
            )
            stack.append(
                (levels_left - 1, *members, child_hists, child_totals.take(order))
            )
    return probabilities


class _Members(NamedTuple):
    """Indices of a subset of a subtree's training or query rows, with their node assignments."""

    rows: np.ndarray
    nodes: np.ndarray

    @classmethod
    def at_root(cls, columns: np.ndarray) -> "_Members":
        return cls(np.arange(columns.shape[1]), np.zeros(columns.shape[1], dtype=int))

    def descend(
        self, bins: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> "_Members":
        """Reassign each row from its node ``n`` to child ``2 * n`` or ``2 * n + 1``."""
        values = bins.take((features * bins.shape[1]).take(self.nodes) + self.rows)
        return _Members(
            self.rows, self.nodes + self.nodes + (values > thresholds.take(self.nodes))
        )

    def within(self, selected_nodes: np.ndarray, n_nodes: int) -> "_Members":
        """Filter to the rows in ``selected_nodes``, renumbering the nodes in that order."""
        new_ids = np.full(n_nodes, -1)
        new_ids[selected_nodes] = np.arange(len(selected_nodes))
        nodes = new_ids.take(self.nodes)
        (matches,) = (nodes >= 0).nonzero()
        return _Members(self.rows.take(matches), nodes.take(matches))


class _HistogramBuilder:
    """Builds histograms for many small nodes from a subtree's training rows.

    Each row's weight and weighted label are packed into one word, so a single sum computes both.
    """

    def __init__(self, train: np.ndarray):
        feature_offsets = np.arange(len(FEATURES), dtype=np.uint16) * N_BINS
        self.cells = np.ascontiguousarray(train[:-2].T + feature_offsets)
        row_stats = np.column_stack([train[-1], train[-1] * train[-2]]).astype(
            np.uint32
        )
        self.words = row_stats.view(np.uint64).ravel()

    def count(self, members: _Members, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's packed histogram by feature and bin, and its packed total.

        The total is subtracted from each feature's last bin, so a cumulative sum resets between
        features.
        """
        n_features = self.cells.shape[1]
        histograms = np.zeros((n_nodes, n_features * N_BINS), np.uint64)
        for start in range(0, len(members.rows), COUNTED_AT_ONCE):
            rows, nodes = (
                values[start : start + COUNTED_AT_ONCE] for values in members
            )
            cells = (nodes * histograms.shape[1]).repeat(n_features)
            cells += self.cells.take(rows, axis=0).ravel()
            np.add.at(
                histograms.reshape(-1), cells, self.words.take(rows).repeat(n_features)
            )
        node_totals = histograms[:, :N_BINS].sum(axis=1)
        histograms[:, N_BINS - 1 :: N_BINS] -= node_totals[:, None]
        return histograms, node_totals


def _find_best_packed_splits(
    histograms: np.ndarray, node_totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain, feature and bin, and its left child's packed total.

    Selects the same splits as ``find_best_splits``.
    """
    is_candidate = histograms.astype(bool)
    is_candidate[:, 0] = True
    (cells,) = is_candidate.ravel().nonzero()
    bounds = cells.searchsorted(np.arange(len(histograms) + 1) * histograms.shape[1])
    starts = bounds[:-1]
    n_cells = bounds[1:] - bounds[:-1]
    left_totals = histograms.take(cells).cumsum()
    gains = compute_split_gains(
        *_unpack_words(node_totals).repeat(n_cells, axis=1), *_unpack_words(left_totals)
    )
    max_gains = np.maximum.reduceat(gains, starts)
    (max_indices,) = (gains == max_gains.repeat(n_cells)).nonzero()
    best = max_indices.take(max_indices.searchsorted(starts))
    features, thresholds = np.divmod(cells.take(best) % histograms.shape[1], N_BINS)
    return max_gains, features, thresholds.astype(np.uint8), left_totals.take(best)


def _unpack_words(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint32).reshape(-1, 2).T.astype(float, order="C")


def _stable_argsort(values: np.ndarray, max_value: int) -> np.ndarray:
    return np.argsort(values.astype(np.min_scalar_type(max_value)), kind="stable")


def _route_to_children(
    bins: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        bins.take((features * bins.shape[1]).take(nodes) + rows)
        > thresholds.take(nodes)
    )


def _pack_rows_by_leaf(
    rows: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    sizes = np.bincount(leaves)
    sorted_rows = rows.take(_stable_argsort(leaves, len(sizes)), axis=0)
    ends = sizes.cumsum()
    for leaf in np.flatnonzero(sizes).tolist():
        yield leaf, sorted_rows[ends[leaf] - sizes[leaf] : ends[leaf]].tobytes()


def _unpack(pieces: Iterable[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a leaf's training rows with each size-limited batch of its queries."""
    train, queries = bytearray(), bytearray()
    for piece in pieces:
        (queries if piece["is_query"] else train).extend(piece["rows"])
        if len(queries) >= QUERIES_AT_ONCE * QUERY_BYTES:
            yield _lines(train, TRAIN_BYTES), _lines(queries, QUERY_BYTES)
            queries = bytearray()
    if queries:
        yield _lines(train, TRAIN_BYTES), _lines(queries, QUERY_BYTES)


def _lines(buffer: bytearray, row_bytes: int) -> np.ndarray:
    return np.frombuffer(buffer, dtype=np.uint8).reshape(-1, row_bytes).T.copy()


register_pickle_by_value(__name__)
