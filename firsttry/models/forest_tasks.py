"""Executor-side histogram computation for one level of many bootstrapped trees.

Trees trained on samples of the same log often contain identical nodes, especially large ones. The
rows of such a shared node are looked up once, and the weights of several trees are packed into one
machine word so that a single addition updates them all. Counts remain exact for each tree's sample.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firsttry.models.tree_tasks import (
    N_BINS,
    SEGMENT_ROWS,
    Block,
    BootstrapSampler,
    Route,
    build_condition_bitmaps,
    count_end_nodes,
)
from firsttry.operators.in_task import register_pickle_by_value

TREES_PER_WORD = 4
# Bootstrap weights average 1, so this many rows sum to about a quarter of a tree's 16-bit range.
ROWS_PER_WORD = 2**14
# Minimum row count at which it is faster to count two features at once in a joint histogram.
MIN_PAIRED_ROWS = 2**12
COUNT_BATCH_SIZE = 2**11
N_SORT_FEATURES = 2


class SharedNode(NamedTuple):
    """A node common to several trees: its split conditions, those trees, and its slot in each."""

    conditions: np.ndarray
    trees: Sequence[int]
    slots: np.ndarray


@dataclass(frozen=True)
class TreeLevel:
    """The end nodes of ``routes``, each with a histogram slot in its tree's range in ``spans``.

    ``own`` maps each tree to the route and slots of its nodes that are not in ``shared``.
    """

    routes: Mapping[int, Route]
    spans: Mapping[int, slice]
    shared: Sequence[SharedNode]
    own: Mapping[int, tuple[Route, np.ndarray]]

    def count_labels(
        self, seed: int | None, blocks: Iterable[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's id and the histograms of its end nodes for one partition."""
        counts = None
        paths = {
            tree_id: _get_path_conditions(route)
            for tree_id, (route, _) in self.own.items()
        }
        for block in blocks:
            if counts is None:
                n_slots = max(span.stop for span in self.spans.values())
                counts = np.zeros(
                    (n_slots, len(block[1]) - 1, 2, N_BINS), dtype=np.uint32
                )
            self._count_block(counts, block[1], BootstrapSampler(seed, block), paths)
        for tree_id, span in self.spans.items() if counts is not None else ():
            histograms = counts[span].transpose(2, 0, 1, 3)
            histograms[0] += histograms[1]
            yield tree_id, histograms.astype(
                np.min_scalar_type(histograms.max()), order="C"
            )

    def _count_block(
        self,
        counts: np.ndarray,
        bins: np.ndarray,
        sampler: BootstrapSampler,
        paths: Mapping[int, np.ndarray],
    ) -> None:
        """Accumulate one block into ``counts``, indexed by slot, feature, label and bin."""
        block = _SortedBlock(
            bins, _find_most_tested_features(paths.values()), self.routes.values()
        )
        index = _HistogramIndex(block.bins)
        shared = []
        shared_by_tree = defaultdict(list)
        for node in self.shared:
            _, rows = block.rows_on(node.conditions[:, None])
            source_rows = block.order.take(rows)
            weights = np.empty((len(node.trees), len(rows)), dtype=np.uint8)
            shared.append((node.slots, rows, weights))
            for tree_id, buffer in zip(node.trees, weights, strict=True):
                shared_by_tree[tree_id].append((source_rows, buffer))
        for tree_id in self.spans:
            node_ids, rows = (
                block.rows_on(paths[tree_id])
                if tree_id in paths
                else np.empty((2, 0), int)
            )
            row_sets = [
                block.order.take(rows),
                *(source_rows for source_rows, _ in shared_by_tree[tree_id]),
            ]
            own_weights, *shared_weights = sampler.weights(tree_id, row_sets)
            for (_, buffer), weights in zip(
                shared_by_tree[tree_id], shared_weights, strict=True
            ):
                buffer[:] = weights
            if len(in_bag := np.flatnonzero(own_weights > 0)):
                _, slots = self.own[tree_id]
                index.count_apart(
                    counts,
                    slots,
                    node_ids.take(in_bag),
                    rows.take(in_bag),
                    own_weights.take(in_bag),
                )
        for slots, rows, weights in shared:
            for batch in _iter_slices(len(rows), ROWS_PER_WORD):
                counts[slots] += index.count_together(rows[batch], weights[:, batch])


class _SortedBlock:
    """A block sorted by selected features, so nodes that split on them can skip most segments.

    ``order`` holds each row's index in the original block, which bootstrap sampling is keyed on.
    """

    def __init__(
        self, bins: np.ndarray, features: Sequence[int], routes: Iterable[Route]
    ):
        self.order = (
            np.lexsort(bins[features[::-1]]) if features else np.arange(bins.shape[1])
        )
        self.bins = bins.take(self.order, axis=1) if features else bins
        self.bits = build_condition_bitmaps(self.bins, routes).reshape(
            -1, SEGMENT_ROWS // 8
        )
        starts = np.arange(0, bins.shape[1], SEGMENT_ROWS)
        thresholds = np.arange(N_BINS)[:, None]
        any_left = np.minimum.reduceat(self.bins, starts, axis=1)[:, None] <= thresholds
        any_right = np.maximum.reduceat(self.bins, starts, axis=1)[:, None] > thresholds
        self.some_meet = np.stack([any_left, any_right], axis=2).reshape(
            -1, len(starts)
        )

    def rows_on(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (path, row) indices for rows matching all conditions in a column of ``paths``."""
        n_rows = len(self.order)
        n_segments = self.some_meet.shape[1]
        if not len(paths):
            return np.zeros(n_rows, dtype=int), np.arange(n_rows)
        candidates = np.flatnonzero(self.some_meet.take(paths, axis=0).all(axis=0))
        path_ids, segments = np.divmod(candidates, n_segments)
        masks = self.bits.take(
            paths.take(path_ids, axis=1) * n_segments + segments, axis=0
        )
        is_match = np.unpackbits(np.bitwise_and.reduce(masks), bitorder="little").view(
            bool
        )
        (matches,) = is_match.nonzero()
        candidate_ids = matches // SEGMENT_ROWS
        offsets = segments - np.arange(len(segments))
        return path_ids.take(candidate_ids), matches + (offsets * SEGMENT_ROWS).take(
            candidate_ids
        )


class _HistogramIndex:
    """Histogram cell indices for a block's rows, by (label, bin) and by (label, bin pair)."""

    def __init__(self, bins: np.ndarray):
        self.n_features = len(bins) - 1
        label_offsets = bins[-1].astype(np.uint16) * N_BINS
        feature_offsets = np.arange(self.n_features, dtype=np.uint16)[:, None] * (
            2 * N_BINS
        )
        self.singles = np.ascontiguousarray(
            (feature_offsets + label_offsets + bins[:-1]).T
        )
        self.pairs = (label_offsets + bins[::2]) * N_BINS + bins[1::2]

    def count_apart(
        self,
        counts: np.ndarray,
        slots: np.ndarray,
        node_ids: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each row's weight to its node's slot in ``counts``."""
        offsets = (slots * counts[0].size).take(node_ids)
        weights = weights.astype(counts.dtype)
        for batch in _iter_slices(len(rows), COUNT_BATCH_SIZE):
            cells = offsets[batch].repeat(self.n_features)
            cells += self.singles.take(rows[batch], axis=0).ravel()
            np.add.at(counts.reshape(-1), cells, weights[batch].repeat(self.n_features))

    def count_together(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, of shape (trees, rows), by tree, feature, label and bin."""
        n_words = -(-len(weights) // TREES_PER_WORD)
        lanes = np.zeros((n_words, len(rows), TREES_PER_WORD), dtype=np.uint16)
        for lane in range(TREES_PER_WORD):
            lane_weights = weights[lane::TREES_PER_WORD]
            lanes[: len(lane_weights), :, lane] = lane_weights
        sum_fn = self._sum_pairs if len(rows) >= MIN_PAIRED_ROWS else self._sum_singles
        sums = sum_fn(rows, lanes.view(np.uint64)[..., 0])
        by_tree = (
            sums.view(np.uint16).reshape(n_words, -1, TREES_PER_WORD).transpose(0, 2, 1)
        )
        return by_tree.reshape(-1, self.n_features, 2, N_BINS)[: len(weights)]

    def _sum_singles(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        cells = self.singles.take(rows, axis=0).ravel().astype(np.intp)
        sums = np.zeros((len(words), self.n_features * 2 * N_BINS), dtype=np.uint64)
        for histogram, packed_weights in zip(sums, words, strict=True):
            np.add.at(histogram, cells, packed_weights.repeat(self.n_features))
        return sums

    def _sum_pairs(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        pairs = self.pairs.take(rows, axis=1).astype(np.intp)
        sums = np.empty((len(words), self.n_features, 2, N_BINS), dtype=np.uint64)
        for histogram, packed_weights in zip(sums, words, strict=True):
            joint = np.zeros((len(pairs), 2, N_BINS, N_BINS), dtype=np.uint64)
            for pair_sums, cells in zip(joint, pairs, strict=True):
                np.add.at(pair_sums.reshape(-1), cells, packed_weights)
            # The last feature is paired with the label, whose marginal sums are not needed.
            histogram[::2], histogram[1::2] = joint.sum(axis=3), joint[:-1].sum(axis=2)
        return sums


def _get_path_conditions(route: Route) -> np.ndarray:
    """Return the split conditions leading to a route's end nodes, one column per node."""
    paths = np.empty((len(route), count_end_nodes(route)), dtype=int)
    node_ids = np.arange(count_end_nodes(route))
    for level, (parents, conditions) in zip(paths, reversed(route), strict=True):
        level[:], node_ids = conditions.take(node_ids), parents.take(node_ids)
    return paths


def _find_most_tested_features(paths: Iterable[np.ndarray]) -> list[int]:
    """Return the features used most in the paths' conditions, or an empty list if there are none."""
    conditions = np.concatenate([np.empty(0, dtype=int), *paths], axis=None)
    return np.argsort(-np.bincount(conditions // (2 * N_BINS)))[
        :N_SORT_FEATURES
    ].tolist()


def _iter_slices(n_rows: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


register_pickle_by_value(__name__)
