"""Executor-side routines for training trees on blocks of binned rows.

A *block* is a byte matrix of shape (n_features + 1, n_rows), with the labels in the last matrix
row. *Histograms* are indexed by statistic (weight, then target sum), node, feature and bin.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa

from firsttry.operators.in_task import register_pickle_by_value

N_BINS = 32
# Up to this tree size, byte arithmetic per split is faster than lookups per level.
MAX_SWEEP_NODES = 127
# Extract set bits one at a time while more than PEELED_WORDS words remain and they average fewer
# than PEELED_BITS set bits.
PEELED_WORDS, PEELED_BITS = 512, 4
LEVELS_PER_PASS = 3
# Rows per bitmap segment, chosen so that a segment fills one CPU cache line.
SEGMENT_ROWS = 2**9

# A row's bootstrap count is Poisson(1), sampled from a lookup table indexed by 16 random bits.
_POISSON_CDF = tuple(accumulate(exp(-1) / factorial(k) for k in range(10)))
_POISSON_BUCKET_WIDTHS = np.diff(
    np.round(np.multiply(_POISSON_CDF, 2**16)), prepend=0
).astype(int)

# A (block ID, byte matrix) pair.
Block = tuple[int, np.ndarray]
# The paths from a root to a set of nodes at one depth. Each level holds every node's parent index
# in the previous level, and its condition encoded as ``2 * (feature * N_BINS + bin) + goes_right``.
Route = Sequence[tuple[np.ndarray, np.ndarray]]


def to_bins(
    batch: pa.RecordBatch | pa.Table, bin_edges: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return the bin index for each feature and row: the number of edges below the value."""
    bins = [
        np.searchsorted(edges, batch[name].to_numpy())
        for name, edges in bin_edges.items()
    ]
    return np.array(bins, dtype=np.uint8)


def sort_by_bytes(rows: np.ndarray) -> np.ndarray:
    """Sort binned rows so that bootstrap weights do not depend on shuffle arrival order.

    Two-byte keys let NumPy use radix sort, which avoids pairwise row comparisons.
    """
    return rows.take(
        np.lexsort(rows.view(">u2").T[::-1].astype(np.uint16, order="C")), axis=0
    )


class BootstrapSampler:
    """Generates per-tree bootstrap weights for a block's rows, identical on every pass.

    Without a seed, every weight is 1. Random bits are not cached, so request all of a tree's rows
    in one call.
    """

    def __init__(self, seed: int | None, block: Block):
        self.seed = seed
        self.number = block[0]
        self.n_rows = block[1].shape[1]
        self._draws = np.arange(len(_POISSON_BUCKET_WIDTHS), dtype=np.uint8).repeat(
            _POISSON_BUCKET_WIDTHS
        )

    def weights(self, tree_id: int, row_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        if self.seed is None:
            return [np.ones(len(rows), dtype=np.uint8) for rows in row_sets]
        bit_generator = np.random.PCG64([self.seed, tree_id, self.number])
        random_bits = bit_generator.random_raw(self.n_rows // 4 + 1).view(np.uint16)
        return [self._draws.take(random_bits.take(rows)) for rows in row_sets]


def bootstrap_weights(seed: int | None, tree_id: int, block: Block) -> np.ndarray:
    """Return one tree's bootstrap weights for all rows of a block."""
    return BootstrapSampler(seed, block).weights(
        tree_id, [np.arange(block[1].shape[1])]
    )[0]


def build_condition_bitmaps(bins: np.ndarray, routes: Iterable[Route]) -> np.ndarray:
    """Build a bitmap of matching rows for each split condition in ``routes``."""
    n_bytes = (bins.shape[1] + 7) // 8
    padded_bytes = n_bytes + -n_bytes % (SEGMENT_ROWS // 8)
    bitmaps = np.zeros((2 * N_BINS * len(bins), padded_bytes), dtype=np.uint8)
    all_rows_mask = np.packbits(np.ones(bins.shape[1], dtype=bool), bitorder="little")
    splits = {
        split
        for route in routes
        for _, conditions in route
        for split in (conditions // 2).tolist()
    }
    for split in splits:
        goes_left = np.packbits(
            bins[split // N_BINS] <= split % N_BINS, bitorder="little"
        )
        bitmaps[2 * split, :n_bytes] = goes_left
        bitmaps[2 * split + 1, :n_bytes] = goes_left ^ all_rows_mask
    return bitmaps


def follow(
    route: Route, bitmaps: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (node position, row index) arrays for the rows that reach the route's last level."""
    if not route:
        return np.zeros(n_rows, dtype=int), np.arange(n_rows)
    masks = [bitmaps[condition] for condition in route[0][1].tolist()]
    for parents, conditions in route[1:]:
        branches = zip(parents.tolist(), conditions.tolist(), strict=True)
        masks = [masks[parent] & bitmaps[condition] for parent, condition in branches]
    return find_set_bits(np.array(masks))


def find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (mask index, row index) arrays for all set bits, in no particular order.

    Small nodes have sparse bitmaps. Repeatedly extracting each word's lowest set bit finds most of
    their rows and leaves few words to unpack.
    """
    words_per_mask = masks.shape[1] // 4
    (word_indices,) = (masks.view("<u4").ravel() != 0).nonzero()
    words = masks.view("<u4").take(word_indices)
    mask_ids = word_indices // words_per_mask
    offsets = (word_indices - mask_ids * words_per_mask) << 5
    matches = []
    while len(words) > PEELED_WORDS and np.bitwise_count(
        words
    ).sum() < PEELED_BITS * len(words):
        decremented = words - 1
        matches.append((mask_ids, offsets + np.bitwise_count(decremented & ~words)))
        words &= decremented
        (active,) = (words != 0).nonzero()
        words = words.take(active)
        mask_ids = mask_ids.take(active)
        offsets = offsets.take(active)
    (set_bits,) = (
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool).nonzero()
    )
    bit_word_indices = set_bits >> 5
    matches.append(
        (
            mask_ids.take(bit_word_indices),
            offsets.take(bit_word_indices) + (set_bits & 31),
        )
    )
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def count_end_nodes(route: Route) -> int:
    return len(route[-1][0]) if route else 1


def leaves_of(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row."""
    if len(nodes) <= MAX_SWEEP_NODES:
        return _find_leaves_by_sweeps(nodes, bins)
    rows = np.arange(bins.shape[1])
    node_ids = np.zeros(bins.shape[1], dtype=int)
    left_ids = nodes["left"].astype(int)
    offsets = nodes["feature"].astype(int) * len(rows)
    for _ in range(nodes["depth"].max()):
        node_ids = left_ids.take(node_ids) + (
            bins.take(offsets.take(node_ids) + rows) > nodes["bin"].take(node_ids)
        )
    return node_ids


def _find_leaves_by_sweeps(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Find each row's leaf by scanning all rows once per split, parents before children."""
    node_ids = np.zeros(bins.shape[1], dtype=np.uint8)
    for node, (left, feature, split_bin) in enumerate(
        nodes[["left", "feature", "bin"]].tolist()
    ):
        if left != node:
            child_offsets = (bins[feature] > split_bin).view(np.uint8) + (left - node)
            node_ids += child_offsets * (node_ids == node).view(np.uint8)
    return node_ids.astype(int)


def compute_split_gains(
    weight: np.ndarray,
    total: np.ndarray,
    left_weight: np.ndarray,
    left_total: np.ndarray,
) -> np.ndarray:
    """Return each split's reduction in squared error, or 0 if all rows go left."""
    denominator = np.maximum(left_weight * (weight - left_weight) * weight, 1)
    return np.square(left_total * weight - total * left_weight) / denominator


def find_best_splits(
    histograms: np.ndarray, min_leaf_weight: float
) -> tuple[np.ndarray, ...]:
    """Return the gain, feature, bin and left-child statistics of each node's best split.

    Gain is the reduction in squared error. Ties go to the first feature and bin. For 0/1 labels,
    Gini impurity selects the same split.
    """
    _, n_nodes, n_features, _ = histograms.shape
    candidates = np.flatnonzero(histograms[0] > 0)
    histogram_ids = candidates // N_BINS
    node_ids = histogram_ids // n_features
    node_stats = histograms[:, :, 0].sum(axis=2).repeat(n_features, axis=1)
    left_stats = histograms.reshape(2, -1).take(candidates, axis=1).cumsum(axis=1)
    left_stats -= (node_stats.cumsum(axis=1) - node_stats).take(histogram_ids, axis=1)
    (weight, total), (left_weight, left_total) = (
        node_stats.take(histogram_ids, axis=1),
        left_stats,
    )
    gains = compute_split_gains(weight, total, left_weight, left_total)
    gains *= np.minimum(left_weight, weight - left_weight) >= min_leaf_weight
    max_gains = np.maximum.reduceat(
        gains, np.searchsorted(node_ids, np.arange(n_nodes))
    )
    max_indices = np.flatnonzero(gains == max_gains.take(node_ids))
    best = max_indices[np.searchsorted(node_ids[max_indices], np.arange(n_nodes))]
    return (
        max_gains,
        histogram_ids[best] % n_features,
        candidates[best] % N_BINS,
        left_stats[:, best],
    )


def predict_tree(
    tree: Mapping[str, np.ndarray], points: np.ndarray, max_depth: int | None = None
) -> np.ndarray:
    """Return the ``value`` of each point's leaf, or of its node at ``max_depth`` if reached first.

    A leaf is its own ``left`` and ``right`` child. Points that have reached a leaf are removed from
    the traversal every ``LEVELS_PER_PASS`` levels.
    """
    children = np.column_stack([tree["right"], tree["left"]]).astype(int)
    features = tree["feature"].astype(int)
    is_split = tree["left"] != tree["right"]
    rows, (final_node_ids, node_ids) = np.arange(len(points)), np.zeros(
        (2, len(points)), dtype=int
    )
    remaining_levels = len(children) if max_depth is None else max_depth
    while len(rows) and remaining_levels > 0:
        offsets = rows * points.shape[1]
        for _ in range(min(LEVELS_PER_PASS, remaining_levels)):
            goes_left = points.take(offsets + features.take(node_ids)) <= tree[
                "threshold"
            ].take(node_ids)
            node_ids = children.take(node_ids + node_ids + goes_left)
        final_node_ids[rows], remaining_levels = (
            node_ids,
            remaining_levels - LEVELS_PER_PASS,
        )
        (active,) = is_split.take(node_ids).nonzero()
        rows = rows.take(active)
        node_ids = node_ids.take(active)
    return tree["value"].take(final_node_ids)


register_pickle_by_value(__name__)
