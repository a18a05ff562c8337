"""Executor-side gradient boosting operations on binned blocks and their current margins."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firsttry.models.tree_tasks import (
    N_BINS,
    Route,
    build_condition_bitmaps,
    follow,
    leaves_of,
    count_end_nodes,
    to_bins,
)
from firsttry.operators.in_task import register_pickle_by_value

# Targets are quantised to multiples of this step so their sums are independent of partitioning.
TARGET_STEP = 2.0**-24

# A block's bins and margins. Margins are None until the first tree is fitted.
ScoredBlock = tuple[np.ndarray, np.ndarray | None]


@dataclass(frozen=True)
class BoostingRounds:
    """Bin edges plus each round's tree nodes and per-leaf log-odds contributions."""

    cuts: Mapping[str, np.ndarray]
    trees: Sequence[tuple[np.ndarray, np.ndarray]]

    def terms(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each round's contribution to the log odds of every row."""
        bins = to_bins(batch, self.cuts)
        return (values[leaves_of(nodes, bins)] for nodes, values in self.trees)


def add_trees(
    trees: Sequence[tuple[np.ndarray, float]], block: ScoredBlock
) -> ScoredBlock:
    """Add the weighted outputs of ``trees`` to the block's margins."""
    bins, margins = block
    for nodes, weight in trees:
        outputs = (weight * nodes["total"] / nodes["weight"]).take(
            leaves_of(nodes, bins)
        )
        margins = outputs if margins is None else margins + outputs
    return bins, margins


def sum_targets(
    route: Route, blocks: Iterable[ScoredBlock]
) -> Iterator[np.ndarray | int]:
    """Yield a partition's negative-gradient histograms, using -1/+1 labels in the first round."""
    histograms = 0
    for bins, margins in blocks:
        node_indices = row_indices = None
        if route:
            node_indices, row_indices = follow(
                route, build_condition_bitmaps(bins, [route]), bins.shape[1]
            )
        targets = 2.0 * _take_rows(bins[-1], row_indices) - 1
        if margins is not None:
            targets = 2 * (targets - np.tanh(_take_rows(margins, row_indices)))
        histograms += compute_target_histograms(
            bins, row_indices, node_indices, count_end_nodes(route), targets
        )
    yield histograms


def compute_target_histograms(
    bins: np.ndarray,
    row_indices: np.ndarray | None,
    node_indices: np.ndarray | None,
    n_nodes: int,
    targets: np.ndarray,
) -> np.ndarray:
    """Return row counts and quantised target sums by node, feature and bin.

    One addition updates both statistics for two features: the target (high bits) and count (low
    bits) are packed into an int64 and added to the pair's joint histogram. Targets of magnitude
    at most 4 allow up to 2**18 - 1 rows without overflow. At the root, ``row_indices`` and
    ``node_indices`` are None and the whole block is read without indexing.
    """
    count_bits = len(targets).bit_length()
    packed_stats = (np.rint(targets / TARGET_STEP).astype(np.int64) << count_bits) + 1
    sums = np.empty((len(bins) // 2, 2, n_nodes, N_BINS), dtype=np.int64)
    joint_hist = np.empty((n_nodes, N_BINS, N_BINS), dtype=np.int64)
    offsets = (
        0
        if node_indices is None
        else node_indices.astype(np.min_scalar_type(joint_hist.size)) * N_BINS**2
    )
    # Process one feature pair at a time with narrow dtypes to keep the working set in CPU cache.
    for pair_sums, first_bins, second_bins in zip(
        sums, bins[::2], bins[1::2], strict=True
    ):
        flat_indices = offsets + _take_rows(
            first_bins.astype(np.uint16) * N_BINS + second_bins, row_indices
        )
        joint_hist.fill(0)
        np.add.at(joint_hist.reshape(-1), flat_indices, packed_stats)
        pair_sums[0], pair_sums[1] = joint_hist.sum(axis=2), joint_hist.sum(axis=1)
    # The last feature is paired with the label; drop the label's unused histogram.
    sums = sums.reshape(len(bins), n_nodes, N_BINS)[:-1].transpose(1, 0, 2)
    return np.array([sums & (2**count_bits - 1), (sums >> count_bits) * TARGET_STEP])


def _take_rows(line: np.ndarray, row_indices: np.ndarray | None) -> np.ndarray:
    return line if row_indices is None else line.take(row_indices)


register_pickle_by_value(__name__)
