"""Executor-side steps of the neighbour search, each run on a bounded subset of the points."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firsttry.operators.boxes import SPLIT_DTYPE, Boxes
from firsttry.operators.in_task import as_matrix, register_pickle_by_value

# Distances are rounded to this many decimals for ranking, so floating-point noise cannot break ties.
DECIMALS = 6
# A point this far outside a radius can still tie with the point that defined the radius.
TIE_MARGIN = 2 * 10.0**-DECIMALS
# Number of pairwise distances held in memory at a time.
BLOCK_SIZE = 2**17
# Maximum number of points in the leaf used to compute a query's search radius.
RADIUS_POINTS = 1024


class SpatialPartitioner(Boxes):
    """A k-d tree built from median splits of a sample. Deterministic for a given sample."""

    def __init__(self, sample: np.ndarray, min_points: int, max_points: int):
        self.members: dict[int, np.ndarray] = {}
        nodes = []
        self._grow(nodes, sample, min_points, max_points)
        super().__init__(np.array(nodes, dtype=SPLIT_DTYPE))

    def radius(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a radius for each point that is guaranteed to contain ``k`` sample points."""
        cells = self.locate(points)
        radius = np.full(len(points), np.inf)
        for cell in np.unique(cells):
            if len(self.members[cell]) >= k:
                point_idx = np.flatnonzero(cells == cell)
                *_, distances = find_k_nearest(points[point_idx], self.members[cell], k)
                radius[point_idx] = distances.reshape(-1, k).max(axis=1)
        return radius

    def _grow(
        self, nodes: list, points: np.ndarray, min_points: int, max_points: int
    ) -> int:
        node_id = len(nodes)
        nodes.append((0, np.inf, node_id, node_id))
        if len(points) > max_points:
            for axis in np.argsort(-np.ptp(points, axis=0), kind="stable"):
                threshold = _find_median_split(np.sort(points[:, axis]), min_points)
                if threshold is not None:
                    left_mask = points[:, axis] <= threshold
                    left = self._grow(nodes, points[left_mask], min_points, max_points)
                    right = self._grow(
                        nodes, points[~left_mask], min_points, max_points
                    )
                    nodes[node_id] = (axis, threshold, left, right)
                    return node_id
        self.members[node_id] = points
        return node_id


@dataclass(frozen=True)
class CellSearchTasks:
    """Arrow functions for a neighbour search over the cells of ``boxes``."""

    boxes: Boxes
    k: int
    reach: float

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append a ``cell`` column with each point's cell ID."""
        for batch in filter(len, batches):
            cells = self.boxes.locate(as_matrix(batch["point"]))
            yield batch.append_column("cell", pa.array(cells))

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return only the ``cell`` column, to avoid serializing points just to count them."""
        return (batch.select(["cell"]) for batch in self.place(batches))

    def probe(self, queries: pa.Table, reference_points: pa.Table) -> pa.Table:
        """Emit one probe per query for each cell within its search radius, scaled by ``reach``.

        The radius is computed from the reference points in the query's own cell.
        """
        query_idx = cells = np.empty(0, dtype=np.int64)
        gaps = np.empty(0)
        radius = np.full(queries.num_rows, np.inf)
        if queries.num_rows:
            points = as_matrix(queries["point"])
            if reference_points.num_rows:
                tree = SpatialPartitioner(
                    as_matrix(reference_points["point"]), self.k, RADIUS_POINTS
                )
                radius = pad_radius(tree.radius(points, self.k))
            query_idx, cells, gaps = self.boxes.within(points, radius * self.reach)
        replicated = {
            name: queries[name].take(query_idx) for name in ("query_id", "point")
        }
        return pa.table(
            replicated | {"radius": radius[query_idx], "gap": gaps, "cell": cells}
        )

    def answer(self, probes: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each probe's ``k`` nearest candidates in the cell, filtered by its radius."""
        query_idx = candidate_idx = np.empty(0, dtype=np.int64)
        distances = np.empty(0)
        if probes.num_rows and candidates.num_rows:
            candidates = candidates.sort_by(
                [("candidate_id", "ascending"), ("label", "ascending")]
            )
            points = as_matrix(probes["point"]), as_matrix(candidates["point"])
            query_idx, candidate_idx, distances = find_k_nearest(*points, self.k)
            # Keep all matches in the query's own cell: a low reach may skip the cell that set
            # the radius.
            is_own_cell = probes["gap"].to_numpy() == 0
            mask = is_own_cell[query_idx] | (
                distances <= probes["radius"].to_numpy()[query_idx]
            )
            query_idx = query_idx[mask]
            candidate_idx = candidate_idx[mask]
            distances = distances[mask]
        return pa.table(
            {
                "query_id": probes["query_id"].take(query_idx),
                "candidate_id": candidates["candidate_id"].take(candidate_idx),
                "label": candidates["label"].take(candidate_idx),
                "distance": distances,
                "rounded": distances.round(DECIMALS),
            }
        )


def split_cell(sample: pa.Table, min_points: int, max_points: int) -> pa.Table:
    """Build a k-d tree that splits the sample's cell, and return its serialized ``nodes``."""
    tree = SpatialPartitioner(as_matrix(sample["point"]), min_points, max_points)
    return pa.table({"cell": sample["cell"][:1], "nodes": [tree.nodes.tobytes()]})


def find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find each query's ``k`` nearest candidates, nearest first.

    Returns (query indices, candidate indices, distances). Ties go to the lower candidate index.
    Matrix multiplication is fast but loses precision, so it only builds a shortlist, with a
    tolerance for rounding error. Final distances are computed from coordinate differences.
    """
    center = candidates.mean(axis=0)
    centered = candidates - center
    candidate_sq_norms = np.einsum("ij,ij->i", centered, centered)
    kth = min(k, len(candidates)) - 1
    block_rows = max(1, BLOCK_SIZE // len(candidates))
    results = []
    for start in range(0, len(queries), block_rows):
        block = queries[start : start + block_rows] - center
        query_sq_norms = np.einsum("ij,ij->i", block, block)
        # Squared distances minus the query's squared norm.
        scores = (-2 * block) @ centered.T + candidate_sq_norms
        error = (
            1e-15 * (queries.shape[1] + 4) * (query_sq_norms + candidate_sq_norms.max())
        )
        cutoff = (
            pad_radius(
                np.sqrt(np.partition(scores, kth)[:, kth] + query_sq_norms + error)
            )
            ** 2
            + error
            - query_sq_norms
        )
        query_idx, candidate_idx = np.nonzero(scores <= cutoff[:, None])

        distances = np.linalg.norm(
            queries[start + query_idx] - candidates[candidate_idx], axis=1
        )
        order = np.lexsort((candidate_idx, distances.round(DECIMALS), query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append(
            (start + query_idx[top_k], candidate_idx[top_k], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def pad_radius(radius: np.ndarray) -> np.ndarray:
    """Pad the radius to allow for ties and for rounding error in large distances."""
    return radius * (1 + 1e-12) + TIE_MARGIN


def _find_median_split(values: np.ndarray, min_points: int) -> float | None:
    """Return the split threshold closest to the median of the sorted values.

    Returns None if no split leaves at least ``min_points`` on each side.
    """
    left_sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_points) & (left_sizes <= len(values) - min_points)
    ]
    if not len(left_sizes):
        return None
    split_idx = left_sizes[np.abs(2 * left_sizes - len(values)).argmin()]
    below = values[split_idx - 1]
    above = values[split_idx]
    return float(min(below / 2 + above / 2, np.nextafter(above, below)))


register_pickle_by_value(__name__)
