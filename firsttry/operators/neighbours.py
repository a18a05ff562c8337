"""A k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

1. To prevent skew, candidates at the same point are capped at the first ``k`` in tie-break order.
   These points are found by counting hashes, so other candidates are not shuffled or materialized.
2. Starting from a single cell, each oversized cell is split into up to about a thousand subcells
   by a k-d tree built on a bounded sample, until all cells are small enough.
   This does not shuffle candidates: a scan assigns their cells from the splits.
3. Each query gets a search radius from its own cell that is guaranteed to contain ``k`` candidates.
   The query is replicated only to the cells within that radius, as one *probe* per cell.
4. Each cell is searched for its probes' neighbours, and the top ``k`` per query are kept.

Each task processes a bounded number of probes against one cell's candidates or sample. Only row
counts and the splits (64 bytes per cell) are collected to the driver. Each additional level of
splitting supports a thousand times more rows and shuffles only its sample.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from firsttry.operators.boxes import SPLIT_DTYPE, Boxes
from firsttry.operators.cells import TASK_ROWS, Placed
from firsttry.operators.lookups import Lookup, get_broadcast_limit
from firsttry.operators.neighbour_tasks import CellSearchTasks, split_cell
from firsttry.operators.reshape import union_all
from firsttry.sources.scratch import materialize

CANDIDATE_SCHEMA = "candidate_id bigint, label int, point array<double>, cell bigint"
QUERY_SCHEMA = "query_id bigint, point array<double>, cell bigint"
PROBE_SCHEMA = (
    "query_id bigint, point array<double>, radius double, gap double, cell bigint"
)
NEIGHBOUR_SCHEMA = (
    "query_id bigint, candidate_id bigint, label int, distance double, rounded double"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourSearch:
    """Find each query's ``k`` nearest candidates by Euclidean distance.

    The search is exact when ``reach`` is 1. A smaller value makes it approximate: radii are
    computed from the samples and scaled by ``reach`` when probing other cells. This saves a shuffle
    and still returns ``k`` true distances per query, though a few may not be the nearest. The other
    settings control task size and do not change an exact result.
    """

    k: int
    reach: float = 1.0
    cell_rows: int = 4096
    max_parts: int = 1024
    task_rows: int = TASK_ROWS

    def join(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join (unique ``query_id``, ``point``) to (``candidate_id``, ``label``, ``point``).

        Returns ``query_id``, a 1-based ``neighbour_rank``, ``candidate_id``, ``label`` and
        ``distance``. Distances are ranked at six decimals; ties go to the smaller ``candidate_id``.
        Both inputs are scanned more than once, so they should be materialized.
        """
        tasks, candidates_by_cell, samples = self._divide(self._contenders(candidates))
        points = queries.select("query_id", "point")
        queries_by_cell = _assign_cells(points, tasks, QUERY_SCHEMA)
        reference_points = candidates_by_cell.rows
        if samples and self.reach < 1:
            reference_points = (
                union_all(samples)
                .drop("cell")
                .mapInArrow(tasks.place, CANDIDATE_SCHEMA)
            )
        reference_points = reference_points.select("point", "cell")
        probes_df = queries_by_cell.meet(
            reference_points, tasks.probe, PROBE_SCHEMA, self._task_probes
        )
        probes = Placed.of(materialize(probes_df))
        logger.info(
            "Searching %d cells with %d probes.",
            candidates_by_cell.n_cells,
            probes.n_rows,
        )

        order = "ORDER BY rounded, candidate_id, label"
        return (
            probes.meet(
                candidates_by_cell.rows,
                tasks.answer,
                NEIGHBOUR_SCHEMA,
                self._task_probes,
            )
            .selectExpr(
                "*",
                f"row_number() OVER (PARTITION BY query_id {order}) AS neighbour_rank",
            )
            .filter(f"neighbour_rank <= {self.k}")
            .selectExpr(
                "query_id", "neighbour_rank", "candidate_id", "label", "distance"
            )
        )

    @property
    def _part_points(self) -> int:
        """Maximum sample points per subcell, large enough that a radius covers only part of one."""
        return max(64, 4 * self.k)

    @property
    def _cell_limit(self) -> int:
        return max(self.cell_rows, 2 * self._part_points)

    @property
    def _task_probes(self) -> int:
        """Probes per task. Lower than ``task_rows`` because each probe produces several rows."""
        return max(1, self.task_rows // 8)

    def _contenders(self, candidates: DataFrame) -> DataFrame:
        """Keep at most ``k`` candidates per distinct point, in tie-break order."""
        columns = ["candidate_id", "label", "point"]
        hashed = candidates.selectExpr(*columns, "xxhash64(point) AS hash")
        counts = hashed.groupBy("hash").count()
        hot_hashes = Lookup.measure(
            counts.filter(f"count > {self.k}").select("hash"), ["hash"]
        )

        def keep_top_k_per_point(df: DataFrame) -> DataFrame:
            # Partition by hash first so the sort rarely has to compare full point arrays.
            rank_sql = "row_number() OVER (PARTITION BY hash, point ORDER BY candidate_id, label)"
            ranked = df.selectExpr("*", f"{rank_sql} AS place")
            return materialize(ranked.filter(f"place <= {self.k}").select(columns))

        if not hot_hashes.size_bytes:
            return candidates.select(columns)
        if hot_hashes.size_bytes > get_broadcast_limit(candidates.sparkSession):
            return keep_top_k_per_point(hashed)
        broadcast_hashes = broadcast(hot_hashes.table)
        non_skewed = hashed.join(broadcast_hashes, "hash", "anti").select(columns)
        return non_skewed.union(
            keep_top_k_per_point(hashed.join(broadcast_hashes, "hash", "semi"))
        )

    def _divide(
        self, candidates: DataFrame
    ) -> tuple[CellSearchTasks, Placed, list[DataFrame]]:
        """Split cells until none is oversized or no further split is possible.

        Returns the search tasks, the candidates with their assigned cells, and the samples used.
        """
        tasks = CellSearchTasks(Boxes(), self.k, self.reach)
        candidates_by_cell = Placed.in_one_cell(candidates)
        samples = []
        leaf_size_bounds = (self.k, self._part_points)

        def build_subtree(sample: pa.Table) -> pa.Table:
            return split_cell(sample, *leaf_size_bounds)

        while candidates_by_cell.largest > self._cell_limit:
            sample = candidates_by_cell.sample_oversized(
                self._cell_limit, self._part_points, self.max_parts
            )
            subtrees_df = sample.groupBy("cell").applyInArrow(
                build_subtree, "cell bigint, nodes binary"
            )
            subtrees = {
                cell: np.frombuffer(nodes, dtype=SPLIT_DTYPE)
                for cell, nodes in subtrees_df.collect()
            }
            if all(len(nodes) == 1 for nodes in subtrees.values()):
                logger.warning(
                    "A task gets %d points that cannot be divided.",
                    candidates_by_cell.largest,
                )
                break
            tasks = replace(tasks, boxes=tasks.boxes.divided(subtrees))
            candidates_by_cell = _assign_cells(candidates, tasks, CANDIDATE_SCHEMA)
            samples.append(sample)
        return tasks, candidates_by_cell, samples


def _assign_cells(df: DataFrame, tasks: CellSearchTasks, schema: str) -> Placed:
    cells = df.select("point").mapInArrow(tasks.locate, "cell bigint")
    return Placed.of(df.mapInArrow(tasks.place, schema), cells)
