"""Executor-side Arrow batch operations for nearest-neighbour search."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from firsttry.llm.arrays import coalesce_batches, iter_sorted_groups
from firsttry.llm.projection_forest import ProjectionForest
from firsttry.operators.in_task import as_matrix, register_pickle_by_value

# Error bound for distances computed by matrix multiplication, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-12


def extract_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return as_matrix(batch["embedding"]).astype(np.float64)


def index_rows(forest: ProjectionForest, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Add a ``leaves`` column with each row's leaf in every tree."""
    for batch in filter(len, batches):
        yield batch.append_column(
            "leaves", pa.array(list(forest.leaves_of(extract_vectors(batch))))
        )


def route_queries(
    forest: ProjectionForest,
    leaf_sizes: np.ndarray,
    k: int,
    n_probes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator:
    """Add the ``leaves`` to probe per query: ``n_probes``, or more if they contain too few ids."""
    n_trees, n_leaves = forest.thresholds.shape

    def iter_probe_leaves(query: np.ndarray) -> Iterator[int]:
        id_counts_by_tree = [0] * n_trees
        for n_probed, leaf in enumerate(forest.search_order(query), start=1):
            yield leaf
            id_counts_by_tree[leaf // n_leaves] += leaf_sizes[leaf]
            if n_probed >= n_probes and max(id_counts_by_tree) > k:
                return

    for batch in filter(len, batches):
        leaves = [list(iter_probe_leaves(query)) for query in extract_vectors(batch)]
        yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))


def rerank_tiles(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Find the ``k`` nearest indexed rows for each query within each tile."""

    def rerank(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        return _find_nearest(
            tile.filter(is_query), tile.filter(~is_query), k
        ).drop_columns(["place"])

    return coalesce_batches(map(rerank, iter_sorted_groups(batches, "tile")))


def scan_exactly(
    forest: ProjectionForest,
    queries: pa.Table,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator:
    """Yield each query's ``k`` nearest rows per batch and their ``leaves``, using brute force."""
    for batch in filter(len, batches):
        neighbours = _find_nearest(queries, batch, k)
        leaves = forest.leaves_of(
            extract_vectors(batch)[neighbours["place"].to_numpy()]
        )
        leaves_column = pa.array(list(leaves), pa.list_(pa.int32()))
        yield neighbours.drop_columns(["place"]).append_column("leaves", leaves_column)


def _find_nearest(
    queries: pa.RecordBatch | pa.Table, batch: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Find the ``k`` nearest distinct ids for each query, excluding self-matches.

    Return ``query_id, vec_id, score`` and ``place``, the neighbour's row index in ``batch``.
    """
    query_ids = queries["vec_id"].to_numpy()
    ids = batch["vec_id"].to_numpy()
    query_id_parts = [np.empty(0, np.int64)]
    row_idx_parts = [np.empty(0, np.intp)]
    score_parts = [np.empty(0)]
    if len(queries) and len(batch):
        query_vectors = extract_vectors(queries)
        vectors = extract_vectors(batch)
        # Fetch extra candidates to allow for self-matches and duplicate ids, which are dropped.
        candidate_masks = _select_candidates(
            query_vectors, vectors, k + 1 + len(ids) - len(np.unique(ids))
        )
        for query_id, query, mask in zip(
            query_ids, query_vectors, candidate_masks, strict=True
        ):
            candidate_idx = np.flatnonzero(mask & (ids != query_id))
            distances = np.sqrt(np.square(vectors[candidate_idx] - query).sum(1))
            order = np.lexsort((ids[candidate_idx], distances))
            top_k = order[
                np.sort(np.unique(ids[candidate_idx[order]], return_index=True)[1])[:k]
            ]
            query_id_parts.append(np.full(len(top_k), query_id))
            row_idx_parts.append(candidate_idx[top_k])
            score_parts.append(distances[top_k])
    result_query_ids, row_idx, scores = map(
        np.concatenate, (query_id_parts, row_idx_parts, score_parts)
    )
    return pa.record_batch(
        {
            "query_id": result_query_ids,
            "vec_id": ids[row_idx],
            "score": scores,
            "place": row_idx,
        }
    )


def _select_candidates(queries: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Return a mask per query that is guaranteed to include its ``n`` nearest vectors and ties."""
    scale = max(np.abs(queries).max(), np.abs(vectors).max())
    queries = queries / scale
    vectors = vectors / scale
    squared_norms = np.square(vectors).sum(1)
    approx_scores = squared_norms - 2 * queries @ vectors.T
    kth = min(n, len(vectors)) - 1
    tolerance = ROUNDING_TOLERANCE * (squared_norms.max() + np.square(queries).sum(1))
    return (
        approx_scores
        <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None]
    )


register_pickle_by_value(__name__)
