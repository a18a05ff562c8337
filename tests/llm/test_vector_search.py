"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from firsttry.llm.projection_forest import ProjectionForest
from firsttry.llm.vector_search import VectorIndex, find_nearest_neighbours
from firsttry.operators.reshape import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpora import with_colliding_columns


def make_vector_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_knn(points, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        order = [int(i) for i in np.argsort(distances, kind="stable") if i != query_id]
        yield from (
            (query_id, r, i, float(distances[i]))
            for r, i in enumerate(order[:k], start=1)
        )


@pytest.mark.parametrize("spread", [0, 5], ids=["no structure", "clusters"])
def test_recall_on_held_out_queries(spark, spread):
    rng = np.random.default_rng(1)
    centres = spread * rng.normal(size=(40, 24))
    points = rng.normal(size=(4000, 24)) + np.tile(centres, (100, 1))
    vectors = make_vector_df(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, sample_values=24_000)
    n_probes = index.probes_for(vectors.filter("vec_id % 41 = 1"), k=10, recall=0.97)
    neighbours = index.search(vectors.filter("vec_id % 41 = 0"), 10, n_probes).collect()

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(points, range(0, 4000, 41))
    }
    assert len(neighbours) == len(ground_truth) and index.rows.count() == 4000
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in neighbours])
        >= 0.93
    )
    assert n_probes <= (4 if spread else 30)
    distances = [
        np.linalg.norm(points[row.query_id] - points[row.vec_id]) for row in neighbours
    ]
    assert [row.score for row in neighbours] == pytest.approx(distances, rel=1e-12)


def test_duplicate_vectors_are_split_into_blocks_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(2).integers(1, 4, (600, 3)).astype(float)
    points[::3] = 2
    vectors = make_vector_df(spark, enumerate(points.tolist()))
    neighbours = VectorIndex.build(vectors, n_trees=2).search(
        vectors, 10, n_probes=99, block_rows=64
    )
    assert_rows(neighbours, brute_force_knn(points, range(600)))


def test_returns_k_neighbours_even_with_small_leaves(spark):
    vectors = make_vector_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(40, 3)).tolist())
    )
    assert (
        VectorIndex.build(vectors).search(vectors, k=30, n_probes=1).count() == 40 * 30
    )


def test_search_order_starts_with_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(3).normal(size=(256, 8))
    forest = ProjectionForest.grow(points, n_trees=3, depth=4, seed=0)
    order = list(forest.search_order(points[0]))
    assert order[:3] == forest.leaves_of(points[:1])[0].tolist()
    assert sorted(order) == list(range(48))
    assert set(np.bincount(forest.leaves_of(points).ravel())) == {16}


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 1, 1]]
    rows = [
        (0, [1, 0]),
        (1, [4, 4]),
        (1, [4, 4]),
        (None, [1, 1]),
        *enumerate(invalid_vectors, start=2),
    ]
    vectors = with_colliding_columns(make_vector_df(spark, rows))
    assert_rows(
        find_nearest_neighbours(vectors, vectors), [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    )


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 0), (0, 1), (1, 1), (3, 0)])
def test_returns_empty_result_without_queries_or_candidates(spark, n_rows, n_queries):
    tables = (
        make_vector_df(spark, [(i, [1.0]) for i in range(n)])
        for n in (n_rows, n_queries)
    )
    assert find_nearest_neighbours(*tables).isEmpty()
