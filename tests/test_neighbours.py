"""Test the k-nearest-neighbour join against a brute-force search."""

import numpy as np
import pytest

from firsttry.models import training
from firsttry.models.neighbours import find_nearest_rows
from firsttry.operators.cells import Placed
from firsttry.operators.neighbour_tasks import SpatialPartitioner
from firsttry.operators.neighbours import NeighbourSearch
from firsttry.operators.reshape import create_small_df
from firsttry.schema import FEATURES
from tests.comparing import assert_rows

# Force multiple partitioning levels and chunks with only a few hundred points.
SMALL_TASK_SETTINGS = {"cell_rows": 1, "max_parts": 3, "task_rows": 150}


def join(spark, search, queries, candidates, ids):
    return search.join(
        create_small_df(
            spark, enumerate(queries.tolist()), "query_id bigint, point array<double>"
        ),
        create_small_df(
            spark,
            [
                (i, i % 2, point)
                for i, point in zip(ids.tolist(), candidates.tolist(), strict=True)
            ],
            "candidate_id bigint, label int, point array<double>",
        ),
    )


def brute_force_neighbours(queries, candidates, ids, k):
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(candidates - query, axis=1)
        for rank, index in enumerate(
            np.lexsort((ids, distances.round(6)))[:k], start=1
        ):
            yield query_id, rank, int(ids[index]), int(ids[index] % 2), float(
                distances[index]
            )


def make_edge_case_points():
    """Build points with ties, duplicates, a distant cluster and a third at a single location."""
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 9, (700, 3)).astype(float)
    outliers = 1e9 + rng.random((100, 3))
    candidates = np.vstack([grid, np.full((400, 3), 4.0), outliers, grid[:50]])
    ids = rng.permutation(1200)
    queries = np.vstack(
        [grid[:60] + 0.5, np.full((160, 3), 4.0), outliers[:10] + 0.1, [[-1e6, 0, 5e8]]]
    )
    return queries, candidates, np.concatenate([ids, ids[:50]])


@pytest.mark.parametrize(
    "search", [NeighbourSearch(5), NeighbourSearch(5, **SMALL_TASK_SETTINGS)]
)
def test_join_is_exact_with_ties_duplicates_and_skew(spark, search):
    points = make_edge_case_points()
    assert_rows(join(spark, search, *points), brute_force_neighbours(*points, k=5))


def test_join_is_exact_when_cell_sizes_cannot_be_broadcast(spark, no_broadcast):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(50, 15)), rng.normal(size=(400, 15)), np.arange(400)
    assert_rows(
        join(spark, NeighbourSearch(3, cell_rows=1), *points),
        brute_force_neighbours(*points, k=3),
    )


@pytest.mark.parametrize(("n_queries", "n_candidates"), [(4, 2), (4, 0), (0, 4)])
def test_join_handles_fewer_than_k_candidates(spark, n_queries, n_candidates):
    points = np.eye(4)[:n_queries], np.eye(4)[:n_candidates], np.arange(n_candidates)
    assert_rows(
        join(spark, NeighbourSearch(5), *points), brute_force_neighbours(*points, k=5)
    )


def test_approximate_search_returns_k_close_neighbours_with_exact_distances(spark):
    rng = np.random.default_rng(7)
    queries = rng.random((300, 4))
    candidates = rng.random((20_000, 4))
    ids = np.arange(len(candidates))
    neighbours = join(
        spark, NeighbourSearch(5, reach=0.25), queries, candidates, ids
    ).collect()
    kth_distances = {
        row[0]: row[4] for row in brute_force_neighbours(queries, candidates, ids, k=5)
    }

    assert (
        len({(row.query_id, row.candidate_id) for row in neighbours})
        == len(neighbours)
        == 5 * 300
    )
    expected_distances = [
        np.linalg.norm(queries[row.query_id] - candidates[row.candidate_id])
        for row in neighbours
    ]
    assert [row.distance for row in neighbours] == pytest.approx(expected_distances)
    assert (
        np.mean(
            [row.distance <= 1.05 * kth_distances[row.query_id] for row in neighbours]
        )
        > 0.97
    )


def test_multilevel_approximate_search_returns_k_neighbours_per_query(spark):
    rng = np.random.default_rng(9)
    # Skew the density so that an adjacent cell often gives a tighter radius than the query's cell.
    points = rng.random((600, 2)) ** 4, rng.random((1500, 2)) ** 8, np.arange(1500)
    search = NeighbourSearch(5, reach=0.5, cell_rows=1, max_parts=3)
    assert join(spark, search, *points).count() == 5 * 600


def test_partitioner_routes_queries_to_few_cells():
    rng = np.random.default_rng(8)
    partitioner = SpatialPartitioner(rng.random((32_000, 3)), 5, 64)
    queries = rng.random((500, 3))
    query_indices, _, _ = partitioner.within(queries, partitioner.radius(queries, 5))
    assert len(partitioner.members) == 512
    assert len(query_indices) < 5 * len(queries)


@pytest.fixture
def met_rows(monkeypatch):
    """Record the row count each time rows are shuffled by cell."""
    row_counts, original_meet = [], Placed.meet

    def meet_spy(self, *args):
        row_counts.append(self.n_rows)
        return original_meet(self, *args)

    monkeypatch.setattr(Placed, "meet", meet_spy)
    return row_counts


def test_extra_cell_levels_do_not_shuffle_candidates_or_probes(spark, met_rows):
    rng = np.random.default_rng(10)
    points = rng.random((40, 3)), rng.random((2000, 3)), np.arange(2000)
    search = NeighbourSearch(5, cell_rows=1, max_parts=4)
    assert_rows(join(spark, search, *points), brute_force_neighbours(*points, k=5))
    assert len(met_rows) == 2 and max(met_rows) < 4 * 40


def test_search_with_large_k_probes_few_cells(spark, met_rows):
    rng = np.random.default_rng(11)
    points = rng.random((200, 3)), rng.random((40_000, 3)), np.arange(40_000)
    assert_rows(
        join(spark, NeighbourSearch(32), *points), brute_force_neighbours(*points, k=32)
    )
    assert met_rows[-1] < 2.5 * 200


def test_multilevel_approximate_search_probes_few_cells(spark, met_rows):
    rng = np.random.default_rng(12)
    points = rng.random((100, 3)), rng.random((2000, 3)), np.arange(2000)
    search = NeighbourSearch(5, reach=0.25, cell_rows=1, max_parts=4)
    assert join(spark, search, *points).count() == 5 * 100
    assert len(met_rows) == 2 and met_rows[-1] < 2 * 100


def test_only_candidates_at_hot_points_are_rematerialized(spark):
    columns = (
        "id AS candidate_id",
        "0 AS label",
        "array(double(greatest(id, 99))) AS point",
    )
    pruned_df = NeighbourSearch(5)._contenders(spark.range(1000).selectExpr(*columns))
    assert_rows(
        pruned_df.select("candidate_id"), [(n,) for n in [*range(5), *range(100, 1000)]]
    )
    materialized_df = spark.read.schema("candidate_id bigint").parquet(
        *pruned_df.inputFiles()
    )
    assert materialized_df.dropna().count() == 5


def test_join_is_exact_when_hot_points_cannot_be_broadcast(spark, no_broadcast):
    points = np.eye(3), np.eye(3).repeat(9, axis=0), np.arange(27)[::-1]
    assert_rows(
        join(spark, NeighbourSearch(5), *points), brute_force_neighbours(*points, k=5)
    )


def test_cell_sizes_are_computed_from_cell_ids_only(spark, monkeypatch):
    recorded_columns, original_of = [], Placed.of

    def of_spy(rows, cells=None):
        recorded_columns.append((rows if cells is None else cells).columns)
        return original_of(rows, cells)

    monkeypatch.setattr(Placed, "of", of_spy)
    columns = "id AS candidate_id", "0 AS label", "array(double(id)) AS point"
    _, partitioned, _ = NeighbourSearch(5, reach=0.25)._divide(
        spark.range(5000).selectExpr(*columns)
    )
    assert recorded_columns == [["cell"]]
    assert_rows(partitioned.sizes, partitioned.rows.groupBy("cell").count().collect())


def test_features_are_joined_once_per_distinct_point(spark, monkeypatch):
    lookup_sizes = []
    original_attach_lookup = training.attach_lookup

    def attach_lookup_spy(rows, table, keys):
        lookup_sizes.append(table.count())
        return original_attach_lookup(rows, table, keys)

    monkeypatch.setattr(training, "attach_lookup", attach_lookup_spy)
    df = spark.range(3).selectExpr(
        "id AS row_id", "1 AS cfa", *(f"0 AS {f}" for f in FEATURES)
    )
    expected = [
        (row_id, neighbour_id + 1, neighbour_id, 1, 0.0)
        for row_id in range(3)
        for neighbour_id in range(3)
    ]
    assert_rows(find_nearest_rows(df, df, NeighbourSearch(5)), expected)
    assert lookup_sizes == [1]
