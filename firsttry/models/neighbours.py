"""k-nearest-neighbour models that average training labels in unscaled feature space."""

from dataclasses import dataclass
from itertools import accumulate
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from firsttry.models.training import (
    TrainingSet,
    feature_array,
    compute_per_distinct_point,
)
from firsttry.operators.in_task import as_matrix, register_pickle_by_value
from firsttry.operators.neighbours import NeighbourSearch
from firsttry.operators.reshape import union_all
from firsttry.sources.scratch import materialize_with_metrics

# A row's count in a bootstrap sample is Poisson with mean 1 (Oza and Russell, 2001).
POISSON_CDF = tuple(accumulate(exp(-1) / factorial(draws) for draws in range(18)))


def find_nearest_rows(
    df: DataFrame, train_df: DataFrame, search: NeighbourSearch
) -> DataFrame:
    """Return each feature row's nearest training rows, with their row ids, labels and distances.

    Neighbours are pivoted to columns before joining back, so a point's features are shuffled once.
    """
    neighbour_cols = [f"_near_{i}" for i in range(search.k)]

    def pivot_neighbours(points_df: DataFrame) -> DataFrame:
        collect_expr = "collect_list(struct(neighbour_rank, candidate_id, label, distance)) AS near"
        columns = (f"get(near, {i}) AS {name}" for i, name in enumerate(neighbour_cols))
        grouped_df = (
            _search_neighbours(points_df, train_df, search)
            .groupBy("query_id")
            .agg(expr(collect_expr))
        )
        return grouped_df.selectExpr("query_id", *columns)

    unpivot_expr = f"inline(array({', '.join(neighbour_cols)}))"
    neighbours_df = compute_per_distinct_point(df, pivot_neighbours).selectExpr(
        "row_id", unpivot_expr
    )
    return neighbours_df.filter("neighbour_rank IS NOT NULL").selectExpr(
        "row_id AS test_row_id",
        "neighbour_rank",
        "candidate_id AS train_row_id",
        "label AS train_cfa",
        "distance",
    )


@dataclass(frozen=True)
class KnnRegressor:
    """Predicts the mean label of the ``k`` nearest training rows. Duplicates count separately."""

    train: DataFrame
    k: int

    def predict(self, df: DataFrame) -> DataFrame:
        return compute_per_distinct_point(df, self._means)

    def _means(self, points_df: DataFrame) -> DataFrame:
        neighbours_df = _search_neighbours(
            points_df, self.train, NeighbourSearch(self.k)
        )
        return neighbours_df.groupBy("query_id").agg(expr("avg(label) AS prediction"))


@dataclass(frozen=True)
class BaggedKnnRegressor:
    """Averages many ``KnnRegressor`` models, each fitted on its own bootstrap sample.

    Bootstrap counts come from a hash of the training row and bag, so all queries share the same
    samples and one wide search serves all bags. In the rare case that a bag sampled fewer than
    ``k`` of a query's neighbours, that query is retried with a wider search until it is resolved.
    """

    train: DataFrame
    k: int
    n_bags: int
    seed: int
    first_width: int = 32

    def predict(self, df: DataFrame) -> DataFrame:
        return compute_per_distinct_point(df, self._means)

    def _means(self, points_df: DataFrame) -> DataFrame:
        pending_df = points_df
        search_width = max(self.first_width, self.k)
        resolved_dfs = []
        while True:
            means_df, metrics = materialize_with_metrics(
                self._bag_means(pending_df, search_width),
                unsettled=expr("count_if(NOT settled)"),
            )
            resolved_dfs.append(means_df.filter("settled").drop("settled"))
            if not metrics["unsettled"]:
                return union_all(resolved_dfs)
            pending_df = points_df.join(
                means_df.filter("NOT settled"), "query_id", "semi"
            )
            search_width *= 4

    def _bag_means(self, points_df: DataFrame, search_width: int) -> DataFrame:
        k, n_bags = self.k, self.n_bags

        @arrow_udf("prediction double, filled boolean")
        def average_bags(hashes: pa.Array, labels: pa.Array) -> pa.Array:
            result = mean_over_bags(as_matrix(hashes), as_matrix(labels), k, n_bags)
            return pa.StructArray.from_arrays(result, ["prediction", "filled"])

        neighbours_df = _search_neighbours(
            points_df, self.train, NeighbourSearch(search_width)
        )
        duplicate_rank = "row_number() OVER (PARTITION BY query_id, candidate_id ORDER BY neighbour_rank)"
        return (
            neighbours_df.selectExpr(
                "*", f"xxhash64({self.seed}L, candidate_id, {duplicate_rank}) AS hash"
            )
            .groupBy("query_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(neighbour_rank, hash, label))) AS near"
                )
            )
            .withColumn("mean", average_bags("near.hash", "near.label"))
            .selectExpr(
                "query_id",
                "mean.prediction",
                f"mean.filled OR size(near) < {search_width} AS settled",
            )
        )


def compute_bootstrap_counts(hashes: np.ndarray, n_bags: int) -> np.ndarray:
    """Return each row's sample count in each bag, using SplitMix64 seeded with the row's hash."""
    bag_ids = np.arange(1, n_bags + 1, dtype=np.uint64)
    bits = hashes.astype(np.uint64)[:, None] + bag_ids * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON_CDF, (bits ^ (bits >> 31)) / 2.0**64)


def mean_over_bags(
    hashes: np.ndarray, labels: np.ndarray, k: int, n_bags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's mean k-NN prediction over bags, and whether all had ``k`` neighbours."""
    counts, label_sums = np.zeros((2, len(hashes), n_bags), dtype=np.int64)
    for neighbour_hashes, neighbour_labels in zip(hashes.T, labels.T, strict=True):
        pending = np.flatnonzero(counts.min(axis=1) < k)
        draws = np.minimum(
            compute_bootstrap_counts(neighbour_hashes[pending], n_bags),
            k - counts[pending],
        )
        counts[pending] += draws
        label_sums[pending] += draws * neighbour_labels[pending, None]
    means = (label_sums / np.maximum(counts, 1)).sum(axis=1) / np.maximum(
        (counts > 0).sum(axis=1), 1
    )
    return means, counts.min(axis=1) == k


def fit_neighbours(training: TrainingSet, seed: int, k: int) -> KnnRegressor:
    return KnnRegressor(training.rows, k)


def fit_bagged_neighbours(
    training: TrainingSet, seed: int, k: int, n_bags: int
) -> BaggedKnnRegressor:
    return BaggedKnnRegressor(training.rows, k, n_bags, seed)


def _search_neighbours(
    points_df: DataFrame, train_df: DataFrame, search: NeighbourSearch
) -> DataFrame:
    point_col = feature_array().alias("point")
    candidates_df = train_df.select("row_id", "cfa", point_col).toDF(
        "candidate_id", "label", "point"
    )
    return search.join(points_df.select("query_id", point_col), candidates_df)


register_pickle_by_value(__name__)
