"""Test gradient boosting on binned blocks against MLlib's GBTClassifier."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from firsttry.models import boosting, boosting_tasks
from firsttry.models.binning import BLOCK_ROWS
from firsttry.models.boosting_tasks import TARGET_STEP, compute_target_histograms
from firsttry.models.training import TrainingSet, with_feature_vector
from tests.tree_rows import make_noisy_training_set, forbid_vector_access

BOOSTING_SETTINGS = {
    "n_rounds": 7,
    "learning_rate": 0.1,
    "max_depth": 3,
    "min_leaf": 20,
}


@pytest.fixture(scope="module")
def training(spark):
    return make_noisy_training_set(spark, 3001)


def test_boosting_matches_mllib_using_only_bins(training, monkeypatch):
    boosted = boosting.fit_boosted_trees(
        forbid_vector_access(training, monkeypatch), 1, **BOOSTING_SETTINGS
    )
    estimator = GBTClassifier(
        maxIter=7, stepSize=0.1, maxDepth=3, minInstancesPerNode=20
    )
    scored_df = with_feature_vector(
        boosted.predict(training.rows).withColumnRenamed("prediction", "ours")
    )
    rows = estimator.fit(training.vectors()).transform(scored_df).collect()
    expected = [row.probability[1] for row in rows]
    assert [row.ours for row in rows] == pytest.approx(expected, abs=1e-7)


def test_partitioning_and_margin_recomputation_do_not_change_trees(
    training, monkeypatch
):
    baseline = boosting.fit_boosted_trees(training, 1, **BOOSTING_SETTINGS)
    for name, value in (
        ("MIN_TASK_ROWS", 500),
        ("ROUNDS_PER_LINEAGE", 3),
        ("MERGED_AT_ONCE", 2),
    ):
        monkeypatch.setattr(boosting, name, value)
    assert (
        boosting.fit_boosted_trees(training, 1, **BOOSTING_SETTINGS).log_odds
        == baseline.log_odds
    ).all()


@pytest.mark.parametrize(
    ("low", "high", "n_places"), [(-4, -4, 1), (4, 4, 1), (-4, 4, 3)]
)
def test_packed_sums_are_exact_for_full_block_of_extreme_targets(low, high, n_places):
    rng = np.random.default_rng(1)
    row_indices = np.arange(BLOCK_ROWS)
    bins = rng.integers(32, size=(16, BLOCK_ROWS), dtype=np.uint8)
    node_indices = row_indices % n_places
    bins[[0, 1, -1]] = 1
    targets = np.rint(rng.uniform(low, high, BLOCK_ROWS) / TARGET_STEP) * TARGET_STEP
    counts, totals = compute_target_histograms(
        bins, row_indices, node_indices, n_places, targets
    )
    for feature, feature_bins in enumerate(bins[:-1]):
        for actual, weights in ((counts, None), (totals, targets)):
            expected = np.bincount(
                32 * node_indices + feature_bins, weights, 32 * n_places
            )
            assert (actual[:, feature].ravel() == expected).all()


def test_errors_by_round_match_leaf_vectors_without_mllib_model(training):
    boosted = boosting.fit_boosted_trees(training, 1, **BOOSTING_SETTINGS)
    leaves_df = boosted.model.transform(
        with_feature_vector(training.rows), {boosted.model.leafCol: "leaves"}
    )
    rows = leaves_df.select("leaves", "cfa").collect()
    leaves = np.array([row.leaves.toArray() for row in rows], dtype=int)
    labels = np.array([[row.cfa] for row in rows])
    probabilities = 1 / (
        1 + np.exp(-boosted.log_odds[np.arange(7), leaves].cumsum(axis=1))
    )
    actual = (
        replace(boosted, model=None)
        .errors_by_round(training.rows)
        .sort("n_rounds")
        .toArrow()
    )
    for name, predictions in (
        ("rmse", probabilities),
        ("label_rmse", probabilities > 0.5),
    ):
        expected = np.sqrt(np.square(predictions - labels).mean(axis=0))
        assert actual[name].to_numpy() == pytest.approx(expected, rel=1e-12)


def test_root_histogram_is_computed_without_routing_rows(monkeypatch):
    monkeypatch.setattr(boosting_tasks, "follow", None)
    rng = np.random.default_rng(2)
    row_indices = np.arange(500)
    bins = rng.integers(32, size=(16, 500), dtype=np.uint8)
    margins = rng.normal(size=500)
    bins[-1] %= 2
    (actual,) = boosting_tasks.sum_targets([], [(bins, margins)])
    targets = 2 * (2.0 * bins[-1] - 1 - np.tanh(margins))
    assert (
        actual
        == compute_target_histograms(bins, row_indices, 0 * row_indices, 1, targets)
    ).all()


def test_concurrent_fit_builds_same_trees_with_fewer_tasks(
    spark, training, monkeypatch
):
    task_counts = []
    original_boost = boosting._boost
    cores = spark.sparkContext.defaultParallelism

    def spy_boost(binned, *args):
        task_counts.append(binned.blocks.getNumPartitions())
        return original_boost(binned, *args)

    for name, value in (
        ("_boost", spy_boost),
        ("MIN_TASK_ROWS", 500),
        ("BUSY_TASK_ROWS", 2000),
    ):
        monkeypatch.setattr(boosting, name, value)
    standalone, concurrent = (
        boosting.fit_boosted_trees(
            training_set, 1, **BOOSTING_SETTINGS | {"n_rounds": 2}
        )
        for training_set in (training, TrainingSet(training.rows, fits_at_once=cores))
    )
    assert task_counts == [min(cores, 7), min(cores, 2)]
    assert (standalone.log_odds == concurrent.log_odds).all()
