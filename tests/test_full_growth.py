"""Test fully grown trees whose subtrees are built in tasks against trees grown whole."""

import tracemalloc

import numpy as np
import pytest

from firsttry.models import full_tree_tasks, full_trees
from firsttry.models.full_trees import BaggedTrees, fit_decision_tree
from firsttry.models.growth import GrowthLimits, grow_on_labels
from firsttry.models.tree_tasks import leaves_of, to_bins
from tests.tree_rows import make_noisy_training_set, forbid_vector_access


@pytest.fixture(scope="module")
def training(spark):
    return make_noisy_training_set(spark, 2000)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_noisy_training_set(spark, 2150).rows.filter("row_id >= 2000")


def predict_with_full_trees(training, table, seed, n_trees, max_depth):
    bins = to_bins(table, training.binned().cuts)
    trees = grow_on_labels(
        training.binned(), seed, range(n_trees), GrowthLimits(max_depth)
    )
    return np.array(
        [(tree["total"] / tree["weight"])[leaves_of(tree, bins)] for tree in trees]
    )


@pytest.mark.parametrize("vote", [False, True])
def test_bagged_subtree_predictions_match_full_trees(
    training, unseen, monkeypatch, vote
):
    binned_training = forbid_vector_access(training, monkeypatch)
    scored = (
        BaggedTrees(binned_training, seed=3, n_trees=4, vote=vote)
        .predict(unseen)
        .toArrow()
    )
    probabilities = predict_with_full_trees(binned_training, scored, 3, 4, max_depth=30)
    expected = (probabilities > 0.5 if vote else probabilities).mean(axis=0)
    assert len(scored) == 150 and scored["prediction"].to_numpy() == pytest.approx(
        expected
    )


def test_subtree_respects_max_depth_and_batches_queries(training, unseen, monkeypatch):
    monkeypatch.setattr(full_trees, "MAX_DEPTH", 6)
    monkeypatch.setattr(full_tree_tasks, "QUERIES_AT_ONCE", 2)
    binned_training = forbid_vector_access(training, monkeypatch)
    scored = fit_decision_tree(binned_training, seed=1).predict(unseen).toArrow()
    (expected,) = predict_with_full_trees(binned_training, scored, None, 1, max_depth=6)
    assert len(scored) == 150 and scored["prediction"].to_pylist() == expected.tolist()


def test_subtree_with_many_small_nodes_has_low_peak_memory():
    rng = np.random.default_rng(1)
    train = rng.integers(32, size=(17, 2**15), dtype=np.uint8)
    train[-2], train[-1] = train[:15].sum(axis=0) > rng.normal(232, 30, 2**15), 1
    tracemalloc.start()
    predictions = full_tree_tasks.grow_subtree(train, train, n_levels=100)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (predictions == train[-2]).all()
    assert peak_bytes < 16 * 2**20


def test_subtree_builds_histogram_only_for_smaller_sibling(monkeypatch):
    row_counts = []
    original_count = full_tree_tasks._HistogramBuilder.count

    def spy_count(builder, members, n_nodes):
        row_counts.append(len(members.rows))
        return original_count(builder, members, n_nodes)

    monkeypatch.setattr(full_tree_tasks._HistogramBuilder, "count", spy_count)
    # Labels that alternate by bin produce a chain of 31 splits, each isolating one bin.
    train = np.ones((17, 3200), dtype=np.uint8)
    train[0] = np.arange(3200) % 32
    train[-2] = train[0] % 2
    assert (full_tree_tasks.grow_subtree(train, train, n_levels=31) == train[-2]).all()
    assert sum(row_counts) < 2 * 3200


@pytest.mark.parametrize("value", [0, 31])
def test_subtree_with_constant_features_predicts_weighted_mean(value):
    train = np.full((17, 4), value, dtype=np.uint8)
    queries = np.eye(23, 3, dtype=np.uint8)
    train[-2:] = [0, 1, 1, 0], [1, 2, 3, 2]
    assert (
        full_tree_tasks.grow_subtree(train, queries, n_levels=5).tolist() == [5 / 8] * 3
    )


def test_repeated_predict_calls_do_not_return_stale_results(training, unseen):
    forest = BaggedTrees(training, seed=3, n_trees=1, vote=False)
    for row_id in (2000, 2001):
        scored_df = forest.predict(unseen.filter(f"row_id = {row_id}"))
        assert scored_df.columns == [*unseen.columns, "prediction"]
        assert [row.row_id for row in scored_df.dropna().collect()] == [row_id]
