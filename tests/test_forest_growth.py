"""Test trees trained on binned blocks against MLlib and statistics computed directly from the rows."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressionModel

from firsttry.models.binning import BinnedRows
from firsttry.models.ensembles import to_mllib_model
from firsttry.models.forest import Forest, fit_forest
from firsttry.models.growth import GrowthLimits, grow_on_labels
from firsttry.models.training import with_model_outputs
from firsttry.models.tree_tasks import (
    bootstrap_weights,
    leaves_of,
    to_bins,
    predict_tree,
)
from firsttry.sources.outputs import OutputVersion
from tests.comparing import assert_rows
from tests.tree_rows import make_noisy_training_set, forbid_vector_access

N_ROWS = 3001


@pytest.fixture(scope="module")
def training(spark):
    return make_noisy_training_set(spark, N_ROWS)


def test_forest_trains_on_sixteen_bytes_per_row(training, monkeypatch):
    binned_training = forbid_vector_access(training, monkeypatch)
    forest = fit_forest(binned_training, seed=1, n_trees=3, max_depth=3, max_leaves=900)
    assert [tree.numNodes for model in forest.groves for tree in model.trees] == [
        15
    ] * 3
    assert (
        sum(bins.nbytes for _, bins in binned_training.binned().blocks.collect())
        == 16 * N_ROWS
    )


def test_tree_trained_on_multiple_partitions_matches_mllib(spark, training):
    binned = training.binned(3)
    trees = grow_on_labels(binned, None, [0], GrowthLimits(max_depth=6, min_leaf=150))
    model = to_mllib_model(
        spark, RandomForestRegressionModel, binned.cuts, trees, [1.0], numTrees=1
    )
    reference = DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=150).fit(
        training.vectors()
    )
    outputs = np.stack(
        with_model_outputs(training.rows, [model, reference]).toPandas().outputs
    )
    assert outputs[:, 0] == pytest.approx(outputs[:, 1])
    assert model.featureImportances.toArray() == pytest.approx(
        reference.featureImportances.toArray()
    )


def test_leaf_statistics_match_per_tree_bootstrap_weights(training):
    binned = training.binned(3)
    blocks = binned.blocks.collect()
    trees = grow_on_labels(binned, 5, [0, 1], GrowthLimits(7, 10))
    bins = np.hstack([bins for _, bins in blocks])
    for tree_index, nodes in enumerate(trees):
        weights = np.hstack(
            [bootstrap_weights(5, tree_index, block) for block in blocks]
        )
        leaves = leaves_of(nodes, bins)
        is_leaf = nodes["left"] == np.arange(len(nodes))
        assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.1)
        for name, values in (("weight", weights), ("total", weights * bins[-1])):
            assert (
                np.bincount(leaves, values, len(nodes)) == nodes[name] * is_leaf
            ).all()
        assert nodes["weight"].min() >= 10
    assert trees[0].tolist() != trees[1].tolist()


def test_predictions_match_mllib_models_without_loading_them(spark, training, tmp_path):
    fitted = fit_forest(training, 1, 16, 5, 900)
    version = OutputVersion(spark, str(tmp_path))
    fitted.save(version)
    mean_expr = "aggregate(outputs, 0D, (a, b) -> a + b) / size(outputs)"
    expected = (
        with_model_outputs(training.rows, fitted.groves)
        .selectExpr("row_id", mean_expr)
        .collect()
    )
    for forest in (fitted, Forest.load(version)):
        scored_df = Forest(forest.rules, make_groves=None).predict(training.rows)
        assert_rows(scored_df.select("row_id", "prediction"), expected)


def test_feature_importances_match_mllib_models_without_loading_them(
    spark, training, tmp_path
):
    fitted = fit_forest(training, 1, 3, 5, 900)
    version = OutputVersion(spark, str(tmp_path))
    fitted.save(version)
    expected = np.mean(
        [model.featureImportances.toArray() for model in fitted.groves], axis=0
    )
    for forest in (fitted, Forest.load(version)):
        actual = Forest(forest.rules, make_groves=None).importances()
        assert list(actual.values()) == pytest.approx(expected, rel=1e-12)


def test_traversal_stops_early_for_points_in_shallow_leaves():
    lookup_sizes = []

    class SpyArray(np.ndarray):
        def take(self, indices):
            lookup_sizes.append(len(indices))
            return np.asarray(self).take(indices)

    # A chain of 15 splits that routes value n to leaf 2 * n + 1.
    nodes = np.arange(31)
    is_split = (nodes % 2 == 0) & (nodes < 30)
    children = {"left": nodes + is_split, "right": nodes + 2 * is_split}
    rules = children | {"feature": 0 * nodes, "threshold": nodes / 2, "value": nodes}
    points = np.array([0.0] * 1000 + [7, 15]).reshape(-1, 1).view(SpyArray)
    assert predict_tree(rules, points).tolist() == [1] * 1000 + [15, 30]
    assert sum(lookup_sizes) < 4 * len(points)
    assert predict_tree(rules, points, max_depth=4).tolist() == [1] * 1000 + [8, 8]


def test_forest_saved_without_mllib_models_loads_as_mllib_models(
    spark, training, tmp_path
):
    fitted = fit_forest(training, 1, 2, 4, 900)
    first, second = (
        OutputVersion(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    replace(fitted, make_groves=None).save(first)
    Forest.load(first).save(second)
    expected = fitted.predict(training.rows).select("row_id", "prediction").collect()
    scored_df = with_model_outputs(training.rows, Forest.load(second).groves)
    assert_rows(
        scored_df.selectExpr("row_id", "(outputs[0] + outputs[1]) / 2"), expected
    )


def test_blocks_contain_all_rows_in_byte_order_without_spark_sort(
    training, monkeypatch
):
    monkeypatch.setattr(type(training.rows), "sortWithinPartitions", None)
    binned = BinnedRows.of(training.rows, N_ROWS, 3)
    table = training.rows.toArrow()
    blocks = [bins.T.tolist() for _, bins in binned.blocks.collect()]
    expected = np.vstack(
        [to_bins(table, binned.cuts), table["cfa"].to_numpy()]
    ).T.tolist()
    assert len(blocks) == 3 and all(rows == sorted(rows) for rows in blocks)
    assert sorted(row for rows in blocks for row in rows) == sorted(expected)
    assert BinnedRows.of(training.rows.where("row_id = 0"), 1, 2).blocks.count() == 1
