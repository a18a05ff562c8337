"""Test models against held-out data, brute-force implementations and hyperparameter limits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, spark_partition_id

from firsttry.features.encoder import FeatureEncoder
from firsttry.models.baselines import fit_bagged_mean
from firsttry.models.boosting import fit_adaboost, fit_boosted_trees
from firsttry.models.catalog import MODELS
from firsttry.models.forest import fit_forest
from firsttry.models.full_trees import BaggedTrees, fit_decision_tree, mean_output
from firsttry.models.neighbours import (
    BaggedKnnRegressor,
    compute_bootstrap_counts,
    mean_over_bags,
)
from firsttry.models.network import NetworkParameters, fit_network, initialise_weights
from firsttry.models.training import (
    TrainingSet,
    with_model_outputs,
    with_query_ids,
    with_feature_vector,
)
from firsttry.schema import FEATURES
from firsttry.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.made_up import generate_learnable_steps, make_step, make_steps_df

N_TRAIN, N_TEST = 900, 400


def make_small_model(name):
    """Return the model spec with eight trees, for tests that do not depend on ensemble size."""
    spec = MODELS[name]
    overrides = {key: 8 for key in ("n_trees", "n_rounds") if key in spec.settings}
    return replace(spec, settings=spec.settings | overrides)


@pytest.fixture(scope="module")
def logs(spark):
    invalid_rows = [
        make_step(-1, cfa=1),
        make_step(-2, problem_view=1),
        make_step(-3, problem_view=1, cfa=2),
        make_step(-4, problem_view=1, cfa=0, opportunity="?"),
    ]
    train = generate_learnable_steps(N_TRAIN - 10, seed=1)
    test = generate_learnable_steps(N_TEST // 2, seed=2)
    duplicates = [row | {"row_id": -row["row_id"]} for row in test]
    return make_steps_df(spark, train + train[:10] + invalid_rows), make_steps_df(
        spark, test + duplicates
    )


@pytest.fixture(scope="module")
def tables(logs):
    encoder = FeatureEncoder.fit(*logs)
    return [materialize(encoder.transform(log_df).coalesce(2)) for log_df in logs]


@pytest.fixture(scope="module")
def training(tables):
    return TrainingSet(tables[0])


def area_under_roc(scores, labels):
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


@pytest.fixture(scope="module")
def scored_by(side_by_side, tables, training):
    def fit_and_predict(name):
        return (
            MODELS[name].fit(training).predict(tables[1]).toPandas().set_index("row_id")
        )

    return side_by_side(
        test_model_learns_and_gives_equal_rows_equal_predictions,
        ["name"],
        fit_and_predict,
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_learns_and_gives_equal_rows_equal_predictions(scored_by, training, name):
    scored_pdf = scored_by[(name,)].result()
    predictions = scored_pdf.prediction.to_numpy()
    labels = scored_pdf.cfa.to_numpy()

    assert len(scored_pdf) == N_TEST
    assert (scored_pdf.prediction[-scored_pdf.index].to_numpy() == predictions).all()
    if MODELS[name].output_kind == "label":
        assert set(predictions) == {0, 1}
    elif name != "neural_network":
        assert 0 <= predictions.min() <= predictions.max() <= 1
    if name == "bagged_trees":
        assert predictions * 100 == pytest.approx((predictions * 100).round())
    if name.endswith("mean"):
        assert predictions == pytest.approx(training.mean_label, abs=0.3 / N_TRAIN**0.5)
    else:
        assert area_under_roc(predictions, labels) > 0.65


def test_tied_leaf_predicts_zero(tables):
    single_row_df = materialize(tables[1].limit(1).drop("cfa"))
    both_labels_df = single_row_df.selectExpr("*", "explode(array(0, 1)) AS cfa")
    tree = MODELS["decision_tree"].fit(TrainingSet(both_labels_df))
    assert tree.predict(single_row_df).first().prediction == 0


def generate_feature_rows(spark, n_rows, label_expr):
    """Build a training set of distinct rows with 16 levels per feature, labelled by a SQL expression."""
    feature_exprs = (
        f"pmod(xxhash64(id, {i}), 16) AS {name}" for i, name in enumerate(FEATURES)
    )
    df = spark.range(n_rows).selectExpr("id AS row_id", *feature_exprs)
    return TrainingSet(df.withColumn("cfa", expr(f"int({label_expr})")))


def test_models_have_expected_settings():
    boosting_params = (
        "n_rounds",
        "learning_rate",
        "max_depth",
        "max_leaves",
        "min_leaf",
    )
    assert {
        name: (spec.output_kind, spec.settings) for name, spec in MODELS.items()
    } == {
        "gradient_boosting": ("label", dict(zip(boosting_params, (200, 0.1, 3)))),
        "boosted_deep": ("label", dict(zip(boosting_params, (100, 0.3, 6)))),
        "boosted_leafwise": (
            "label",
            dict(zip(boosting_params, (100, 0.1, 5, 31, 20))),
        ),
        "adaboost": ("score", {"n_rounds": 50, "max_depth": 3}),
        "decision_tree": ("label", {}),
        "bagged_trees": ("score", {"n_trees": 100, "vote": True}),
        "random_forest": ("score", {"n_trees": 100, "vote": False}),
        "random_forest_tuned": (
            "score",
            {"n_trees": 170, "max_depth": 15, "max_leaves": 900},
        ),
        "neural_network": ("score", {"hidden": (100, 5, 100)}),
        "logistic": ("label", {}),
        "knn": ("score", {"k": 5}),
        "bagged_knn": ("score", {"k": 5, "n_bags": 100}),
        "mean": ("score", {}),
        "bagged_mean": ("score", {"n_bags": 100}),
    }


def test_decision_tree_fits_rare_pattern_in_large_dataset(spark):
    rare_condition = "student_code + problem_code + step_code + unit_code = 0"
    large_dataset = generate_feature_rows(
        spark, 200_000, f"(step_cfar + kc_cfar > 15) != ({rare_condition})"
    )
    assert large_dataset.rows.select(*FEATURES).distinct().count() == 200_000
    assert 0 < large_dataset.rows.where(rare_condition).count() < 10
    assert (
        fit_decision_tree(large_dataset, seed=1)
        .predict(large_dataset.rows)
        .where("prediction != cfa")
        .isEmpty()
    )


def test_forest_prefix_matches_smaller_forest(tables, training):
    test_df = with_query_ids(tables[1])
    outputs_df = BaggedTrees(training, seed=1, n_trees=9, vote=True).outputs(
        test_df, cuts=[7]
    )
    prefix_df = outputs_df.groupBy("query_id").agg(expr(mean_output(7)))
    expected_df = BaggedTrees(training, seed=1, n_trees=7, vote=True).predict(test_df)
    assert_rows(prefix_df, expected_df.select("query_id", "prediction").collect())


def test_training_set_is_downsampled_only_above_max_rows(tables):
    assert TrainingSet(tables[0], max_rows=10**6).n_rows == N_TRAIN
    assert TrainingSet(tables[0], max_rows=300).n_rows == pytest.approx(300, abs=60)


def test_forest_respects_depth_and_leaf_limits(training):
    forest = fit_forest(training, seed=1, n_trees=9, max_depth=6, max_leaves=12)
    trees = [tree for subforest in forest.groves for tree in subforest.trees]
    assert len(trees) == 9
    assert all(tree.depth <= 6 and 2 < (tree.numNodes + 1) / 2 <= 12 for tree in trees)


def test_full_boosted_tree_prunes_one_split_and_keeps_small_leaves(spark):
    noisy_dataset = generate_feature_rows(
        spark, 20_000, "step_cfar + kc_cfar + unit_cfar > pmod(hash(row_id), 45)"
    )
    booster = fit_boosted_trees(
        noisy_dataset, 1, **MODELS["boosted_leafwise"].settings | {"n_rounds": 4}
    )
    leaf_counts = [(tree.numNodes + 1) // 2 for tree in booster.model.trees]
    pruned_leaf_counts = [
        len(set(values[:n]))
        for values, n in zip(booster.log_odds, leaf_counts, strict=True)
    ]
    assert 32 in leaf_counts and pruned_leaf_counts == [min(n, 31) for n in leaf_counts]

    leaves_df = booster.model.transform(
        with_feature_vector(noisy_dataset.rows), {booster.model.leafCol: "leaves"}
    )
    leaf_sizes_df = (
        leaves_df.select(posexplode(vector_to_array("leaves")))
        .groupBy("pos", "col")
        .count()
    )
    assert 20 <= leaf_sizes_df.agg(F.min("count")).first()[0] < 20_000 / 100


def test_unpruned_boosted_trees_match_mllib_probabilities(tables, training):
    booster = fit_boosted_trees(
        training, seed=1, n_rounds=3, learning_rate=0.3, max_depth=4
    )
    predictions_df = booster.predict(tables[1]).withColumnRenamed("prediction", "ours")
    rows = booster.model.transform(with_feature_vector(predictions_df)).collect()
    assert [row.ours for row in rows] == pytest.approx(
        [row.probability[1] for row in rows]
    )


def test_network_averages_partition_weights_and_logs_epoch_limit(training, caplog):
    network = fit_network(training, seed=1, hidden=(3,), max_epochs=1)
    assert not network.converged and "limit of 1 epochs" in caplog.text

    initial_params = replace(
        network.layers, weights=initialise_weights(network.layers.sizes, seed=1)
    )
    point = vector_to_array("features").alias("point")
    partition_id = spark_partition_id().alias("task")
    table = training.vectors(4).select(point, "label", partition_id).toArrow()
    partitions = [
        table.filter(table["task"].to_numpy() == partition_id).combine_chunks()
        for partition_id in range(4)
    ]
    local_weights = [
        next(initial_params.descend(part.to_batches(), (1, 0)))["weights"][0].as_py()
        for part in partitions
    ]
    expected = np.average(local_weights, axis=0, weights=list(map(len, partitions)))
    assert network.layers.weights == pytest.approx(expected)


def test_forest_is_deterministic_per_seed(tables):
    def fit_and_predict(seed):
        forest = fit_forest(
            TrainingSet(tables[0]), seed, n_trees=3, max_depth=4, max_leaves=900
        )
        return sorted(
            forest.predict(tables[1]).select("row_id", "prediction").collect()
        )

    assert fit_and_predict(1) == fit_and_predict(1) != fit_and_predict(2)


def test_adaboost_weights_and_median_match_published_algorithm(tables, training):
    model = fit_adaboost(training, seed=1, n_rounds=4, max_depth=3)
    outputs_pdf = with_model_outputs(training.rows, model.trees).toPandas()
    row_weights = np.ones(len(outputs_pdf))
    for outputs, tree_weight in zip(
        np.stack(outputs_pdf.outputs).T, model.weights, strict=True
    ):
        errors = np.abs(outputs - outputs_pdf.cfa.to_numpy())
        losses = errors / errors.max()
        mean_loss = np.average(losses, weights=row_weights)
        assert tree_weight == pytest.approx(np.log((1 - mean_loss) / mean_loss))
        row_weights *= (mean_loss / (1 - mean_loss)) ** (1 - losses)

    weights = np.array(model.weights)
    for row in with_model_outputs(model.predict(tables[1]), model.trees).collect():
        outputs = np.array(row.outputs)
        median_candidates = [
            x for x in outputs if weights[outputs <= x].sum() >= weights.sum() / 2
        ]
        assert row.prediction == min(median_candidates)


def test_network_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    sizes = (3, 4, 2, 4, 1)
    params = NetworkParameters(
        sizes, initialise_weights(sizes, seed=1), np.zeros(3), np.ones(3)
    )
    inputs = rng.normal(size=(7, 3))
    labels = rng.random(7)

    def compute_loss(weights):
        return replace(params, weights=weights).gradient(inputs, labels)[1] / (
            2 * len(labels)
        )

    perturbations = np.eye(len(params.weights)) * 1e-6
    numerical_grad = [
        (compute_loss(params.weights + d) - compute_loss(params.weights - d)) / 2e-6
        for d in perturbations
    ]
    assert params.gradient(inputs, labels)[0] == pytest.approx(numerical_grad, abs=1e-7)


def test_bootstrap_means_have_expected_standard_error(training):
    means = [fit_bagged_mean(training, seed, n_bags=1).value for seed in range(2000)]
    rate = training.mean_label
    assert np.std(means) == pytest.approx((rate * (1 - rate) / N_TRAIN) ** 0.5, rel=0.1)


def test_bags_use_nearest_neighbours_sampled_with_replacement():
    rng = np.random.default_rng(2)
    hashes = rng.integers(-(2**63), 2**63, (200, 30))
    labels = rng.integers(0, 2, (200, 30))
    bootstrap_counts = np.stack([compute_bootstrap_counts(row, 20) for row in hashes])
    expected = [
        np.mean([np.repeat(row_labels, bag)[:5].mean() for bag in row_counts.T])
        for row_labels, row_counts in zip(labels, bootstrap_counts, strict=True)
    ]
    assert mean_over_bags(hashes, labels, 5, 20)[0] == pytest.approx(expected)
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.02
    )


def test_bagged_knn_predictions_are_independent_of_initial_search_width(
    tables, training
):
    narrow_search_df, wide_search_df = (
        BaggedKnnRegressor(training.rows, 5, 20, seed=1, first_width=width).predict(
            tables[1]
        )
        for width in (10, 64)
    )
    assert_rows(narrow_search_df, wide_search_df.collect())
