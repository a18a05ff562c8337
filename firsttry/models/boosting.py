"""Boosted trees: gradient boosting on logistic loss, and AdaBoost.R2 (Drucker, 1997)."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil, log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr, lit, struct, tanh

from firsttry.models.binning import BinnedRows
from firsttry.models.boosting_tasks import BoostingRounds, add_trees, sum_targets
from firsttry.models.ensembles import to_mllib_model
from firsttry.models.growth import GrowthLimits, grow_trees
from firsttry.models.training import MAX_PARTITION_ROWS, TrainingSet, with_model_outputs
from firsttry.models.tree_tasks import Route
from firsttry.schema import FEATURES
from firsttry.sources.scratch import make_scratch_folder

# Between checkpoints, AdaBoost's sample weights are recomputed from the trees on every pass.
TREES_PER_CHECKPOINT = 10
# Margins are recomputed from all trees at this interval to truncate their RDD lineage.
ROUNDS_PER_LINEAGE = 40
MIN_TASK_ROWS = 2**15
# Startup overhead dominates tasks smaller than this, so they are only worthwhile on idle cores.
BUSY_TASK_ROWS = 2**19
# Above this partition count, histograms are partially aggregated on the executors first.
MERGED_AT_ONCE = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees that predict the probability of a correct first attempt.

    ``log_odds`` holds the contribution of each leaf of each tree in the MLlib ``model``. Scoring
    uses ``rounds``, the same trees over binned features, to avoid transferring per-row leaf
    indices from the JVM to Python.
    """

    model: GBTClassificationModel
    log_odds: np.ndarray
    rounds: BoostingRounds

    def predict(self, df: DataFrame) -> DataFrame:
        rounds = self.rounds

        @arrow_udf("double")
        def margin_udf(features: pa.Array) -> pa.Array:
            return pa.array(
                sum(rounds.terms(pa.RecordBatch.from_struct_array(features)))
            )

        return df.withColumn(
            "prediction",
            (1 + tanh(margin_udf(struct(*_cast_features_to_double())) / 2)) / 2,
        )

    def errors_by_round(self, df: DataFrame) -> DataFrame:
        """Return ``rmse`` and ``label_rmse`` for the model truncated to each ``n_rounds``.

        A single pass finds each row's leaf in every tree. The cumulative sum of the leaf values
        then gives the staged predictions for all rounds.
        """
        rounds = self.rounds

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["cfa"].to_numpy() == 1
                squared_errors = []
                error_counts = []
                for margins in accumulate(rounds.terms(batch)):
                    squared_errors.append(
                        np.square((1 + np.tanh(margins / 2)) / 2 - labels).sum()
                    )
                    error_counts.append(np.count_nonzero((margins > 0) != labels))
                sums = {
                    "n_rounds": np.arange(len(squared_errors), dtype=np.int32) + 1,
                    "n_rows": np.full(len(squared_errors), batch.num_rows),
                    "squares": squared_errors,
                    "misses": error_counts,
                }
                yield pa.record_batch(sums)

        return (
            df.select("cfa", *_cast_features_to_double())
            .mapInArrow(
                sum_errors, "n_rounds int, n_rows bigint, squares double, misses bigint"
            )
            .groupBy("n_rounds")
            .agg(
                expr("sqrt(sum(squares) / sum(n_rows)) AS rmse"),
                expr("sqrt(sum(misses) / sum(n_rows)) AS label_rmse"),
            )
        )


def _cast_features_to_double() -> list[Column]:
    return [expr(f"double({name}) AS {name}") for name in FEATURES]


def fit_boosted_trees(
    training: TrainingSet,
    seed: int,
    n_rounds: int,
    learning_rate: float,
    max_depth: int,
    max_leaves: int | None = None,
    min_leaf: int = 1,
) -> BoostedTrees:
    """Fit gradient-boosted trees. As in MLlib, the first tree has weight 1, not the learning rate.

    After fitting, trees are pruned to ``max_leaves`` by removing their lowest-gain terminal splits.
    """
    spark = training.spark
    binned = training.binned(_choose_partition_count(training))
    weights = [1.0] + [learning_rate] * (n_rounds - 1)
    trees = _boost(binned, weights, GrowthLimits(max_depth, min_leaf))
    params = {
        "maxIter": n_rounds,
        "stepSize": learning_rate,
        "maxDepth": max_depth,
        "seed": seed,
    }
    model = to_mllib_model(
        spark, GBTClassificationModel, binned.cuts, trees, weights, **params
    )
    path = f"{make_scratch_folder(training.spark)}/model"
    model.save(path)
    nodes_df = training.spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    saved_trees = [{} for _ in model.treeWeights]
    for node in nodes_df.collect():
        saved_trees[node.treeID][node.id] = node
    log_odds = np.zeros((len(saved_trees), 2**max_depth))
    for tree_log_odds, tree, weight in zip(
        log_odds, saved_trees, model.treeWeights, strict=True
    ):
        values = _leaf_values(tree, max_leaves or len(tree_log_odds))
        # The log odds are twice MLlib's margin.
        tree_log_odds[: len(values)] = 2 * weight * np.array(values)
    scoring_trees = [
        (tree, _index_leaf_values_by_node(tree, tree_log_odds))
        for tree, tree_log_odds in zip(trees, log_odds, strict=True)
    ]
    return BoostedTrees(model, log_odds, BoostingRounds(binned.cuts, scoring_trees))


def _index_leaf_values_by_node(
    nodes: np.ndarray, leaf_values: np.ndarray
) -> np.ndarray:
    """Convert leaf values in left-to-right order to an array indexed by node ID."""
    values = np.zeros(len(nodes))
    leaf_iter = iter(leaf_values)
    stack = [0]
    while stack:
        node_id = stack.pop()
        if (left := nodes["left"][node_id]) == node_id:
            values[node_id] = next(leaf_iter)
        else:
            stack += [left + 1, left]
    return values


def _choose_partition_count(training: TrainingSet) -> int:
    """Choose a partition count that keeps cores busy in short passes. Results are unaffected."""
    n_cores = training.spark.sparkContext.defaultParallelism
    n_waves = ceil(training.n_rows / (n_cores * MAX_PARTITION_ROWS))
    n_useful_tasks = ceil(
        max(n_cores / training.fits_at_once, training.n_rows / BUSY_TASK_ROWS)
    )
    return min(ceil(training.n_rows / MIN_TASK_ROWS), n_useful_tasks, n_waves * n_cores)


def _boost(
    binned: BinnedRows, weights: Sequence[float], limits: GrowthLimits
) -> list[np.ndarray]:
    """Fit one tree per weight, each to the logistic-loss pseudo-residuals of the previous trees."""
    scored = unscored = binned.blocks.map(lambda block: (block[1], None))
    trees, cached_rdds = [], []
    for weight in weights:
        if trees:
            reset_lineage = len(trees) % ROUNDS_PER_LINEAGE == 0
            base_rdd, trees_to_add = (
                (unscored, trees[:]) if reset_lineage else (scored, trees[-1:])
            )
            scored = base_rdd.map(partial(add_trees, trees_to_add)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(scored)
        (tree,) = grow_trees(partial(_aggregate_target_histograms, scored), [0], limits)
        trees.append((tree, weight))
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
    for rdd in cached_rdds:
        rdd.unpersist()
    return [tree for tree, _ in trees]


def _aggregate_target_histograms(
    scored: RDD, routes: Mapping[int, Route]
) -> dict[int, np.ndarray]:
    ((tree_id, route),) = routes.items()
    histograms = scored.mapPartitions(partial(sum_targets, route))
    return {
        tree_id: histograms.treeReduce(
            add, 1 if histograms.getNumPartitions() <= MERGED_AT_ONCE else 2
        )
    }


def _leaf_values(nodes: dict[int, Row], max_leaves: int) -> list[float]:
    """Return a saved tree's leaf values, left to right. Pruned leaves take their parent's value."""
    values = {
        node_id: node.prediction
        for node_id, node in nodes.items()
        if node.leftChild < 0
    }
    leaves = {node_id: [node_id] for node_id in values}
    while len(leaves) > max_leaves:
        prunable = (
            n
            for n in nodes.values()
            if n.leftChild in leaves and n.rightChild in leaves
        )
        weakest = min(prunable, key=lambda node: (node.gain * node.rawCount, node.id))
        leaves[weakest.id] = leaves.pop(weakest.leftChild) + leaves.pop(
            weakest.rightChild
        )
        values |= dict.fromkeys(leaves[weakest.id], weakest.prediction)
    return [values[node_id] for node_id in sorted(values)]


@dataclass(frozen=True)
class WeightedMedian:
    """Predicts the smallest tree output whose cumulative weight reaches half the total weight."""

    trees: Sequence[DecisionTreeRegressionModel]
    weights: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        votes_sql = ", ".join(
            f"struct(outputs[{index}] AS output, {weight!r}D AS weight)"
            for index, weight in enumerate(self.weights)
        )
        median_sql = f"""aggregate(
            sort_array(array({votes_sql})),
            struct(double(NULL) AS output, 0D AS weight),
            (so_far, vote) -> if(
                so_far.weight >= {sum(self.weights) / 2!r}D,
                so_far,
                struct(vote.output AS output, so_far.weight + vote.weight AS weight)
            )
        ).output"""
        scored_df = with_model_outputs(df, self.trees)
        return scored_df.selectExpr("* EXCEPT (outputs)", f"{median_sql} AS prediction")


def fit_adaboost(
    training: TrainingSet, seed: int, n_rounds: int, max_depth: int
) -> WeightedMedian:
    """Fit AdaBoost.R2 with linear loss, upweighting high-error rows for each successive tree.

    Boosting stops early on a perfect fit, or when the weighted mean loss reaches 0.5.
    """
    estimator = DecisionTreeRegressor(maxDepth=max_depth, weightCol="weight", seed=seed)
    weighted_df = training.vectors().withColumn("weight", lit(1.0))
    trees, weights = [], []
    for _ in range(n_rounds):
        tree = estimator.fit(weighted_df)
        errors_df = tree.transform(weighted_df).selectExpr(
            "*", "abs(prediction - label) AS error"
        )
        max_error, mean_error, mean_weight = errors_df.selectExpr(
            "max(error)", "sum(weight * error) / sum(weight)", "avg(weight)"
        ).first()
        loss = mean_error / max_error if max_error else 0.0
        if loss == 0 or (loss >= 0.5 and not trees):
            return WeightedMedian([tree], [1.0])
        if loss >= 0.5:
            break
        beta = loss / (1 - loss)
        trees.append(tree)
        weights.append(log(1 / beta))
        weight_sql = (
            f"weight / {mean_weight!r}D * pow({beta!r}D, 1 - error / {max_error!r}D)"
        )
        weighted_df = errors_df.selectExpr(
            "features", "label", f"{weight_sql} AS weight"
        )
        if len(trees) % TREES_PER_CHECKPOINT == 0:
            weighted_df = weighted_df.checkpoint()
    return WeightedMedian(trees, weights)
