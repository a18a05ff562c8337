"""A size-limited random forest regressor that supports persistence and streaming inference."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from firsttry.models.ensembles import TreeRules, to_tree_rules, read_rules, write_model
from firsttry.models.growth import GrowthLimits, grow_on_labels
from firsttry.models.training import TrainingSet, feature_array
from firsttry.models.tree_tasks import predict_tree
from firsttry.operators.in_task import as_matrix
from firsttry.schema import FEATURES
from firsttry.session import run_together
from firsttry.sources import files
from firsttry.sources.outputs import OutputVersion
from firsttry.sources.scratch import make_scratch_folder

N_TREE_GROUPS = 8
# While splits are selected for one group of trees, another group keeps the executors busy.
MIN_TASK_GROUPS = 2
# Upper bound on bootstrap sample size relative to the training set, given more rows than leaves.
MAX_BOOTSTRAP_RATIO = 1.5


@dataclass(frozen=True)
class Forest:
    """Averages regression trees, fitted concurrently and saved as sub-forests (``groves``).

    Scoring uses ``rules`` because deserialising the MLlib models would take seconds per task.
    A newly fitted forest has ``writers``, which each save a sub-forest without first building
    its MLlib model.
    """

    rules: Sequence[TreeRules]
    make_groves: Callable[[], Sequence[RandomForestRegressionModel]]
    writers: Sequence[Callable[[str], None]] = ()

    @cached_property
    def groves(self) -> Sequence[RandomForestRegressionModel]:
        return self.make_groves()

    @classmethod
    def load(cls, version: OutputVersion) -> "Forest":
        folder = version.path_of("forest")
        paths = [f"{folder}/{name}" for name in files.list_names(version.spark, folder)]
        rules = run_together(version.spark, partial(read_rules, version.spark), paths)
        load_subforests = partial(
            run_together, version.spark, RandomForestRegressionModel.load, paths
        )
        return cls(list(chain(*rules)), load_subforests)

    def save(self, version: OutputVersion) -> None:
        writers = self.writers or [subforest.save for subforest in self.groves]

        def save_subforest(index: int) -> None:
            writers[index](version.path_of(f"forest/grove-{index:03d}"))

        run_together(version.spark, save_subforest, range(len(writers)))

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self._means([len(self.rules)])[0])

    def predict_first(
        self, df: DataFrame, tree_counts: Sequence[int], max_depth: int | None = None
    ) -> DataFrame:
        """Add ``predictions``: the mean output of the first n trees for each n in ``tree_counts``.

        Each tree is evaluated once. Truncating it at ``max_depth`` is equivalent to fitting it
        with that depth limit.
        """
        return df.withColumn("predictions", self._means(tree_counts, max_depth))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared-error reduction, averaged over the trees."""
        tree_gains = [
            _normalise_gains(np.bincount(r["feature"], r["gain"], len(FEATURES)))
            for r in self.rules
        ]
        gains = sum(
            len(group) * _normalise_gains(sum(group))
            for group in _split_evenly(tree_gains, N_TREE_GROUPS)
        )
        return dict(zip(FEATURES, _normalise_gains(gains).tolist(), strict=True))

    def _means(
        self, tree_counts: Sequence[int], max_depth: int | None = None
    ) -> Column:
        trees = self.rules

        @arrow_udf("array<double>")
        def means_udf(features: pa.Array) -> pa.Array:
            feature_matrix = as_matrix(features)
            totals = accumulate(
                predict_tree(rules, feature_matrix, max_depth) for rules in trees
            )
            means = {
                n: total / n
                for n, total in enumerate(totals, start=1)
                if n in tree_counts
            }
            values = np.column_stack([means[n] for n in tree_counts]).ravel()
            return pa.ListArray.from_arrays(
                np.arange(len(feature_matrix) + 1) * len(tree_counts), values
            )

        return means_udf(feature_array())


def fit_forest(
    training: TrainingSet, seed: int, n_trees: int, max_depth: int, max_leaves: int
) -> Forest:
    """Fit regression trees on separate bootstrap samples, considering all features at every split.

    The minimum leaf size is a fixed fraction of the rows, chosen so that no tree can have more
    than ``max_leaves`` leaves.
    """
    binned = training.binned()
    spark, bin_edges = training.spark, binned.cuts
    limits = GrowthLimits(
        max_depth, min_leaf=max(training.n_rows * MAX_BOOTSTRAP_RATIO / max_leaves, 1)
    )

    def write_subforest(trees: list[np.ndarray], path: str) -> None:
        weights = [1.0] * len(trees)
        params = {"numTrees": len(trees), "maxDepth": max_depth}
        write_model(
            spark,
            path,
            RandomForestRegressionModel,
            bin_edges,
            trees,
            weights,
            **params,
        )

    def build_subforest(write: Callable[[str], None]) -> RandomForestRegressionModel:
        write(path := make_scratch_folder(spark))
        return RandomForestRegressionModel.load(path)

    # Trees fitted together share computation, so add groups only as needed to fill idle cores.
    n_groups = ceil(
        spark.sparkContext.defaultParallelism / binned.blocks.getNumPartitions()
    )
    tree_groups = _split_evenly(
        range(n_trees), min(max(n_groups, MIN_TASK_GROUPS), N_TREE_GROUPS)
    )
    fit_group = partial(grow_on_labels, binned, seed, limits=limits)
    trees = list(chain(*run_together(spark, fit_group, tree_groups)))
    rules = [to_tree_rules(bin_edges, nodes) for nodes in trees]
    writers = [
        partial(write_subforest, group) for group in _split_evenly(trees, N_TREE_GROUPS)
    ]
    return Forest(
        rules, partial(run_together, spark, build_subforest, writers), writers
    )


def _normalise_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


def _split_evenly[T](items: Sequence[T], n_parts: int) -> list[list[T]]:
    index_groups = np.array_split(range(len(items)), min(n_parts, len(items)))
    return [[items[i] for i in indices] for indices in index_groups]
