"""Decision trees grown until no split has a gain, up to a depth of 30.

Tree size scales with the log, so a full tree is never held in one place. The large upper nodes are
grown by aggregating over all rows. Each smaller node's training and query rows are then shuffled to
one task and split with the same bins and criterion, so the cutover point does not affect results.
Forests are fitted in small batches of trees; each batch writes its outputs and is then released.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from firsttry.models.full_tree_tasks import PIECE_KEYS, PIECE_SCHEMA, PartialTrees
from firsttry.models.growth import GrowthLimits, grow_on_labels
from firsttry.models.training import TrainingSet, compute_per_distinct_point
from firsttry.schema import FEATURES
from firsttry.session import run_together
from firsttry.sources.scratch import make_scratch_folder

MAX_DEPTH = 30
# A node moves to a single task once it is below both this row count and this fraction of the log.
BRANCH_ROWS = 2**17
BRANCH_SHARE = 1 / 8
MIN_TASK_ROWS, MAX_TASK_ROWS = 2**15, 2**22
GROVE_TREES = 20
GROVES_AT_ONCE = 5
# SQL expressions for a tree's outputs, where ``share`` is the fraction of label 1 in a row's leaf.
OUTPUTS = {"_share": "share", "_vote": "int(share > 0.5)"}


@dataclass(frozen=True)
class DecisionTree:
    """Predicts the correct-first-attempt rate in a row's leaf. Grown lazily at prediction time."""

    training: TrainingSet

    def predict(self, df: DataFrame) -> DataFrame:
        def predict_points(points_df: DataFrame) -> DataFrame:
            return predict_leaf_probabilities(self.training, points_df, None, [0]).toDF(
                "query_id", "prediction"
            )

        return compute_per_distinct_point(df, predict_points).select(
            *df.columns, "prediction"
        )


def fit_decision_tree(training: TrainingSet, seed: int) -> DecisionTree:
    """Return a single tree over all training rows, split by Gini impurity."""
    return DecisionTree(training)


@dataclass(frozen=True)
class BaggedTrees:
    """Averages trees fitted on full-size bootstrap samples. Grown lazily at prediction time.

    Each tree outputs its leaf's mean label or, with ``vote``, its majority label (0 on a tie).
    Forests that differ only in ``vote`` share the same trees, which are grown only once.
    """

    training: TrainingSet
    seed: int
    n_trees: int
    vote: bool

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.training.scored_once(
            (BaggedTrees, self.seed, self.n_trees), df, self._means
        )
        return scored_df.withColumnRenamed(self._output, "prediction").drop(*OUTPUTS)

    def outputs(self, df: DataFrame, cuts: Sequence[int] = ()) -> DataFrame:
        """Return the output ``total`` and cumulative ``n_trees`` per tree batch and ``query_id``.

        ``cuts`` adds batch boundaries so that forests of those smaller sizes can be scored.
        """
        return self._totals(df, {"total": OUTPUTS[self._output]}, cuts)

    @property
    def _output(self) -> str:
        return "_vote" if self.vote else "_share"

    def _means(self, df: DataFrame) -> DataFrame:
        def average_outputs(points_df: DataFrame) -> DataFrame:
            columns = (
                expr(f"{mean_output(self.n_trees, name)} AS {name}") for name in OUTPUTS
            )
            return self._totals(points_df, OUTPUTS).groupBy("query_id").agg(*columns)

        return compute_per_distinct_point(df, average_outputs)

    def _totals(
        self, df: DataFrame, outputs: Mapping[str, str], cuts: Sequence[int] = ()
    ) -> DataFrame:
        spark = df.sparkSession
        scratch_dir = make_scratch_folder(df.sparkSession)

        def score_batch(tree_range: tuple[int, int]) -> None:
            totals_df = self._with_totals(df, outputs, *tree_range).withColumn(
                "n_trees", lit(tree_range[1])
            )
            totals_df.select("query_id", "n_trees", *outputs).write.parquet(
                f"{scratch_dir}/{tree_range[1]}"
            )

        boundaries = sorted({*range(0, self.n_trees, GROVE_TREES), *cuts, self.n_trees})
        run_together(spark, score_batch, pairwise(boundaries), GROVES_AT_ONCE)
        schema = ", ".join(
            ["query_id bigint, n_trees int", *(f"{name} double" for name in outputs)]
        )
        return spark.read.schema(schema).parquet(scratch_dir, recursiveFileLookup=True)

    def _with_totals(
        self, df: DataFrame, outputs: Mapping[str, str], start: int, end: int
    ) -> DataFrame:
        if not self.training.has_both_labels:
            total = lit((end - start) * self.training.mean_label)
            return df.withColumns(dict.fromkeys(outputs, total))
        sum_exprs = (
            f"sum(bigint({sql} * {2**40})) / {2**40} AS {name}"
            for name, sql in outputs.items()
        )
        probabilities_df = predict_leaf_probabilities(
            self.training, df, self.seed, range(start, end)
        )
        return probabilities_df.groupBy("query_id").agg(*map(expr, sum_exprs))


def predict_leaf_probabilities(
    training: TrainingSet, df: DataFrame, seed: int | None, tree_ids: Sequence[int]
) -> DataFrame:
    """Return the fraction of label 1 (``share``) in the leaf for each tree and ``query_id``.

    If a seed is given, each tree uses its own bootstrap sample.
    """
    spark, binned = training.spark, training.binned()
    subtree_threshold = min(BRANCH_ROWS, BRANCH_SHARE * training.n_rows)
    tree_nodes = grow_on_labels(
        binned, seed, tree_ids, GrowthLimits(MAX_DEPTH, min_split=subtree_threshold)
    )
    trees = dict(zip(tree_ids, tree_nodes, strict=True))
    partial_trees = PartialTrees(trees, binned.cuts, seed, subtree_threshold, MAX_DEPTH)
    train_rdd = binned.blocks.flatMap(partial_trees.train_pieces)
    queries_df = df.select("query_id", *FEATURES).mapInArrow(
        partial_trees.query_pieces, PIECE_SCHEMA
    )

    # Spark would size these partitions by bytes, which underestimates their compute cost.
    n_rows = len(trees) * training.n_rows
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = ceil(
        max(min(n_rows / MIN_TASK_ROWS, n_cores), n_rows / MAX_TASK_ROWS)
    )
    return (
        spark.createDataFrame(train_rdd, PIECE_SCHEMA, verifySchema=False)
        .union(queries_df)
        .repartition(n_partitions, "tree", "leaf")
        .sortWithinPartitions(*PIECE_KEYS)
        .mapInArrow(partial_trees.finish, "query_id bigint, share double")
    )


def mean_output(n_trees: int, total: str = "total") -> str:
    """Return a SQL aggregate that averages the first ``n_trees`` trees in ``BaggedTrees.outputs``.

    Values are summed as fixed-point integers, so the result does not depend on row order.
    """
    scaled_sum = f"sum(bigint({total} * {2**40})) FILTER (WHERE n_trees <= {n_trees})"
    return f"{scaled_sum} / {2**40} / {n_trees}"
