"""Synthetic feature data for the tree growth tests."""

from pyspark.sql import SparkSession

from firsttry.models.training import TrainingSet
from firsttry.schema import FEATURES
from firsttry.sources.scratch import materialize


def make_noisy_training_set(spark: SparkSession, n_rows: int) -> TrainingSet:
    """Build a training set whose noisy label depends on three features.

    Feature cardinalities fall both below and above the number of bins.
    """
    feature_exprs = (
        f"pmod(xxhash64(id, {i}), {4 + 5 * i}) AS {feature}"
        for i, feature in enumerate(FEATURES)
    )
    label_expr = "int(step_cfar + kc_cfar + unit_code > pmod(hash(row_id), 165)) AS cfa"
    features_df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id", *feature_exprs
    )
    return TrainingSet(materialize(features_df.selectExpr("*", label_expr)))


def forbid_vector_access(training_set: TrainingSet, monkeypatch) -> TrainingSet:
    """Return a copy of the training set that fails any fit using its double-precision vectors."""
    patched_set = TrainingSet(training_set.rows)
    monkeypatch.setattr(patched_set, "vectors", None)
    return patched_set
