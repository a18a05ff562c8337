"""Baseline models based on simple averages, which all other models should outperform."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from firsttry.functions.labels import label_or_prediction, success_counts, success_rate
from firsttry.models.training import TrainingSet
from firsttry.operators.lookups import Lookup, join_lookups


@dataclass(frozen=True)
class ConstantModel:
    value: float | None

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", lit(self.value).cast("double"))


def fit_mean(training: TrainingSet, seed: int) -> ConstantModel:
    return ConstantModel(training.mean_label)


def fit_bagged_mean(training: TrainingSet, seed: int, n_bags: int) -> ConstantModel:
    """Fit a constant model that predicts the average of ``n_bags`` bootstrap sample means.

    With binary labels, the number of positives in a full-size bootstrap sample is binomial, so the
    means can be sampled exactly from the row count and mean label without rescanning the data.
    """
    positive_counts = np.random.default_rng(seed).binomial(
        training.n_rows, training.mean_label, n_bags
    )
    return ConstantModel(float(positive_counts.mean() / training.n_rows))


def fill_by_student_rate(train: DataFrame, test: DataFrame) -> DataFrame:
    """Impute missing test labels from each student's training success rate, without a model.

    ``origin`` records the source of ``cfa``: ``given`` for an existing label, ``student`` for the
    student's rate, or ``default`` for an unseen student (the unweighted mean of all student rates).
    """
    rates = (
        train.groupBy("student_id")
        .agg(*success_counts())
        .select("student_id", success_rate())
    )
    lookup = Lookup.measure(rates, ["student_id"])
    default_rate = lookup.table.selectExpr("avg(cfar)").first()[0]
    origin_expr = "CASE WHEN cfa IS NOT NULL THEN 'given' WHEN cfar IS NOT NULL THEN 'student' END"
    return join_lookups(test, [lookup]).select(
        "row_id",
        "student_id",
        coalesce(label_or_prediction("cfar"), lit(default_rate)).alias("cfa"),
        expr(f"nvl({origin_expr}, 'default') AS origin"),
    )
