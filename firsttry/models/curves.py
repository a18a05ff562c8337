"""Fit a learning curve per skill: a logistic regression on the log of the opportunity count.

The loss depends on the labels only through two sums per skill. The remainder depends on the
distribution of opportunity counts, which Spark aggregates into narrow log-scale bins. A skill has
at most about 21,000 bins regardless of its row count, so data skew cannot overload a task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from firsttry.functions.labels import is_labelled
from firsttry.operators.in_task import register_pickle_by_value

# Counts up to this value each get their own bin. Above it, a bin is approximated by two points
# with the same mean and variance, which changes the loss by less than 1e-10 per row.
BANDS_PER_LOG_UNIT = 1024
MAX_NEWTON_STEPS = 200


def fit_learning_curves(attempts_df: DataFrame) -> DataFrame:
    """Fit an ``intercept`` and ``slope`` per ``skill`` by minimising L2-regularised log loss.

    The penalty is half the sum of the squared coefficients. ``attempts_df`` must contain
    ``skill``, ``opportunity_number`` and ``cfa``.
    """

    @arrow_udf("intercept double, slope double")
    def fit_udf(bins: pa.Array, n_correct: pa.Array, x_correct: pa.Array) -> pa.Array:
        counts, mean, stddev = (
            column.to_numpy() for column in bins.flatten().flatten()
        )
        coefs = newton_fit(
            x=np.column_stack([mean - stddev, mean + stddev]).ravel(),
            weight=np.repeat(counts / 2, 2),
            sizes=2 * bins.value_lengths().to_numpy(),
            targets=np.column_stack([n_correct.to_numpy(), x_correct.to_numpy()]),
        )
        return pa.StructArray.from_arrays(list(coefs.T), ["intercept", "slope"])

    return (
        attempts_df.filter(is_labelled())
        .filter("opportunity_number >= 1")
        .selectExpr("skill", "cfa", "ln(opportunity_number) AS x")
        .groupBy("skill", expr(f"floor(x * {BANDS_PER_LOG_UNIT})"))
        .agg(
            expr(
                "struct(count(*) AS n, avg(x) AS mean, stddev_pop(x) AS spread) AS band"
            ),
            expr("sum(cfa) AS n_correct"),
            expr("sum(cfa * x) AS x_correct"),
        )
        .groupBy("skill")
        .agg(
            expr("sum(band.n) AS n_attempts"),
            expr("sum(n_correct) AS n_correct"),
            expr("sum(x_correct) AS x_correct"),
            expr("collect_list(band) AS bands"),
        )
        .withColumn("curve", fit_udf("bands", "n_correct", "x_correct"))
        .selectExpr("skill", "n_attempts", "n_correct", "curve.*")
    )


def newton_fit(
    x: np.ndarray, weight: np.ndarray, sizes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit (intercept, slope) per contiguous group of weighted points with vectorised Newton steps.

    ``targets`` holds each group's sums of the label and of the label times ``x``.
    """
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    powers = np.column_stack([np.ones_like(x), x, x * x])
    coefs = np.zeros((len(sizes), 2))
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh((coefs[group_ids] * powers[:, :2]).sum(axis=1) / 2)) / 2
        expected = np.add.reduceat((weight * probs)[:, None] * powers[:, :2], offsets)
        moments = np.add.reduceat(
            (weight * probs * (1 - probs))[:, None] * powers, offsets
        )
        hessian = moments[:, [[0, 1], [1, 2]]] + np.eye(2)
        step = np.linalg.solve(hessian, (expected - targets + coefs)[..., None])[..., 0]
        # Damping by the largest change in log odds makes every step lower the loss (Bach, 2010).
        max_change = np.maximum.reduceat(
            np.abs((step[group_ids] * powers[:, :2]).sum(axis=1)), offsets
        )
        max_change = np.maximum(max_change, 1e-12)
        coefs -= step * (np.log1p(max_change) / max_change)[:, None]
        if np.abs(step).max() < 1e-7:
            return coefs
    raise ArithmeticError(
        f"The learning curves did not settle in {MAX_NEWTON_STEPS} steps."
    )


register_pickle_by_value(__name__)
