"""Logistic regression with an L2 penalty on the coefficients of the unscaled features."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from firsttry.models.training import TrainingSet
from firsttry.schema import FEATURES


@dataclass(frozen=True)
class LogisticModel:
    """Predicts the fitted probability of a correct first attempt."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"1 / (1 + exp(-{self._log_odds()})) AS prediction")

    def objective(self, df: DataFrame) -> float:
        """Return the training objective: total log loss plus half the sum of squared coefficients."""
        loss_expr = "sum(greatest(z, 0) + log1p(exp(-abs(z))) - cfa * z)"
        total_loss = (
            df.selectExpr("cfa", f"{self._log_odds()} AS z")
            .selectExpr(loss_expr)
            .first()[0]
        )
        return total_loss + sum(value**2 for value in self.coefficients.values()) / 2

    def _log_odds(self) -> str:
        terms = (f"{value!r}D * {name}" for name, value in self.coefficients.items())
        return f"({self.intercept!r}D + {' + '.join(terms)})"


def fit_logistic(training: TrainingSet, seed: int) -> LogisticModel:
    """Fit to convergence. MLlib averages the loss, so the penalty is divided by the row count."""
    estimator = LogisticRegression(
        regParam=1 / training.n_rows, standardization=False, maxIter=1000, tol=1e-9
    )
    model = estimator.fit(training.vectors())
    coefficients = dict(
        zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticModel(model.intercept, coefficients)
