"""Backtest a model with an expanding window, predicting each month from all earlier months."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.functions.numbers import rmse
from firsttry.models.catalog import FINAL_MODEL, Recipe
from firsttry.models.scorer import StepScorer
from firsttry.operators.reshape import create_small_df, union_all
from firsttry.schema import MODEL_COLUMNS
from firsttry.session import run_together
from firsttry.sources.scratch import materialize, make_scratch_folder

MAX_CONCURRENT_MONTHS = 3
PREDICTION_SCHEMA = "month date, row_id bigint, cfa int, prediction double"
REPORT_SCHEMA = (
    "month date, n_train bigint, n_test bigint, "
    "baseline_rmse double, step_rate_rmse double, rmse double"
)


def run_monthly_backtest(
    log: DataFrame, recipe: Recipe = FINAL_MODEL
) -> tuple[DataFrame, DataFrame]:
    """Return predictions for labelled steps and a monthly report, excluding the first month.

    Vocabularies, label statistics and the model are refitted on earlier months for each test month.
    The report compares the model's RMSE with two baselines from the training data: the mean label
    and the success rate per step name. All three are null if there are no training or test rows.
    Steps are assigned to the month of their first transaction and excluded if they have none.
    """
    spark = log.sparkSession
    steps = _materialize_by_month(log)
    months = sorted(month for (month,) in steps.select("month").distinct().collect())

    def evaluate_month(month: date) -> tuple[DataFrame, tuple]:
        scorer = StepScorer.fit(steps.filter(f"month < DATE '{month}'"), recipe)
        scored = materialize(
            scorer.score_labelled(steps.filter(f"month = DATE '{month}'")).selectExpr(
                f"DATE '{month}' AS month",
                "row_id",
                "cfa",
                "prediction",
                "baseline",
                "step_cfar",
            )
        )
        rmse_exprs = map(rmse, ("baseline", "step_cfar", "prediction"))
        n_test, *errors = scored.agg(expr("count(*)"), *rmse_exprs).first()
        report_row = (
            month,
            scorer.n_train,
            n_test,
            *(e if scorer.n_train else None for e in errors),
        )
        return scored.drop("baseline", "step_cfar"), report_row

    results = run_together(spark, evaluate_month, months[1:], MAX_CONCURRENT_MONTHS)
    predictions = [
        create_small_df(spark, [], PREDICTION_SCHEMA),
        *(df for df, _ in results),
    ]
    return union_all(predictions), create_small_df(
        spark, (row for _, row in results), REPORT_SCHEMA
    )


def _materialize_by_month(log: DataFrame) -> DataFrame:
    """Materialize model columns for timestamped steps by month, so fits can prune partitions."""
    month_expr = "trunc(date(first_transaction_time), 'month') AS month"
    steps = log.filter("first_transaction_time IS NOT NULL").selectExpr(
        *MODEL_COLUMNS, month_expr
    )
    path = f"{make_scratch_folder(log.sparkSession)}/steps"
    steps.write.partitionBy("month").parquet(path)
    return log.sparkSession.read.schema(steps.schema).parquet(path)
