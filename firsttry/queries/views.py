"""Basic views of the logs: projections, filters and counts for initial analysis."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.functions.labels import success_counts, success_rate
from firsttry.operators.reshape import union_splits
from firsttry.queries.common import (
    LOGS_CTE,
    STEP_COLUMNS_SQL,
    report_per_split,
    read_logs,
    read_train,
)
from firsttry.schema import OUTCOME_COLUMNS


def both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test logs, keeping duplicates."""
    return union_splits(*read_logs(spark, data_dir))


BOTH_LOGS_SQL = f"WITH {LOGS_CTE} SELECT split, {STEP_COLUMNS_SQL} FROM logs"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each split."""
    return report_per_split(
        spark, data_dir, lambda steps: steps.selectExpr("count(*) AS n_rows")
    )


ROW_COUNT_SQL = """
SELECT 'train' AS split, count(*) AS n_rows FROM train_steps
UNION ALL SELECT 'test', count(*) FROM test_steps"""


def step_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each train row's ID, problem and step. Other columns are pruned from the scan."""
    return read_train(spark, data_dir).select("row_id", "problem_name", "step_name")


STEP_NAMES_SQL = "SELECT row_id, problem_name, step_name FROM train_steps"


def steps_without_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both logs without the columns that are known only after a step and leak its label."""
    return both_logs(spark, data_dir).drop(*OUTCOME_COLUMNS)


STEPS_WITHOUT_OUTCOMES_SQL = f"""
WITH {LOGS_CTE}
SELECT split, row_id, student_id, problem_hierarchy, problem_name, problem_view, step_name, cfa,
       kc, opportunity
FROM logs"""


def correct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train rows with a correct first attempt."""
    return read_train(spark, data_dir).filter("cfa = 1")


CORRECT_STEPS_SQL = f"SELECT {STEP_COLUMNS_SQL} FROM train_steps WHERE cfa = 1"


def correct_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations of correct first attempts in the train log, dropping missing values."""
    return (
        read_train(spark, data_dir).select("row_id", "correct_step_duration").dropna()
    )


CORRECT_DURATIONS_SQL = """
SELECT row_id, correct_step_duration FROM train_steps WHERE NOT isnan(correct_step_duration)"""


def problem_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct problem names in the train log."""
    return read_train(spark, data_dir).select("problem_name").distinct()


PROBLEM_NAMES_SQL = "SELECT DISTINCT problem_name FROM train_steps"


def student_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's row count, success count and rate, including unlabelled rows."""
    counts = read_train(spark, data_dir).groupBy("student_id").agg(*success_counts())
    return counts.select("*", success_rate())


STUDENT_RATES_SQL = """
SELECT student_id, count(*) AS n_rows, count(*) FILTER (cfa = 1) AS n_correct,
       n_correct / n_rows AS cfar
FROM train_steps GROUP BY student_id"""
