"""Approximate versions of the exact reports, for very large logs."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.plans import reporting
from firsttry.queries.common import read_train, table_path
from firsttry.reports import estimates
from firsttry.sources.scratch import make_scratch_folder


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of students, problems, steps and skill lists."""
    return estimates.estimate_distinct_counts(read_train(spark, data_dir))


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics with approximate quartiles for the seven profiled measures."""
    return estimates.estimate_quartiles(read_train(spark, data_dir))


def approx_problem_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median correct step duration for each problem."""
    return estimates.estimate_problem_medians(read_train(spark, data_dir))


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students per unit and month, and in total, from stored sketches."""
    train_path = table_path(data_dir, "train_steps")
    return reporting.active_students(
        spark, train_path, make_scratch_folder(spark)
    ).read("active_students")


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the students, problems, steps and skill lists that occur in at least 1% of rows."""
    return estimates.frequent_keys(read_train(spark, data_dir))
