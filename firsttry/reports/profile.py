"""Data profiling for step logs: measure distributions and distinct student and step counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from firsttry.operators.histograms import Bins, histograms_from_counts
from firsttry.operators.quantiles import describe_from_counts, value_counts
from firsttry.operators.reshape import create_small_df, union_all

# Histogram bins for each profiled measure, chosen to cover most of its values.
MEASURE_BINS = {
    "correct_step_duration": Bins(100, upper=100),
    "error_step_duration": Bins(200, upper=200),
    "cfa": Bins(2, upper=2),
    "problem_view": Bins(15, upper=22),
    "corrects": Bins(10, upper=10),
    "incorrects": Bins(10, upper=10),
    "hints": Bins(10, upper=10),
}

# String expression pairs for each distinct count. "steps" is the union of problem and step names.
DISTINCT_VALUES = {
    "students": [("student_id", "''")],
    "problems": [("problem_name", "''")],
    "steps": [("problem_name", "''"), ("step_name", "''")],
    "step_pairs": [("problem_name", "step_name")],
}


def distinct_counts(steps: DataFrame, *measures: str) -> DataFrame:
    """Compute the exact ``n_distinct`` per requested ``measure`` in one pass, excluding nulls."""
    struct_exprs = ", ".join(
        f"struct('{measure}' AS measure, {first} AS first, {second} AS second)"
        for measure in measures
        for first, second in DISTINCT_VALUES[measure]
    )
    distinct_df = steps.selectExpr(f"inline(array({struct_exprs}))").dropna().distinct()
    measures_df = create_small_df(
        steps.sparkSession, [(measure,) for measure in measures], "measure string"
    )
    return (
        union_all([distinct_df, measures_df])
        .groupBy("measure")
        .agg(count("first").alias("n_distinct"))
    )


def profile_report(steps: DataFrame) -> DataFrame:
    """Profile a log, returning one ``value`` per ``column_name`` and ``statistic``.

    Histogram rows contain densities and bin edges.
    """
    frequencies = value_counts(steps, list(MEASURE_BINS))
    summaries = describe_from_counts(frequencies, list(MEASURE_BINS)).unpivot(
        "column_name", None, "statistic", "value"
    )
    densities = histograms_from_counts(frequencies, MEASURE_BINS).selectExpr(
        "column_name",
        "'bin_' || bin AS statistic",
        "density AS value",
        "lower_edge",
        "upper_edge",
    )
    counts = distinct_counts(steps, "students", "steps", "step_pairs").selectExpr(
        "'*' AS column_name", "measure AS statistic", "double(n_distinct) AS value"
    )
    return union_all([summaries, densities, counts])
