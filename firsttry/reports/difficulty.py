"""Problem and unit difficulty reports, based on the duration of correct first attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from firsttry.features.keys import with_hierarchy
from firsttry.functions.labels import success_counts, success_rate
from firsttry.operators.histograms import (
    Bins,
    compute_histograms,
    histograms_from_counts,
)
from firsttry.operators.lookups import join_null_safe
from firsttry.operators.ordered import add_row_numbers, top_k_rows
from firsttry.operators.quantiles import (
    SUMMARY_STATISTICS,
    describe_from_counts,
    describe_groups,
    medians,
    value_counts,
)
from firsttry.operators.reshape import union_with_label, union_all
from firsttry.reports.profile import MEASURE_BINS, distinct_counts
from firsttry.sources.scratch import materialize

DURATION = "correct_step_duration"
DURATION_BINS = {DURATION: MEASURE_BINS[DURATION]}
DIFFICULTY_BINS = {"median_duration": Bins(15, upper=25)}
QUICK_THRESHOLDS_SECONDS = (20, 40)

# Round medians to six decimals before ranking so floating-point error cannot break ties.
ROUNDED_MEDIAN_SQL = "round(median_duration, 6)"


def problem_medians(steps: DataFrame) -> DataFrame:
    """Compute ``n_durations`` and ``median_duration`` for each non-null problem with a duration."""
    named_steps = steps.filter("problem_name IS NOT NULL")
    medians_df = medians(named_steps, ["problem_name"], DURATION, "median_duration")
    return medians_df.withColumnRenamed("n_values", "n_durations")


def rank_problems(steps: DataFrame) -> DataFrame:
    """Return ``problem_medians`` with a 1-based ``difficulty_rank``: slowest first, ties by name."""
    ranked = add_row_numbers(problem_medians(steps), _difficulty_order(), "position")
    return ranked.selectExpr("* EXCEPT (position)", "position + 1 AS difficulty_rank")


def top_k_hardest(problems: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of ``problem_medians`` in rank order, with a 1-based ``place``."""
    return top_k_rows(problems.drop("n_durations"), _difficulty_order(), k)


def top_k_easiest(problems: DataFrame, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` rows of ``problem_medians``, hardest first, with a 1-based ``place``."""
    return top_k_hardest(
        problems.orderBy(F.expr(ROUNDED_MEDIAN_SQL), desc("problem_name")).limit(k), k
    )


def exploration_report(steps: DataFrame) -> DataFrame:
    """Build an exploratory report of distinct counts, durations and problem difficulty.

    Returns one ``value`` per ``section`` and ``item``. The ``hardest`` and ``easiest`` sections
    include problem names, and histogram rows include bin edges.
    """
    problems = materialize(problem_medians(steps))
    duration_counts = value_counts(steps, [DURATION])
    summary = describe_from_counts(duration_counts, [DURATION])
    bin_columns = ("string(bin) AS item", "lower_edge", "upper_edge")
    problem_columns = (
        "string(place) AS item",
        "problem_name",
        "median_duration AS value",
    )
    sections = {
        "counts": distinct_counts(steps, "students", "problems").selectExpr(
            "measure AS item", "double(n_distinct) AS value"
        ),
        "summary": summary.unpivot([], SUMMARY_STATISTICS, "item", "value"),
        "hardest": top_k_hardest(problems).selectExpr(*problem_columns),
        "easiest": top_k_easiest(problems).selectExpr(*problem_columns),
        "difficulty": compute_histograms(problems, DIFFICULTY_BINS).selectExpr(
            *bin_columns, "density AS value"
        ),
    }
    distributions = histograms_from_counts(duration_counts, DURATION_BINS).selectExpr(
        *bin_columns, "stack(2, 'density', density, 'cdf', cdf) AS (section, value)"
    )
    return union_all([union_with_label(sections, "section"), distributions]).selectExpr(
        "section", "item", "problem_name", "value", "lower_edge", "upper_edge"
    )


def hardest_per_unit(steps: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` problems per unit by median duration, with their success rates."""
    named_steps = with_hierarchy(steps).filter("problem_name IS NOT NULL")
    problems = rates_and_medians(named_steps, ["problem_unit", "problem_name"])
    # Spark keeps only k rows per unit in each task before this window's shuffle.
    window_spec = (
        f"PARTITION BY problem_unit ORDER BY {ROUNDED_MEDIAN_SQL} DESC, problem_name"
    )
    return (
        problems.filter("median_duration IS NOT NULL")
        .selectExpr(
            "problem_unit",
            f"row_number() OVER ({window_spec}) AS difficulty_rank",
            "problem_name",
            "median_duration",
            "n_rows",
            "cfar",
        )
        .filter(f"difficulty_rank <= {k}")
    )


def unit_durations(steps: DataFrame) -> DataFrame:
    """Summarise durations per unit, with the share of in-range values below each threshold."""
    in_range = f"{DURATION_BINS[DURATION].index_of(DURATION)} IS NOT NULL"
    share_exprs = {
        f"share_under_{seconds}": f"avg(int({DURATION} < {seconds})) FILTER (WHERE {in_range})"
        for seconds in QUICK_THRESHOLDS_SECONDS
    }
    extra_aggs = (F.expr(f"{expr} AS {name}") for name, expr in share_exprs.items())
    return (
        describe_groups(with_hierarchy(steps), ["problem_unit"], DURATION, *extra_aggs)
        .selectExpr("problem_unit", *SUMMARY_STATISTICS, *share_exprs)
        .withColumnRenamed("count", "n_durations")
    )


def rates_and_medians(
    steps: DataFrame, group_keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Compute success counts, ``cfar``, extra aggregates and nullable ``median_duration`` per group."""
    counts = (
        steps.groupBy(*group_keys)
        .agg(*success_counts(), *extra_aggs)
        .select("*", success_rate())
    )
    medians_df = medians(steps, group_keys, DURATION, "median_duration").drop(
        "n_values"
    )
    return join_null_safe(counts, medians_df, group_keys)


def _difficulty_order() -> list[Column | str]:
    return [F.expr(ROUNDED_MEDIAN_SQL).desc(), "problem_name"]
