"""Student performance reports: summaries, running progress, repeat views and curriculum rollups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.features.keys import with_hierarchy
from firsttry.functions.labels import (
    is_labelled,
    success_counts,
    success_rate,
    summed_counts,
)
from firsttry.operators.ordered import Slicing, add_running_sums
from firsttry.operators.reshape import union_all
from firsttry.reports.difficulty import rates_and_medians


def summarise_students(steps: DataFrame) -> DataFrame:
    """Summarise activity counts, success rate, median duration, errors and hints per student."""
    summary = rates_and_medians(
        steps,
        ["student_id"],
        expr("count(DISTINCT problem_name) AS n_problems"),
        expr("nvl(sum(incorrects), 0) AS total_incorrects"),
        expr("nvl(sum(hints), 0) AS total_hints"),
    )
    count_columns = ("n_rows", "n_problems", "n_correct")
    return summary.selectExpr(
        "student_id",
        *count_columns,
        "cfar",
        "median_duration",
        "total_incorrects",
        "total_hints",
    )


def running_progress(steps: DataFrame) -> DataFrame:
    """Deduplicate rows and add each student's running counts and success rate in ``row_id`` order."""
    deduplicated = steps.select("row_id", "student_id", "cfa").distinct()
    sum_exprs = {"steps_so_far": "1", "correct_so_far": "int(cfa = 1)"}
    progress = add_running_sums(
        deduplicated, Slicing.of(steps, ["student_id"], "row_id"), sum_exprs
    )
    return progress.selectExpr("*", "correct_so_far / steps_so_far AS running_cfar")


def gain_on_repeat_views(steps: DataFrame) -> DataFrame:
    """Compare students' results on their first and last view of each step, aggregated by problem."""
    attempt_struct = "struct(problem_view, row_id, cfa)"
    return (
        steps.filter(is_labelled())
        .dropna(subset=["student_id", "problem_name", "step_name", "problem_view"])
        .groupBy("student_id", "problem_name", "step_name")
        .agg(
            expr(f"min({attempt_struct}) AS earliest"),
            expr(f"max({attempt_struct}) AS latest"),
        )
        .filter("earliest.problem_view != latest.problem_view")
        .groupBy("problem_name")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("avg(earliest.cfa) AS first_cfar"),
            expr("avg(latest.cfa) AS last_cfar"),
            expr("count_if(earliest.cfa < latest.cfa) AS n_improved"),
            expr("count_if(earliest.cfa > latest.cfa) AS n_worsened"),
        )
    )


def roll_up_curriculum(steps: DataFrame) -> DataFrame:
    """Roll up row and student counts and success rate by ``level``: problem, section, unit, all."""
    hierarchy = ("problem_unit", "problem_section", "problem_name")
    # Pre-aggregate by student and problem so far fewer rows are replicated for each grouping set.
    student_counts = (
        with_hierarchy(steps).groupBy(*hierarchy, "student_id").agg(*success_counts())
    )
    aggregates = (*summed_counts(), expr("count(DISTINCT student_id) AS n_students"))
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'problem' WHEN 1 THEN 'section' ELSE 'unit' END"
    )
    subtotals = student_counts.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    ).agg(expr(f"{level_expr} AS level"), *aggregates)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = student_counts.agg(expr("'all' AS level"), *aggregates)
    return union_all([subtotals, grand_total]).select(
        "level", *hierarchy, "n_rows", "n_students", "n_correct", success_rate()
    )
