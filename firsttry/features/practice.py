"""Features describing a student's prior practice on the skills a step requires."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_remove, explode_outer, expr

from firsttry.functions.fields import split_list
from firsttry.operators.lookups import attach_lookup
from firsttry.operators.ordered import Slicing, add_running_sums
from firsttry.sources.scratch import materialize

HISTORY_KEY = ["student_id", "skill"]
OUTCOME_EXPRESSIONS = {"n_correct": "int(cfa <=> 1)", "n_wrong": "int(cfa <=> 0)"}


def build_practice_features(
    train: DataFrame, test: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return skill history features for train and test, each with one row per ``row_id``.

    A skill's history is the student's deduplicated, labelled train steps that require it. Train
    steps use only earlier rows and test steps use the full history, so neither a step's own label
    nor any test label leaks into the features.

    ``prior_correct`` and ``prior_wrong`` are summed over the step's ``n_skills`` distinct skills.
    ``n_new_skills`` counts skills with no history, and ``weakest_rate`` is the lowest success rate
    among the rest.
    """
    train_skills = materialize(_explode_skills(train))
    running_totals = add_running_sums(
        train_skills,
        Slicing.of(train_skills, HISTORY_KEY, "row_id"),
        OUTCOME_EXPRESSIONS,
    )
    train_history = running_totals.withColumns(
        {
            name: expr(f"{name} - {outcome}")
            for name, outcome in OUTCOME_EXPRESSIONS.items()
        }
    )
    sum_exprs = (
        expr(f"sum({outcome}) AS {name}")
        for name, outcome in OUTCOME_EXPRESSIONS.items()
    )
    test_history = attach_lookup(
        _explode_skills(test),
        train_skills.groupBy(HISTORY_KEY).agg(*sum_exprs),
        HISTORY_KEY,
    )
    return _aggregate_by_step(train_history), _aggregate_by_step(
        test_history.fillna(0, list(OUTCOME_EXPRESSIONS))
    )


def _explode_skills(steps: DataFrame) -> DataFrame:
    """Return one row per step and skill. A step without skills gets a null skill and label."""
    skills = array_remove(array_distinct(split_list("kc")), "")
    return (
        steps.select("row_id", "student_id", "kc", "cfa")
        .distinct()
        .withColumn("skill", explode_outer(skills))
        .selectExpr("row_id", *HISTORY_KEY, "nvl2(skill, cfa, NULL) AS cfa")
    )


def _aggregate_by_step(histories: DataFrame) -> DataFrame:
    return histories.groupBy("row_id").agg(
        expr("int(count(skill)) AS n_skills"),
        expr(
            "int(count(skill) FILTER (WHERE n_correct + n_wrong = 0)) AS n_new_skills"
        ),
        expr("sum(n_correct) AS prior_correct"),
        expr("sum(n_wrong) AS prior_wrong"),
        expr("min(try_divide(n_correct, n_correct + n_wrong)) AS weakest_rate"),
    )
