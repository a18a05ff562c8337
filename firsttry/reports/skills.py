"""Skill (knowledge component) reports: usage by problem and learning curves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from firsttry.functions.fields import split_list
from firsttry.functions.labels import success_counts, success_rate
from firsttry.operators.lookups import attach_lookup
from firsttry.reports.difficulty import DURATION, rates_and_medians
from firsttry.sources.scratch import materialize

OPPORTUNITY_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"


def explode_skill_attempts(steps: DataFrame) -> DataFrame:
    """Explode steps into one row per ``skill``, paired by position with its ``opportunity_number``.

    Drops steps whose skill and opportunity lists differ in length, since they cannot be paired.
    Also drops empty skills and opportunity values that are not valid counts.
    """
    return (
        steps.withColumns(
            {"skill": split_list("kc"), "item": split_list("opportunity")}
        )
        .filter("size(skill) = size(item)")
        .selectExpr("inline(arrays_zip(skill, item))", "cfa", DURATION)
        .filter(f"skill != '' AND item RLIKE r'{OPPORTUNITY_NUMBER_PATTERN}'")
        .selectExpr(
            "skill", "try_cast(item AS int) AS opportunity_number", "cfa", DURATION
        )
    )


def learning_curves(steps: DataFrame) -> DataFrame:
    """Compute the success rate and median duration per skill and opportunity number."""
    group_keys = ["skill", "opportunity_number"]
    return rates_and_medians(explode_skill_attempts(steps), group_keys).selectExpr(
        *group_keys, "n_rows AS n_attempts", "n_correct", "cfar", "median_duration"
    )


def skills_per_problem(steps: DataFrame) -> DataFrame:
    """Compute success rates per problem and skill; ``only_skill`` flags single-skill problems."""
    skill_counts = materialize(
        steps.filter("problem_name IS NOT NULL")
        .withColumn("skill", explode(array_distinct(split_list("kc"))))
        .filter("skill != ''")
        .groupBy("problem_name", "skill")
        .agg(*success_counts())
    )
    problem_flags = skill_counts.groupBy("problem_name").agg(
        expr("count(*) = 1 AS only_skill")
    )
    return attach_lookup(skill_counts, problem_flags, ["problem_name"]).select(
        "problem_name", "skill", "n_rows", success_rate(), "only_skill"
    )


def skill_variants(steps: DataFrame) -> DataFrame:
    """Return the skill list variants of problem steps logged with multiple distinct lists."""
    step_keys = ["problem_name", "step_name"]
    variants = materialize(
        steps.filter("problem_name IS NOT NULL AND step_name IS NOT NULL AND kc != ''")
        .groupBy(*step_keys, "kc")
        .agg(
            expr("count(*) AS n_rows"), expr("count(DISTINCT student_id) AS n_students")
        )
    )
    multi_variant_steps = (
        variants.groupBy(*step_keys)
        .agg(expr("count(*) AS n_variants"), expr("sum(n_rows) AS step_rows"))
        .filter("n_variants > 1")
    )
    return (
        attach_lookup(variants, multi_variant_steps, step_keys)
        .filter("n_variants IS NOT NULL")
        .selectExpr("* EXCEPT (step_rows)", "n_rows / step_rows AS row_share")
    )
