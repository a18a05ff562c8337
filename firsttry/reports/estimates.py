"""Approximate reports using fixed-size sketches, for logs where exact reports are too expensive."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.features.keys import KEY_COLUMNS, unpivot_keys, with_hierarchy
from firsttry.operators.frequent import COUNTERS_PER_KEY, has_hash_sql, key_hash_sql
from firsttry.operators.quality import cast_to_double
from firsttry.operators.quantiles import QUARTILES
from firsttry.operators.reshape import summarise_columns
from firsttry.reports.difficulty import DURATION
from firsttry.reports.profile import MEASURE_BINS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error below 0.04% at 99% confidence.
QUARTILE_SKETCH_SIZE = 8192
# The median's relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000
# Pre-aggregate global sketches into this many shards so no single task has to merge them all.
MERGE_SHARDS = 1024


def estimate_distinct_counts(steps: DataFrame) -> DataFrame:
    """Return a distinct count ``estimate`` per ``measure``. Only sketches are shuffled."""
    sketch_exprs = {
        "students": _sketch_sql("student_id"),
        "problems": _sketch_sql("problem_name"),
        "steps": f"hll_union({_sketch_sql('problem_name')}, {_sketch_sql('step_name')})",
        "step_pairs": _sketch_sql("problem_name", "step_name"),
        "skill_lists": _sketch_sql("kc"),
    }
    merge_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in sketch_exprs
    )
    return (
        _aggregate_by_shard(steps, sketch_exprs)
        .selectExpr(*merge_exprs)
        .unpivot([], None, "measure", "estimate")
    )


def estimate_quartiles(steps: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact count, mean, min and max per profiled measure."""
    measures = list(MEASURE_BINS)
    partial_aggs = {
        x: f"""struct(count({x}) AS n, sum({x}) AS total, min({x}) AS low, max({x}) AS high,
                      kll_sketch_agg_double({x}, {QUARTILE_SKETCH_SIZE}) AS sketch)"""
        for x in measures
    }
    quantile_template = (
        "kll_sketch_get_quantile_double(kll_merge_agg_double({x}.sketch), %sD)"
    )
    statistics = {
        "n_values": "nvl(sum({x}.n), 0)",
        "mean": "try_divide(sum({x}.total), sum({x}.n))",
        "min": "min({x}.low)",
        **{
            name: f"if(sum({{x}}.n) > 0, {quantile_template % q}, NULL)"
            for name, q in QUARTILES.items()
        },
        "max": "max({x}.high)",
    }
    return summarise_columns(
        _aggregate_by_shard(cast_to_double(steps, measures), partial_aggs),
        measures,
        statistics,
    )


def estimate_problem_medians(steps: DataFrame) -> DataFrame:
    """Compute the exact count and approximate median of durations for each non-null problem."""
    return (
        cast_to_double(steps, [DURATION], keep=["problem_name"])
        .dropna()
        .groupBy("problem_name")
        .agg(
            expr("count(*) AS n_durations"),
            expr(
                f"approx_percentile({DURATION}, 0.5, {MEDIAN_ACCURACY}) AS median_estimate"
            ),
        )
    )


def sketch_active_students(steps: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a mergeable HLL sketch of ``students`` per unit and month."""
    return (
        with_hierarchy(steps)
        .filter("student_id IS NOT NULL AND first_transaction_time IS NOT NULL")
        .groupBy(
            "problem_unit",
            expr("trunc(date(first_transaction_time), 'month') AS month"),
        )
        .agg(
            expr("count(*) AS n_rows"), expr(f"{_sketch_sql('student_id')} AS students")
        )
    )


def merge_student_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct students per unit-month, unit, month and overall."""
    level_expr = "element_at(array('unit_month', 'unit', 'month', 'all'), int(grouping_id()) + 1)"
    return (
        sketches.cube("problem_unit", "month")
        .agg(
            expr(f"{level_expr} AS level"),
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(students)) AS students_estimate"),
        )
        .selectExpr("level", "problem_unit", "month", "n_rows", "students_estimate")
    )


def frequent_keys(steps: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find students, problems, steps and skill lists that occur in at least ``min_share`` of rows.

    The first pass finds a few hundred heavy-hitter candidates per key; the second counts only those.
    """
    keys = ("student", "problem", "step", "kc")
    top_k = ceil(2 / min_share)
    sketch_size = COUNTERS_PER_KEY * top_k
    partial_aggs = {
        k: f"approx_top_k_accumulate({key_hash_sql([KEY_COLUMNS[k]])}, {sketch_size})"
        for k in keys
    }
    merge_exprs = (
        f"approx_top_k_estimate(approx_top_k_combine({k}, {sketch_size}), {top_k}).item"
        for k in keys
    )
    n_rows = steps.count()
    candidates = (
        _aggregate_by_shard(steps, partial_aggs).selectExpr(*merge_exprs).first()
        if n_rows
        else []
    )
    is_candidate = has_hash_sql(
        ["key_value"], sorted({h for hashes in candidates for h in hashes})
    )
    return (
        unpivot_keys(steps, [], keys)
        .filter(is_candidate)
        .groupBy("key_name", "key_value")
        .agg(expr("count(*) AS rows_estimate"))
        .filter(f"rows_estimate >= {min_share} * {n_rows}")
    )


def _aggregate_by_shard(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    sharded = df.selectExpr("*", f"spark_partition_id() % {MERGE_SHARDS} AS shard")
    agg_columns = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return sharded.groupBy("shard").agg(*agg_columns)


def _sketch_sql(*columns: str) -> str:
    """Build SQL for an HLL sketch of ``columns``, skipping rows where any of them is null.

    Values are hashed first so that empty strings are counted.
    """
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {SKETCH_BITS})"
