"""Separate student ability from problem difficulty.

The label is modelled as the global mean plus a student effect plus a problem effect, fitted by
least squares with a unit ridge penalty. One effect per student and problem is too many for MLlib's
coefficient vector, so the effects are kept in DataFrames throughout.

Given the student effects, each problem's effect is a regularised mean. Substituting it leaves a
linear system over the students, solved with the conjugate gradient variant of Chronopoulos and
Gear (1989), which needs one pass over the (student, problem) pairs per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.functions.labels import is_labelled, success_counts, summed_counts
from firsttry.operators.lookups import SALT, HotKeys
from firsttry.operators.reshape import union_with_label
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize, materialize_with_metrics

MIN_PAIRS_PER_TASK = 100_000


class _PartitionedEdges:
    """Student-problem edges, pre-partitioned by salted source key to avoid reshuffling them."""

    def __init__(self, pairs_df: DataFrame, n_pairs: int, source: str, target: str):
        edges_df = pairs_df.selectExpr(
            f"{source} AS name", f"{target} AS target", "n_rows AS weight"
        )
        (self.hot,) = HotKeys.find(edges_df, [["name"]])
        n_partitions = min(
            get_shuffle_partitions(pairs_df.sparkSession),
            n_pairs // MIN_PAIRS_PER_TASK + 1,
        )
        salted_df = self.hot.spread(edges_df, "xxhash64(target)")
        self.links = salted_df.repartition(n_partitions, "name", SALT).persist()

    def send(
        self, source_df: DataFrame, value_sql: str, target_df: DataFrame
    ) -> DataFrame:
        """Add ``received`` to each target: the sum of source values weighted by edge row count."""
        values_df = self.hot.replicate(
            source_df.selectExpr("name", f"{value_sql} AS value")
        )
        sums_df = (
            self.links.join(values_df, ["name", SALT])
            .groupBy(expr("target AS name"))
            .agg(expr("sum(weight * value) AS received"))
        )
        return target_df.join(sums_df, "name")


def compute_adjusted_rates(
    steps_df: DataFrame, tolerance: float = 5e-4, max_iterations: int = 1000
) -> DataFrame:
    """Return ``n_rows``, ``raw_rate`` and ``adjusted_rate`` for each student and each problem.

    The adjusted rate is the global mean plus the fitted effect. The system is diagonally dominant
    by 1, so the maximum absolute residual bounds the error of every effect. Iteration stops when
    that residual is within ``tolerance``.
    """
    pairs_df, metrics = materialize_with_metrics(
        steps_df.filter(is_labelled())
        .filter("student_id IS NOT NULL AND problem_name IS NOT NULL")
        .groupBy("student_id", "problem_name")
        .agg(*success_counts()),
        mean=expr("sum(n_correct) / sum(n_rows)"),
        n_pairs=expr("count(*)"),
    )
    mean_sql = f"{metrics['mean'] or 0.0!r}D"
    students_df, problems_df = (
        materialize(
            pairs_df.groupBy(expr(f"{column} AS name"))
            .agg(*summed_counts())
            .selectExpr("*", f"n_correct - {mean_sql} * n_rows AS surplus")
        )
        for column in ("student_id", "problem_name")
    )
    to_problems = _PartitionedEdges(
        pairs_df, metrics["n_pairs"], "student_id", "problem_name"
    )
    to_students = _PartitionedEdges(
        pairs_df, metrics["n_pairs"], "problem_name", "student_id"
    )
    try:
        initial_df = to_students.send(
            problems_df, "surplus / (n_rows + 1)", students_df
        ).selectExpr("name", "n_rows", "n_correct", "surplus - received AS residual")
        students_df = _solve_student_effects(
            initial_df, problems_df, to_problems, to_students, tolerance, max_iterations
        )
        problems_df = to_problems.send(students_df, "effect", problems_df).selectExpr(
            "*", "(surplus - received) / (n_rows + 1) AS effect"
        )
        rate_exprs = (
            "n_correct / n_rows AS raw_rate",
            f"{mean_sql} + effect AS adjusted_rate",
        )
        effects_df = union_with_label(
            {"student": students_df, "problem": problems_df}, "kind"
        )
        return materialize(effects_df.selectExpr("kind", "name", "n_rows", *rate_exprs))
    finally:
        to_problems.links.unpersist()
        to_students.links.unpersist()


def _solve_student_effects(
    initial_df: DataFrame,
    problems_df: DataFrame,
    to_problems: _PartitionedEdges,
    to_students: _PartitionedEdges,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each student's ``effect``, using ``n_rows + 1`` as the preconditioner."""
    students_df = initial_df.selectExpr(
        "*", "0D AS effect", "0D AS direction", "0D AS direction_image"
    )
    previous_norm = step_size = None
    for _ in range(max_iterations):
        students_df = students_df.selectExpr("*", "residual / (n_rows + 1) AS scaled")
        problem_sums_df = to_problems.send(students_df, "scaled", problems_df)
        students_df, metrics = materialize_with_metrics(
            to_students.send(
                problem_sums_df, "received / (n_rows + 1)", students_df
            ).selectExpr("* EXCEPT (received)", "residual - received AS image"),
            worst=expr("nvl(max(abs(residual)), 0D)"),
            norm=expr("sum(residual * scaled)"),
            curvature=expr("sum(image * scaled)"),
        )
        if metrics["worst"] <= tolerance:
            return students_df
        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = norm / previous_norm if step_size else 0.0
        step_size = norm / (
            curvature - beta * norm / step_size if step_size else curvature
        )
        previous_norm = norm
        students_df = students_df.withColumns(
            {
                "direction": expr(f"scaled + {beta!r}D * direction"),
                "direction_image": expr(f"image + {beta!r}D * direction_image"),
            }
        ).selectExpr(
            "* EXCEPT (scaled, image, effect, residual)",
            f"effect + {step_size!r}D * direction AS effect",
            f"residual - {step_size!r}D * direction_image AS residual",
        )
    raise ArithmeticError(f"The effects did not settle in {max_iterations} iterations.")
