"""Champion/challenger retraining over a folder of saved models, one of which is active.

The latest committed version identifies the active model. Commits are atomic, so an interrupted run
leaves the previously active model in place.
"""

from contextlib import ExitStack
from functools import partial
from operator import call
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from firsttry.functions.numbers import rmse
from firsttry.models.scorer import StepScorer
from firsttry.operators.reshape import create_small_df
from firsttry.schema import MODEL_COLUMNS
from firsttry.session import run_together
from firsttry.sources.logs import load_log
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.sources.scratch import materialize
from firsttry.streaming.upserts import upsert_deliveries

COMPARISON_SCHEMA = (
    "model string, n_train bigint, n_test bigint, n_unseen bigint, "
    "baseline_rmse double, rmse double, is_active boolean"
)


class Standing(NamedTuple):
    """A model's test metrics. ``n_unseen`` counts rows with an unseen student, problem or step."""

    n_train: int | None
    n_test: int
    n_unseen: int
    baseline_rmse: float | None
    rmse: float | None

    @classmethod
    def of(cls, scorer: StepScorer, test: DataFrame) -> "Standing":
        is_unseen = " OR ".join(
            map(scorer.encoder.is_unseen, ("student", "problem", "step"))
        )
        metrics = (
            expr("count(*)"),
            expr(f"count_if({is_unseen})"),
            rmse("baseline"),
            rmse(),
        )
        return cls(scorer.n_train, *scorer.score_labelled(test).agg(*metrics).first())

    def beats(self, other: "Standing") -> bool:
        return self.rmse is not None and (other.rmse is None or self.rmse < other.rmse)


def retrain(
    spark: SparkSession, train: str, feed: str, test: str, model: str
) -> OutputVersion:
    """Retrain on the log with all deliveries upserted, and promote the candidate if it is better.

    Promotion requires a lower test RMSE than the active model's. The candidate and the comparison
    are always saved. A folder with no model is first initialized from the train log alone.
    """
    folder = OutputFolder(spark, model)
    deliveries_df = spark.read.parquet(feed)
    candidate_scorer = (
        _init_model_folder(folder, train, deliveries_df)
        if folder.latest() is None
        else None
    )
    active_version = get_active_model(spark, model)
    with folder.new_version() as version:
        test_df = load_log(test, version, "test")

        def evaluate_current() -> Standing:
            return Standing.of(StepScorer.load(active_version), test_df)

        def build_and_evaluate_candidate() -> Standing:
            scorer = candidate_scorer or _fit_scorer(
                load_log(train, version, "train"), deliveries_df
            )
            scorer.save(version)
            return Standing.of(scorer, test_df)

        current, candidate = run_together(
            spark, call, [evaluate_current, build_and_evaluate_candidate]
        )
        is_better = candidate.beats(current)
        rows = [
            ("current", *current, not is_better),
            ("candidate", *candidate, is_better),
        ]
        version.write("comparison", create_small_df(spark, rows, COMPARISON_SCHEMA))
        version.write_note(
            "active",
            {"version": basename((version if is_better else active_version).path)},
        )
    return version


def get_active_model(spark: SparkSession, model_dir: str) -> OutputVersion:
    """Return the active version: the last saved directly, or the one a later retrain selected."""
    latest_version = OutputFolder(spark, model_dir).require(
        "model; run save-model first"
    )
    if not latest_version.has("active.json"):
        return latest_version
    return OutputVersion(
        spark, f"{model_dir}/{latest_version.read_note('active')['version']}"
    )


def _init_model_folder(
    folder: OutputFolder, train: str, deliveries: DataFrame
) -> StepScorer:
    """Save a model fitted on the train log as the first version, and return the fitted candidate.

    The fits run concurrently because a single fit leaves cores idle between its many short jobs.
    Raw files are parsed once for both, into the first version, which is committed even if the
    candidate fit fails.
    """
    with ExitStack() as version_stack:
        version = version_stack.enter_context(folder.new_version())
        train_df = load_log(train, version, "train")

        def save_initial_model() -> None:
            _fit_scorer(train_df, deliveries.limit(0)).save(version)
            version_stack.close()

        return run_together(
            folder.spark,
            call,
            [save_initial_model, partial(_fit_scorer, train_df, deliveries)],
        )[1]


def _fit_scorer(log: DataFrame, deliveries: DataFrame) -> StepScorer:
    return StepScorer.fit(
        materialize(upsert_deliveries(log.select(*MODEL_COLUMNS), deliveries))
    )
