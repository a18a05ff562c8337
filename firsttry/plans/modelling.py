"""Jobs for model training, evaluation and scoring.

Jobs that accept ``max_fit_rows`` train on a sample of approximately that many labelled rows. Use it
for logs on which a fully grown tree would not fit in memory; by default all rows are used.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from firsttry.features.encoder import FeatureEncoder
from firsttry.functions.labels import is_labelled
from firsttry.functions.numbers import rmse
from firsttry.models.backtest import run_monthly_backtest
from firsttry.models.catalog import MODELS
from firsttry.models.evaluation import leaderboard
from firsttry.models.grid import GRID_DEPTHS, GRID_TREES, run_grid_search
from firsttry.models.scorer import StepScorer
from firsttry.models.training import DEFAULT_SEED, TrainingSet, filter_complete_rows
from firsttry.models.tuning import TREE_COUNTS, search_forest_size
from firsttry.plans.features import latest_features, read_features
from firsttry.plans.refresh import get_active_model
from firsttry.sources.logs import load_log
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.sources.scratch import materialize
from firsttry.sources.tsv import export_log

logger = logging.getLogger(__name__)


def compare(
    spark: SparkSession,
    features: str,
    output: str,
    probabilities: bool = False,
    max_fit_rows: int | None = None,
) -> OutputVersion:
    """Fit all fourteen models on the train features and report each model's test RMSE.

    If ``probabilities`` is set, models that predict a hard label are evaluated on probabilities.
    """
    model_specs = {
        name: spec.as_score() if probabilities else spec
        for name, spec in MODELS.items()
    }
    tables = _load_features(latest_features(spark, features))
    with OutputFolder(spark, output).new_version() as version:
        version.write(
            "comparison", leaderboard(*tables, model_specs, max_rows=max_fit_rows)
        )
    return version


def predict(
    spark: SparkSession,
    features: str,
    model: str,
    output: str,
    max_fit_rows: int | None = None,
) -> OutputVersion:
    """Fit the named model, score the test rows with no null features, and report the RMSE."""
    train_df, test_df = _load_features(latest_features(spark, features))
    return write_predictions(train_df, test_df, model, output, max_fit_rows)


def write_predictions(
    train: DataFrame,
    test: DataFrame,
    model: str,
    output: str,
    max_fit_rows: int | None = None,
) -> OutputVersion:
    """Run the ``predict`` job on feature DataFrames that are already loaded."""
    if model not in MODELS:
        raise ValueError(
            f"Unknown model {model!r}; choose from {', '.join(sorted(MODELS))}."
        )
    training_set = TrainingSet(train, max_fit_rows)
    scored_df = MODELS[model].fit(training_set).predict(filter_complete_rows(test))
    with OutputFolder(training_set.spark, output).new_version() as version:
        predictions_df = version.write(
            "predictions", scored_df.selectExpr("row_id", "cfa", "prediction")
        )
        n_test, test_rmse = (
            predictions_df.filter(is_labelled()).agg(expr("count(*)"), rmse()).first()
        )
        _write_report(
            version,
            model=model,
            n_train=training_set.n_rows,
            n_test=n_test,
            rmse=test_rmse,
        )
    return version


def tune(
    spark: SparkSession,
    features: str,
    output: str,
    grid: Sequence[int] = TREE_COUNTS,
    seed: int = DEFAULT_SEED,
    max_fit_rows: int | None = None,
) -> OutputVersion:
    """Tune the forest's tree count by cross-validation, then refit and evaluate the best model."""
    tables = _load_features(latest_features(spark, features))
    results_df = search_forest_size(*tables, grid, seed=seed, max_rows=max_fit_rows)
    with OutputFolder(spark, output).new_version() as version:
        candidates_df = version.write("candidates", results_df)
        _write_report(
            version, **candidates_df.filter("is_best").drop("is_best").first().asDict()
        )
    return version


def search(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    trees: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
    seed: int = DEFAULT_SEED,
) -> OutputVersion:
    """Grid search the final forest's tree count and depth, rebuilding features within each fold."""
    with OutputFolder(spark, output).new_version() as version:
        logs = load_log(train, version, "train"), load_log(test, version, "test")
        fold_scores_df, candidates_df = run_grid_search(*logs, trees, depths, seed)
        version.write("fold_scores", fold_scores_df)
        best = (
            version.write("candidates", candidates_df)
            .filter("is_best")
            .drop("is_best")
            .first()
        )
        _write_report(version, **best.asDict(), seed=seed)
    return version


def backtest(spark: SparkSession, train: str, output: str) -> OutputVersion:
    """Backtest by predicting each month from the preceding months, and report monthly RMSE."""
    with OutputFolder(spark, output).new_version() as version:
        predictions_df, monthly_metrics_df = run_monthly_backtest(
            load_log(train, version)
        )
        version.write("predictions", predictions_df)
        version.write("months", monthly_metrics_df)
    return version


def complete(
    spark: SparkSession, features: str, test: str, output: str
) -> OutputVersion:
    """Impute the test log's missing labels with the final random forest, and export the log."""
    scorer = fit_final_model(latest_features(spark, features))
    with OutputFolder(spark, output).new_version() as version:
        write_completed_log(
            version, scorer, load_log(test, version, "test", time_texts=True)
        )
    return version


def fit_final_model(features: OutputVersion) -> StepScorer:
    """Fit the final random forest on the train table of a feature build."""
    train_df, _ = read_features(features)
    return StepScorer.fit_features(FeatureEncoder.load(features), materialize(train_df))


def write_completed_log(
    version: OutputVersion, scorer: StepScorer, test: DataFrame
) -> None:
    """Write the log with imputed labels as a table with ``given_cfa``, and as text in row order.

    Raw rows are encoded and scored directly, because joining scores back on ``row_id`` would fan
    out rows in files with duplicate IDs. The same pass computes the RMSE on the labelled rows.
    """
    observation = Observation()
    completed_df = version.write("completed", scorer.complete_labels(test, observation))
    _write_report(version, **observation.get)
    export_log(completed_df.orderBy("row_id"), version.path_of("completed_log"))


def save_model(spark: SparkSession, train: str, output: str) -> OutputVersion:
    """Fit and save vocabularies, success rates and the final forest using only the train log."""
    with OutputFolder(spark, output).new_version() as version:
        StepScorer.fit(load_log(train, version)).save(version)
    return version


def score_feed(
    spark: SparkSession, model: str, feed: str, output: str
) -> OutputVersion:
    """Score every delivery in a feed with the active model, without reading the train log."""
    scorer = StepScorer.load(get_active_model(spark, model))
    scores_df = scorer.score(spark.read.parquet(feed))
    with OutputFolder(spark, output).new_version() as version:
        version.write(
            "scores",
            scores_df.select("delivery_id", "row_id", "n_unseen", "prediction"),
        )
    return version


def _load_features(version: OutputVersion) -> tuple[DataFrame, DataFrame]:
    """Read and materialize both feature tables to avoid reparsing the text on each model pass."""
    return tuple(map(materialize, read_features(version)))


def _write_report(version: OutputVersion, **metrics) -> None:
    logger.info("%s: %s", version.path, metrics)
    version.write_note("report", metrics)
