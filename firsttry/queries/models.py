"""Queries for model training, evaluation and scoring.

Each ``model_*`` function fits on the complete, labelled train rows and returns ``row_id``, ``cfa``
and ``prediction`` for every complete test row. It also logs and writes the RMSE on the labelled
test rows.
"""

from pyspark.sql import DataFrame, SparkSession

from firsttry.features.keys import with_parsed_fields
from firsttry.functions.labels import is_labelled, label_or_prediction
from firsttry.functions.numbers import rmse
from firsttry.models import evaluation
from firsttry.models.baselines import fill_by_student_rate
from firsttry.models.catalog import MODELS
from firsttry.models.neighbours import find_nearest_rows
from firsttry.models.training import (
    TrainingSet,
    filter_complete_rows,
    filter_labelled_rows,
)
from firsttry.operators.neighbours import NeighbourSearch
from firsttry.plans import end_to_end, filling, modelling, refresh
from firsttry.plans.features import build_features
from firsttry.queries.common import (
    FEATURES_CTE,
    KEYS_CTE,
    PARSED_CTE,
    build_feature_tables,
    line_paths,
    log_paths,
    read_logs,
    table_path,
)
from firsttry.schema import FEATURES, LABEL_INDEX, OUTCOME_COLUMNS, TIME_TEXT_COLUMNS
from firsttry.sources.lines import split_fields_sql
from firsttry.sources.scratch import make_scratch_folder

N_NEIGHBOURS = MODELS["knn"].settings["k"]
APPROXIMATE_REACH = 0.25


def _run_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    tables = build_feature_tables(spark, data_dir)
    return modelling.write_predictions(*tables, model, make_scratch_folder(spark)).read(
        "predictions"
    )


def _run_baseline(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Run a baseline without fitting a vocabulary, as it only needs to identify complete rows."""
    tables = map(with_parsed_fields, read_logs(spark, data_dir))
    return modelling.write_predictions(*tables, model, make_scratch_folder(spark)).read(
        "predictions"
    )


def _write_features(spark: SparkSession, data_dir: str) -> str:
    features_dir = make_scratch_folder(spark)
    build_features(spark, *log_paths(data_dir), features_dir)
    return features_dir


def _find_neighbours(
    spark: SparkSession, data_dir: str, search: NeighbourSearch
) -> DataFrame:
    train, test = build_feature_tables(spark, data_dir)
    return find_nearest_rows(
        filter_complete_rows(test), filter_labelled_rows(train), search
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all 14 models by RMSE on the labelled test rows."""
    version = modelling.compare(
        spark, _write_features(spark, data_dir), make_scratch_folder(spark)
    )
    return version.read("comparison")


def tune_forest_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forest sizes with 5-fold cross-validation and report the best one's test RMSE."""
    version = modelling.tune(
        spark, _write_features(spark, data_dir), make_scratch_folder(spark)
    )
    return version.read("candidates")


def search_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a size and depth grid for the final forest, rebuilding features per fold."""
    return modelling.search(
        spark, *log_paths(data_dir), make_scratch_folder(spark)
    ).read("candidates")


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final forest's RMSE for each month, training only on earlier months."""
    train_path = table_path(data_dir, "train_steps")
    return modelling.backtest(spark, train_path, make_scratch_folder(spark)).read(
        "months"
    )


def retrain_on_merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the original model with one retrained after all feed batches; flag the active one."""
    (train_path, test_path), feed_path = log_paths(data_dir), table_path(
        data_dir, "step_feed"
    )
    return refresh.retrain(
        spark, train_path, feed_path, test_path, make_scratch_folder(spark)
    ).read("comparison")


def fill_labels_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing labels in the raw files and return each line's label and preserved text."""
    train_path = table_path(data_dir, "train_steps")
    raw_paths = list(line_paths(data_dir))
    label_sql = f"try_cast(get({split_fields_sql('line')}, {LABEL_INDEX}) AS double)"
    lines = filling.fill_files(
        spark, train_path, raw_paths, make_scratch_folder(spark)
    ).read("lines")
    return lines.selectExpr(
        "if(source = 0, 'train', 'test') AS split",
        "line_id",
        "file_name",
        "action",
        f"""if(action = 'filled', {filling.replace_label_sql("''")}, line) AS kept_text""",
        f"if(action IN ('given', 'filled'), {label_sql}, NULL) AS cfa",
    )


def complete_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the test log with missing labels imputed by the final forest."""
    features_dir = _write_features(spark, data_dir)
    test_path = table_path(data_dir, "test_steps")
    return modelling.complete(
        spark, features_dir, test_path, make_scratch_folder(spark)
    ).read("completed")


def raw_files_to_completed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to the imputed test log, one row per valid test line."""
    version = end_to_end.run_all(
        spark, *line_paths(data_dir), make_scratch_folder(spark)
    )
    completed = version.read("completed").drop(
        *OUTCOME_COLUMNS, *TIME_TEXT_COLUMNS.values()
    )
    return completed.selectExpr("* EXCEPT (cfa)", "cfa")


def score_feed_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the train log, save and reload it, then score every feed batch."""
    model_dir = make_scratch_folder(spark)
    feed_path = table_path(data_dir, "step_feed")
    modelling.save_model(spark, table_path(data_dir, "train_steps"), model_dir)
    return modelling.score_feed(
        spark, model_dir, feed_path, make_scratch_folder(spark)
    ).read("scores")


def fill_labels_by_student_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test labels with each student's train success rate, without a model."""
    return fill_by_student_rate(*read_logs(spark, data_dir))


FILL_LABELS_BY_STUDENT_RATE_SQL = f"""
WITH {KEYS_CTE}, students AS (FROM keys WHERE key_name = 'student')
SELECT row_id, student_id, coalesce(cfa, cfar, (SELECT avg(cfar) FROM students)) AS cfa,
       if(cfa IS NOT NULL, 'given', if(n_rows > 0, 'student', 'default')) AS origin
FROM test_steps JOIN students ON key_value IS NOT DISTINCT FROM student_id"""


def nearest_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest train rows in feature space per complete test row, by exact search."""
    return _find_neighbours(spark, data_dir, NeighbourSearch(N_NEIGHBOURS))


_NEIGHBOURS_CTE = f"""{FEATURES_CTE},
neighbours AS (
    SELECT test.row_id AS test_row_id, train.row_id AS train_row_id, train.cfa AS train_cfa,
           sqrt({" + ".join(f"(test.{f}::DOUBLE - train.{f}) ** 2" for f in FEATURES)}) AS distance,
           row_number() OVER (
               PARTITION BY test.row_id ORDER BY round(distance, 6), train.row_id
           )::INT AS neighbour_rank
    FROM complete AS test JOIN complete AS train
      ON test.split = 'test' AND train.split = 'train' AND train.cfa IN (0, 1)
    QUALIFY neighbour_rank <= 5
)"""

NEAREST_TRAIN_ROWS_SQL = f"""
WITH {_NEIGHBOURS_CTE}
SELECT test_row_id, neighbour_rank, train_row_id, train_cfa, distance FROM neighbours"""


def approx_nearest_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``nearest_train_rows`` using fewer probes than the exact search."""
    search = NeighbourSearch(N_NEIGHBOURS, reach=APPROXIMATE_REACH)
    return _find_neighbours(spark, data_dir, search).drop("train_cfa")


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean train label for every row, as the baseline for all other models."""
    return _run_baseline(spark, data_dir, "mean")


MODEL_MEAN_SQL = f"""
WITH {PARSED_CTE},
complete AS (FROM parsed WHERE problem_view IS NOT NULL AND opportunity_avg IS NOT NULL)
SELECT row_id, cfa,
       (SELECT avg(cfa) FROM complete WHERE split = 'train' AND cfa IN (0, 1)) AS prediction
FROM complete WHERE split = 'test'"""


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline RMSE on the labelled test rows, which a useful model must beat."""
    return model_mean(spark, data_dir).filter(is_labelled()).agg(rmse().alias("rmse"))


BASELINE_RMSE_SQL = f"""
SELECT sqrt(avg((prediction - cfa) ** 2)) AS rmse FROM ({MODEL_MEAN_SQL}) WHERE cfa IN (0, 1)"""


def fill_labels_by_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test labels with baseline predictions, joined on ``row_id``.

    The baseline needs no features, so it also imputes labels for incomplete rows.
    """
    train, test = read_logs(spark, data_dir)
    baseline = MODELS["mean"].fit(TrainingSet(with_parsed_fields(train)))
    scored = test.join(
        baseline.predict(test.select("row_id").distinct()), "row_id", "left"
    )
    return scored.withColumn("cfa", label_or_prediction("prediction")).drop(
        "prediction"
    )


FILL_LABELS_BY_BASELINE_SQL = f"""
WITH {PARSED_CTE},
fitting AS (
    FROM parsed WHERE split = 'train' AND cfa IN (0, 1)
    AND problem_view IS NOT NULL AND opportunity_avg IS NOT NULL
)
SELECT * REPLACE (coalesce(cfa, (SELECT avg(cfa) FROM fitting)) AS cfa) FROM test_steps"""


def model_bagged_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the average of 100 bootstrap means of the train label."""
    return _run_baseline(spark, data_dir, "bagged_mean")


def model_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean label of the five nearest train rows."""
    return _run_model(spark, data_dir, "knn")


MODEL_KNN_SQL = f"""
WITH {_NEIGHBOURS_CTE}
SELECT row_id, cfa, avg(train_cfa) AS prediction
FROM complete LEFT JOIN neighbours ON row_id = test_row_id
WHERE split = 'test' GROUP BY row_id, cfa"""


def model_bagged_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the predictions of 100 k-NN models (k=5), each fitted on its own bootstrap sample."""
    return _run_model(spark, data_dir, "bagged_knn")


def model_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label with a single fully grown decision tree."""
    return _run_model(spark, data_dir, "decision_tree")


def model_bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraction of positive votes from 100 bagged, fully grown decision trees."""
    return _run_model(spark, data_dir, "bagged_trees")


def model_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the predictions of 100 fully grown regression trees."""
    return _run_model(spark, data_dir, "random_forest")


def model_random_forest_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the final model: 170 regression trees with max depth 15 and max 900 leaves."""
    return _run_model(spark, data_dir, "random_forest_tuned")


def model_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weighted median of up to 50 AdaBoost regression trees of depth 3."""
    return _run_model(spark, data_dir, "adaboost")


def model_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label with 100 boosted trees (depth 6, learning rate 0.3)."""
    return _run_model(spark, data_dir, "boosted_deep")


def model_boosted_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label with 100 boosted trees (max 31 leaves, learning rate 0.1)."""
    return _run_model(spark, data_dir, "boosted_leafwise")


def model_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label with 200 boosted trees (depth 3, learning rate 0.1)."""
    return _run_model(spark, data_dir, "gradient_boosting")


def model_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a score using a neural network with tanh layers of 100, 5 and 100 units."""
    return _run_model(spark, data_dir, "neural_network")


def model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a binary label with L2-regularised logistic regression."""
    return _run_model(spark, data_dir, "logistic")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients, showing each feature's effect on the odds."""
    train, _ = build_feature_tables(spark, data_dir)
    return evaluation.coefficient_table(TrainingSet(train))


def boosting_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test error after each of 200 boosting rounds, to show where it plateaus.

    MLlib initialises with a full tree of weight 1 rather than the mean label, so the first round
    already beats the baseline by a wide margin.
    """
    return evaluation.boosting_trace(*build_feature_tables(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 features by importance in the final forest."""
    train, _ = build_feature_tables(spark, data_dir)
    return evaluation.feature_importance(TrainingSet(train))


def forest_error_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare final forest and baseline error per unit, for seen and unseen students."""
    return evaluation.error_by_unit(*read_logs(spark, data_dir))


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the final forest's probability calibration: predicted vs. actual rate in ten bins."""
    return evaluation.calibration(model_random_forest_tuned(spark, data_dir))
