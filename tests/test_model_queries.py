"""End-to-end tests for the model queries on empty and edge-case tables."""

import pytest

from firsttry.queries.index import QUERIES, get_reference_sql
from tests import made_up
from tests.comparing import assert_rows

QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]
# These queries return a fixed number of rows, even on empty input.
EXPECTED_ROW_COUNTS = {
    "approx_distinct_counts": 5,
    "approx_measure_quartiles": 7,
    "boosting_error_by_round": 200,
    "compare_models": 14,
    "forest_feature_importance": 15,
    "retrain_on_merged_log": 2,
    "search_forest_grid": 20,
    "tune_forest_size": 10,
}
SEEDED_MODELS = [
    "adaboost",
    "bagged_knn",
    "neural_network",
    "random_forest",
    "random_forest_tuned",
]


@pytest.fixture(scope="module")
def empty_results(spark, side_by_side, empty_dir):
    def run_query(name):
        return QUERIES[name](spark, empty_dir).collect()

    return side_by_side(test_query_runs_on_empty_tables, ["name"], run_query)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_runs_on_empty_tables(empty_results, name):
    assert len(empty_results[(name,)].result()) == EXPECTED_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def prediction_pairs(spark, side_by_side, odd_dir, tmp_path_factory):
    tables = made_up.make_edge_case_tables()
    tables["test_steps"] = [
        row | {"cfa": int(row["cfa"] != 1)} for row in tables["test_steps"]
    ]
    relabelled_dir = made_up.write_data_folder(
        tmp_path_factory.mktemp("relabelled"), tables
    )

    def predict(model):
        result_dfs = (
            QUERIES[f"model_{model}"](spark, data_dir)
            for data_dir in (odd_dir, relabelled_dir)
        )
        return [df.drop("cfa").collect() for df in result_dfs]

    return side_by_side(test_test_labels_affect_no_prediction, ["model"], predict)


@pytest.mark.parametrize("model", SEEDED_MODELS)
def test_test_labels_affect_no_prediction(prediction_pairs, model):
    original, relabelled = prediction_pairs[(model,)].result()
    assert original and all(abs(row.prediction) < 10 for row in original)
    assert_rows(original, relabelled)
