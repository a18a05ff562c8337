"""Tests for the jobs that refit the encoder and forest: backtest, grid search and retraining."""

from dataclasses import replace
from datetime import date, datetime
from math import sqrt
from statistics import fmean
from threading import Barrier

import pytest

from firsttry.features.encoder import FeatureEncoder
from firsttry.models.backtest import run_monthly_backtest
from firsttry.models.catalog import FINAL_MODEL, MODELS
from firsttry.models.forest import fit_forest
from firsttry.models.grid import run_grid_search
from firsttry.models.scorer import StepScorer
from firsttry.models.training import TrainingSet, with_model_outputs
from firsttry.plans import modelling, refresh
from firsttry.session import run_together
from firsttry.sources.outputs import OutputVersion
from firsttry.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.made_up import (
    FEED_ARROW_SCHEMA,
    make_delivery,
    generate_learnable_steps,
    make_step,
    make_steps_df,
    write_parquet,
)

SMALL_FOREST = replace(FINAL_MODEL, settings=FINAL_MODEL.settings | {"n_trees": 2})


def make_dated_step(
    row_id: int, month: int | None, step_name: str, cfa: int | None
) -> dict:
    timestamp = month and datetime(2024, month, 29, 23, 59)
    return make_step(
        row_id,
        first_transaction_time=timestamp,
        step_name=step_name,
        cfa=cfa,
        problem_view=1,
    )


def test_backtest_scores_each_month_using_prior_months(spark):
    steps = [
        make_dated_step(1, 1, "x", None),
        make_dated_step(2, 2, "x", 1),
        make_dated_step(2, 2, "x", 1),
        make_dated_step(3, 2, "y", 0),
    ]
    steps += [
        make_dated_step(4, 4, "y", 1),
        make_dated_step(5, 4, "new", 0),
        make_dated_step(6, None, "y", 1),
    ]
    predictions_df, metrics_df = run_monthly_backtest(
        make_steps_df(spark, steps), MODELS["mean"]
    )

    # Before April, the mean label is 2/3 and the rates are 2/3 for x, 0 for y and 1/3 for unseen steps.
    february = date(2024, 2, 1)
    april = date(2024, 4, 1)
    expected_rmses = sqrt(5 / 18), sqrt(5 / 9), sqrt(5 / 18)
    assert_rows(
        metrics_df, [(february, 0, 3, None, None, None), (april, 3, 2, *expected_rmses)]
    )
    assert_rows(predictions_df.dropna(), [(april, 4, 1, 2 / 3), (april, 5, 0, 2 / 3)])


def test_backtest_does_not_leak_labels_from_scored_month(spark):
    def get_predictions(february_label: int) -> list:
        rows = generate_learnable_steps(200, seed=1)
        january = {"first_transaction_time": datetime(2024, 1, 31)}
        february = {
            "first_transaction_time": datetime(2024, 2, 1),
            "cfa": february_label,
        }
        steps = [row | january for row in rows[:150]] + [
            row | february for row in rows[150:]
        ]
        return (
            run_monthly_backtest(make_steps_df(spark, steps), SMALL_FOREST)[0]
            .drop("cfa")
            .collect()
        )

    zero_label_predictions = get_predictions(0)
    assert len({row.prediction for row in zero_label_predictions}) > 1
    assert_rows(zero_label_predictions, get_predictions(1))


def test_predict_first_averages_first_n_trees(spark):
    steps_df = make_steps_df(spark, generate_learnable_steps(60, seed=1))
    features_df = materialize(FeatureEncoder.fit(steps_df).transform(steps_df))
    forest = fit_forest(TrainingSet(features_df), 1, 12, 3, 900)
    sizes = [1, 4, 5, 12]
    trees = [tree for subforest in forest.groves for tree in subforest.trees]
    for row in with_model_outputs(
        forest.predict_first(features_df, sizes), trees
    ).collect():
        assert row.predictions == pytest.approx(
            [fmean(row.outputs[:size]) for size in sizes]
        )


def test_grid_search_does_not_leak_labels_through_unique_step_names(spark):
    # Each step name leaks its label if its rate includes the row itself or a duplicate of it.
    rows = [
        make_step(i, step_name=f"step {i}", problem_view=1, cfa=i % 2)
        for i in range(120)
    ]
    train_df = make_steps_df(spark, rows[:100] * 2)
    test_df = make_steps_df(spark, rows[100:])
    folds, candidates = (
        df.collect()
        for df in run_grid_search(train_df, test_df, [2, 1], [4, 2], n_folds=2)
    )

    assert [row[:3] for row in candidates] == [
        (1, 2, 200),
        (1, 4, 200),
        (2, 2, 200),
        (2, 4, 200),
    ]
    for row in candidates:
        scores = [fold.r2 for fold in folds if fold[1:3] == row[:2]]
        assert len(scores) == 2 and row.mean_r2 == pytest.approx(fmean(scores))
        assert row.mean_r2 <= 0 and (row.test_r2 is not None) == row.is_best
    best = min(candidates, key=lambda row: (-row.mean_r2, row.n_trees, row.max_depth))
    assert [row for row in candidates if row.is_best] == [best]


def test_retrain_promotes_candidate_only_if_better_and_committed(
    spark, tmp_path, monkeypatch
):
    train_path = write_parquet(
        tmp_path / "train.parquet", [make_dated_step(1, 1, "x", 0)] * 2
    )
    test_path = write_parquet(
        tmp_path / "test.parquet",
        [make_dated_step(1, 1, "x", 1), make_dated_step(2, 1, "y", 1)],
    )
    updates = [
        make_dated_step(1, 1, "x", 0),
        make_dated_step(1, 1, "x", 1),
        make_dated_step(2, 1, "y", 1),
    ]
    deliveries = [make_delivery(index, row) for index, row in enumerate(updates)]
    feed_path = write_parquet(
        tmp_path / "feed.parquet", deliveries[::-1], FEED_ARROW_SCHEMA
    )
    stale_feed_path = write_parquet(
        tmp_path / "stale.parquet", deliveries[:1], FEED_ARROW_SCHEMA
    )
    model_dir = str(tmp_path / "model")
    original_write_note = OutputVersion.write_note

    def get_served_predictions() -> set[float]:
        scores_df = modelling.score_feed(
            spark, model_dir, feed_path, str(tmp_path / "scores")
        ).read("scores")
        return {row.prediction for row in scores_df.collect()}

    def fail_after_active_note(version, name, content):
        original_write_note(version, name, content)
        if name == "active":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputVersion, "write_note", fail_after_active_note)
        refresh.retrain(spark, train_path, feed_path, test_path, model_dir)
    assert get_served_predictions() == {0.0}

    better_version = refresh.retrain(spark, train_path, feed_path, test_path, model_dir)
    expected = [
        ("current", 1, 2, 1, 1.0, 1.0, False),
        ("candidate", 2, 2, 0, 0.0, 0.0, True),
    ]
    assert_rows(better_version.read("comparison"), expected)

    worse_version = refresh.retrain(
        spark, train_path, stale_feed_path, test_path, model_dir
    )
    assert (
        worse_version.read("comparison").filter("is_active").first().model == "current"
    )
    assert refresh.get_active_model(
        spark, model_dir
    ) == better_version and get_served_predictions() == {1.0}


def test_initial_model_is_saved_when_concurrent_candidate_fit_fails(
    spark, tmp_path, monkeypatch
):
    train_path = write_parquet(
        tmp_path / "train.parquet", [make_dated_step(1, 1, "x", 0)]
    )
    feed_path = write_parquet(
        tmp_path / "feed.parquet",
        [make_delivery(1, make_dated_step(2, 1, "y", 1))],
        FEED_ARROW_SCHEMA,
    )
    model_dir = str(tmp_path / "model")
    barrier = Barrier(2, timeout=120)
    original_fit = StepScorer.fit

    def fit_initial_model_only(steps_df):
        barrier.wait()
        if steps_df.count() > 1:
            raise InterruptedError
        return original_fit(steps_df)

    monkeypatch.setattr(StepScorer, "fit", fit_initial_model_only)
    with pytest.raises(InterruptedError):
        refresh.retrain(spark, train_path, feed_path, train_path, model_dir)
    assert StepScorer.load(refresh.get_active_model(spark, model_dir)).n_train == 1


def test_concurrent_jobs_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=120)

    def set_and_get_description(description: str) -> str:
        sc.setJobDescription(description)
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    assert run_together(spark, set_and_get_description, ["first", "second"]) == [
        "first",
        "second",
    ]
