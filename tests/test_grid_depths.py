"""Test grid search candidates truncated from one deep forest against forests trained at each depth."""

import pytest

from firsttry.models.catalog import Recipe
from firsttry.models.grid import Holdout
from tests.tree_rows import make_noisy_training_set


def test_single_fit_matches_separate_fits_at_each_depth(spark, monkeypatch):
    validation_df = make_noisy_training_set(spark, 1200).rows.filter("row_id >= 1000")
    holdout = Holdout(make_noisy_training_set(spark, 1000), validation_df)
    forest_sizes = [2, 3]
    expected = holdout.r2(forest_sizes, [2], seed=1) | holdout.r2(
        forest_sizes, [4], seed=1
    )
    fitted_depths, original_fit = [], Recipe.fit

    def spy_fit(recipe, *args):
        fitted_depths.append(recipe.settings["max_depth"])
        return original_fit(recipe, *args)

    monkeypatch.setattr(Recipe, "fit", spy_fit)
    assert holdout.r2(forest_sizes, [2, 4], seed=1) == pytest.approx(
        expected, rel=1e-12
    )
    assert fitted_depths == [4] and len(set(expected.values())) == 4
