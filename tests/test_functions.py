"""Test column expressions against hand-computed values."""

import pytest

from firsttry.functions.fields import (
    hierarchy_section,
    hierarchy_unit,
    list_length,
    list_mean,
)
from firsttry.functions.labels import label_or_prediction, success_counts, success_rate
from firsttry.functions.numbers import rmse, l2_normalise
from firsttry.operators.reshape import create_small_df
from tests.comparing import assert_rows


def apply_column_function(spark, function, texts):
    df = create_small_df(spark, [(text,) for text in texts], "`odd name` string")
    return dict(df.select("`odd name`", function("odd name")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (hierarchy_unit, {"a, b,c": "a", "a": "a", ",b": "", "": "", None: None}),
        (
            hierarchy_section,
            {"a, b,c": " b", "a,b": "b", "a,": "", "a": None, None: None},
        ),
        (
            list_length,
            {"a": 1, "a~~a": 2, "a~~": 2, "a~~~b": 2, "~~~~": 3, "": 0, None: 0},
        ),
        (
            list_mean,
            {"1~~2": 1.5, " 4 ~~+1e1": 7.0, "-.5~~5.": 2.25, "": 0.0, None: 0.0},
        ),
        (
            list_mean,
            dict.fromkeys(["1+1", "1~~", "?", "NaN", "inf", "1d", "1\n", "٣", "1e999"]),
        ),
    ],
)
def test_parses_delimited_fields(spark, function, expected):
    assert apply_column_function(spark, function, expected) == expected


def test_success_rate_includes_unlabelled_rows_in_denominator(spark):
    labels_df = create_small_df(spark, [(1,), (0,), (None,), (2,)], "cfa int")
    assert_rows(
        labels_df.agg(*success_counts()).select("*", success_rate()), [(4, 1, 0.25)]
    )


def test_prediction_fills_only_missing_labels(spark):
    df = create_small_df(spark, [(0, 0.9), (None, 0.25)], "cfa int, prediction double")
    assert_rows(df.select(label_or_prediction()), [(0.0,), (0.25,)])


def test_rmse_of_hard_labels_equals_sqrt_of_error_rate(spark):
    pairs = [(1.0, 1), (1.0, 0), (0.0, 0), (0.0, 0), (1.0, None)]
    assert_rows(
        create_small_df(spark, pairs, "prediction double, cfa int").agg(rmse()),
        [(0.5,)],
    )


def test_l2_normalise_preserves_zero_row_and_does_not_overflow(spark):
    df = create_small_df(spark, [(3, 4), (0, 0), (2**62, 0)], "x bigint, y bigint")
    assert_rows(
        df.withColumns(l2_normalise(["x", "y"])), [(0.6, 0.8), (0.0, 0.0), (1.0, 0.0)]
    )
