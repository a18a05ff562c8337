"""Test adjusted rates and learning curves against local NumPy reference calculations."""

import random

import numpy as np
import pytest

from firsttry.models.curves import fit_learning_curves
from firsttry.operators.reshape import create_small_df
from firsttry.queries.learning import adjusted_success_rates, skill_learning_rates
from tests.comparing import assert_rows, run_sql


def solve_adjusted_rates(data_dir):
    sql = """SELECT student_id, problem_name, cfa FROM train_steps
             WHERE cfa IN (0, 1) AND student_id IS NOT NULL AND problem_name IS NOT NULL"""
    rows = run_sql(data_dir, sql).fetchall()
    key_pairs = [
        {("student", student), ("problem", problem)} for student, problem, _ in rows
    ]
    keys = sorted(set().union(*key_pairs))
    design = np.array(
        [[key in pair for key in keys] for pair in key_pairs], dtype=float
    )
    labels = np.array([row[2] for row in rows])
    gram = design.T @ design + np.eye(len(keys))
    adjusted = labels.mean() + np.linalg.solve(
        gram, design.T @ (labels - labels.mean())
    )
    for key, mask, rate in zip(keys, design.T == 1, adjusted.tolist(), strict=True):
        yield *key, int(mask.sum()), float(labels[mask].mean()), rate


def test_adjusted_rates_match_ridge_solution(spark, sample_dir):
    assert_rows(
        adjusted_success_rates(spark, sample_dir),
        solve_adjusted_rates(sample_dir),
        5e-4,
    )


def test_adjusted_rates_with_hot_keys_and_no_broadcast(spark, odd_dir, no_broadcast):
    assert_rows(
        adjusted_success_rates(spark, odd_dir), solve_adjusted_rates(odd_dir), 5e-4
    )


@pytest.mark.parametrize("query", [adjusted_success_rates, skill_learning_rates])
def test_empty_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_learning_curves_converge_to_zero_gradient(spark):
    rng = random.Random(4)
    attempts = {
        "improves": [
            (k, int(rng.random() < k / (k + 3))) for k in [*range(1, 30)] * 20
        ],
        "always right": [(k, 1) for k in [1, 2, 999_999_999] * 2000],
        "never right": [(5, 0)],
        "separable": [(1, 0), (900, 1)] * 500,
        "huge counts": [
            (10**6 + 3 * k, int(rng.random() < k / 4000)) for k in range(4000)
        ],
    }
    rows = [(skill, *pair) for skill, pairs in attempts.items() for pair in pairs]
    rows += [("improves", 0, 1), ("improves", 3, None), ("unusable", 1, 2)]
    attempts_df = create_small_df(
        spark, rows, "skill string, opportunity_number int, cfa int"
    )
    curves = fit_learning_curves(attempts_df).collect()

    assert {curve.skill for curve in curves} == attempts.keys()
    for curve in curves:
        opportunities, labels = np.array(attempts[curve.skill]).T
        x = np.column_stack([np.ones(len(opportunities)), np.log(opportunities)])
        w = np.array([curve.intercept, curve.slope])
        # The L2 penalty makes the loss 1-strongly convex, so the gradient norm bounds the distance to the optimum.
        assert np.linalg.norm(x.T @ (1 / (1 + np.exp(-x @ w)) - labels) + w) < 1e-5
        assert (curve.n_attempts, curve.n_correct) == (len(labels), labels.sum())
