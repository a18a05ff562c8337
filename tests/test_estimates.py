"""Test approximate queries against exact results."""

from math import ceil, floor

import pytest

from firsttry.queries import estimates
from firsttry.queries.common import LOGS_CTE, unpivot_keys_sql
from tests.comparing import assert_matches_sql, run_sql
from tests.made_up import make_edge_case_tables, write_data_folder


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write edge-case rows plus enough high-cardinality data to force the sketches to approximate."""
    edge_case_rows = make_edge_case_tables()["train_steps"]
    varied_rows = [
        edge_case_rows[i % len(edge_case_rows)]
        | {"student_id": f"s{i // 2}", "step_name": str(i)}
        | {"correct_step_duration": i * 7919 % 9973}
        for i in range(40_000)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("varied"),
        {"train_steps": varied_rows + edge_case_rows * 10},
    )


@pytest.fixture(params=["varied_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return run_sql(data_dir, f"WITH {LOGS_CTE} {sql}").fetchall()


def test_distinct_counts(spark, data_dir):
    count_queries = {
        "students": "count(DISTINCT student_id) FROM train",
        "problems": "count(DISTINCT problem_name) FROM train",
        "steps": "count(DISTINCT t) FROM (SELECT unnest([problem_name, step_name]) t FROM train)",
        "step_pairs": "count(DISTINCT problem_name || chr(9) || step_name) FROM train",
        "skill_lists": "count(DISTINCT kc) FROM train",
    }
    expected = {
        name: run_exact_query(data_dir, f"SELECT {sql}")[0][0]
        for name, sql in count_queries.items()
    }
    actual = dict(estimates.approx_distinct_counts(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=0.03)


def test_quartiles(spark, data_dir):
    summaries = estimates.approx_measure_quartiles(spark, data_dir).collect()
    assert len(summaries) == 7
    for row in summaries:
        sql = f"SELECT {row.column_name} AS v FROM train WHERE v IS NOT NULL ORDER BY v"
        values = [value for (value,) in run_exact_query(data_dir, sql)]
        assert row.n_values == len(values)
        if not values:
            assert set(row[2:]) == {None}
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        assert row.mean == pytest.approx(sum(values) / len(values))
        for quantile, actual in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = (len(values) * (quantile + error) for error in (-0.001, 0.001))
            assert actual in values[ceil(low) - 2 : floor(high) + 1]


def test_problem_medians(spark, data_dir):
    sql = """SELECT problem_name, list_sort(list(correct_step_duration)) FROM train
             WHERE problem_name IS NOT NULL AND correct_step_duration IS NOT NULL GROUP BY 1"""
    durations = dict(run_exact_query(data_dir, sql))
    actual = estimates.approx_problem_medians(spark, data_dir).collect()
    assert len(actual) == len(durations)
    for name, n, median in actual:
        assert n == len(durations[name])
        assert (
            median in durations[name][max(floor(0.49 * n) - 1, 0) : ceil(0.51 * n) + 1]
        )


def test_active_students(spark, data_dir):
    sql = """
    SELECT ['unit_month', 'unit', 'month', 'all'][grouping(problem_unit, month) + 1],
           problem_unit, month, count(*), count(DISTINCT student_id)
    FROM (SELECT *, date_trunc('month', first_transaction_time)::DATE AS month FROM train)
    WHERE student_id IS NOT NULL AND month IS NOT NULL
    GROUP BY CUBE (problem_unit, month) HAVING count(*) > 0"""
    actual = {
        row[:4]: row[4]
        for row in estimates.approx_active_students(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:4]: row[4] for row in run_exact_query(data_dir, sql)}, rel=0.03
    )


def test_frequent_keys(spark, data_dir):
    sql = f"""
    WITH {LOGS_CTE}
    SELECT key_name, key_value, count(*) AS rows_estimate FROM ({unpivot_keys_sql("train")})
    WHERE key_name NOT IN ('unit', 'section')
    GROUP BY ALL HAVING rows_estimate * 100 >= (SELECT count(*) FROM train)"""
    assert_matches_sql(estimates.approx_frequent_keys(spark, data_dir), data_dir, sql)
