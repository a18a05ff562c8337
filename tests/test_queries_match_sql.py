"""Check that every query with reference SQL matches the result of that SQL in DuckDB."""

import pytest

from firsttry.queries.index import QUERIES, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
JOIN_QUERIES = [
    "build_feature_tables",
    "fill_labels_by_student_rate",
    "range_jumps_per_problem",
    "problem_skill_map",
    "step_skill_variants",
    "stream_test_features",
]


@pytest.fixture(scope="module")
def comparisons(spark, side_by_side, sample_dir, odd_dir, empty_dir):
    def compare(name, tables):
        data_dir = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}[tables]
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    return side_by_side(test_query_matches_its_sql, ["name", "tables"], compare)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(name))
