"""Compare a Spark result with expected rows or with the result of a DuckDB query."""

from collections.abc import Iterable, Sequence
from math import isclose, isnan
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("train_steps", "test_steps", "step_feed", "train_lines", "test_lines")
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        path_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{path_glob}')")
    return connection.execute(sql)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types, order and rows match the query's, ignoring row order."""
    expected = run_sql(data_dir, sql)
    expected_types = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in expected_types
    ]
    assert_rows(actual_df, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        is_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert is_match, f"{row} != {expected_row}"


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            isnan(a) and isnan(b)
        )
    return a == b
