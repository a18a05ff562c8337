"""Checks for duplicates and missing values. Nulls compare as equal, and NaN is treated as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from firsttry.functions.names import quoted
from firsttry.functions.numbers import nan_to_null
from firsttry.operators.frequent import key_hash_sql
from firsttry.operators.lookups import attach_lookup
from firsttry.operators.reshape import create_small_df, summarise_columns


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.withColumns({name: nan_to_null(name) for name in float_cols})


def cast_to_double(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` unchanged, then ``columns`` cast to double with NaN replaced by null."""
    cast_exprs = [
        f"nanvl(double({name}), NULL) AS {name}" for name in map(quoted, columns)
    ]
    return rows.selectExpr(*map(quoted, keep), *cast_exprs)


def column_types(rows: DataFrame) -> DataFrame:
    """Return the position, name and data type of every column."""
    column_info = [
        (position, name, dtype)
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    schema = "column_position int, column_name string, column_type string"
    return create_small_df(rows.sparkSession, column_info, schema)


def numeric_columns(rows: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def null_counts(rows: DataFrame) -> DataFrame:
    """Return ``n_nulls`` per ``column_name``. Empty strings are not counted as null."""
    return summarise_columns(
        without_nan(rows), rows.columns, {"n_nulls": "count_if({x} IS NULL)"}
    )


def duplicate_counts(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row with the row count (``n_rows``) and duplicate count (``n_repeats``).

    Rows are compared on ``columns`` (default: all). First occurrences do not count as duplicates.
    """
    groups = without_nan(rows).groupBy(*map(quoted, columns or rows.columns))
    sizes = groups.agg(expr("count(*) AS _size"))
    return sizes.selectExpr(
        "nvl(sum(_size), 0) AS n_rows", "nvl(sum(_size - 1), 0) AS n_repeats"
    )


def find_duplicate_candidates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    Only hashes are shuffled to find them, so this is a cheap prefilter for exact checks on wide rows.
    """
    hashed = without_nan(rows).selectExpr("*", f"{key_hash_sql(columns)} AS _key")
    duplicate_keys = (
        hashed.groupBy("_key").agg(expr("count(*) > 1 AS _shared")).filter("_shared")
    )
    return (
        attach_lookup(hashed, duplicate_keys, ["_key"])
        .filter("_shared")
        .drop("_key", "_shared")
    )


def deduplicate_keep_first(rows: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its minimum. Adds ``n_copies``."""
    key_cols = [quoted(name) for name in rows.columns if name != order_col]
    return (
        without_nan(rows)
        .groupBy(*key_cols)
        .agg(
            expr(f"min({quoted(order_col)}) AS {quoted(order_col)}"),
            expr("count(*) AS n_copies"),
        )
        .selectExpr(*map(quoted, rows.columns), "n_copies")
    )
