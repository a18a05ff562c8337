"""Helpers to union, split, summarise and create DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firsttry.functions.names import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, adding each one's name in a leading ``label_col`` column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test DataFrames, adding a ``split`` column to identify each."""
    return union_with_label({"train": train, "test": test}, "split")


def separate_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_splits`` back into train and test DataFrames."""
    return tuple(
        df.where(f"split = '{split}'").drop("split") for split in ("train", "test")
    )


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    label_col: str = "column_name",
) -> DataFrame:
    """Compute one row of statistics per column in a single pass, even if the input is empty.

    Each statistic is a SQL aggregate with ``{x}`` as a placeholder for the column.
    """

    def build_summary_sql(column: str) -> str:
        fields = [f"{literal(column)} AS {quoted(label_col)}"]
        for name, sql in statistics.items():
            fields.append(f"{sql.replace('{x}', quoted(column))} AS {quoted(name)}")
        return f"struct({', '.join(fields)})"

    summaries = df.selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS summaries"
    )
    return summaries.selectExpr("inline(summaries)")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
