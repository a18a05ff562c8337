"""Exact, linearly interpolated quantiles per group.

Spark's ``percentile`` keeps all of a group's values in one task's memory. This module instead
materializes value counts in a single pass over the input, then uses a sliced running sum of the
counts to find each value's position in its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from firsttry.functions.names import quoted
from firsttry.operators.lookups import join_null_safe
from firsttry.operators.ordered import Slicing, add_running_sums
from firsttry.operators.quality import cast_to_double
from firsttry.operators.reshape import create_small_df
from firsttry.sources.scratch import materialize

VALUE, COUNT = "_value", "_n"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MOMENTS = {
    "count": "count({x})",
    "mean": "avg({x})",
    "std": "stddev_samp({x})",
    "min": "min({x})",
    "max": "max({x})",
}
SUMMARY_STATISTICS = ("count", "mean", "std", "min", *QUARTILES, "max")


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles per group.

    Nulls and NaN are ignored, and groups with no other values are omitted.
    """
    values = _non_missing_values(df, group_cols, column)
    counts = materialize(
        values.groupBy(*group_cols, VALUE).agg(count("*").alias(COUNT))
    )
    return quantiles_from_counts(counts, group_cols, probabilities)


def quantiles_from_counts(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``quantiles`` from a materialized ``COUNT`` per group and non-missing ``VALUE``."""
    cumulative = add_running_sums(
        counts, Slicing.of(counts, group_cols, VALUE), {"_end": COUNT}, totals=True
    )
    positions = {
        name: f"(_end_total - 1) * {prob}D" for name, prob in probabilities.items()
    }
    is_interpolation_bound = " OR ".join(
        f"(ceil({position}) >= _end - _n AND floor({position}) < _end)"
        for position in positions.values()
    )
    quantile_exprs = (
        _interpolate_at(name, position) for name, position in positions.items()
    )
    n_values = expr("max(_end_total) AS n_values")
    return (
        cumulative.filter(is_interpolation_bound)
        .groupBy(*group_cols)
        .agg(n_values, *quantile_exprs)
    )


def medians(
    df: DataFrame, group_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute ``n_values`` and the exact median for each group with a non-missing value."""
    return quantiles(df, group_cols, column, {output_col: 0.5})


def describe_groups(
    df: DataFrame, group_cols: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute one column's ``SUMMARY_STATISTICS`` and any extra aggregates per group.

    Groups with only missing values are omitted.
    """
    values = _non_missing_values(df, group_cols, column).withColumnRenamed(
        "_value", column
    )
    moments = values.groupBy(*group_cols).agg(
        *(
            expr(f"{sql.format(x=quoted(column))} AS {name}")
            for name, sql in MOMENTS.items()
        ),
        *extra_aggs,
    )
    return join_null_safe(
        moments, quantiles(values, group_cols, column, QUARTILES), group_cols
    ).drop("n_values")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``SUMMARY_STATISTICS`` per column, using the sample standard deviation."""
    return describe_from_counts(value_counts(df, columns), columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the ``COUNT`` per ``column_name`` and ``VALUE``, ignoring nulls and NaN."""
    unpivoted = (
        cast_to_double(df, columns).unpivot([], None, "column_name", VALUE).dropna()
    )
    return materialize(
        unpivoted.groupBy("column_name", VALUE).agg(count("*").alias(COUNT))
    )


def describe_from_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics from the output of ``value_counts``."""
    mean = expr(f"sum({COUNT} * {VALUE}) / sum({COUNT}) AS mean")
    sum_of_squares = f"sum({COUNT} * pow({VALUE} - mean, 2))"
    # There is one mean per column, so the means are safe to broadcast.
    moments = (
        counts.join(broadcast(counts.groupBy("column_name").agg(mean)), "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum(COUNT).alias("count"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum({COUNT}) - 1)) AS std"),
            F.min(VALUE).alias("min"),
            F.max(VALUE).alias("max"),
        )
    )
    return (
        create_small_df(
            counts.sparkSession, [(name,) for name in columns], "column_name string"
        )
        .join(moments, "column_name", "left")
        .join(
            quantiles_from_counts(counts, ["column_name"], QUARTILES),
            "column_name",
            "left",
        )
        .fillna(0, ["count"])
        .selectExpr("column_name", *SUMMARY_STATISTICS)
    )


def _non_missing_values(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    values = df.selectExpr(
        *map(quoted, group_cols), f"double({quoted(column)}) AS _value"
    )
    return values.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _interpolate_at(output_col: str, position: str) -> Column:
    """Build an aggregate that interpolates the value at a 0-based position.

    ``_end`` is the exclusive end position of each value's occurrences.
    """
    low = f"min(_value) FILTER (WHERE _end > floor({position}))"
    high = f"min(_value) FILTER (WHERE _end > ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    interpolated = f"{low} * (1 - {fraction}) + {high} * {fraction}"
    return expr(f"if({low} = {high}, {low}, {interpolated}) AS {quoted(output_col)}")
