"""Equal-width histograms with densities and cumulative distributions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from firsttry.functions.names import literal, quoted
from firsttry.operators.quantiles import COUNT, VALUE
from firsttry.operators.reshape import create_small_df


class Bins(NamedTuple):
    """Bins over a closed range. All are half-open except the last, which includes ``upper``."""

    count: int
    upper: float
    lower: float = 0

    @property
    def width(self) -> float:
        return (self.upper - self.lower) / self.count

    def edge(self, index: int) -> float:
        return self.lower + (self.upper - self.lower) * index / self.count

    def index_of(self, column: str) -> str:
        """Build SQL for a value's bin index, which is null for out-of-range values."""
        value_sql = f"double({quoted(column)})"
        # Multiply before dividing, or rounding error would put some integers in the previous bin.
        index_sql = f"floor(({value_sql} - {self.lower}) * {self.count} / {self.upper - self.lower})"
        in_range_sql = f"{value_sql} >= {self.lower} AND {value_sql} <= {self.upper}"
        return f"if({in_range_sql}, int(least({index_sql}, {self.count - 1})), NULL)"


def compute_histograms(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Compute histograms of several columns in one pass. See ``densify_bins`` for the output."""
    return densify_bins(count_bins(df, bins), bins)


def histograms_from_counts(counts_df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Compute the same result as ``compute_histograms`` from precomputed value counts."""
    cases = (
        f"WHEN {literal(name)} THEN {spec.index_of(VALUE)}"
        for name, spec in bins.items()
    )
    binned_df = counts_df.withColumn(
        "bin", expr(f"CASE column_name {' '.join(cases)} END")
    )
    bin_counts_df = binned_df.groupBy("column_name", "bin").agg(
        F.sum(COUNT).alias("n_values")
    )
    return densify_bins(bin_counts_df, bins)


def count_bins(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Return ``n_values`` per ``column_name`` and non-empty ``bin``. Supports streaming input."""
    structs_sql = ", ".join(
        f"struct({literal(column)} AS column_name, {spec.index_of(column)} AS bin)"
        for column, spec in bins.items()
    )
    return (
        df.selectExpr(f"inline(array({structs_sql}))")
        .filter("bin IS NOT NULL")
        .groupBy("column_name", "bin")
        .agg(expr("count(*) AS n_values"))
    )


def densify_bins(counts_df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Return one row per column and bin, including empty bins, with edges, ``density`` and ``cdf``.

    Out-of-range values are excluded from both the counts and the total, so densities integrate
    to 1. If a column has no values in range, its ``density`` and ``cdf`` are null.
    """
    all_bins_df = create_small_df(
        counts_df.sparkSession,
        [
            (column, index, spec.edge(index), spec.edge(index + 1), spec.width)
            for column, spec in bins.items()
            for index in range(spec.count)
        ],
        "column_name string, bin int, lower_edge double, upper_edge double, width double",
    )
    total_sql = "sum(n_values) OVER (PARTITION BY column_name)"
    running_total_sql = "sum(n_values) OVER (PARTITION BY column_name ORDER BY bin)"
    # The counts have at most one row per bin, so they are safe to broadcast.
    return (
        all_bins_df.join(broadcast(counts_df), ["column_name", "bin"], "left")
        .fillna(0, "n_values")
        .selectExpr(
            "* EXCEPT (width)",
            f"try_divide(n_values, {total_sql} * width) AS density",
            f"try_divide({running_total_sql}, {total_sql}) AS cdf",
        )
    )
