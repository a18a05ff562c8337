"""Row numbers and running sums that avoid unpartitioned or skewed windows.

Each hot group is range-partitioned on its order column into slices of similar size. A window runs
within each slice, with an offset for the preceding slices taken from a small aggregate. Every other
group is a single slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from firsttry.functions.names import quoted
from firsttry.operators.frequent import (
    sample_for_partitioning,
    frequent_hashes_sql,
    has_hash_sql,
    get_hot_key_threshold,
)
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize

SLICE = "_slice"
UNSLICED = -1
SLICES_PER_TASK = 2
MAX_SLICES = 2**15

# monotonically_increasing_id() stores the row index in these low bits, and the partition ID above.
ROW_BITS = 33


@dataclass(frozen=True)
class Slicing:
    """Range partitioning of hot groups on a numeric column. Affects load balance, not results."""

    by: Sequence[str]
    order: str
    cuts: Sequence[float]
    is_hot: str

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str], order_col: str) -> "Slicing":
        """Find hot groups and slice boundaries. An ungrouped table is treated as one hot group."""
        spark = df.sparkSession
        n_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
        probabilities = ", ".join(
            f"{index / n_slices}D" for index in range(1, n_slices)
        )
        boundaries, hashes = (
            sample_for_partitioning(df)
            .selectExpr(
                f"approx_percentile(double({quoted(order_col)}), array({probabilities}), {8 * n_slices})",
                (
                    frequent_hashes_sql(group_cols, get_hot_key_threshold(spark))
                    if group_cols
                    else "NULL"
                ),
            )
            .first()
        )
        return cls(
            group_cols,
            order_col,
            boundaries or [],
            has_hash_sql(group_cols, hashes) if group_cols else "true",
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.by, SLICE]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a slice ID that is monotonic in the order column. Equal values share a slice."""
        splits = sorted({-inf, 0.0, *self.cuts, inf})
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        # Adding zero normalizes -0.0 to 0.0; Bucketizer would put them in different buckets.
        with_position = df.selectExpr(
            "*", f"double({quoted(self.order)}) + 0D AS _position"
        )
        slice_sql = f"if({self.is_hot}, int(_bucket), {UNSLICED}) AS {SLICE}"
        return bucketizer.transform(with_position).selectExpr(
            "* EXCEPT (_position, _bucket)", slice_sql
        )

    def within_slice(self, until: str = "CURRENT ROW") -> str:
        """Return a SQL window over a slice's rows, from its first row to ``until``."""
        return _window_sql(self.keys, self.order, until)

    def across_slices(self, until: str = "1 PRECEDING") -> str:
        """Return a SQL window over a group's per-slice aggregates, from the first to ``until``."""
        return _window_sql(self.by, SLICE, until)


def add_running_sums(
    df: DataFrame, slicing: Slicing, terms: Mapping[str, str], totals: bool = False
) -> DataFrame:
    """Add a per-group running sum of each named SQL expression, including the current row.

    The order column must be unique within a group, and neither null nor NaN. If ``totals`` is set,
    each group total is also added as ``<name>_total``.
    """
    names = list(terms)
    with_terms = df.selectExpr(
        "*", *(f"{term} AS {name}" for name, term in terms.items())
    )
    sliced = slicing.assign(with_terms)

    # Each slice's offset is unioned in as an extra row, which sorts first because its order column
    # is null. This avoids a join, so the rows are shuffled only once.
    preceding_slices = slicing.across_slices()
    all_slices = slicing.across_slices("UNBOUNDED FOLLOWING")
    offsets = (
        sliced.filter(slicing.is_hot)
        .groupBy(*map(quoted, slicing.keys))
        .agg(
            *(expr(f"sum(sum({name})) {preceding_slices} AS {name}") for name in names),
            *(
                expr(f"sum(sum({name})) {all_slices} AS {name}_total")
                for name in names
                if totals
            ),
        )
    )
    running_window = slicing.within_slice()
    full_window = slicing.within_slice("UNBOUNDED FOLLOWING")
    sums = [f"nvl(sum({name}) {running_window}, 0) AS {name}" for name in names]
    if totals:
        sums += [
            f"nvl(max({n}_total) {full_window}, sum({n}) {full_window}) AS {n}_total"
            for n in names
        ]
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .selectExpr(*map(quoted, df.columns), *sums)
        .filter(f"{quoted(slicing.order)} IS NOT NULL")
    )


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in the given sort order, which must have no ties.

    The range-partitioned rows are materialized because the range boundaries are sampled and could
    change on recomputation. Only the row count of each partition is collected.
    """
    materialized = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {ROW_BITS}))"
    sizes = dict(materialized.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return materialized.withColumn(
        output_col, expr(f"{offset_sql} + (_id & {2**ROW_BITS - 1})")
    ).drop("_id")


def top_k_rows(df: DataFrame, order_cols: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based rank in a leading ``place`` column.

    Each task emits at most ``k`` rows.
    """
    # The limit produces a single sorted partition, so the generated IDs are consecutive from 0.
    rank_sql = "int(monotonically_increasing_id()) + 1 AS place"
    return df.orderBy(*order_cols).limit(k).selectExpr(rank_sql, "*")


def _window_sql(keys: Sequence[str], order_col: str, until: str) -> str:
    partition = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"
    return f"OVER ({partition} ORDER BY {quoted(order_col)} {frame})"
