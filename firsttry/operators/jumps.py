"""Detect values that jump far outside the running min/max range of a sequence."""

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from firsttry.functions.names import literal, quoted
from firsttry.operators.lookups import attach_lookup
from firsttry.operators.ordered import SLICE, Slicing
from firsttry.operators.quality import cast_to_double

# Minimum distance outside the preceding range for a value to be flagged, in the column's units.
JUMP_THRESHOLD = 450


def range_jumps(
    df: DataFrame,
    columns: Sequence[str],
    order_col: str,
    by: Sequence[str] = (),
    threshold: float = JUMP_THRESHOLD,
    start: Literal["first_value", "first_row"] = "first_value",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return one row per value that is at least ``threshold`` outside its column's preceding range.

    The range covers all rows in the group with a smaller ``order_col``, including flagged ones.
    Nulls and NaNs are skipped, and a column's first value is never flagged. Rows with the same
    ``order_col`` must be duplicates and are counted once. With ``start="first_row"``, a column
    whose value is missing in the table's first row has no initial range and is never flagged.
    Pass an existing ``sample`` of the rows to avoid the sampling scans needed to balance the tasks.
    """
    extremes_df = find_new_extremes(
        df, columns, order_col, by, margin=threshold, sample=sample
    )
    jumps_df = flag_jumps(extremes_df, threshold)
    if start == "first_value":
        return jumps_df
    first_row = (
        cast_to_double(df, columns, keep=[order_col]).orderBy(quoted(order_col)).first()
    )
    non_null_cols = [
        name for name in columns if first_row and first_row[name] is not None
    ]
    return jumps_df.filter(col("column_name").isin(non_null_cols))


def find_new_extremes(
    df: DataFrame,
    columns: Sequence[str],
    order_col: str,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    margin: float = 0,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return values that set a new running min or max, with ``earlier_min`` and ``earlier_max``.

    Only these values can be jumps or change a range. Per-slice aggregates give the range preceding
    each slice of ``order_col``. Values inside it are dropped before sorting, which prunes most of a
    long log. Slices in which no value can extend the range by ``margin`` are skipped entirely.
    """
    slicing = Slicing.of(df if sample is None else sample, by, order_col)
    sliced_df = slicing.assign(
        cast_to_double(df, columns, keep=[order_col, *by, *keep])
    )
    ranges_df = _preceding_slice_ranges(sliced_df, slicing, columns, margin)
    if by:
        joined_df = attach_lookup(sliced_df, ranges_df, slicing.keys).filter(
            "_ranges IS NOT NULL"
        )
    else:
        # Safe to broadcast: one row per slice, so at most MAX_SLICES rows.
        joined_df = sliced_df.join(broadcast(ranges_df), SLICE)

    structs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, {quoted(name)} AS value, _ranges.c{index}.*)"
        for index, name in enumerate(columns)
    )
    id_cols = [quoted(name) for name in (*by, *keep)]
    preceding_window = replace(slicing, by=[*by, "column_name"]).within_slice(
        until="1 PRECEDING"
    )
    return (
        joined_df.selectExpr(
            quoted(order_col), *id_cols, SLICE, f"inline(array({structs_sql}))"
        )
        .filter(
            "can_widen AND (low IS NULL OR value < low OR value > high) AND value IS NOT NULL"
        )
        .distinct()
        .selectExpr(
            quoted(order_col),
            "column_name",
            *id_cols,
            "value",
            f"least(low, min(value) {preceding_window}) AS earlier_min",
            f"greatest(high, max(value) {preceding_window}) AS earlier_max",
        )
        .filter("earlier_min IS NULL OR value < earlier_min OR value > earlier_max")
    )


def flag_jumps(extremes_df: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Keep ``find_new_extremes`` rows at least ``threshold`` out of range and add ``direction``."""
    direction_sql = f"""CASE
        WHEN value > earlier_max AND value - earlier_max >= {threshold} THEN 'above'
        WHEN value < earlier_min AND earlier_min - value >= {threshold} THEN 'below'
    END AS direction"""
    flagged_df = extremes_df.selectExpr(
        "* EXCEPT (earlier_min, earlier_max)",
        direction_sql,
        "earlier_min",
        "earlier_max",
    )
    return flagged_df.filter("direction IS NOT NULL")


def _preceding_slice_ranges(
    sliced_df: DataFrame, slicing: Slicing, columns: Sequence[str], margin: float
) -> DataFrame:
    """Return one row per slice that can extend any column's range by at least ``margin``.

    The ``_ranges`` struct holds each column's preceding range and ``can_widen`` flag.
    """

    def range_struct_sql(column: str) -> str:
        slice_min = f"min({column})"
        slice_max = f"max({column})"
        low = f"min({slice_min}) {slicing.across_slices()}"
        high = f"max({slice_max}) {slicing.across_slices()}"
        max_jump = f"greatest({slice_max} - nvl({high}, {slice_min}), nvl({low}, {slice_max}) - {slice_min})"
        return (
            f"struct({low} AS low, {high} AS high, {max_jump} >= {margin} AS can_widen)"
        )

    fields_sql = ", ".join(
        f"{range_struct_sql(quoted(name))} AS c{i}" for i, name in enumerate(columns)
    )
    return (
        sliced_df.groupBy(*map(quoted, slicing.keys))
        .agg(expr(f"struct({fields_sql}) AS _ranges"))
        .filter(
            " OR ".join(f"_ranges.c{index}.can_widen" for index in range(len(columns)))
        )
    )
