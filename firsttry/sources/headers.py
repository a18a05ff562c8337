"""Parse raw files with columns in any order, mapping them by each file's header names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from firsttry.functions.names import literal
from firsttry.operators.lookups import attach_lookup
from firsttry.schema import STEP_COLUMNS, STEP_FIELDS
from firsttry.sources.lines import (
    LINE_ORDER,
    is_data_line_sql,
    validate_lines,
    split_fields_sql,
)


def validate_headers(lines: DataFrame) -> DataFrame:
    """Extract and validate each file's header from the output of ``read_ordered_lines``.

    ``is_refused`` is true if any column name is ``missing``, ``repeated`` or ``unknown``. Names
    must match exactly after unquoting. Each task emits one line per file, avoiding a full shuffle.
    """
    expected_names = (
        f"array({', '.join(literal(field.header) for field in STEP_FIELDS)})"
    )
    duplicate_names = (
        "filter(names, (name, index) -> array_position(names, name) <= index)"
    )
    return (
        lines.groupBy("file_name")
        .agg(min_by("line", struct(*LINE_ORDER)).alias("header"))
        .selectExpr("file_name", f"{split_fields_sql('header')} AS names")
        .selectExpr(
            "*",
            f"array_except({expected_names}, names) AS missing",
            f"array_distinct({duplicate_names}) AS repeated",
            f"array_except(names, {expected_names}) AS unknown",
        )
        .selectExpr("*", "size(concat(missing, repeated, unknown)) > 0 AS is_refused")
    )


def parse_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse lines like ``parse_lines``, using each file's column order from ``validate_headers``.

    Rejected files produce no rows. ``line`` keeps its raw text so it can be located and fixed.
    """
    index_exprs = (
        f"array_position(names, {literal(f.header)}) - 1 AS {f.name}"
        for f in STEP_FIELDS
    )
    column_mappings = headers.filter("NOT is_refused").selectExpr(
        "file_name", f"struct({', '.join(index_exprs)}) AS places"
    )
    ordered_fields = ", ".join(
        f"get(fields, int(places.{name}))" for name in STEP_COLUMNS
    )
    reordered = (
        attach_lookup(lines.select("file_name", "line"), column_mappings, ["file_name"])
        .filter("places IS NOT NULL")
        .selectExpr("*", r"split(line, '\t') AS fields")
        .selectExpr(
            "file_name",
            "line AS written",
            # explode() blocks predicate pushdown, so the filter below does not rebuild the line.
            rf"""explode(array(
                if(size(fields) = {len(STEP_FIELDS)}, concat_ws('\t', {ordered_fields}), line)
            )) AS line""",
        )
    )
    parsed = validate_lines(reordered.filter(is_data_line_sql(check_order=False)))
    return parsed.drop("line").withColumnRenamed("written", "line")
