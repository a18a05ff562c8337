"""Parse raw step files line by line so malformed lines can be quarantined with a reason.

Spark's CSV reader cannot do this: it pads short lines, accepts ``1e3`` or ``12d`` as numbers, and
does not report which field failed to parse. Raw fields never contain tabs or line breaks.
"""

from pyspark.sql import DataFrame, SparkSession

from firsttry.functions.names import literal
from firsttry.schema import (
    LINE_SCHEMA,
    STEP_COLUMNS,
    STEP_FIELDS,
    TIME_TEXT_COLUMNS,
    StepField,
)
from firsttry.sources import files

MISSING_NUMBER = "NaN"
WHOLE_NUMBER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Spark URI-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
LINE_ORDER = ("block", "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name`` and ``line`` from text files or a Parquet table of raw lines."""
    if files.is_parquet(spark, path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return with_file_name(spark.read.text(path))


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Add the source file name to each line of a batch or streaming text source."""
    return text_df.selectExpr(f"{FILE_NAME_SQL} AS file_name", "value AS line")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding the ``LINE_ORDER`` sort keys for each file's lines.

    Large files are still read in parallel. ``line_end`` holds the line's trailing carriage return,
    or an empty string if there is none.
    """
    if files.is_parquet(spark, path):
        lines = spark.read.schema(f"line_id bigint, {LINE_SCHEMA}").parquet(path)
        return lines.selectExpr(
            "file_name", "0L AS block", "line_id", "line", "'' AS line_end"
        )
    return spark.read.text(path, lineSep="\n").selectExpr(
        f"{FILE_NAME_SQL} AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        r"if(endswith(value, '\r'), '\r', '') AS line_end",
    )


def is_data_line_sql(check_order: bool = True) -> str:
    """Build a SQL predicate that is false when ``line`` is empty or a header.

    With ``check_order``, a reordered header fails the job, as required for positional parsing.
    """
    first_field = _unquote_sql(r"substring_index(line, '\t', 1)")
    condition = f"(line != '' AND {first_field} != '{STEP_FIELDS[0].header}')"
    return _header_order_guard_sql(condition) if check_order else condition


def split_fields_sql(line_expr: str) -> str:
    """Build SQL that splits a line into an array of unquoted fields."""
    raw_fields = rf"split({line_expr}, '\t')"
    unquoted_fields = f"transform({raw_fields}, field -> {_unquote_sql('field')})"
    return f"""if(contains({line_expr}, '"'), {unquoted_fields}, {raw_fields})"""


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and headers; add ``n_fields`` and the 19 step columns as unquoted strings."""
    return _with_fields(lines.filter(is_data_line_sql()))


def parse_lines(lines: DataFrame, keep_raw_timestamps: bool = False) -> DataFrame:
    """Drop empty lines and headers, then apply ``validate_lines``."""
    return validate_lines(lines.filter(is_data_line_sql()), keep_raw_timestamps)


def validate_lines(lines: DataFrame, keep_raw_timestamps: bool = False) -> DataFrame:
    """Cast each line's fields to their schema types and add a rejection reason to invalid lines.

    ``reason`` is null for a valid line; otherwise it is the first failed check of ``field_count``,
    ``missing_row_id`` and ``bad_value``. For ``bad_value``, ``column_name`` is the leftmost column
    with an unparseable number or timestamp. ``keep_raw_timestamps`` also retains the original
    timestamp strings.
    """
    cast_exprs = [
        f"{_cast_field_sql(field)} AS {field.name}_value" for field in STEP_FIELDS
    ]
    parse_error_cases = " ".join(
        f"WHEN {field.name}_value IS NULL AND NOT {_is_missing_sql(field)} THEN '{field.name}'"
        for field in STEP_FIELDS
        if field.type != "string"
    )
    reason_expr = f"""CASE
        WHEN n_fields != {len(STEP_FIELDS)} THEN 'field_count'
        WHEN {_is_missing_sql(STEP_FIELDS[0])} THEN 'missing_row_id'
        WHEN unreadable IS NOT NULL THEN 'bad_value'
    END"""
    # Filters on a generator's output cannot be pushed below it. Without the explode, Catalyst would
    # inline the parsing logic into every filter on the reason and split each line dozens of times.
    return (
        _with_fields(lines)
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", f"CASE {parse_error_cases} END AS unreadable")
        .selectExpr("*", f"explode(array({reason_expr})) AS reason")
        .selectExpr(
            *lines.columns,
            "n_fields",
            "reason",
            "if(reason = 'bad_value', unreadable, NULL) AS column_name",
            *(f"{name}_value AS {name}" for name in STEP_COLUMNS),
            *(
                f"{name} AS {alias}"
                for name, alias in TIME_TEXT_COLUMNS.items()
                if keep_raw_timestamps
            ),
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    field_exprs = [
        f"get(fields, {index}) AS {name}" for index, name in enumerate(STEP_COLUMNS)
    ]
    split_df = lines.selectExpr("*", f"{split_fields_sql('line')} AS fields")
    return split_df.selectExpr(*lines.columns, "size(fields) AS n_fields", *field_exprs)


def _header_order_guard_sql(condition: str) -> str:
    """Wrap ``condition`` in SQL that raises an error if a header's columns are out of order."""
    headers = [field.header for field in STEP_FIELDS]
    has_all_headers = " AND ".join(
        f"contains(line, {literal(header)})" for header in headers
    )
    in_order = f"""contains(replace(line, '"'), {literal("\t".join(headers))})"""
    is_reordered = rf"{has_all_headers} AND regexp_count(line, '\t') = {len(headers) - 1} AND NOT {in_order}"
    message_suffix = literal(f" are out of order. They must be: {', '.join(headers)}")
    message = f"'The columns of ' || file_name || {message_suffix}"
    return f"if({is_reordered}, raise_error({message}), {condition})"


def _unquote_sql(expr: str) -> str:
    inner = f"substr({expr}, 2, length({expr}) - 2)"
    return f"""if({expr} LIKE '"%"', replace({inner}, '""', '"'), {expr})"""


def _is_missing_sql(field: StepField) -> str:
    if field.type == "timestamp_ntz":
        return f"{field.name} = ''"
    return f"{field.name} IN ('', '{MISSING_NUMBER}')"


def _cast_field_sql(field: StepField) -> str:
    """Build SQL that casts a field to its schema type, yielding null if missing or unparseable."""
    column = field.name
    if field.type == "string":
        return f"if({column} != '', {column}, NULL)"
    if field.type in ("int", "bigint"):
        pattern = WHOLE_NUMBER_PATTERN
        value = f"substring_index({column}, '.', 1)"
    else:
        pattern = DECIMAL_PATTERN if field.type == "double" else TIMESTAMP_PATTERN
        value = column
    return f"if({column} RLIKE r'{pattern}', try_cast({value} AS {field.type}), NULL)"
