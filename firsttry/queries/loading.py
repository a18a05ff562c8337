"""Queries for raw file ingestion and TSV export."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.operators.reshape import union_splits
from firsttry.plans import logs
from firsttry.queries.common import LOGS_CTE, STEP_COLUMNS_SQL, line_paths, table_path
from firsttry.reports.audit import inferred_types
from firsttry.schema import STEP_COLUMNS, STEP_FIELDS, StepField
from firsttry.sources.lines import read_lines, split_lines
from firsttry.sources.scratch import make_scratch_folder
from firsttry.sources.tsv import import_log


def _cast_field_sql(position: int, field: StepField) -> str:
    raw = f"fields[{position}]"
    if field.type == "string":
        return f"nullif({raw}, '')"
    pattern, dtype = {
        "double": (r"-?\d+(\.\d+)?", "DOUBLE"),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
            "TIMESTAMP",
        ),
    }.get(field.type, (r"-?\d+(\.0+)?", field.type))
    return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN try_cast({raw} AS {dtype}) END"


def _invalid_field_sql(position: int, field: StepField) -> str:
    missing = "('')" if field.type == "timestamp_ntz" else "('', 'NaN')"
    return f"WHEN {field.name} IS NULL AND fields[{position}] NOT IN {missing} THEN '{field.name}'"


_NUMBERED = list(enumerate(STEP_FIELDS, start=1))

LINES_CTE = f"""
lines AS (
    SELECT *, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN string_split(line, chr(9))
    ] AS fields
    FROM (SELECT 'train' AS split, * FROM train_lines UNION ALL SELECT 'test', * FROM test_lines)
    WHERE line <> '' AND fields[1] <> 'Row'
), judged AS (
    SELECT *, len(fields)::INT AS n_fields,
           {", ".join(f"{_cast_field_sql(i, field)} AS {field.name}" for i, field in _NUMBERED)},
           CASE {" ".join(_invalid_field_sql(i, field) for i, field in _NUMBERED)} END AS unreadable,
           CASE WHEN n_fields <> 19 THEN 'field_count'
                WHEN fields[1] IN ('', 'NaN') THEN 'missing_row_id'
                WHEN unreadable IS NOT NULL THEN 'bad_value' END AS reason
    FROM lines
)"""


def ingest_step_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw train and test files and return the valid, typed rows."""
    version = logs.ingest(spark, *line_paths(data_dir), make_scratch_folder(spark))
    return union_splits(
        logs.read_ingested_rows(version, "train"),
        logs.read_ingested_rows(version, "test"),
    )


INGEST_STEP_FILES_SQL = f"""
WITH {LINES_CTE} SELECT split, file_name, {STEP_COLUMNS_SQL} FROM judged WHERE reason IS NULL"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files and return the quarantined lines with their rejection reasons."""
    version = logs.ingest(spark, *line_paths(data_dir), make_scratch_folder(spark))
    return union_splits(
        *(logs.read_quarantined_lines(version, split) for split in ("train", "test"))
    )


REJECTED_LINES_SQL = f"""
WITH {LINES_CTE}
SELECT split, file_name, line, n_fields, reason,
       CASE WHEN reason = 'bad_value' THEN unreadable END AS column_name
FROM judged WHERE reason IS NOT NULL"""


def raw_fields_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw train data line as string columns, to inspect values that fail to cast.

    Empty or missing fields are null. ``n_fields`` identifies lines with too few or too many fields.
    """
    fields_df = split_lines(read_lines(spark, table_path(data_dir, "train_lines")))
    column_exprs = (f"nullif({name}, '') AS {name}" for name in STEP_COLUMNS)
    return fields_df.selectExpr("file_name", "n_fields", *column_exprs)


RAW_FIELDS_AS_TEXT_SQL = f"""
WITH {LINES_CTE}
SELECT file_name, len(fields)::INT AS n_fields,
       {", ".join(f"nullif(fields[{i}], '') AS {field.name}" for i, field in _NUMBERED)}
FROM lines WHERE split = 'train'
"""


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the raw files and flag the numeric ones."""
    return union_splits(
        *(inferred_types(read_lines(spark, path)) for path in line_paths(data_dir))
    )


INFER_COLUMN_TYPES_SQL = rf"""
WITH {LINES_CTE},
columns AS (
    FROM (SELECT unnest(['train', 'test']) AS split, *
          FROM (VALUES {", ".join(f"({i}, '{field.header}')" for i, field in _NUMBERED)})
               AS headers(column_position, header))
)
SELECT split, column_position, header,
       count(*) FILTER (fields[column_position] IN ('', 'NaN')) AS n_missing,
       count(*) FILTER (regexp_full_match(fields[column_position], '-?\d+')) AS n_whole,
       count(*) FILTER (regexp_full_match(fields[column_position], '-?\d+\.\d+')) AS n_decimal,
       count(fields) - n_missing - n_whole - n_decimal AS n_text,
       CASE WHEN n_text > 0 THEN 'text'
            WHEN n_whole > 0 AND n_whole = count(fields) THEN 'integer'
            ELSE 'float' END AS inferred_type,
       inferred_type <> 'text' AS is_numeric
FROM columns LEFT JOIN (FROM lines WHERE len(fields) = 19) USING (split)
GROUP BY split, column_position, header"""


def export_log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train log to TSV files and read it back."""
    version = logs.export(
        spark, table_path(data_dir, "train_steps"), make_scratch_folder(spark)
    )
    return import_log(spark, version.path_of("log"))


_EXPORTED = (
    (
        f"nullif({field.name}, '') AS {field.name}"
        if field.type == "string"
        else field.name
    )
    for field in STEP_FIELDS
)
EXPORT_LOG_ROUND_TRIP_SQL = f"WITH {LOGS_CTE} SELECT {', '.join(_EXPORTED)} FROM train"
