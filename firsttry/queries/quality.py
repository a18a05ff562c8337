"""Data quality queries: the full audit of both logs and its individual checks."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.operators.jumps import range_jumps
from firsttry.operators.quality import (
    column_types,
    duplicate_counts,
    null_counts,
    numeric_columns,
)
from firsttry.operators.reshape import union_splits
from firsttry.plans import logs, reporting
from firsttry.queries.common import (
    LOGS_CTE,
    PARSED_CTE,
    STEP_COLUMNS_SQL,
    range_jumps_sql,
    log_paths,
    report_per_split,
    read_logs,
    read_train,
)
from firsttry.reports.audit import (
    validate_durations,
    feature_input_faults,
    repeated_keys,
)
from firsttry.schema import MEASURES, STEP_COLUMNS, STEP_FIELDS, STEP_KEY
from firsttry.sources.scratch import make_scratch_folder

_CONTENT_LIST = ", ".join(STEP_COLUMNS[1:])
_KEY_LIST = ", ".join(STEP_KEY)

_COUNTS_CTE = f"""{LOGS_CTE},
counts AS (
    SELECT split, count(row_id) AS n_rows,
           count(DISTINCT ({STEP_COLUMNS_SQL})) FILTER (row_id IS NOT NULL) AS n_distinct,
           count(DISTINCT ({_KEY_LIST})) FILTER (row_id IS NOT NULL) AS n_keys,
           {", ".join(f"count(row_id) - count({name}) AS {name}" for name in STEP_COLUMNS)}
    FROM (VALUES ('train'), ('test')) AS splits(split) LEFT JOIN steps USING (split)
    GROUP BY split
), nulls_per_column AS (
    SELECT split, column_name, n_nulls
    FROM counts UNPIVOT (n_nulls FOR column_name IN ({STEP_COLUMNS_SQL}))
)"""


def audit_step_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit: duplicate rows, duplicate step keys, null counts and range jumps."""
    return reporting.audit(
        spark, *log_paths(data_dir), make_scratch_folder(spark)
    ).read("audit")


AUDIT_STEP_LOGS_SQL = f"""
WITH {_COUNTS_CTE}
SELECT split, 'rows' AS finding, '*' AS column_name, n_rows AS value FROM counts
UNION ALL SELECT split, 'duplicate_rows', '*', n_rows - n_distinct FROM counts
UNION ALL SELECT split, 'duplicate_free', '*', (n_rows = n_distinct)::INT FROM counts
UNION ALL SELECT split, 'repeated_key', '*', (n_rows > n_keys)::INT FROM counts
UNION ALL SELECT split, 'nulls', column_name, n_nulls FROM nulls_per_column
UNION ALL SELECT 'train', 'numeric_columns', '*', 9
UNION ALL SELECT 'train', 'range_jumps', '*', count(*) FROM ({range_jumps_sql("train", "row_id")})"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and exact duplicates of an earlier row in each split."""
    return report_per_split(spark, data_dir, duplicate_counts)


DUPLICATE_ROW_COUNT_SQL = f"""
WITH {_COUNTS_CTE} SELECT split, n_rows, n_rows - n_distinct AS n_repeats FROM counts"""


def size_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after exact deduplication and flag duplicate-free splits."""
    return duplicate_row_count(spark, data_dir).selectExpr(
        "split",
        "n_rows",
        "n_rows - n_repeats AS n_distinct",
        "n_repeats = 0 AS duplicate_free",
    )


SIZE_WITHOUT_DUPLICATES_SQL = f"""
WITH {_COUNTS_CTE}
SELECT split, n_rows, n_distinct, n_rows = n_distinct AS duplicate_free FROM counts"""


def has_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each split for duplicate step keys."""
    counts = report_per_split(
        spark, data_dir, lambda steps: duplicate_counts(steps, STEP_KEY)
    )
    return counts.selectExpr("split", "n_repeats > 0 AS has_duplicate_keys")


HAS_DUPLICATE_KEYS_SQL = f"""
WITH {_COUNTS_CTE} SELECT split, n_rows > n_keys AS has_duplicate_keys FROM counts"""


def nulls_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per split and column."""
    return report_per_split(spark, data_dir, null_counts)


NULLS_PER_COLUMN_SQL = f"WITH {_COUNTS_CTE} FROM nulls_per_column"


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type and null count of each column in the train log."""
    train = read_train(spark, data_dir)
    return column_types(train).join(null_counts(train), "column_name")


_DECLARED = (
    f"('{f.name}', {pos}, '{f.type}')" for pos, f in enumerate(STEP_FIELDS, start=1)
)
SCHEMA_REPORT_SQL = f"""
WITH {_COUNTS_CTE}
SELECT column_name, column_position, column_type, n_nulls
FROM (VALUES {", ".join(_DECLARED)}) AS declared(column_name, column_position, column_type)
JOIN nulls_per_column USING (column_name)
WHERE split = 'train'"""


def numeric_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the train columns checked for range jumps: all numeric columns except ``row_id``."""
    train = read_train(spark, data_dir)
    return train.selectExpr(*numeric_columns(train, exclude=["row_id"]))


NUMERIC_MEASURES_SQL = f"SELECT {', '.join(MEASURES)} FROM train_steps"


def repeated_step_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate step keys, distinguishing identical records from conflicting ones."""
    return report_per_split(spark, data_dir, repeated_keys)


REPEATED_STEP_KEYS_SQL = f"""
WITH {LOGS_CTE}
SELECT split, min(row_id) AS first_row_id, {_KEY_LIST}, count(*) AS n_rows,
       count(DISTINCT row_id) AS n_row_ids, count(DISTINCT ({_CONTENT_LIST})) AS n_versions
FROM steps GROUP BY split, {_KEY_LIST} HAVING n_rows > 1"""


def deduplicate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both logs, keeping each record's first occurrence and its occurrence count."""
    version = logs.deduplicate(spark, *log_paths(data_dir), make_scratch_folder(spark))
    return union_splits(version.read("train"), version.read("test"))


DEDUPLICATE_STEPS_SQL = f"""
WITH {LOGS_CTE}
SELECT split, min(row_id) AS row_id, {_CONTENT_LIST}, count(*) AS n_copies
FROM steps GROUP BY ALL"""


def range_jump_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find range jumps: numeric outliers far outside the range of the preceding train rows."""
    return range_jumps(read_train(spark, data_dir), MEASURES, "row_id")


RANGE_JUMP_CELLS_SQL = f"""
SELECT row_id, column_name, value, direction, earlier_min, earlier_max
FROM ({range_jumps_sql("train_steps", "row_id")})"""


def range_jump_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count range jumps and the distinct rows that contain them."""
    count_exprs = ("count(*) AS n_cells", "count(DISTINCT row_id) AS n_rows")
    return range_jump_cells(spark, data_dir).selectExpr(*count_exprs)


RANGE_JUMP_COUNT_SQL = f"""
SELECT count(*) AS n_cells, count(DISTINCT row_id) AS n_rows FROM ({RANGE_JUMP_CELLS_SQL})"""


def range_jumps_per_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find range jumps within each problem, so one early outlier does not mask all later ones."""
    return range_jumps(
        read_train(spark, data_dir), MEASURES, "row_id", by=["problem_name"]
    )


RANGE_JUMPS_PER_PROBLEM_SQL = f"""
SELECT row_id, column_name, problem_name, value, direction, earlier_min, earlier_max
FROM ({range_jumps_sql("train_steps", "row_id", by="problem_name")})"""


def validate_feature_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that have malformed fields or would be excluded from model training."""
    train, test = read_logs(spark, data_dir)
    return union_splits(
        feature_input_faults(train, needs_label=True),
        feature_input_faults(test, needs_label=False),
    )


VALIDATE_FEATURE_INPUTS_SQL = f"""
WITH {PARSED_CTE}
SELECT split, row_id, 'no_section' AS fault, problem_hierarchy AS found
FROM parsed WHERE coalesce(problem_hierarchy, '') NOT LIKE '%,%'
UNION SELECT split, row_id, 'bad_opportunity', opportunity FROM parsed WHERE opportunity_avg IS NULL
UNION SELECT split, row_id, 'no_view', NULL FROM parsed WHERE problem_view IS NULL
UNION SELECT split, row_id, 'no_label', NULL FROM train WHERE cfa IS NULL
UNION SELECT split, row_id, 'bad_label', cfa::VARCHAR FROM parsed WHERE cfa NOT IN (0, 1)"""


def inconsistent_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find train rows whose durations are negative or conflict with their timestamps or label."""
    return validate_durations(read_train(spark, data_dir))


INCONSISTENT_DURATIONS_SQL = f"""
WITH {LOGS_CTE}
SELECT row_id, 'negative' AS fault, student_id, problem_name FROM train
WHERE step_duration < 0 OR correct_step_duration < 0 OR error_step_duration < 0
UNION SELECT row_id, 'clock_mismatch', student_id, problem_name FROM train
WHERE abs(round(step_duration * 1e6) - epoch_us(step_end_time) + epoch_us(step_start_time)) > 1e6
UNION SELECT row_id, 'label_mismatch', student_id, problem_name FROM train
WHERE cfa = 1 AND error_step_duration IS NOT NULL
   OR cfa = 0 AND correct_step_duration IS NOT NULL"""
