"""Incremental and streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.features.keys import CATEGORIES, KEY_COLUMNS
from firsttry.plans import features
from firsttry.queries.common import (
    FEATURE_COLUMNS_SQL,
    FEATURES_CTE,
    HIERARCHY_SQL,
    KEYS_CTE,
    STEP_COLUMNS_SQL,
    NAN_TO_NULL_SQL,
    histogram_sql,
    range_jumps_sql,
    unpivot_keys_sql,
    log_paths,
    read_train,
    table_path,
)
from firsttry.queries.loading import LINES_CTE
from firsttry.schema import STEP_COLUMNS
from firsttry.sources.scratch import make_scratch_folder
from firsttry.streaming.ingest import DeduplicatedSteps, IngestedFiles
from firsttry.streaming.monitors import DurationHistogram, RangeJumpMonitor, NullAudit
from firsttry.streaming.rates import DailyUnitRates, KeyRates, StudentRates
from firsttry.streaming.scoring import CompletedSteps, StreamedFeatures
from firsttry.streaming.sources import feed_stream, line_stream, step_stream
from firsttry.streaming.upserts import CurrentLog

_RATE = "count(*) AS n_rows, count(*) FILTER (cfa = 1) AS n_correct, n_correct / n_rows AS cfar"

_FEED_CTE = f"""
deliveries AS (
    SELECT {NAN_TO_NULL_SQL}, {HIERARCHY_SQL} FROM step_feed
), newest AS (
    FROM step_feed QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY row_id)
), merged AS (
    SELECT {STEP_COLUMNS_SQL}, delivery_id,
           if(row_id IN (SELECT row_id FROM train_steps), 'replaced', 'inserted') AS action
    FROM newest
    UNION ALL
    SELECT DISTINCT {STEP_COLUMNS_SQL}, NULL, 'kept' FROM train_steps ANTI JOIN newest USING (row_id)
)"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream(spark, table_path(data_dir, "step_feed"))


def _read_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return step_stream(spark, table_path(data_dir, "test_steps"))


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table with the train log, upsert the feed in micro-batches, and return the table."""
    log = CurrentLog(spark, make_scratch_folder(spark))
    log.seed(read_train(spark, data_dir))
    return log.catch_up(_read_feed_stream(spark, data_dir))


MERGE_FEED_INTO_LOG_SQL = f"WITH {_FEED_CTE} FROM merged"


def refresh_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed success rates from the train log, then incrementally apply feed inserts and updates."""
    rates = KeyRates(spark, make_scratch_folder(spark))
    rates.seed(read_train(spark, data_dir))
    return rates.catch_up(_read_feed_stream(spark, data_dir))


REFRESH_SUCCESS_RATES_SQL = f"""
WITH {_FEED_CTE}, current_log AS (SELECT *, {HIERARCHY_SQL} FROM merged)
SELECT key_name, key_value, {_RATE} FROM ({unpivot_keys_sql("current_log")})
GROUP BY key_name, key_value"""


def extend_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabularies, then append the feed's new values in order of first delivery."""
    output_dir = make_scratch_folder(spark)
    features.build_vocabularies(spark, *log_paths(data_dir), output_dir)
    features.extend_vocabularies(spark, table_path(data_dir, "step_feed"), output_dir)
    return features.read_vocabularies(spark, output_dir)


EXTEND_CATEGORY_CODES_SQL = f"""
WITH {KEYS_CTE}, {_FEED_CTE},
sightings AS (
    SELECT key_name, key_value, code, NULL AS delivery_id FROM keys
    UNION ALL SELECT key_name, key_value, NULL, delivery_id FROM ({unpivot_keys_sql("deliveries")})
)
SELECT key_name AS category, key_value AS value,
       row_number() OVER (
           PARTITION BY key_name ORDER BY min(code) NULLS LAST, min(delivery_id)
       ) - 1 AS code,
       CASE WHEN count(code) = 0 THEN min(delivery_id) END AS first_delivery_id
FROM sightings WHERE key_name <> 'kc' GROUP BY key_name, key_value"""


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the train files as a stream, and return per-file ingestion statistics."""
    lines_df = line_stream(spark, table_path(data_dir, "train_lines"))
    return IngestedFiles(spark, make_scratch_folder(spark)).catch_up(lines_df)


STREAM_INGEST_FILES_SQL = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(*) FILTER (reason IS NULL AND cfa = 1) AS n_correct,
       min(row_id) FILTER (reason IS NULL) AS min_row_id,
       max(row_id) FILTER (reason IS NULL) AS max_row_id
FROM judged WHERE split = 'train' GROUP BY file_name"""


def stream_deduplicate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's step rows. Corrections are kept as separate rows."""
    return DeduplicatedSteps(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DEDUPLICATE_STEPS_SQL = (
    f"WITH {_FEED_CTE} SELECT DISTINCT {STEP_COLUMNS_SQL} FROM deliveries"
)


def stream_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the feed per column and arrival date."""
    return NullAudit(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_NULL_AUDIT_SQL = f"WITH {_FEED_CTE}" + " UNION ALL ".join(f"""
    SELECT received_at::DATE AS received_day, '{name}' AS column_name, count(*) AS n_deliveries,
           count(*) - count({name}) AS n_nulls, n_nulls / n_deliveries AS null_share
    FROM deliveries GROUP BY received_day""" for name in STEP_COLUMNS)


def stream_range_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed values that fall far outside the range of all preceding deliveries."""
    return RangeJumpMonitor(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_RANGE_JUMPS_SQL = f"""
SELECT delivery_id, column_name, row_id, value, direction, earlier_min, earlier_max
FROM ({range_jumps_sql("step_feed", "delivery_id")})"""


def stream_student_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's correct first attempt count and rate in the feed, after corrections."""
    return StudentRates(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_STUDENT_RATES_SQL = f"""
WITH {_FEED_CTE} SELECT student_id, {_RATE} FROM newest GROUP BY student_id"""


def stream_daily_unit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success rates per unit and event date, updated for late data and corrections."""
    return DailyUnitRates(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DAILY_UNIT_RATES_SQL = f"""
WITH {_FEED_CTE}
SELECT first_transaction_time::DATE AS step_day, problem_unit, {_RATE}
FROM (SELECT *, {HIERARCHY_SQL} FROM newest) GROUP BY step_day, problem_unit"""


def stream_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram and CDF of correct step durations across all deliveries."""
    return DurationHistogram(spark, make_scratch_folder(spark)).catch_up(
        _read_feed_stream(spark, data_dir)
    )


STREAM_DURATION_HISTOGRAM_SQL = f"""
SELECT bin, n_values, density, cdf
FROM ({histogram_sql("step_feed", "correct_step_duration", 100, 100)})"""


def stream_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the streamed test steps, using an encoder fitted only on train."""
    table = StreamedFeatures(spark, make_scratch_folder(spark))
    table.seed(read_train(spark, data_dir))
    return table.catch_up(_read_test_stream(spark, data_dir)).drop("cfa")


_TRAIN_CODES = (
    f"""(SELECT coalesce(
             min(code) FILTER (key_value IS NOT DISTINCT FROM {KEY_COLUMNS[key]}), count(*)
         )
         FROM train_codes WHERE key_name = '{key}') AS {key}_code"""
    for key in CATEGORIES
)

STREAM_TEST_FEATURES_SQL = f"""
WITH {FEATURES_CTE},
train_codes AS (
    SELECT key_name, key_value, row_number() OVER (PARTITION BY key_name ORDER BY code) - 1 AS code
    FROM keys WHERE n_rows > 0
)
SELECT shared.* REPLACE ({", ".join(_TRAIN_CODES)})
FROM (SELECT row_id, {FEATURE_COLUMNS_SQL} FROM features WHERE split = 'test') AS shared
JOIN (FROM steps WHERE split = 'test') USING (row_id)"""


def stream_complete_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing labels in the streamed test steps with a pretrained random forest."""
    table = CompletedSteps(spark, make_scratch_folder(spark))
    table.seed(read_train(spark, data_dir))
    completed_df = table.catch_up(_read_test_stream(spark, data_dir))
    return completed_df.selectExpr("row_id", "student_id", "given_cfa", "cfa")
