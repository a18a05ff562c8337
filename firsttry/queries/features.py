"""Queries for the feature pipeline, its intermediate tables, and feature reports."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.features.encoder import fallbacks
from firsttry.features.keys import (
    CATEGORIES,
    RATE_FEATURES,
    compute_success_rates,
    with_parsed_fields,
)
from firsttry.functions.numbers import l2_normalise
from firsttry.models.training import filter_complete_rows, filter_labelled_rows
from firsttry.operators.reshape import union_splits
from firsttry.plans import features
from firsttry.queries.common import (
    FEATURE_COLUMNS_SQL,
    FEATURES_CTE,
    KEYS_CTE,
    PARSED_CTE,
    unpivot_keys_sql,
    log_paths,
    report_per_split,
    read_logs,
    read_train,
    build_combined_features,
    table_path,
)
from firsttry.reports.features import (
    NUMERIC_FEATURES,
    cold_start_report,
    leave_one_out_errors,
    profile_features,
    rate_errors,
)
from firsttry.schema import FEATURES
from firsttry.sources.scratch import make_scratch_folder

_CODES = tuple(f"{category}_code" for category in CATEGORIES)
_STATISTICS = ("personal_cfac", *RATE_FEATURES.values())
_SPLITS = "(VALUES ('train'), ('test')) AS splits(split)"


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write both feature tables, then read them back and return their union."""
    version = features.build_features(
        spark, *log_paths(data_dir), make_scratch_folder(spark)
    )
    return union_splits(*features.read_features(version))


BUILD_FEATURE_TABLES_SQL = f"""
WITH {FEATURES_CTE} SELECT split, row_id, {FEATURE_COLUMNS_SQL}, cfa FROM features"""


def parse_step_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each step's hierarchy, skill list and opportunity list into scalar columns."""
    return report_per_split(spark, data_dir, with_parsed_fields).selectExpr(
        "split",
        "row_id",
        "problem_unit",
        "problem_section",
        "kc_count",
        "opportunity_avg",
    )


PARSE_STEP_FIELDS_SQL = f"""
WITH {PARSED_CTE}
SELECT split, row_id, problem_unit, problem_section, kc_count, opportunity_avg FROM parsed"""


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared train and test vocabularies, indexed in value order for determinism."""
    version = features.build_vocabularies(
        spark, *log_paths(data_dir), make_scratch_folder(spark)
    )
    return version.read("vocabularies")


CATEGORY_CODES_SQL = f"""
WITH {KEYS_CTE}
SELECT key_name AS category, key_value AS value, code,
       n_rows > 0 AS in_train, n_test_rows > 0 AS in_test
FROM keys WHERE key_name <> 'kc'"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each step's student, problem, step name, unit and section as integer codes."""
    return build_combined_features(spark, data_dir).selectExpr(
        "split", "row_id", *_CODES
    )


ENCODE_CATEGORIES_SQL = f"""
WITH {FEATURES_CTE} SELECT split, row_id, {", ".join(_CODES)} FROM features"""


def key_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success counts and rates per student, problem, unit, section, step and skill list."""
    train_path = table_path(data_dir, "train_steps")
    version = features.build_rates(spark, train_path, make_scratch_folder(spark))
    return version.read("rates")


KEY_SUCCESS_RATES_SQL = f"""
WITH {KEYS_CTE} SELECT key_name, key_value, n_rows, n_correct, cfar FROM keys WHERE n_rows > 0"""


def key_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean success count and rate across each key's values."""
    return (
        compute_success_rates(read_train(spark, data_dir))
        .groupBy("key_name")
        .agg(*fallbacks())
    )


KEY_MEANS_SQL = f"""
WITH {KEYS_CTE}
SELECT key_name, avg(n_correct) AS mean_count, avg(cfar) AS mean_rate
FROM keys WHERE n_rows > 0 GROUP BY key_name"""


def label_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's seven label statistics fitted on train, with fallbacks for unseen keys."""
    return build_combined_features(spark, data_dir).selectExpr(
        "split", "row_id", *_STATISTICS
    )


LABEL_STATISTICS_SQL = f"""
WITH {FEATURES_CTE} SELECT split, row_id, {", ".join(_STATISTICS)} FROM features"""


def cold_start_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label statistic's fallback value and how many test rows and keys use it."""
    return cold_start_report(*read_logs(spark, data_dir))


COLD_START_DEFAULTS_SQL = f"""
WITH {KEYS_CTE}
SELECT feature, count(cfar) AS n_train_keys,
       avg(if(feature = 'personal_cfac', n_correct, cfar)) AS default_value,
       sum(if(n_rows = 0, n_test_rows, 0))::BIGINT AS n_unseen_rows,
       count(*) FILTER (n_rows = 0) AS n_unseen_keys
FROM (VALUES ('student', 'personal_cfac'), {", ".join(map(str, RATE_FEATURES.items()))})
     AS statistics(key_name, feature)
LEFT JOIN keys USING (key_name)
GROUP BY feature"""


def complete_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with no null features, preserving column types."""
    return filter_labelled_rows(build_combined_features(spark, data_dir))


COMPLETE_LABELLED_ROWS_SQL = f"""
WITH {FEATURES_CTE} SELECT split, row_id, cfa, {FEATURE_COLUMNS_SQL} FROM complete WHERE cfa IN (0, 1)"""


def model_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete labelled rows as model input: 15 unscaled doubles and the ``label``."""
    cast_exprs = (f"double({name}) AS {name}" for name in FEATURES)
    labelled_df = complete_labelled_rows(spark, data_dir)
    return labelled_df.selectExpr("split", "row_id", *cast_exprs, "cfa AS label")


MODEL_INPUT_ROWS_SQL = f"""
WITH {FEATURES_CTE}
SELECT split, row_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)}, cfa AS label
FROM complete WHERE cfa IN (0, 1)"""


def unit_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no null features, each scaled to unit L2 norm."""
    features_df = filter_complete_rows(build_combined_features(spark, data_dir)).drop(
        "cfa"
    )
    return features_df.withColumns(l2_normalise(FEATURES))


UNIT_LENGTH_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT split, row_id, {", ".join(f"if(norm = 0, 0, {name} / norm) AS {name}" for name in FEATURES)}
FROM (SELECT *, sqrt({" + ".join(f"{name} ** 2" for name in FEATURES)}) AS norm FROM complete)"""


def rate_feature_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each success rate's standalone RMSE. The train/test gap indicates target leakage."""
    return rate_errors(build_combined_features(spark, data_dir))


RATE_FEATURE_RMSE_SQL = f"WITH {FEATURES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT split, '{name}' AS feature, count(cfa) AS n_rows, sqrt(avg(({name} - cfa) ** 2)) AS rmse
    FROM {_SPLITS} LEFT JOIN (FROM features WHERE cfa IN (0, 1)) USING (split) GROUP BY split"""
    for name in RATE_FEATURES.values()
)


def leave_one_out_rate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each success rate's leave-one-out RMSE on the train log, avoiding target leakage."""
    return leave_one_out_errors(read_train(spark, data_dir))


LEAVE_ONE_OUT_RATE_RMSE_SQL = f"""
WITH {PARSED_CTE},
left_out AS (
    SELECT key_name, cfa,
           (sum(correct) OVER same_key - correct) / nullif(count(*) OVER same_key - 1, 0) AS rate
    FROM ({unpivot_keys_sql("train")})
    WINDOW same_key AS (PARTITION BY key_name, key_value)
)
SELECT feature, count(rate) FILTER (cfa IN (0, 1)) AS n_scored,
       count(*) FILTER (cfa IN (0, 1)) - n_scored AS n_alone,
       sqrt(avg((rate - cfa) ** 2) FILTER (cfa IN (0, 1))) AS rmse
FROM left_out
JOIN (VALUES {", ".join(map(str, RATE_FEATURES.items()))}) AS rates(key_name, feature)
USING (key_name)
GROUP BY feature"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and label correlation for each feature, per split."""
    return profile_features(build_combined_features(spark, data_dir))


FEATURE_PROFILE_SQL = f"WITH {FEATURES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT split, '{name}' AS feature,
           count({name}) AS n_values, count(row_id) - n_values AS n_nulls,
           avg({name}) AS mean, stddev_samp({name}) AS std,
           min({name})::DOUBLE AS min, max({name})::DOUBLE AS max,
           nullif(corr({name}, cfa) FILTER (cfa IN (0, 1)), 'NaN') AS label_correlation
    FROM {_SPLITS} LEFT JOIN features USING (split) GROUP BY split"""
    for name in NUMERIC_FEATURES
)
