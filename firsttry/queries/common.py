"""Helpers for locating and reading input tables, and shared SQL fragments."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from firsttry.features.encoder import FeatureEncoder
from firsttry.features.keys import CATEGORIES, KEY_COLUMNS, RATE_FEATURES
from firsttry.operators.reshape import union_splits, separate_splits
from firsttry.schema import FEATURES, MEASURES, STEP_COLUMNS
from firsttry.sources.logs import read_steps
from firsttry.sources.scratch import materialize


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def log_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_steps"), table_path(data_dir, "test_steps")


def line_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_lines"), table_path(data_dir, "test_lines")


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_steps(spark, table_path(data_dir, "train_steps"))


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the train and test logs."""
    return tuple(read_steps(spark, path) for path in log_paths(data_dir))


def report_per_split(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each log and union the results with a ``split`` column."""
    return union_splits(*map(report_fn, read_logs(spark, data_dir)))


def build_combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both logs' features as one DataFrame with a ``split`` column, for single-pass use."""
    logs = read_logs(spark, data_dir)
    return FeatureEncoder.fit(*logs).transform(
        union_splits(*logs), ["split", "row_id", "cfa"]
    )


def build_feature_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Build the train and test feature tables, materialized for repeated passes."""
    return separate_splits(materialize(build_combined_features(spark, data_dir)))


STEP_COLUMNS_SQL = ", ".join(STEP_COLUMNS)
FEATURE_COLUMNS_SQL = ", ".join(FEATURES)

NAN_TO_NULL_SQL = """* REPLACE (
    if(isnan(step_duration), NULL, step_duration) AS step_duration,
    if(isnan(correct_step_duration), NULL, correct_step_duration) AS correct_step_duration,
    if(isnan(error_step_duration), NULL, error_step_duration) AS error_step_duration
)"""

HIERARCHY_SQL = """
    string_split(problem_hierarchy, ',')[1] AS problem_unit,
    string_split(problem_hierarchy, ',')[2] AS problem_section"""

LOGS_CTE = f"""
logs AS (
    SELECT 'train' AS split, * FROM train_steps UNION ALL SELECT 'test', * FROM test_steps
), steps AS (
    SELECT {NAN_TO_NULL_SQL}, {HIERARCHY_SQL}, (cfa IS NOT DISTINCT FROM 1)::INT AS correct FROM logs
), train AS (
    SELECT * FROM steps WHERE split = 'train'
)"""

PARSED_CTE = rf"""{LOGS_CTE},
parsed AS (
    SELECT *,
           CASE WHEN kc <> '' THEN len(string_split(kc, '~~')) ELSE 0 END::INT AS kc_count,
           CASE
               WHEN coalesce(opportunity, '') = '' THEN 0
               WHEN list_bool_and([
                   regexp_full_match(item, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   FOR item IN string_split(opportunity, '~~')
               ]) THEN list_avg(try_cast(string_split(opportunity, '~~') AS DOUBLE[]))
           END AS opportunity_avg
    FROM steps
)"""


def unpivot_keys_sql(source: str) -> str:
    """Return SQL that unpivots the key columns of ``source`` to ``key_name`` and ``key_value``."""
    return " UNION ALL ".join(
        f"SELECT '{key}' AS key_name, {column} AS key_value, * FROM {source}"
        for key, column in KEY_COLUMNS.items()
    )


KEYS_CTE = f"""{PARSED_CTE},
keys AS (
    SELECT key_name, key_value,
           count(*) FILTER (split = 'train') AS n_rows,
           count(*) FILTER (split = 'test') AS n_test_rows,
           (sum(correct) FILTER (split = 'train'))::BIGINT AS n_correct,
           avg(correct) FILTER (split = 'train') AS cfar,
           row_number() OVER (PARTITION BY key_name ORDER BY key_value NULLS FIRST) - 1 AS code
    FROM ({unpivot_keys_sql("steps")})
    GROUP BY key_name, key_value
)"""

_KEY_JOINS = "\n".join(
    f"JOIN lookups AS by_{key} ON by_{key}.key_name = '{key}' "
    f"AND by_{key}.key_value IS NOT DISTINCT FROM parsed.{column}"
    for key, column in KEY_COLUMNS.items()
)

FEATURES_CTE = f"""{KEYS_CTE},
lookups AS (
    SELECT key_name, key_value, code,
           coalesce(n_correct, avg(n_correct) OVER (PARTITION BY key_name)) AS cfac,
           coalesce(cfar, avg(cfar) OVER (PARTITION BY key_name)) AS cfar
    FROM keys
), features AS (
    SELECT split, row_id, cfa, problem_view, opportunity_avg, kc_count,
           by_student.cfac AS personal_cfac,
           {", ".join(f"by_{key}.code AS {key}_code" for key in CATEGORIES)},
           {", ".join(f"by_{key}.cfar AS {name}" for key, name in RATE_FEATURES.items())}
    FROM parsed {_KEY_JOINS}
), complete AS (
    SELECT * FROM features WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}
)"""


def range_jumps_sql(source: str, order_by: str, by: str = "NULL") -> str:
    """Return SQL that selects values at least 450 outside their column's preceding range."""
    unpivot_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::DOUBLE AS value FROM distinct_rows"
        for name in MEASURES
    )
    return f"""
    WITH distinct_rows AS (SELECT DISTINCT * FROM {source})
    SELECT *, min(value) OVER earlier AS earlier_min, max(value) OVER earlier AS earlier_max,
           CASE WHEN value - earlier_max >= 450 THEN 'above'
                WHEN earlier_min - value >= 450 THEN 'below' END AS direction
    FROM ({unpivot_sql})
    WHERE NOT isnan(value)
    WINDOW earlier AS (
        PARTITION BY column_name, {by} ORDER BY {order_by}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY direction IS NOT NULL"""


def summary_sql(column: str) -> str:
    """Return the SQL aggregate expressions for a numeric column's summary statistics."""
    value = f"{column}::DOUBLE"
    return f"""
    count({value}) AS count, avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min,
    quantile_cont({value}, 0.25) AS p25, quantile_cont({value}, 0.5) AS p50,
    quantile_cont({value}, 0.75) AS p75, max({value}) AS max"""


def histogram_sql(source: str, column: str, bins: int, upper: float) -> str:
    """Return SQL for a column's histogram from 0 to ``upper``, including empty bins."""
    return f"""
    SELECT '{column}' AS column_name, bin::INT AS bin,
           {upper} * bin / {bins} AS lower_edge, {upper} * (bin + 1) / {bins} AS upper_edge,
           count(hit) AS n_values,
           n_values / nullif(sum(n_values) OVER (), 0) / ({upper} / {bins}) AS density,
           sum(n_values) OVER (ORDER BY bin) / nullif(sum(n_values) OVER (), 0) AS cdf
    FROM range({bins}) AS bins(bin)
    LEFT JOIN (
        SELECT least(floor({column}::DOUBLE * {bins} / {upper}), {bins - 1}) AS hit
        FROM {source} WHERE {column} BETWEEN 0 AND {upper}
    ) ON hit = bin
    GROUP BY bin"""
