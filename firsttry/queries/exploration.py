"""Distribution and problem difficulty queries: the two full reports and their sections."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.operators.histograms import compute_histograms
from firsttry.operators.ordered import top_k_rows
from firsttry.operators.quantiles import describe
from firsttry.plans import reporting
from firsttry.queries.common import (
    LOGS_CTE,
    STEP_COLUMNS_SQL,
    histogram_sql,
    read_train,
    summary_sql,
    table_path,
)
from firsttry.reports import difficulty
from firsttry.reports.profile import MEASURE_BINS, distinct_counts
from firsttry.sources.scratch import make_scratch_folder

_SUMMARIES = (
    f"SELECT '{name}' AS column_name, {summary_sql(name)} FROM train"
    for name in MEASURE_BINS
)
_HISTOGRAMS = (
    histogram_sql("train", name, b.count, b.upper) for name, b in MEASURE_BINS.items()
)

_PROFILE_CTE = f"""{LOGS_CTE},
summaries AS ({" UNION ALL ".join(_SUMMARIES)}
), statistics AS (
    FROM (SELECT * REPLACE (count::DOUBLE AS count) FROM summaries)
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, p25, p50, p75, max))
), histograms AS ({" UNION ALL ".join(_HISTOGRAMS)}
), distinct_counts AS (
    SELECT 'students' AS measure, count(DISTINCT student_id) AS n_distinct FROM train
    UNION ALL SELECT 'problems', count(DISTINCT problem_name) FROM train
    UNION ALL SELECT 'steps', count(problem_name)
    FROM (SELECT problem_name FROM train UNION SELECT step_name FROM train)
    UNION ALL SELECT 'step_pairs', count(DISTINCT (problem_name, step_name))
    FROM train WHERE problem_name IS NOT NULL AND step_name IS NOT NULL
), ranking AS (
    SELECT problem_name, count(*) AS n_durations, median(correct_step_duration) AS median_duration,
           row_number() OVER (
               ORDER BY round(median_duration, 6) DESC, problem_name
           ) AS difficulty_rank
    FROM train WHERE problem_name IS NOT NULL AND correct_step_duration IS NOT NULL
    GROUP BY problem_name
), hardest AS (
    SELECT difficulty_rank::INT AS place, problem_name, median_duration
    FROM ranking WHERE place <= 5
), easiest AS (
    SELECT row_number() OVER (ORDER BY difficulty_rank)::INT AS place, problem_name, median_duration
    FROM (FROM ranking ORDER BY difficulty_rank DESC LIMIT 5)
), difficulty AS ({histogram_sql("ranking", "median_duration", 15, 25)})"""


def explore_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full exploration report: students, problems, durations and difficulty."""
    version = reporting.explore(
        spark, table_path(data_dir, "train_steps"), make_scratch_folder(spark)
    )
    return version.read("exploration").drop("lower_edge", "upper_edge")


EXPLORE_STEP_LOG_SQL = f"""
WITH {_PROFILE_CTE}, durations AS (FROM histograms WHERE column_name = 'correct_step_duration')
SELECT 'hardest' AS section, place::VARCHAR AS item, problem_name, median_duration AS value
FROM hardest
UNION ALL SELECT 'easiest', place::VARCHAR, problem_name, median_duration FROM easiest
UNION ALL SELECT 'counts', measure, NULL, n_distinct
FROM distinct_counts WHERE measure IN ('students', 'problems')
UNION ALL SELECT 'summary', statistic, NULL, value
FROM statistics WHERE column_name = 'correct_step_duration'
UNION ALL SELECT 'density', bin::VARCHAR, NULL, density FROM durations
UNION ALL SELECT 'cdf', bin::VARCHAR, NULL, cdf FROM durations
UNION ALL SELECT 'difficulty', bin::VARCHAR, NULL, density FROM difficulty"""


def profile_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full profile: statistics and histograms of seven measures, and distinct counts."""
    version = reporting.profile(
        spark, table_path(data_dir, "train_steps"), make_scratch_folder(spark)
    )
    return version.read("profile").drop("lower_edge", "upper_edge")


PROFILE_STEP_LOG_SQL = f"""
WITH {_PROFILE_CTE}
SELECT column_name, statistic, value FROM statistics
UNION ALL SELECT column_name, 'bin_' || bin, density FROM histograms
UNION ALL SELECT '*', measure, n_distinct FROM distinct_counts WHERE measure <> 'problems'"""


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the train log, ordered by ``row_id``."""
    return top_k_rows(read_train(spark, data_dir), ["row_id"], k=5)


PREVIEW_FIRST_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id)::INT AS place, {STEP_COLUMNS_SQL}
FROM train_steps QUALIFY place <= 5"""


def count_students_and_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of students and problems."""
    return distinct_counts(read_train(spark, data_dir), "students", "problems")


COUNT_STUDENTS_AND_PROBLEMS_SQL = f"""
WITH {_PROFILE_CTE} FROM distinct_counts WHERE measure IN ('students', 'problems')"""


def count_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct steps as the union of problem and step names, and as (problem, step) pairs."""
    return distinct_counts(read_train(spark, data_dir), "steps", "step_pairs")


COUNT_STEPS_SQL = f"""
WITH {_PROFILE_CTE} FROM distinct_counts WHERE measure IN ('steps', 'step_pairs')"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each profiled measure."""
    return describe(read_train(spark, data_dir), list(MEASURE_BINS))


DESCRIBE_MEASURES_SQL = f"WITH {_PROFILE_CTE} FROM summaries"


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density histogram of each profiled measure, with bin edges for plotting."""
    return compute_histograms(read_train(spark, data_dir), MEASURE_BINS).drop("cdf")


MEASURE_HISTOGRAMS_SQL = f"WITH {_PROFILE_CTE} SELECT * EXCLUDE (cdf) FROM histograms"


def duration_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second CDF of correct step durations, excluding those over 100 seconds."""
    histogram_df = compute_histograms(
        read_train(spark, data_dir), difficulty.DURATION_BINS
    )
    return histogram_df.selectExpr("upper_edge AS seconds", "cdf")


DURATION_CDF_SQL = f"""
WITH {_PROFILE_CTE}
SELECT upper_edge AS seconds, cdf FROM histograms WHERE column_name = 'correct_step_duration'"""


def problem_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median correct step duration for each problem."""
    return difficulty.problem_medians(read_train(spark, data_dir))


PROBLEM_MEDIANS_SQL = (
    f"WITH {_PROFILE_CTE} SELECT * EXCLUDE (difficulty_rank) FROM ranking"
)


def problem_median_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank problems from hardest to easiest by median correct step duration."""
    return difficulty.rank_problems(read_train(spark, data_dir))


PROBLEM_MEDIAN_RANKING_SQL = f"WITH {_PROFILE_CTE} FROM ranking"


def hardest_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five problems with the highest median duration."""
    return difficulty.top_k_hardest(problem_medians(spark, data_dir))


HARDEST_PROBLEMS_SQL = f"WITH {_PROFILE_CTE} FROM hardest"


def easiest_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five problems with the lowest median duration, with the lowest ranked last."""
    return difficulty.top_k_easiest(problem_medians(spark, data_dir))


EASIEST_PROBLEMS_SQL = f"WITH {_PROFILE_CTE} FROM easiest"


def difficulty_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of median durations, with each problem weighted equally."""
    return compute_histograms(
        problem_medians(spark, data_dir), difficulty.DIFFICULTY_BINS
    )


DIFFICULTY_HISTOGRAM_SQL = f"WITH {_PROFILE_CTE} FROM difficulty"


def hardest_problems_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's top five problems by median duration, with their success rates."""
    return difficulty.hardest_per_unit(read_train(spark, data_dir))


HARDEST_PROBLEMS_PER_UNIT_SQL = f"""
WITH {LOGS_CTE}
SELECT problem_unit,
       row_number() OVER (
           PARTITION BY problem_unit
           ORDER BY round(median(correct_step_duration), 6) DESC, problem_name
       )::INT AS difficulty_rank,
       problem_name, median(correct_step_duration) AS median_duration,
       count(*) AS n_rows, avg(correct) AS cfar
FROM train WHERE problem_name IS NOT NULL
GROUP BY problem_unit, problem_name HAVING median_duration IS NOT NULL
QUALIFY difficulty_rank <= 5"""


def unit_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correct step duration statistics per unit, with the shares under 20 and 40 seconds."""
    return difficulty.unit_durations(read_train(spark, data_dir))


UNIT_DURATION_PROFILE_SQL = f"""
WITH {LOGS_CTE}
SELECT * RENAME (count AS n_durations) FROM (
    SELECT problem_unit, {summary_sql("duration")},
           avg((duration < 20)::INT) FILTER (duration BETWEEN 0 AND 100) AS share_under_20,
           avg((duration < 40)::INT) FILTER (duration BETWEEN 0 AND 100) AS share_under_40
    FROM (SELECT problem_unit, correct_step_duration AS duration FROM train)
    WHERE duration IS NOT NULL GROUP BY problem_unit
)"""
