"""Learning analytics queries on students, skills and the curriculum."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.models.curves import fit_learning_curves
from firsttry.models.effects import compute_adjusted_rates
from firsttry.operators.reshape import union_splits
from firsttry.plans.features import build_practice
from firsttry.queries.common import LOGS_CTE, log_paths, read_train
from firsttry.reports import skills, students
from firsttry.sources.scratch import make_scratch_folder


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each student's activity, success rate, median duration, errors and hints."""
    return students.summarise_students(read_train(spark, data_dir))


STUDENT_SUMMARY_SQL = f"""
WITH {LOGS_CTE}
SELECT student_id, count(*) AS n_rows, count(DISTINCT problem_name) AS n_problems,
       sum(correct)::BIGINT AS n_correct, avg(correct) AS cfar,
       median(correct_step_duration) AS median_duration,
       coalesce(sum(incorrects), 0)::BIGINT AS total_incorrects,
       coalesce(sum(hints), 0)::BIGINT AS total_hints
FROM train GROUP BY student_id"""


def student_running_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's cumulative count and rate of correct first attempts at every step."""
    return students.running_progress(read_train(spark, data_dir))


STUDENT_RUNNING_PROGRESS_SQL = """
SELECT *, count(*) OVER so_far AS steps_so_far,
       count(*) FILTER (cfa = 1) OVER so_far AS correct_so_far,
       correct_so_far / steps_so_far AS running_cfar
FROM (SELECT DISTINCT row_id, student_id, cfa FROM train_steps)
WINDOW so_far AS (PARTITION BY student_id ORDER BY row_id)"""


def repeat_view_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare step success rates between students' first and last views of each problem."""
    return students.gain_on_repeat_views(read_train(spark, data_dir))


REPEAT_VIEW_GAIN_SQL = """
SELECT problem_name, count(*) AS n_pairs, avg(earliest) AS first_cfar, avg(latest) AS last_cfar,
       count(*) FILTER (earliest < latest) AS n_improved,
       count(*) FILTER (earliest > latest) AS n_worsened
FROM (
    SELECT problem_name, first(cfa ORDER BY problem_view, row_id) AS earliest,
           last(cfa ORDER BY problem_view, row_id) AS latest
    FROM train_steps
    WHERE cfa IN (0, 1) AND student_id || problem_name || step_name || problem_view IS NOT NULL
    GROUP BY student_id, problem_name, step_name HAVING min(problem_view) < max(problem_view)
) GROUP BY problem_name"""


def curriculum_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up row counts, student counts and success rate by problem, section, unit and overall."""
    return students.roll_up_curriculum(read_train(spark, data_dir))


CURRICULUM_ROLLUP_SQL = f"""
WITH {LOGS_CTE}
SELECT CASE grouping(problem_unit, problem_section, problem_name)
           WHEN 0 THEN 'problem' WHEN 1 THEN 'section' WHEN 3 THEN 'unit' ELSE 'all'
       END AS level,
       problem_unit, problem_section, problem_name, count(*) AS n_rows,
       count(DISTINCT student_id) AS n_students, count(*) FILTER (cfa = 1) AS n_correct,
       avg(correct) AS cfar
FROM train GROUP BY ROLLUP (problem_unit, problem_section, problem_name)"""


def adjusted_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success rates adjusted for each student's problem mix and each problem's students."""
    return compute_adjusted_rates(read_train(spark, data_dir))


def skill_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves: success rate and median duration by skill and opportunity count."""
    return skills.learning_curves(read_train(spark, data_dir))


SKILL_LEARNING_CURVES_SQL = f"""
WITH {LOGS_CTE}
SELECT skill, item::INT AS opportunity_number, count(*) AS n_attempts,
       sum(correct)::BIGINT AS n_correct, avg(correct) AS cfar,
       median(correct_step_duration) AS median_duration
FROM (
    SELECT *, unnest(string_split(kc, '~~')) AS skill,
           unnest(string_split(opportunity, '~~')) AS item
    FROM train WHERE len(string_split(kc, '~~')) = len(string_split(opportunity, '~~'))
)
WHERE skill <> '' AND regexp_full_match(item, '[0-9]{{1,9}}')
GROUP BY skill, opportunity_number"""


def skill_learning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a learning curve per skill. A steeper slope means a larger gain from practice."""
    return fit_learning_curves(
        skills.explode_skill_attempts(read_train(spark, data_dir))
    )


def skill_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the student's prior successes and failures on each step's skills."""
    version = build_practice(spark, *log_paths(data_dir), make_scratch_folder(spark))
    return union_splits(version.read("train"), version.read("test"))


SKILL_HISTORY_FEATURES_SQL = f"""
WITH {LOGS_CTE},
uses AS (
    SELECT DISTINCT split, row_id, student_id, cfa, unnest(string_split(kc, '~~')) AS skill
    FROM logs
), histories AS (
    SELECT this.split, this.row_id, this.skill, avg(past.cfa) AS rate,
           count(*) FILTER (past.cfa = 1) AS n_correct, count(*) FILTER (past.cfa = 0) AS n_wrong
    FROM uses AS this LEFT JOIN (FROM uses WHERE split = 'train' AND cfa IN (0, 1)) AS past
      ON past.student_id IS NOT DISTINCT FROM this.student_id AND past.skill = this.skill
     AND past.row_id < if(this.split = 'test', 1::HUGEINT << 64, this.row_id)
    WHERE this.skill <> '' GROUP BY ALL
)
SELECT split, row_id, count(skill)::INT AS n_skills,
       (count(skill) - count(rate))::INT AS n_new_skills,
       coalesce(sum(n_correct), 0)::BIGINT AS prior_correct,
       coalesce(sum(n_wrong), 0)::BIGINT AS prior_wrong, min(rate) AS weakest_rate
FROM (SELECT DISTINCT split, row_id FROM logs) LEFT JOIN histories USING (split, row_id)
GROUP BY split, row_id"""


def problem_skill_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each problem to its skills and flag single-skill problems."""
    return skills.skills_per_problem(read_train(spark, data_dir))


PROBLEM_SKILL_MAP_SQL = f"""
WITH {LOGS_CTE}
SELECT problem_name, skill, count(*) AS n_rows, avg(correct) AS cfar,
       count(*) OVER (PARTITION BY problem_name) = 1 AS only_skill
FROM (SELECT *, unnest(list_distinct(string_split(kc, '~~'))) AS skill FROM train)
WHERE problem_name IS NOT NULL AND skill <> ''
GROUP BY problem_name, skill"""


def step_skill_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find problem steps whose skill list differs across rows."""
    return skills.skill_variants(read_train(spark, data_dir))


STEP_SKILL_VARIANTS_SQL = """
SELECT problem_name, step_name, kc, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
       count(*) OVER step AS n_variants, n_rows / sum(n_rows) OVER step AS row_share
FROM train_steps WHERE problem_name IS NOT NULL AND step_name IS NOT NULL AND kc <> ''
GROUP BY problem_name, step_name, kc
WINDOW step AS (PARTITION BY problem_name, step_name)
QUALIFY n_variants > 1"""
