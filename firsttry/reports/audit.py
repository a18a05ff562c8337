"""Data quality checks for duplicates, nulls, range jumps and malformed or inconsistent fields."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, rand

from firsttry.features.keys import with_parsed_fields
from firsttry.functions.names import literal
from firsttry.operators.frequent import get_partitioning_sample_fraction, key_hash_sql
from firsttry.operators.jumps import range_jumps
from firsttry.operators.lookups import attach_lookup
from firsttry.operators.quality import (
    numeric_columns,
    find_duplicate_candidates,
    without_nan,
)
from firsttry.operators.reshape import (
    create_small_df,
    union_splits,
    summarise_columns,
    union_all,
)
from firsttry.schema import STEP_COLUMNS, STEP_FIELDS, STEP_KEY
from firsttry.sources.lines import MISSING_NUMBER, split_lines
from firsttry.sources.scratch import materialize

# Maximum allowed difference between a step's recorded duration and its end minus start time.
CLOCK_TOLERANCE_SECONDS = 1


@dataclass(frozen=True)
class Audit:
    """Intermediate results shared by the audit checks, computed in two passes over both logs.

    ``patterns`` holds row counts per null bitmask. ``suspects`` holds every row whose step key may
    be duplicated, a superset of the actual duplicates. ``sample`` is a random sample of train rows.
    """

    train: DataFrame
    patterns: DataFrame
    suspects: DataFrame
    sample: DataFrame

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame) -> "Audit":
        null_bits = (
            f"{2**i}L * int({name} IS NULL)" for i, name in enumerate(STEP_COLUMNS)
        )
        null_mask = " + ".join(null_bits)
        steps = without_nan(union_splits(train, test)).withColumn(
            "code", expr(key_hash_sql(STEP_KEY))
        )
        counts = materialize(
            steps.selectExpr(
                "split", f"stack(2, true, code, false, {null_mask}) AS (is_key, code)"
            )
            .groupBy("split", "is_key", "code")
            .count()
            .filter("NOT is_key OR count > 1")
        )
        null_patterns = counts.filter("NOT is_key")
        duplicate_hashes = counts.filter("is_key").drop("count")
        (n_rows,) = null_patterns.selectExpr("nvl(sum(count), 0)").first()
        subset_df = materialize(
            attach_lookup(steps, duplicate_hashes, ["split", "code"])
            .withColumn(
                "sampled",
                rand(0) < get_partitioning_sample_fraction(train.sparkSession, n_rows),
            )
            .filter("is_key OR sampled")
        )
        return cls(
            train,
            null_patterns,
            subset_df.filter("is_key"),
            subset_df.filter("sampled AND split = 'train'"),
        )

    def train_jumps(self) -> DataFrame:
        """Detect range jumps in the train log's numeric measures. Requires two more passes."""
        measures = numeric_columns(self.train, exclude=["row_id"])
        return range_jumps(self.train, measures, "row_id", sample=self.sample)

    def report(self, train_jumps: DataFrame) -> DataFrame:
        """Return one row per ``split``, ``finding`` and ``column_name``, with a count or 0/1 flag.

        ``column_name`` is ``*`` for table-level findings.
        """
        duplicate_stats = (
            self.suspects.groupBy("split", *STEP_COLUMNS)
            .count()
            .groupBy("split", *STEP_KEY)
            .agg(expr("sum(count - 1) AS n_copies"), expr("sum(count) > 1 AS repeated"))
        )
        findings = {
            ("rows", "*"): "sum(count)",
            ("duplicate_rows", "*"): "sum(n_copies)",
            ("duplicate_free", "*"): "bigint(count_if(n_copies > 0) = 0)",
            ("repeated_key", "*"): "bigint(count_if(repeated) > 0)",
        }
        for i, name in enumerate(STEP_COLUMNS):
            findings["nulls", name] = f"sum(count * getbit(code, {i}))"
        finding_structs = ", ".join(
            f"struct('{finding}' AS finding, '{name}' AS column_name, nvl({agg_sql}, 0) AS value)"
            for (finding, name), agg_sql in findings.items()
        )
        splits = create_small_df(
            self.train.sparkSession, [("train",), ("test",)], "split string"
        )
        split_findings = (
            union_all([splits, self.patterns, duplicate_stats])
            .groupBy("split")
            .agg(expr(f"array({finding_structs}) AS cells"))
            .selectExpr("split", "inline(cells)")
        )
        n_numeric = len(numeric_columns(self.train))
        train_findings = train_jumps.selectExpr("count(*) AS n").selectExpr(
            "'train'",
            f"stack(2, 'numeric_columns', '*', {n_numeric}L, 'range_jumps', '*', n)",
        )
        return split_findings.union(train_findings)


def repeated_keys(steps: DataFrame) -> DataFrame:
    """Find duplicate step keys. ``n_versions`` is 1 for identical records, higher for conflicts."""
    value_columns = ", ".join(
        name for name in STEP_COLUMNS if name not in ("row_id", *STEP_KEY)
    )
    return (
        find_duplicate_candidates(steps, STEP_KEY)
        .groupBy(*STEP_KEY)
        .agg(
            expr("min(row_id) AS first_row_id"),
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT row_id) AS n_row_ids"),
            expr(f"count(DISTINCT struct({value_columns})) AS n_versions"),
        )
        .filter("n_rows > 1")
        .selectExpr("first_row_id", *STEP_KEY, "n_rows", "n_row_ids", "n_versions")
    )


def feature_input_faults(steps: DataFrame, needs_label: bool) -> DataFrame:
    """Return one row per ``row_id`` and failed input check, with the invalid value in ``found``."""
    rules = {
        "no_section": ("problem_section IS NULL", "problem_hierarchy"),
        "bad_opportunity": ("opportunity_avg IS NULL", "opportunity"),
        "no_view": ("problem_view IS NULL", "problem_view"),
        "no_label": (f"{needs_label} AND cfa IS NULL", "cfa"),
        "bad_label": ("cfa NOT IN (0, 1)", "cfa"),
    }
    checks = ", ".join(
        f"struct('{rule}' AS fault, string({column}) AS found, {condition} AS applies)"
        for rule, (condition, column) in rules.items()
    )
    check_results = with_parsed_fields(steps).selectExpr(
        "row_id", f"inline(array({checks}))"
    )
    return check_results.filter("applies").drop("applies").distinct()


def validate_durations(steps: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` and failed duration check.

    Durations must be non-negative and consistent with the row's timestamps and label.
    """
    elapsed = "cast(cast(step_end_time - step_start_time AS INTERVAL SECOND) AS decimal(19, 6))"
    # Round to whole microseconds so a difference exactly equal to the tolerance is never flagged.
    diff_micros = f"rint(abs(step_duration - double({elapsed})) * 1e6)"
    rules = {
        "negative": "least(step_duration, correct_step_duration, error_step_duration) < 0",
        "clock_mismatch": f"{diff_micros} > {CLOCK_TOLERANCE_SECONDS} * 1e6",
        "label_mismatch": """cfa = 1 AND error_step_duration IS NOT NULL
                          OR cfa = 0 AND correct_step_duration IS NOT NULL""",
    }
    checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return (
        without_nan(steps)
        .selectExpr(
            "row_id", f"explode(array({checks})) AS fault", "student_id", "problem_name"
        )
        .filter("fault IS NOT NULL")
        .distinct()
    )


def inferred_types(lines: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and text values in each raw column and infer its type."""
    counts = summarise_columns(
        split_lines(lines).filter(f"n_fields = {len(STEP_FIELDS)}"),
        STEP_COLUMNS,
        {
            "n_fields": "count(*)",
            "n_missing": f"count_if({{x}} IN ('', '{MISSING_NUMBER}'))",
            "n_whole": r"count_if({x} RLIKE r'\A-?[0-9]+\z')",
            "n_decimal": r"count_if({x} RLIKE r'\A-?[0-9]+\.[0-9]+\z')",
        },
    )
    column_names = ", ".join(map(literal, STEP_COLUMNS))
    headers = ", ".join(literal(field.header) for field in STEP_FIELDS)
    return counts.selectExpr(
        f"int(array_position(array({column_names}), column_name)) AS column_position",
        f"element_at(array({headers}), column_position) AS header",
        "n_missing",
        "n_whole",
        "n_decimal",
        "n_fields - n_missing - n_whole - n_decimal AS n_text",
        """CASE
            WHEN n_text > 0 THEN 'text'
            WHEN n_fields > 0 AND n_whole = n_fields THEN 'integer'
            ELSE 'float'
        END AS inferred_type""",
        "n_text = 0 AS is_numeric",
    )
