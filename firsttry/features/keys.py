"""The six grouping keys for steps, and the label statistics per key.

Sections are pooled across units, and steps across problems. The ``kc`` key is the full skill list,
so skill order matters. Null is treated as a regular key value and strings are compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firsttry.functions.fields import (
    hierarchy_section,
    hierarchy_unit,
    list_length,
    list_mean,
)
from firsttry.functions.labels import success_counts, success_rate

KEY_COLUMNS = {
    "student": "student_id",
    "problem": "problem_name",
    "unit": "problem_unit",
    "section": "problem_section",
    "step": "step_name",
    "kc": "kc",
}

# Keys that are also integer-encoded as categorical features.
CATEGORIES = ("student", "problem", "step", "unit", "section")

# Maps each key to its success rate feature column.
RATE_FEATURES = {
    "student": "personal_cfar",
    "problem": "problem_cfar",
    "unit": "unit_cfar",
    "section": "section_cfar",
    "step": "step_cfar",
    "kc": "kc_cfar",
}


def with_hierarchy(steps: DataFrame) -> DataFrame:
    """Add ``problem_unit`` and ``problem_section``."""
    hierarchy_columns = {
        "problem_unit": hierarchy_unit(),
        "problem_section": hierarchy_section(),
    }
    return steps.withColumns(hierarchy_columns)


def with_parsed_fields(steps: DataFrame) -> DataFrame:
    """Add the hierarchy columns, ``kc_count`` and ``opportunity_avg``."""
    list_features = {
        "kc_count": list_length("kc"),
        "opportunity_avg": list_mean("opportunity"),
    }
    return with_hierarchy(steps).withColumns(list_features)


def unpivot_keys(
    steps: DataFrame, keep: Sequence[str], keys: Sequence[str] = tuple(KEY_COLUMNS)
) -> DataFrame:
    """Unpivot to one ``key_name, key_value`` row per step and key, to group all keys at once."""
    structs_sql = ", ".join(
        f"struct('{k}' AS key_name, {KEY_COLUMNS[k]} AS key_value)" for k in keys
    )
    return with_hierarchy(steps).selectExpr(f"inline(array({structs_sql}))", *keep)


def compute_success_rates(steps: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and unsmoothed ``cfar`` per ``key_name, key_value``."""
    counts = (
        unpivot_keys(steps, ["cfa"])
        .groupBy("key_name", "key_value")
        .agg(*success_counts())
    )
    return counts.select("*", success_rate())
