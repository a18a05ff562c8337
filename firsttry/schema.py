"""Schemas for the step log, its feed, its raw files and the feature tables."""

from typing import NamedTuple


class StepField(NamedTuple):
    name: str
    header: str
    type: str


# Step log columns in file order, with their TSV header names.
STEP_FIELDS = (
    StepField("row_id", "Row", "bigint"),
    StepField("student_id", "Anon Student Id", "string"),
    StepField("problem_hierarchy", "Problem Hierarchy", "string"),
    StepField("problem_name", "Problem Name", "string"),
    StepField("problem_view", "Problem View", "int"),
    StepField("step_name", "Step Name", "string"),
    StepField("step_start_time", "Step Start Time", "timestamp_ntz"),
    StepField("first_transaction_time", "First Transaction Time", "timestamp_ntz"),
    StepField("correct_transaction_time", "Correct Transaction Time", "timestamp_ntz"),
    StepField("step_end_time", "Step End Time", "timestamp_ntz"),
    StepField("step_duration", "Step Duration (sec)", "double"),
    StepField("correct_step_duration", "Correct Step Duration (sec)", "double"),
    StepField("error_step_duration", "Error Step Duration (sec)", "double"),
    StepField("cfa", "Correct First Attempt", "int"),
    StepField("incorrects", "Incorrects", "int"),
    StepField("hints", "Hints", "int"),
    StepField("corrects", "Corrects", "int"),
    StepField("kc", "KC(Default)", "string"),
    StepField("opportunity", "Opportunity(Default)", "string"),
)

STEP_COLUMNS = tuple(field.name for field in STEP_FIELDS)
LABEL_INDEX = STEP_COLUMNS.index("cfa")
STEP_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in STEP_FIELDS)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {STEP_SCHEMA}"
LINE_SCHEMA = "file_name string, line string"

# Maps each timestamp column to the optional column that preserves its raw text from the source file.
TIME_TEXT_COLUMNS = {
    f.name: f"{f.name}_text" for f in STEP_FIELDS if f.type == "timestamp_ntz"
}

# In a completed log the label can be a prediction, so it is a double.
COMPLETED_SCHEMA = STEP_SCHEMA.replace("cfa int", "cfa double")

# Numeric measure columns. Excludes row_id, which is an identifier.
MEASURES = tuple(field.name for field in STEP_FIELDS if field.type in ("int", "double"))

# Columns known only after a step completes. They are empty in test logs and not used by features.
OUTCOME_COLUMNS = (
    "step_start_time",
    "first_transaction_time",
    "correct_transaction_time",
    "step_end_time",
    "step_duration",
    "correct_step_duration",
    "error_step_duration",
    "incorrects",
    "hints",
    "corrects",
)

# Natural key: rows that match on these columns are treated as the same attempt.
STEP_KEY = ("student_id", "problem_name", "step_name", "problem_view", "step_duration")

# Input columns for feature engineering, and the full set of columns read during model training.
FEATURE_INPUTS = (
    "student_id",
    "problem_hierarchy",
    "problem_name",
    "problem_view",
    "step_name",
    "kc",
    "opportunity",
)
MODEL_COLUMNS = ("row_id", *FEATURE_INPUTS, "cfa")

# Model features and their types, in feature table column order.
FEATURE_TYPES = {
    "student_code": "bigint",
    "problem_code": "bigint",
    "problem_view": "int",
    "step_code": "bigint",
    "unit_code": "bigint",
    "section_code": "bigint",
    "opportunity_avg": "double",
    "kc_count": "int",
    "personal_cfac": "double",
    "personal_cfar": "double",
    "problem_cfar": "double",
    "unit_cfar": "double",
    "section_cfar": "double",
    "step_cfar": "double",
    "kc_cfar": "double",
}
FEATURES = tuple(FEATURE_TYPES)
FEATURE_SCHEMA = ", ".join(
    [
        "row_id bigint",
        *(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items()),
        "cfa int",
    ]
)
