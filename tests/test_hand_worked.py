"""Test reports on a small log against hand-computed results.

The log is synthetic. It contains a duplicate row, null keys, malformed lines and two tied medians.
"""

from datetime import datetime
from math import nan, sqrt

import pytest

from firsttry.features.keys import KEY_COLUMNS
from firsttry.operators.jumps import JUMP_THRESHOLD
from firsttry.queries.index import QUERIES
from firsttry.reports.profile import MEASURE_BINS
from firsttry.schema import STEP_KEY
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import HEADER, raw_line, make_step

COLUMNS = (
    "student_id",
    "problem_hierarchy",
    "problem_name",
    "problem_view",
    "step_name",
    "cfa",
)
COLUMNS += ("correct_step_duration", "kc", "opportunity")
NOON = datetime(2024, 1, 1, 12)
TEN_SECONDS_LATER = datetime(2024, 1, 1, 12, 0, 10)
STEP_TIMES = {"step_start_time": NOON, "step_end_time": TEN_SECONDS_LATER}


def logged(row_id, *values, **extra_columns):
    return make_step(row_id, **dict(zip(COLUMNS, values, strict=True)), **extra_columns)


TRAIN = [
    logged(1, "a", "U, S", "P", 1, "x", 0, None, "k~~j", "1~~1", incorrects=2, hints=1),
    logged(
        2,
        "a",
        "U, S",
        "P",
        2,
        "x",
        1,
        10.0,
        "j~~k",
        "2~~2",
        step_duration=12.0,
        **STEP_TIMES
    ),
    logged(
        2,
        "a",
        "U, S",
        "P",
        2,
        "x",
        1,
        10.0,
        "j~~k",
        "2~~2",
        step_duration=12.0,
        **STEP_TIMES
    ),
    logged(
        3,
        "b",
        "U, T",
        "Q",
        1,
        "y",
        1,
        -20.0,
        "k~~k",
        "1~~1",
        step_duration=11.0,
        **STEP_TIMES
    ),
    logged(4, "b", "U, T", "Q", 1, "y", 0, 40.0, "k", "2"),
    logged(
        5, None, None, "R", None, "x", None, 200.0, None, "3+1", error_step_duration=nan
    ),
]
TEST = [
    logged(1, "c", "V", "P", 1, "x", 2, None, "k", "1~~"),
    logged(2, "c", "U, S", "P", 3, "z", None, None, None, None),
    logged(3, None, "U, S", None, None, "x", None, None, "", ""),
]
RAW_LINES = [
    HEADER,
    "",
    *[raw_line(make_step(1, hints=3, corrects="NaN", step_duration=1.5, kc="7"))] * 2,
]
RAW_LINES += [raw_line(make_step(2, hints=-4, corrects=1, kc="two"))]
RAW_LINES += ["3\tcut short", "4" + "\t" * 19 + "extra"]

EXPECTED = {
    "student_summary": [
        ("a", 3, 1, 2, 2 / 3, 10.0, 2, 1),
        ("b", 2, 1, 1, 0.5, 10.0, 0, 0),
        (None, 1, 1, 0, 0.0, 200.0, 0, 0),
    ],
    "repeat_view_gain": [("P", 1, 0.0, 1.0, 1, 0)],
    "curriculum_rollup": [
        ("all", None, None, None, 6, 2, 3, 0.5),
        ("unit", "U", None, None, 5, 2, 3, 0.6),
        ("unit", None, None, None, 1, 0, 0, 0.0),
        ("section", "U", " S", None, 3, 1, 2, 2 / 3),
        ("section", "U", " T", None, 2, 1, 1, 0.5),
        ("section", None, None, None, 1, 0, 0, 0.0),
        ("problem", "U", " S", "P", 3, 1, 2, 2 / 3),
        ("problem", "U", " T", "Q", 2, 1, 1, 0.5),
        ("problem", None, None, "R", 1, 0, 0, 0.0),
    ],
    "skill_learning_curves": [
        ("k", 1, 3, 2, 2 / 3, -20.0),
        ("k", 2, 3, 2, 2 / 3, 10.0),
        ("j", 1, 1, 0, 0.0, None),
        ("j", 2, 2, 2, 1.0, 10.0),
    ],
    "problem_skill_map": [
        ("P", "k", 3, 2 / 3, False),
        ("P", "j", 3, 2 / 3, False),
        ("Q", "k", 2, 0.5, True),
    ],
    "step_skill_variants": [
        ("P", "x", "k~~j", 1, 1, 2, 1 / 3),
        ("P", "x", "j~~k", 2, 1, 2, 2 / 3),
        ("Q", "y", "k~~k", 1, 1, 2, 0.5),
        ("Q", "y", "k", 1, 1, 2, 0.5),
    ],
    "hardest_problems_per_unit": [
        ("U", 1, "P", 10.0, 3, 2 / 3),
        ("U", 2, "Q", 10.0, 2, 0.5),
        (None, 1, "R", 200.0, 1, 0.0),
    ],
    "unit_duration_profile": [
        ("U", 4, 10.0, sqrt(600), -20.0, 2.5, 10.0, 17.5, 40.0, 2 / 3, 2 / 3),
        (None, 1, 200.0, None, 200.0, 200.0, 200.0, 200.0, 200.0, None, None),
    ],
    "inconsistent_durations": [
        (2, "clock_mismatch", "a", "P"),
        (3, "negative", "b", "Q"),
        (4, "label_mismatch", "b", "Q"),
    ],
    "validate_feature_inputs": [
        ("train", 5, "no_section", None),
        ("train", 5, "bad_opportunity", "3+1"),
        ("train", 5, "no_view", None),
        ("train", 5, "no_label", None),
        ("test", 1, "no_section", "V"),
        ("test", 1, "bad_opportunity", "1~~"),
        ("test", 1, "bad_label", "2"),
        ("test", 3, "no_view", None),
    ],
    "cold_start_defaults": [
        ("personal_cfac", 3, 1.0, 2, 1),
        ("personal_cfar", 3, 7 / 18, 2, 1),
        ("problem_cfar", 3, 7 / 18, 1, 1),
        ("unit_cfar", 2, 0.3, 1, 1),
        ("section_cfar", 3, 7 / 18, 0, 0),
        ("step_cfar", 2, 0.5, 1, 1),
        ("kc_cfar", 5, 0.4, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    lines = [
        {"line_id": index, "file_name": "a.tsv", "line": line}
        for index, line in enumerate(RAW_LINES)
    ]
    tables = {"train_steps": TRAIN, "test_steps": TEST, "train_lines": lines}
    data_dir = made_up.write_data_folder(tmp_path_factory.mktemp("tiny"), tables)
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(run, name):
    assert_rows(run(name), EXPECTED[name])


def test_constants_shared_with_sql_have_expected_values():
    assert STEP_KEY == (
        "student_id",
        "problem_name",
        "step_name",
        "problem_view",
        "step_duration",
    )
    assert JUMP_THRESHOLD == 450
    assert KEY_COLUMNS == {
        "student": "student_id",
        "problem": "problem_name",
        "unit": "problem_unit",
        "section": "problem_section",
        "step": "step_name",
        "kc": "kc",
    }
    assert {
        name: (bins.count, bins.lower, bins.upper)
        for name, bins in MEASURE_BINS.items()
    } == {
        "correct_step_duration": (100, 0, 100),
        "error_step_duration": (200, 0, 200),
        "cfa": (2, 0, 2),
        "problem_view": (15, 0, 22),
        "corrects": (10, 0, 10),
        "incorrects": (10, 0, 10),
        "hints": (10, 0, 10),
    }


def test_feature_profile(run):
    profile_df = run("feature_profile").filter("feature = 'problem_view'")
    expected_train = ("train", "problem_view", 5, 1, 1.4, sqrt(0.3), 1.0, 2.0, 2 / 3)
    assert_rows(
        profile_df,
        [expected_train, ("test", "problem_view", 2, 1, 2.0, sqrt(2), 1.0, 3.0, None)],
    )


def test_leave_one_out_errors(run):
    errors_df = run("leave_one_out_rate_rmse").filter(
        "feature IN ('personal_cfar', 'kc_cfar')"
    )
    assert_rows(
        errors_df, [("personal_cfar", 5, 0, sqrt(3.5 / 5)), ("kc_cfar", 2, 3, 0.0)]
    )


def test_inferred_types(run):
    train_types_df = run("infer_column_types").filter("split = 'train'")
    selected_df = train_types_df.filter("column_position IN (11, 16, 17, 18)")
    expected = [
        (11, 1, 0, 2, 0, "float", True),
        (16, 0, 3, 0, 0, "integer", True),
        (17, 2, 1, 0, 0, "float", True),
        (18, 0, 2, 0, 1, "text", False),
    ]
    assert_rows(selected_df.drop("split", "header"), expected)


def test_text_scan_preserves_all_data_lines(run):
    fields_df = run("raw_fields_as_text").select(
        "row_id", "n_fields", "student_id", "corrects", "kc"
    )
    complete_rows = [
        ("1", 19, None, "NaN", "7"),
        ("1", 19, None, "NaN", "7"),
        ("2", 19, None, "1", "two"),
    ]
    assert_rows(
        fields_df,
        [
            *complete_rows,
            ("3", 2, "cut short", None, None),
            ("4", 20, None, None, None),
        ],
    )


def test_baseline_fills_label_of_incomplete_row(run):
    labels_df = run("fill_labels_by_baseline").select("row_id", "cfa")
    assert_rows(labels_df, [(1, 2.0), (2, 0.6), (3, 0.6)])
