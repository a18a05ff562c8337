"""Test the feature encoder on a small log with hand-computed expected values."""

import pytest

from firsttry.features.encoder import FeatureEncoder
from firsttry.schema import FEATURES
from firsttry.sources.outputs import OutputFolder
from tests.comparing import assert_rows
from tests.made_up import make_step, make_steps_df

COLUMNS = (
    "student_id problem_hierarchy problem_name step_name cfa kc opportunity".split()
)
TRAIN = [
    ("a", "U1, S1", "P1", "x", 1, "k1", "1"),
    ("a", "U1, S1", "P1", "y", 1, "k1~~k2", "2~~1"),
    ("a", "U1, S2", "P2", "x", 0, None, None),
    ("a", "U2, S3", "P3", "z", 1, None, None),
    ("b", "U1, S1", "P1", "x", 0, "k1", "1"),
    ("b", "U1, S2", "P2", "y", 1, "k2~~k1", "1~~2"),
    ("c", "U2, S3", "P3", "x", 0, "k1~~k2", "1~~1"),
    ("c", "U2, S3", "P3", "P1", None, "k1", "2"),
]
TEST = [
    ("a", "U1, S1", "P1", "x", 1, "k1", "3"),
    ("aa", "U9, S9", "P9", "w", None, "k7~~k8~~k9", "1~~2~~4"),
    ("c", "U1, S2", "P2", "y", 0, None, None),
]


def make_step_log(spark, rows, **overrides):
    records = (dict(zip(COLUMNS, row, strict=True)) | overrides for row in rows)
    return make_steps_df(
        spark, [make_step(i, problem_view=1, **row) for i, row in enumerate(records)]
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return FeatureEncoder.fit(make_step_log(spark, TRAIN), make_step_log(spark, TEST))


def test_label_statistics_and_fallbacks(spark, encoder):
    statistic_columns = FEATURES[FEATURES.index("opportunity_avg") :]
    expected = [
        # The unlabelled train row counts towards the denominator of k1.
        (3.0, 1, 3.0, 3 / 4, 2 / 3, 3 / 5, 2 / 3, 1 / 4, 1 / 3),
        # Every key is unseen and falls back to the mean over keys, not the global rate of 1/2.
        (7 / 3, 3, 4 / 3, 5 / 12, 1 / 2, 7 / 15, 1 / 2, 9 / 16, 7 / 12),
        # A known student with no correct attempts gets 0, and a null skill list is a separate key.
        (0.0, 0, 0.0, 0.0, 1 / 2, 3 / 5, 1 / 2, 1.0, 1 / 2),
    ]
    assert_rows(
        encoder.transform(make_step_log(spark, TEST)).select(*statistic_columns),
        expected,
    )


def test_codes_cover_train_and_test_in_sorted_order(encoder):
    students_df = (
        encoder.vocabularies().filter("category = 'student'").select("value", "code")
    )
    assert_rows(students_df, [("a", 0), ("aa", 1), ("b", 2), ("c", 3)])


def test_out_of_vocabulary_value_gets_next_code(spark):
    features_df = FeatureEncoder.fit(make_step_log(spark, TRAIN)).transform(
        make_step_log(spark, TEST)
    )
    assert_rows(features_df.select("row_id", "student_code"), [(0, 0), (1, 3), (2, 2)])


def test_features_do_not_leak_test_labels_or_outcomes(spark, encoder):
    modified_df = make_step_log(spark, TEST, cfa=1, hints=9, step_duration=5.0)
    features_df = FeatureEncoder.fit(
        make_step_log(spark, TRAIN), modified_df
    ).transform(modified_df, keep=["row_id"])
    assert_rows(
        features_df,
        encoder.transform(make_step_log(spark, TEST), keep=["row_id"]).collect(),
    )


def test_save_load_round_trip_preserves_features(spark, encoder, tmp_path):
    with OutputFolder(spark, str(tmp_path)).new_version() as version:
        encoder.save(version)
    test_df = make_step_log(spark, TEST)
    assert_rows(
        FeatureEncoder.load(version).transform(test_df),
        encoder.transform(test_df).collect(),
        0,
    )
