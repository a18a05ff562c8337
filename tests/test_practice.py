"""Test practice features against a hand-computed example."""

from firsttry.features.practice import build_practice_features
from tests.comparing import assert_rows
from tests.made_up import make_step, make_steps_df


def test_features_use_only_prior_labelled_train_steps_of_same_student(
    spark, no_broadcast
):
    train = [
        make_step(1, kc="a~~b", cfa=1),
        make_step(1, kc="a~~b", cfa=1),
        make_step(2, kc="a~~a~~", cfa=0),
        make_step(3, kc="b~~a~~c"),
        make_step(4, kc="c", cfa=1),
        make_step(5, kc="a", cfa=1, student_id="other"),
        make_step(6, kc="~~", cfa=1),
        make_step(7, cfa=0),
    ]
    test = [
        make_step(0, kc="c~~a~~a ", cfa=0),
        make_step(1, kc="c", cfa=1),
        make_step(2),
    ]
    train_features_df, test_features_df = build_practice_features(
        make_steps_df(spark, train), make_steps_df(spark, test)
    )
    assert_rows(
        train_features_df,
        [
            (1, 2, 2, 0, 0, None),
            (2, 1, 0, 1, 0, 1.0),
            (3, 3, 1, 2, 1, 0.5),
            (4, 1, 1, 0, 0, None),
            (5, 1, 1, 0, 0, None),
            (6, 0, 0, 0, 0, None),
            (7, 0, 0, 0, 0, None),
        ],
    )
    assert_rows(
        test_features_df,
        [(0, 3, 1, 2, 1, 0.5), (1, 1, 0, 1, 0, 1.0), (2, 0, 0, 0, 0, None)],
    )
