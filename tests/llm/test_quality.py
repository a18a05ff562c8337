"""Tests for quality ranking on held-out documents and its components on hand-computed cases."""

import numpy as np
import pyarrow as pa
import pytest

from firsttry.llm.quality import Ranker, build_preference_pairs, score_quality
from firsttry.llm.text_statistics import STATISTICS, measure_texts
from firsttry.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ~~ "),
    lambda text: " ".join(word for word in text.split()[:15] for _ in range(6)),
]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ((i, generate_text(40 + i % 90, i)) for i in range(500))
    return make_corpus(
        spark,
        [(i, text if i % 4 else TEXT_CORRUPTIONS[i % 3](text)) for i, text in texts],
    )


@pytest.fixture(scope="module")
def labels(spark):
    invalid_labels = [(None, 1), (301, None), (302, 0), (302, 1), (9999, 0)]
    return create_small_df(
        spark, [(i, int(i % 4 > 0)) for i in range(300)] + invalid_labels, LABEL_SCHEMA
    )


def test_held_out_corrupted_texts_score_below_threshold(docs, labels):
    rows = score_quality(docs, labels, cut_score=0.3).filter("doc_id >= 300").collect()
    assert [row.kept for row in rows] == [row.doc_id % 4 > 0 for row in rows]
    assert all(row.kept == (row.score >= 0.3) for row in rows)


def test_threshold_matches_requested_quantile_of_all_documents(docs, labels):
    n_dropped = score_quality(docs, labels, drop_share=0.6).filter("NOT kept").count()
    assert n_dropped == pytest.approx(300, abs=3)


def test_fit_recovers_true_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, len(STATISTICS)))
    true_weights = np.linspace(-0.6, 0.6, len(STATISTICS))
    first, second = rng.integers(300, size=(2, 20_000))
    first_wins = (
        rng.logistic(size=20_000) < (points[first] - points[second]) @ true_weights
    )
    pairs = pa.table(
        list(np.where(first_wins, [first, second], [second, first])),
        ["winner", "loser"],
    )
    features = pa.table(
        {"doc_id": range(300), **dict(zip(STATISTICS, points.T, strict=True))}
    )
    ranker = Ranker.fit(
        spark.createDataFrame(features), spark.createDataFrame(pairs), ridge=1e-6
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.06)


def test_pairs_scale_linearly_with_labels_and_prefer_positive_examples(spark):
    labels = create_small_df(
        spark, [(i, int(i < 50)) for i in range(1000)], "doc_id long, label int"
    )
    pairs = build_preference_pairs(labels, pairs_per_row=2).collect()
    assert 1000 < len(pairs) <= 2000
    assert all(pair.winner < 50 <= pair.loser for pair in pairs)


@pytest.mark.parametrize("n_good", [1, 300, 500, 850])
def test_every_labelled_row_is_in_a_pair(spark, n_good):
    rows = [(i, int(i < n_good)) for i in range(1000)]
    pairs = build_preference_pairs(
        create_small_df(spark, rows, "doc_id long, label int")
    ).collect()
    assert {pair.winner for pair in pairs} == set(range(n_good))
    assert {pair.loser for pair in pairs} == set(range(n_good, 1000))
    assert len(pairs) == 2 * max(n_good, 1000 - n_good)


def test_unmatched_labels_do_not_affect_scores(spark, docs):
    rows = [(i, int(i % 4 > 0)) for i in range(20)]
    unmatched_rows = [(i, i % 2) for i in range(1000, 3000)]
    baseline, with_unmatched = (
        dict(score_quality(docs, labels_df).select("doc_id", "strength").collect())
        for labels_df in (
            create_small_df(spark, rows + extra, LABEL_SCHEMA)
            for extra in ([], unmatched_rows)
        )
    )
    assert with_unmatched == pytest.approx(baseline, abs=1e-3)
    assert baseline[0] < baseline[1]


def test_text_statistics_match_hand_computed_values():
    stats = measure_texts(pa.array(["", "Go go GO!\ngo go go", "go"]))
    assert not any(values[0] for values in stats.values())
    ratios = {name: float(values[1]) ** 2 for name, values in stats.items()}
    expected = {"upper_share": 3 / 18, "shout_share": 1 / 18, "newline_share": 1 / 18}
    expected |= {
        "stuttered_words": 5 / 6,
        "repeated_triples": 3 / 4,
        "repeated_lines": 1 / 2,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )
    assert stats["stuttered_words"][2] == stats["repeated_words"][2] == 0


@pytest.mark.parametrize(
    "known", [[], [(1, 1)], [(0, 0), (99, 1)]], ids=["none", "one", "both"]
)
def test_scores_all_edge_case_rows(spark, known):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (99, generate_text(250_000, 1)),
    ]
    labels = create_small_df(spark, known, LABEL_SCHEMA)
    scored = score_quality(
        with_colliding_columns(make_corpus(spark, rows)), labels
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    kept_by_id = {row.doc_id: row.kept for row in scored}
    assert (kept_by_id[0], kept_by_id[1], kept_by_id[99]) == (
        len(known) < 2,
        len(known) < 2,
        True,
    )
    assert score_quality(make_corpus(spark, []), labels).isEmpty()
