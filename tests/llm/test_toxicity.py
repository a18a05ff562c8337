"""Tests for the toxicity grammar on single sentences and the learned lexicon on held-out documents.

All insults and threats in this module are synthetic test data.
"""

import random
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firsttry.llm import toxicity
from firsttry.llm.grammar import ATTACK, SYMBOLS, Transducer
from firsttry.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from firsttry.operators.reshape import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    replace_words,
    with_colliding_columns,
)

TOXIC_TEXTS = [
    "What an idiot.",
    "You are trash!",
    "I will hurt you.",
    "I'll KILL you",
    "It is not late. You are an idiot.",
    "No, you idiot.",
    "She said hello but you are a moron.",
]
NON_TOXIC_TEXTS = [
    "Take out the trash.",
    "You are not an idiot.",
    "You aren't stupid.",
    "I will never hurt you.",
    "Kill the process if it hangs.",
    "Smoking can hurt you.",
    "The caller said you are an idiot.",
    'The note read "I will hurt you" in red ink.',
]
LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, texts):
    return collect_by_doc_id(
        score_toxicity(make_corpus(spark, enumerate(texts)), ToxicityModel.untrained())
    )


def random_words(n_words):
    rng = random.Random(n_words)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words)]


def fit_toxicity_model(spark, toxic, clean):
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))]
    return fit_toxicity(
        make_corpus(spark, enumerate(toxic + clean)),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_score_depends_on_clause_context_not_keywords(spark):
    rows = score_texts(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS).values()
    assert sorted(row.text for row in rows if row.score >= 0.3) == sorted(TOXIC_TEXTS)


def test_targeted_and_repeated_insults_score_higher_and_report_clause_spans(spark):
    texts = [
        "An idiot.",
        "😀 Fine. So you are an idiot, truly.",
        "You idiot. You moron.",
    ]
    rows = score_texts(spark, texts)
    assert rows[0].score < rows[1].score < rows[2].score < 1
    assert [texts[1][c.start : c.end] for c in rows[1].clauses] == [
        "So you are an idiot"
    ]


@given(st.lists(st.sampled_from(SYMBOLS), min_size=1))
def test_transducer_composition_matches_sequential_application(symbols):
    def shift(state, symbol):
        return (state + symbol) % 3, (symbol + state) % len(SYMBOLS), 1.0 + state

    def delay(state, symbol):
        return symbol, state, 1 / (1 + symbol)

    expected, shift_state, delay_state = [], 0, 0
    for symbol in symbols:
        shift_state, intermediate, shift_weight = shift(shift_state, symbol)
        delay_state, output, delay_weight = delay(delay_state, intermediate)
        expected.append(shift_weight * delay_weight * (output == ATTACK))
    composed = Transducer.of(0, shift).then(Transducer.of(0, delay))
    assert composed.attack_weights(symbols) == pytest.approx(expected)


def test_learns_insults_and_stems_from_labels_in_new_language(spark):
    def make_text(doc_id):
        words = generate_text(60, doc_id).split(" ")
        for position in (
            random.Random(doc_id).sample(range(60), 2) if doc_id % 5 == 0 else []
        ):
            words[position] = f"grubb{doc_id}x{position}"
        return " ".join(words)

    # Duplicates of one toxic text must not cause its other words to be learned as insults.
    rows = [(i, make_text(i)) for i in range(600)] + [
        (-i, make_text(0)) for i in range(1, 50)
    ]
    labels = [(i, int(i % 5 == 0 or i < 0)) for i in range(-49, 400)]
    labels += [(None, 1), (401, None), (402, 0), (402, 1), (9999, 1)]
    docs = make_corpus(spark, rows)
    model = fit_toxicity(
        docs, create_small_df(spark, labels, LABEL_SCHEMA), max_labelled=350
    )
    held_out = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert [row.score >= 0.3 for row in held_out] == [
        row.doc_id % 5 == 0 for row in held_out
    ]


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    long_text = " ".join([*random_words(1200), "idiot"])
    near_duplicates = [replace_words(long_text, {position}) for position in range(300)]
    toxic = [f"{generate_text(40, i)} grubble" for i in range(40)]
    clean = [generate_text(40, i) for i in range(100, 500)]
    model = fit_toxicity_model(spark, toxic + near_duplicates, clean)
    rows = collect_by_doc_id(
        score_toxicity(
            make_corpus(spark, enumerate(["A grubble.", long_text[:500]])), model
        )
    )
    assert rows[0].score >= 0.3 and not rows[1].clauses
    baseline_model = fit_toxicity_model(spark, [*toxic, long_text], clean)
    assert model.terms.tolist() == baseline_model.terms.tolist()
    assert model.strengths == pytest.approx(baseline_model.strengths)


def test_fits_all_toxic_terms_without_vocabulary_limit(spark):
    insults = random_words(1100)
    toxic = [f"{insult} {variant}" for insult in insults for variant in range(4)]
    model = fit_toxicity_model(
        spark, toxic, [f"{i} {i % 4}" for i in range(3 * len(toxic))]
    )
    assert len(model.terms) > 6000
    assert (
        score_toxicity(make_corpus(spark, enumerate(insults)), model)
        .filter("score < 0.3")
        .isEmpty()
    )


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    rows = [(i, TOXIC_TEXTS[i % 7], int(i % 3 > 0), 1 / (1 + i % 2)) for i in range(60)]
    examples = make_corpus(spark, rows, "label int, share double")
    # Each distributed EM step runs a Spark job, and a few steps are enough to expose a mismatch.
    monkeypatch.setattr(toxicity, "EM_STEPS", 3)
    in_memory = toxicity._fit_strengths(ToxicityModel.untrained(), examples, 45, 30)
    monkeypatch.setattr(toxicity, "USES_IN_MEMORY", 0)
    distributed = toxicity._fit_strengths(ToxicityModel.untrained(), examples, 45, 30)
    assert distributed.strengths == pytest.approx(in_memory.strengths)
    assert distributed.base_hazard == pytest.approx(in_memory.base_hazard)


def test_edge_case_rows_get_base_score_and_long_text_is_not_truncated(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (99, generate_text(250_000, 1) + " You moron"),
    ]
    docs = with_colliding_columns(make_corpus(spark, rows))
    result = score_toxicity(
        docs, fit_toxicity(docs, create_small_df(spark, [(0, 0)], LABEL_SCHEMA))
    )
    assert [row.doc_id for row in result.collect() if not 0 < row.score < 0.02] == [99]
    assert result.count() == len(rows)
    assert_columns_preserved(result)


def test_fit_handles_texts_without_words_and_empty_corpus(spark):
    labels = create_small_df(spark, [(0, 1), (3, 0), (4, 0)], LABEL_SCHEMA)
    for rows in (list(enumerate(EDGE_CASE_TEXTS)), []):
        docs = make_corpus(spark, rows)
        assert len(score_toxicity(docs, fit_toxicity(docs, labels)).collect()) == len(
            rows
        )
