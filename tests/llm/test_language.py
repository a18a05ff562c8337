"""Tests for language identification on held-out and mixed documents in synthetic languages."""

import pytest

from firsttry.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    collect_by_doc_id,
    make_corpus,
    generate_text,
    with_colliding_columns,
)

LANGUAGES = list(SYLLABLES)
UNSEEN_LANGUAGE_TEXT = "Это совсем другой язык, которого модель никогда не видела"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(80, i, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(30)
    ]
    invalid_rows = [
        (None, None, "north"),
        (31, "123", "digits"),
        (32, UNSEEN_LANGUAGE_TEXT, None),
    ]
    return fit_language_model(make_corpus(spark, rows + invalid_rows, "lang string"))


def test_identifies_language_of_held_out_monolingual_texts(spark, model):
    docs = make_corpus(
        spark,
        [(i, generate_text(1 + i % 40, i, LANGUAGES[i % 3])) for i in range(100, 400)],
    )
    assert model.languages == tuple(sorted(LANGUAGES))
    for row in identify_languages(docs, model).collect():
        assert (row.lang_pred, row.score) == (LANGUAGES[row.doc_id % 3], 1.0)
        assert list(map(tuple, row.languages)) == [(row.lang_pred, 1.0)]


@pytest.mark.parametrize(
    ("n_words", "expected"),
    [
        ((70, 30, 0), {"north": 0.7, "south": 0.3}),
        ((40, 60, 100), {"east": 0.5, "south": 0.3, "north": 0.2}),
        ((200, 1, 0), {"north": 1.0}),
        ((100_000, 0, 150_000), {"east": 0.6, "north": 0.4}),
    ],
    ids=["two", "three", "a loan word", "very long"],
)
def test_recovers_languages_and_proportions_of_mixed_text(
    spark, model, n_words, expected
):
    text = " ".join(
        generate_text(n, 7, language)
        for n, language in zip(n_words, LANGUAGES, strict=True)
    )
    row = identify_languages(make_corpus(spark, [(1, text)]), model).first()
    assert [entry.lang for entry in row.languages] == list(expected)
    assert dict(row.languages) == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(("n_learned", "n_mixed"), [(4, 4), (12, 7), (12, 1)])
def test_detects_any_number_of_languages_mixed_with_unknown_script(
    spark, n_learned, n_mixed
):
    def generate_script_text(script_index, seed):
        char_map = {
            ord("a") + offset: 0x4E00 + 26 * script_index + offset
            for offset in range(26)
        }
        return generate_text(100, seed).translate(char_map)

    rows = [
        (i, generate_script_text(i % n_learned, i), f"l{i % n_learned}")
        for i in range(5 * n_learned)
    ]
    model = fit_language_model(make_corpus(spark, rows, "lang string"))
    text = " ".join(
        [
            *(generate_script_text(i, 99) for i in range(n_mixed)),
            *[UNSEEN_LANGUAGE_TEXT] * 5,
        ]
    )
    docs = make_corpus(spark, [(1, text), (2, generate_script_text(0, 98))]).coalesce(1)
    predictions = collect_by_doc_id(identify_languages(docs, model))
    n_words = len(text.split())
    expected = {f"l{i}": 100 / n_words for i in range(n_mixed)}
    assert dict(predictions[1].languages) == pytest.approx(expected, abs=0.005)
    assert predictions[1].unknown_share == pytest.approx(
        1 - sum(expected.values()), abs=0.005
    )
    assert dict(predictions[2].languages) == {"l0": 1.0}


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\u0301", UNSEEN_LANGUAGE_TEXT]
    rows = collect_by_doc_id(
        identify_languages(make_corpus(spark, enumerate(texts)), model)
    )
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert rows[doc_id].lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= rows[doc_id].score <= has_letter


def test_filter_keeps_mixed_and_duplicate_rows_and_drops_unknown_script(spark, model):
    mixed_text = " ".join(generate_text(30, 1, language) for language in LANGUAGES)
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (None, generate_text(9, 2)),
        (2, UNSEEN_LANGUAGE_TEXT),
        (3, None),
        (4, "42"),
    ]
    docs = with_colliding_columns(
        make_corpus(spark, [(*row, "mine") for row in rows], "score string")
    )
    filtered = filter_known_languages(docs, model)
    assert filtered.columns == docs.columns
    assert sorted(
        row.doc_id or 0 for row in filtered.filter("score = 'mine'").collect()
    ) == [0, 1, 1]
    assert_columns_preserved(filtered)


def test_empty_tables(spark, model):
    untrained = fit_language_model(make_corpus(spark, [], "lang string"))
    assert (
        identify_languages(make_corpus(spark, [(1, "text")]), untrained)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
