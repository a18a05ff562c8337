"""Tests for PII detection against reference regexes. All identifiers are synthetic."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firsttry.llm.personal_data import (
    PII_PREFILTER_PATTERN,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    make_corpus,
    with_colliding_columns,
)

FRAGMENTS = [
    *"a@._-+ (0é２о\u200b",
    "b.c",
    "1.2",
    "255",
    "256",
    "4111",
    "1111",
    "4111111111111111",
]
FRAGMENTS += [" at ", " AT ", " dot ", "[at]", "(.)", "five ", "plus ", "mail.org"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def is_card_number(digits):
    luhn_digits = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
    )
    return 15 < len(digits) < 20 and sum(map(int, luhn_digits)) % 10 == 0


def find_reference_spans(text):
    def extract_digits(match):
        return re.sub(r"[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 7 < len(extract_digits(m)) < 16,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(TEXTS)
def test_literal_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if span[3]] == find_reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
    assert (
        not spans
        or pc.match_substring_regex(pa.scalar(text), PII_PREFILTER_PATTERN).as_py()
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.org"),
        ("email", "jane.77 at example.org"),
        ("email", "jаnе＠ехаmрlе.оrg"),
        ("email", "jane\u200b@\u200bexample.org"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four triple one 1111 1l11 ①①①①"),
        ("phone", "plus four four two oh seven nine four six zero nine five eight"),
        ("phone", "two oh two five five five oh one four three"),
        ("phone", "(202) 555-0143"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, disguised):
    text = f"😀 ﬁrst… one [dot] thing: {disguised}; thanks"
    assert [(k, text[start:end]) for k, start, end, _ in find_spans(text)] == [
        (kind, disguised)
    ]
    assert pc.match_substring_regex(pa.scalar(disguised), PII_PREFILTER_PATTERN).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org",
        "One or two, at five",
        "Order 2025550143… is late",
        "1.2.3.256",
    ],
)
def test_text_without_pii_has_no_spans(text):
    assert find_spans(text) == []


def test_long_character_runs_and_edge_case_rows(spark):
    long_runs = ["a" * 10**6 + " @", "1" * 10**6, "+1" + " " * 10**6]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_runs), (None, ""), (None, "")]
    rows += [(-1, "1." * 10**5), (-2, "0" * 9000 + ".1.1.1")]
    result = find_personal_data(with_colliding_columns(make_corpus(spark, rows)))
    n_spans = {
        doc_id: len(row.spans)
        for doc_id, row in collect_by_doc_id(result).items()
        if row.spans
    }
    assert n_spans == {-1: 25_000, -2: 1} and result.count() == len(rows)
    assert_columns_preserved(result)
    assert find_personal_data(make_corpus(spark, [])).isEmpty()


def test_overlapping_spans_are_masked_once(spark):
    texts = ["Mail jоhn@example.org or call +44 20 7946 0958.", None, "Nothing here."]
    masked = collect_by_doc_id(mask_personal_data(make_corpus(spark, enumerate(texts))))
    assert [masked[i].text for i in range(3)] == [
        "Mail <email> or call <phone>.",
        *texts[1:],
    ]
