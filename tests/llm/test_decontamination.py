"""Test benchmark decontamination against a brute-force comparison of all n-gram pairs."""

import random
import re
from itertools import combinations

import pytest

from firsttry.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    flag_contaminated,
)
from firsttry.operators.reshape import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
    replace_words,
    with_colliding_columns,
)


def make_benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def get_matched_item_ids(spark, texts, items):
    flagged_df = flag_contaminated(
        make_corpus(spark, enumerate(texts)), make_benchmark(spark, items)
    )
    return [row.item_id for row in flagged_df.sort("doc_id").collect()]


def has_ngram_overlap(text, item):
    doc_tokens = re.findall(r"\w+", text.lower())
    item_tokens = re.findall(r"\w+", item.lower())
    return any(
        sum(
            a != b
            for a, b in zip(
                doc_tokens[i : i + 13], item_tokens[j : j + 13], strict=True
            )
        )
        <= 2
        for i in range(len(doc_tokens) - 12)
        for j in range(len(item_tokens) - 12)
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    item = generate_text(13, seed=0)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [replace_words(item, positions) for positions in substitutions]
    assert get_matched_item_ids(spark, texts, [item]) == [
        0 if len(s) == 2 else None for s in substitutions
    ]


def test_shuffle_joins_match_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    items = [generate_text(14 + 5 * i, i) for i in range(5)]
    texts = []
    for seed in range(100, 250):
        passage = rng.choice(items).split()[rng.randrange(5) :][: rng.randrange(9, 25)]
        edited = replace_words(
            " ".join(passage), rng.sample(range(20), rng.randrange(6))
        )
        texts.append(
            f"{generate_text(seed % 9, seed)}\n{edited.upper()}; {generate_text(seed % 4, -seed)}"
        )
    expected = [
        next((i for i, item in enumerate(items) if has_ngram_overlap(t, item)), None)
        for t in texts
    ]
    assert 30 < expected.count(None) < 120
    assert get_matched_item_ids(spark, texts, items) == expected


def test_short_item_requires_full_exact_match(spark):
    short_item = generate_text(9, seed=1)
    too_short_item = generate_text(4, seed=2)
    texts = [
        short_item,
        f"so {short_item} ends",
        replace_words(short_item, [8]),
        short_item.rpartition(" ")[0],
        too_short_item,
    ]
    assert get_matched_item_ids(
        spark, texts, [None, "", too_short_item, short_item, short_item]
    ) == [3, 3, None, None, None]


def test_filters_edge_case_rows_by_text_regardless_of_doc_id(spark):
    item = generate_text(20, seed=3)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, "fine"),
        (50, "fine"),
    ]
    contaminated_rows = [
        (None, item),
        (50, item),
        (51, item),
        (51, item),
        (52, f"{generate_text(200_000, 4)} {item}"),
    ]
    docs_df = with_colliding_columns(make_corpus(spark, clean_rows + contaminated_rows))
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [item]))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert get_matched_item_ids(spark, [generate_text(20, 1)], []) == [None]
    assert get_matched_item_ids(spark, [], [generate_text(20, 1)]) == []


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="No mask avoids"):
        SeedFamily(masks=["1111111"])
