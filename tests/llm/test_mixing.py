"""Tests for source mixing against hand-computed targets and a sort-based reference."""

from collections import Counter
from itertools import accumulate

import pytest

from firsttry.llm import mixing
from firsttry.llm.mixing import Mix, assign_cyclic_weights
from firsttry.operators.reshape import create_small_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_corpus,
    with_colliding_columns,
)


def make_corpus_with_source(spark, rows):
    return make_corpus(spark, rows, "source string")


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot", "hot", "b", "c", None]
    return make_corpus_with_source(
        spark, [(i, "word " * (1 + i * i % 37), sources[i % 5]) for i in range(3000)]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 490, None: 400}
    docs = make_corpus_with_source(
        spark, [(1, "w\t" * size, source) for source, size in sizes.items()]
    )
    weights = assign_cyclic_weights(docs, (5, 4, 1))
    assert_rows(weights, [("B", 5.0), ("a", 4.0), ("é", 1.0), (None, 5.0)])

    # "B" is capped first. "a" exceeds its cap of 300 only after receiving B's excess (267 to 388).
    targets = [("B", 30.0), ("a", 300.0), ("é", 670 / 6), (None, 670 * 5 / 6)]
    assert_rows(Mix.plan(docs, weights).ledger().select("source", "target"), targets)


@pytest.mark.parametrize("bits", [12, 4])
def test_histogram_cutoffs_match_full_sort(docs, monkeypatch, bits):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", bits)
    mix = Mix.plan(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    rows = (
        mix.ledger()
        .join(mix.draws.select("doc_id", "draw"), "doc_id")
        .sort("draw")
        .collect()
    )
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        full_passes, remainder = divmod(
            source_rows[0].target, source_rows[0].source_size
        )
        rows_with_ends = zip(
            source_rows, accumulate(row.size for row in source_rows), strict=True
        )
        expected = [
            full_passes + (end - row.size / 2 <= remainder)
            for row, end in rows_with_ends
        ]
        assert [row.copies for row in source_rows] == expected


def test_smaller_mix_is_subset_of_larger_mix(docs, no_broadcast):
    mix = Mix.plan(docs, assign_cyclic_weights(docs, (5, 2, 1)), budgets=(0.1, 1.5))
    small, large = (
        Counter(r.doc_id for r in mix.take(docs, b).collect()) for b in mix.budgets
    )
    assert small < large and max(large.values()) == 3
    assert large == Counter({row.doc_id: row.copies for row in mix.ledger().collect()})
    (sampled_fraction,) = (
        mix.ledger(0.1).selectExpr("sum(size * copies) / sum(size)").first()
    )
    assert sampled_fraction == pytest.approx(0.1, abs=0.002)
    with pytest.raises(ValueError, match="planned"):
        mix.ledger(0.5)


def test_edge_case_rows(spark):
    rows = [(1, None, "mute"), (2, " \r\n", "mute"), (3, "a b c", "unweighted")]
    rows += [(None, "w " * 100_000, None)] * 2
    docs = with_colliding_columns(make_corpus_with_source(spark, rows))
    weights = [("mute", 9.0), (None, 1.0), ("absent", 4.0), ("unweighted", None)]
    mix = Mix.plan(
        docs,
        create_small_df(spark, weights, "source string, weight double"),
        budgets=[2],
    )
    expected = [(1, 0, 0.0, 0), (2, 0, 0.0, 0), (3, 2, 0.0, 0)]
    expected += [(None, 100_000, 400_004.0, 2)] * 2
    assert_rows(mix.ledger().select("doc_id", "size", "target", "copies"), expected)
    assert mix.take(docs).columns == docs.columns
    assert_columns_preserved(mix.take(docs))


def test_empty_corpus(spark):
    docs = make_corpus_with_source(spark, [])
    assert Mix.plan(docs, assign_cyclic_weights(docs, [1])).take(docs).isEmpty()
