"""Test the Chosen Path similarity join against a brute-force comparison of all document pairs."""

import random
import re

import pytest

from firsttry.llm.chosen_paths import ChosenPaths
from firsttry.llm.components import find_connected_components
from firsttry.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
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


def brute_force_classes(texts, threshold=0.8):
    """Return expected ``(doc_id, class_id, n_links)`` rows. Each text needs at least five words."""
    tokenized_texts = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized_texts
    ]
    adjacency = [
        [j for j, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold]
        for a in shingle_sets
    ]
    class_ids = list(range(len(texts)))
    while class_ids != (
        propagated_ids := [
            min(class_ids[j] for j in neighbors) for neighbors in adjacency
        ]
    ):
        class_ids = propagated_ids
    return [(i, class_ids[i], len(adjacency[i]) - 1) for i in range(len(texts))]


def get_similarity_classes(docs_df, chosen_paths=ChosenPaths()):
    return cluster_near_duplicates(docs_df, chosen_paths).select(
        "doc_id", "class_id", "n_links"
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base_text = generate_text(150, 1)
    boilerplate = generate_text(45, 2)
    near_duplicates = [
        replace_words(base_text, rng.sample(range(150), 1 + i % 4)) for i in range(90)
    ]
    chain = [
        replace_words(generate_text(100, 3), range(2, 2 + 6 * i, 6)) for i in range(15)
    ]
    pairs = [
        replace_words(generate_text(44 + i // 2, 9 + i // 2), [20] * (i % 2))
        for i in range(40)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(40, 100 + i)}" for i in range(120)
    ]
    all_texts = [
        *near_duplicates,
        *chain,
        *pairs,
        *boilerplate_texts,
        *[base_text] * 100,
        base_text.upper(),
    ]
    return rng.sample(all_texts, len(all_texts))


def test_links_and_classes_match_brute_force(spark, texts):
    assert_rows(
        get_similarity_classes(make_corpus(spark, enumerate(texts))),
        brute_force_classes(texts),
    )


def test_small_bucket_size_does_not_drop_or_duplicate_links(spark, texts):
    result_df = get_similarity_classes(
        make_corpus(spark, enumerate(texts)), ChosenPaths(bucket_size=16)
    )
    assert_rows(result_df, brute_force_classes(texts))


def test_custom_threshold_with_shuffle_joins(spark, texts, no_broadcast):
    result_df = get_similarity_classes(
        make_corpus(spark, enumerate(texts[:150])), ChosenPaths(threshold=0.45)
    )
    assert_rows(result_df, brute_force_classes(texts[:150], threshold=0.45))


def test_meets_low_recall_target_at_similarity_threshold(spark):
    # Changing one of 49 words leaves 40 of 50 shingles shared, a Jaccard similarity of 0.8.
    texts = [
        replace_words(generate_text(49, i // 2), [20] * (i % 2)) for i in range(1200)
    ]
    result_df = get_similarity_classes(
        make_corpus(spark, enumerate(texts)), ChosenPaths(recall=0.5)
    )
    assert 0.5 < result_df.filter("n_links = 1").count() / 1200 < 0.98


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(200_000, 5)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (22, "One!"),
        (None, "one"),
    ]
    rows += [(30, "twice"), (30, "twice"), (30, "same id")]
    rows += [(41, long_text), (40, replace_words(long_text, [7]))]
    docs_df = with_colliding_columns(make_corpus(spark, rows))
    linked_rows = [
        (1, 1, 1),
        (21, 1, 1),
        (6, 6, 2),
        (22, 6, 2),
        (None, 6, 2),
        (30, 30, 1),
        (30, 30, 1),
    ]
    singleton_rows = [(i, i, 0) for i in (0, 2, 3, 4, 5, 7, 8, 20, 30)]
    assert_rows(
        get_similarity_classes(docs_df),
        [*linked_rows, *singleton_rows, (40, 40, 1), (41, 40, 1)],
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        *range(9),
        20,
        30,
        30,
        40,
    ]
    assert_columns_preserved(deduped_df)


def test_handles_empty_corpus(spark):
    assert get_similarity_classes(make_corpus(spark, [])).isEmpty()


def test_connected_components_map_chain_and_star_nodes_to_min_id(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (999, 500),
    ]
    expected = [(i, 0) for i in range(1, 200)] + [
        (i, 500) for i in (*range(501, 600), 999)
    ]
    assert_rows(
        find_connected_components(create_small_df(spark, edges, "a long, b long")),
        expected,
    )
