"""Test the pipeline on synthetic cases and every corpus query on the sample tables."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firsttry.llm import queries
from firsttry.llm.token_files import read_token_files
from firsttry.operators.reshape import create_small_df
from firsttry.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_corpus,
    generate_text,
    replace_words,
    with_colliding_columns,
)

COLUMNS = "lang string, source string"
BENCHMARK_ITEM = generate_text(30, seed=999)
SCORE_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    "token_file_round_trip": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "toxicity_scores": SCORE_SCHEMA,
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string",
    "quality_scores": SCORE_SCHEMA,
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "nearest_embeddings": "query_id bigint, rank int, vec_id bigint, score double",
    "benchmark_contamination": "doc_id bigint, contaminated boolean",
    "near_duplicate_classes": "doc_id bigint, class_id bigint, n_links bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "balanced_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_expected_rows(spark, data_dir):
    clean_rows = [(i, generate_text(100, i), "north", "abc"[i % 3]) for i in range(90)]
    clean_rows += [
        (None, generate_text(100, 90), None, "a"),
        (91, generate_text(2000, 91), "north", None),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (100, None, "north", "a"),
            (101, "", None, "a"),
            (102, "42", "north", "b"),
        ],
        "jaccard_join": [
            clean_rows[0],
            (103, replace_words(clean_rows[1][1], [50]), "north", "c"),
        ],
        "decontamination": [
            (
                104,
                f"{generate_text(50, 104)} {replace_words(BENCHMARK_ITEM, [9, 20])}",
                "north",
                "a",
            )
        ],
    }
    rows = [
        *clean_rows,
        *(row for stage_rows in bad_rows_by_stage.values() for row in stage_rows),
    ]
    docs_df = with_colliding_columns(make_corpus(spark, rows, COLUMNS))
    stages = dict(corpus_pipeline.STAGES)
    columns = docs_df.columns
    for name, bad_rows in bad_rows_by_stage.items():
        docs_df = materialize(stages[name](spark, docs_df, data_dir))
        for row in bad_rows:
            rows.remove(row)
        assert_rows(docs_df.select("doc_id", "text", "lang", "source"), rows)

    mixed_df = materialize(stages["source_mixing"](spark, docs_df, data_dir))
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert mixed_df.columns == columns and counts == {"a": 43, "b": 17, "c": 9, None: 2}

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    sorted_rows = mixed_df.sort("doc_id").collect()
    token_ids = [
        np.array([*tokenizer.encode(row.text).ids, 2], "<u4") for row in sorted_rows
    ]
    rows_with_offsets = zip(
        sorted_rows, accumulate(map(len, token_ids), initial=0), token_ids
    )
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in rows_with_offsets
    ]
    assert_rows(stages["token_output"](spark, mixed_df, data_dir), expected)


@pytest.mark.parametrize("n_words", [0, 200_000], ids=["no document", "one very long"])
def test_pipeline_handles_extreme_input_sizes(spark, data_dir, n_words):
    rows = [(7, generate_text(n_words, 1), "north", None)] if n_words else []
    make_corpus(spark, rows, COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/tokens"])
    result_df = read_token_files(spark, f"{data_dir}/tokens")
    assert_rows(result_df.select("doc_id", "start"), [(7, 0)] * len(rows))


@pytest.fixture(scope="module")
def results(side_by_side, spark, sample_dir):
    def run_query(name):
        return materialize(getattr(queries, name)(spark, sample_dir))

    return side_by_side(test_a_query_covers_its_whole_table, ["name"], run_query)


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_a_query_covers_its_whole_table(spark, sample_dir, results, name):
    result_df = results[(name,)].result()
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[name])
    if name == "nearest_embeddings":
        query_vectors_df = queries.read_table(spark, sample_dir, "embeddings").filter(
            "vec_id % 100 = 0"
        )
        assert_rows(
            result_df.groupBy("query_id").count(),
            query_vectors_df.selectExpr("vec_id", "10").collect(),
        )
    else:
        docs_df = queries.read_table(spark, sample_dir, "documents")
        assert_rows(result_df.select("doc_id"), docs_df.select("doc_id").collect())


@pytest.mark.parametrize(
    ("query", "held_out"),
    [
        ("toxicity_scores", "% 4 = 2"),
        ("quality_scores", "% 5 = 0"),
        ("document_languages", "% 3 = 1"),
    ],
)
def test_held_out_labels_do_not_affect_results(
    spark, sample_dir, tmp_path, query, held_out
):
    overrides = {
        "documents": {"lang": "'xx'"},
        "labels": {"toxic": "1", "quality": "1 - quality"},
    }
    for name, columns in overrides.items():
        override_exprs = (
            f"if(crc32(string(doc_id)) {held_out}, {wrong_label}, {column}) AS {column}"
            for column, wrong_label in columns.items()
        )
        df = queries.read_table(spark, sample_dir, name)
        df.selectExpr(
            f"* EXCEPT ({', '.join(columns)})", *override_exprs
        ).write.parquet(str(tmp_path / f"{name}.parquet"))
    before_df, after_df = (
        getattr(queries, query)(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert_rows(after_df, before_df.collect(), tolerance=1e-6)


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        ("toxicity_scores", "labels", "predicted = toxic", 0.97),
        ("quality_scores", "labels", "predicted = quality", 0.99),
        ("document_languages", "documents", "lang_pred = lang", 0.99),
    ],
)
def test_accuracy_on_held_out_sample_documents(spark, query, table, is_right, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = getattr(queries, query)(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(queries.read_table(spark, data_dir, table), "doc_id")
    assert labelled_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least
