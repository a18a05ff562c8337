"""Tests for shard assignment, using a full sort as the reference."""

from zlib import crc32

import pytest
from pyspark.sql.functions import col

from firsttry.llm.queries import balanced_shards
from firsttry.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_corpus,
    with_colliding_columns,
)


def assert_balanced_and_contiguous(sharded, n_shards, tolerance):
    rows = sharded.select("shard", "slot", "size").toPandas()
    mean_size = rows["size"].sum() / n_shards
    assert rows.shard.between(0, n_shards - 1).all()
    for shard in range(n_shards):
        shard_rows = rows[rows.shard == shard]
        assert sorted(shard_rows.slot) == list(range(len(shard_rows)))
        assert abs(shard_rows["size"].sum() - mean_size) <= max(
            tolerance * mean_size, rows["size"].max()
        )


@pytest.mark.parametrize(("n_shards", "tolerance"), [(1, 0.01), (7, 0.0), (100, 0.01)])
def test_skewed_keys_produce_sorted_and_balanced_shards(spark, n_shards, tolerance):
    ids = [
        *range(-2000, 2000),
        *(2**power for power in range(12, 63)),
        -(2**63) + 1,
        2**63 - 1,
    ]
    docs = make_corpus(spark, [(i, "é" * (i * i % 53)) for i in ids])
    sharded = assign_shards(docs, n_shards, [col("doc_id")], tolerance=tolerance)
    assert [row.doc_id for row in sharded.sort("shard", "slot").collect()] == sorted(
        ids
    )
    assert_balanced_and_contiguous(sharded, n_shards, tolerance)


def test_heavily_duplicated_text_is_split_across_shards(spark):
    docs = make_corpus(
        spark, [(i, f"text {i}" if i % 3 else "the same") for i in range(9000)]
    )
    sharded = assign_shards(docs, 24)
    assert_balanced_and_contiguous(sharded, 24, 0.01)
    assert_rows(assign_shards(docs.repartition(5), 24), sharded.collect())


def test_query_splits_heavily_duplicated_rows_across_shards(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(2000)] + [(7, "the same")] * 1000
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_balanced_and_contiguous(balanced_shards(spark, str(tmp_path)), 24, 0.01)


def test_query_computes_text_checksums_after_shuffle(spark, tmp_path):
    make_corpus(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = balanced_shards(spark, str(tmp_path))
    post_shuffle, pre_shuffle = (
        result._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert (
        "crc32(" in post_shuffle
        and "octet_length(" in post_shuffle
        and "crc32" not in pre_shuffle
    )
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [(i, len(text) + 8, crc32(text)) for i, text in enumerate(texts)]
    assert_rows(result.select("doc_id", "size", "text_crc32"), expected)


def test_write_shards_splits_heavily_duplicated_rows(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(2000)] + [
        (7, "the same"),
        (None, None),
    ] * 1000
    write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 24)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written, 24, 0.01)
    assert_rows(written.select("doc_id", "text"), rows)


def test_documents_are_shuffled_once(spark, sample_dir):
    sharded = assign_shards(spark.read.parquet(f"{sample_dir}/documents.parquet"), 24)
    assert (
        sharded._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_edge_case_rows_and_more_shards_than_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (50, "twice"), (50, "twice")]
    sharded = assign_shards(with_colliding_columns(make_corpus(spark, rows)), 24)
    sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    assert_rows(sharded.select("doc_id", "size"), sizes)
    assert_balanced_and_contiguous(sharded, 24, 0.01)
    assert_columns_preserved(sharded)
    assert assign_shards(make_corpus(spark, []), 24).isEmpty()


def test_output_is_partitioned_by_shard(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(200)]
    write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 4)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), rows
    )
