"""Queries that run each corpus operator with production settings on the tables in a data folder.

The trained operators hold out a fixed subset of the documents, marked ``held_out``, so that their
accuracy can be evaluated on unseen rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, size

from firsttry.llm.decontamination import flag_contaminated
from firsttry.llm.jaccard_join import cluster_near_duplicates
from firsttry.llm.language import fit_language_model, identify_languages
from firsttry.llm.mixing import Mix, assign_cyclic_weights
from firsttry.llm.personal_data import PII_KINDS, find_personal_data
from firsttry.llm.quality import score_quality
from firsttry.llm.sharding import assign_shards, record_size
from firsttry.llm.token_files import TokenLayout, read_token_files, write_token_files
from firsttry.llm.toxicity import fit_toxicity, score_toxicity
from firsttry.llm.vector_search import find_nearest_neighbours
from firsttry.sources.scratch import materialize, make_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CUT_SCORE = 0.3
QUERY_EVERY = 100
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_token_digests(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the documents as token files, read them back, and compute a digest per document.

    Files are written to ``output_dir``, which defaults to a scratch folder. The tokenizer is loaded
    from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or make_scratch_folder(docs.sparkSession)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(docs, output_dir, tokenizer_file, TokenLayout(END_ID))
    return read_token_files(docs.sparkSession, output_dir, as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset in the token files, token count and token checksum."""
    return compute_token_digests(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of abusive clauses."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = score_toxicity(docs.select("doc_id", "text"), model)
    n_clauses = size("clauses").alias("n_clauses")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label(), n_clauses
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the literal ones."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return spans_df.withColumn(
        "base", expr("filter(spans, s -> s.literal)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = score_quality(docs, train_labels_df, cut_score=CUT_SCORE)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant language, that language's share, and the language count."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and report the matched item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged_df.select("doc_id", "contaminated", "n_hits", "item_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "n_links")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    docs = read_table(spark, data_dir, "documents")
    allocation_df = Mix.plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).ledger()
    return allocation_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum across 24 size-balanced shards."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    checksummed_df = sharded_df.withColumns(
        {"size": record_size(), "text_crc32": checksum}
    )
    placement_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return checksummed_df.selectExpr("doc_id", "size", "text_crc32", *placement_exprs)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predicted_label() -> Column:
    return (col("score") >= CUT_SCORE).cast("int").alias("predicted")
