"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of word shingles.

1. Deduplicate identical texts, so each distinct text is compared only once.
2. Use Chosen Path hashing to assign similar texts to the same buckets.
3. Compare all pairs in each bucket, distributing large buckets across tasks as two-block tiles.
   Screen by sketch first, then compute exact similarity for the few remaining candidates.
4. Emit counts and spanning edges per tile instead of all pairs, then find connected components.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, first, lit, md5, unhex

from firsttry.llm.chosen_paths import ChosenPaths
from firsttry.llm.components import find_connected_components
from firsttry.llm.frames import pack_columns, unpack_columns, limit_arrow_batch_size
from firsttry.llm.shingles import (
    sample_tokens,
    screen_tiles,
    shingle_sets,
    verify_tiles,
)
from firsttry.llm.tiles import partition_by_tile, plan_tiles
from firsttry.llm.words import apply_text_udf
from firsttry.operators.lookups import Lookup, attach_lookup, join_lookups
from firsttry.sources.scratch import materialize

MAX_ID = 2**63 - 1


def cluster_near_duplicates(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths(), shingle_words: int = 5
) -> DataFrame:
    """Add each document's cluster id (``class_id``) and number of linked documents (``n_links``).

    Two documents are linked if their texts are identical, or if the exact Jaccard similarity of
    their shingle sets meets the threshold. Words are lowercased runs of letters and digits, and a
    text shorter than ``shingle_words`` forms a single shingle. Each cluster is a connected
    component, identified by its smallest ``doc_id``.

    Texts without words match only identical texts, and null texts never match. Duplicate rows are
    treated like any other exact duplicate.
    """
    return unpack_columns(
        _with_clusters(docs, paths, shingle_words),
        class_id=expr(f"nvl(nullif(root.first_id, {MAX_ID}), doc_id)"),
        n_links=expr("nvl(n_links, 0)"),
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths(), shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per cluster (see ``cluster_near_duplicates``)."""
    is_canonical = f"root.digest = digest AND root.first_id = nvl(doc_id, {MAX_ID})"
    canonical = _with_clusters(docs, paths, shingle_words).filter(
        f"root IS NULL OR ({is_canonical})"
    )
    # Only exact duplicates can appear twice with the same id, so shuffle only those rows.
    unique = canonical.filter("nvl(copies, 1) = 1")
    duplicated = canonical.filter("copies > 1")
    return unpack_columns(unique.unionByName(duplicated.dropDuplicates(["digest"])))


def _text_digest() -> Column:
    return unhex(md5(col("text").cast("string")))


def _with_clusters(
    docs: DataFrame, paths: ChosenPaths, shingle_words: int
) -> DataFrame:
    """Return the packed rows, with ``copies``, ``n_links`` and ``root`` set for linked rows."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", "text", _text_digest().alias("digest")).filter(
        "text IS NOT NULL"
    )
    signatures = materialize(_deduplicate_texts(texts, shingle_words, paths.seed))
    tiles = plan_tiles(
        paths.buckets(signatures.filter("size > 0")), signatures, paths.bucket_size
    )
    candidates = materialize(
        partition_by_tile(tiles).mapInArrow(
            partial(screen_tiles, paths.min_agreement), tiles.drop("sketch").schema
        )
    )
    text_id_type = signatures.schema["text_id"].dataType.simpleString()
    links = materialize(
        partition_by_tile(_with_shingles(candidates, texts, shingle_words)).mapInArrow(
            partial(verify_tiles, paths.threshold),
            f"text_id {text_id_type}, n_links long, anchor {text_id_type}",
        )
    )
    clusters = Lookup.measure(_build_clusters(signatures, links), ["digest"])
    return join_lookups(
        pack_columns(docs, doc_id=col("doc_id"), digest=_text_digest()), [clusters]
    )


def _deduplicate_texts(texts: DataFrame, shingle_words: int, seed: int) -> DataFrame:
    """Return one signature row per distinct text.

    ``text_id`` sorts by the text's smallest ``doc_id``, and ``set_id`` is a compact surrogate key.
    """
    signature = apply_text_udf(
        partial(sample_tokens, shingle_words, seed),
        "size long, samples binary, sketch binary",
    )
    return (
        texts.select("digest", col("doc_id").cast("long"), signature.alias("sampled"))
        .groupBy("digest")
        .agg(
            expr(f"nvl(min(doc_id), {MAX_ID}) AS first_id"),
            count("*").alias("copies"),
            first("sampled").alias("sampled"),
        )
        .selectExpr(
            "monotonically_increasing_id() AS set_id",
            "struct(first_id, digest) AS text_id",
            "copies",
            "sampled.*",
        )
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add shingle sets for candidates only, as storing all of them would exceed the corpus size."""
    candidates = candidates.withColumn("digest", col("text_id.digest"))
    digests = candidates.select("digest").distinct().withColumn("wanted", lit(True))
    matched = attach_lookup(texts.select("digest", "text"), digests, ["digest"]).filter(
        "wanted"
    )
    udf_result = apply_text_udf(
        partial(shingle_sets, shingle_words), "shingles array<long>"
    )
    shingles = matched.dropDuplicates(["digest"]).select(
        "digest", udf_result["shingles"].alias("shingles")
    )
    return candidates.join(shingles, "digest").drop("digest")


def _build_clusters(signatures: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, copies, n_links, root`` for each text with a near or exact duplicate."""
    roots = find_connected_components(links.selectExpr("text_id AS a", "anchor AS b"))
    combined = (
        signatures.filter("copies > 1")
        .select("text_id", "copies")
        .unionByName(links.select("text_id", "n_links"), allowMissingColumns=True)
        .unionByName(
            roots.withColumnRenamed("node", "text_id"), allowMissingColumns=True
        )
    )
    return (
        combined.groupBy("text_id")
        .agg(
            expr("nvl(max(copies), 1) AS copies"),
            expr("nvl(sum(n_links), 0) + nvl(max(copies), 1) - 1 AS n_links"),
            expr("nvl(min(root), text_id) AS root"),
        )
        .select("text_id.digest", "copies", "n_links", "root")
    )
