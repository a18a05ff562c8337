"""Approximate nearest-neighbour search using a forest of random-projection trees.

Only the hyperplanes are fitted on a sample and sent to the executors. Every row is indexed by its
leaf in each tree. Each query probes the top leaves from the forest's priority queue, and the
candidates in those leaves are ranked by exact Euclidean distance. The number of probes is tuned
by measuring recall against brute-force search.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from firsttry.llm import vector_tasks
from firsttry.llm.frames import bounded_sample
from firsttry.llm.projection_forest import ProjectionForest
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize

PAIR_SCHEMA = "query_id long, vec_id long, score double"
# The target leaf size is about LEAF_SCALE * sqrt(row count), which balances the cost of
# routing a query to a leaf against the cost of scanning it.
LEAF_SCALE = 3
SAMPLE_ROWS_PER_LEAF = 8


@dataclass(frozen=True)
class VectorIndex:
    """A projection forest and a materialized table of ``vec_id, embedding, leaves``.

    Rows are excluded from both the index and queries if their id is null or their vector is null,
    is all zeros, differs from the table's most common dimension, or has a null or non-finite
    component. Rows with the same id are deduplicated in results, keeping the smallest distance.
    """

    forest: ProjectionForest
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_trees: int = 5,
        sample_values: int = 2**22,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index all valid rows, fitting trees on at most ``sample_values`` vector components."""
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("width"))
            .count()
        )
        dim, n_rows = dim_counts.orderBy(desc("count"), "width").first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors).filter(size("embedding") == dim)
        sample = bounded_sample(
            valid_vectors, ["vec_id", "embedding"], max(sample_values // dim, 1)
        )
        points = (
            vector_tasks.extract_vectors(sample.toArrow())
            if n_rows
            else np.ones((1, dim))
        )
        n_leaves = min(n_rows**0.5 / LEAF_SCALE, len(points) / SAMPLE_ROWS_PER_LEAF)
        forest = ProjectionForest.grow(
            points, n_trees, round(log2(max(n_leaves, 1))), seed
        )
        return cls(
            forest,
            _with_leaves(valid_vectors, partial(vector_tasks.index_rows, forest)),
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Return the minimum number of probes needed to reach ``recall`` on a query sample.

        Ground-truth neighbours are computed with one brute-force pass over all rows.
        """
        sample = bounded_sample(
            self._asking(queries), ["vec_id"], sample_size
        ).toArrow()
        if not len(sample):
            return 1
        scan = partial(vector_tasks.scan_exactly, self.forest, sample, k)
        ground_truth = _select_top_k(
            self.rows.mapInArrow(scan, f"{PAIR_SCHEMA}, leaves array<int>"), k
        )
        ids = sample["vec_id"].to_pylist()
        vectors = vector_tasks.extract_vectors(sample)
        leaf_ranks = {
            query_id: np.argsort(
                np.fromiter(self.forest.search_order(vector), np.int32)
            )
            for query_id, vector in zip(ids, vectors, strict=True)
        }
        hit_ranks = sorted(
            leaf_ranks[row.query_id][row.leaves].min() for row in ground_truth.collect()
        )
        return int(hit_ranks[ceil(recall * len(hit_ranks)) - 1]) + 1 if hit_ranks else 1

    def search(
        self, queries: DataFrame, k: int, n_probes: int, block_rows: int = 2048
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` nearest candidates per query.

        ``score`` is the exact Euclidean distance, with ties broken by the smaller id. Self-matches
        are excluded. Large leaves are split into tiles of about ``block_rows`` rows by
        ``block_rows`` queries, so that skew from a frequent vector cannot overload a task.
        """
        route = partial(
            vector_tasks.route_queries, self.forest, self._leaf_sizes(), k, n_probes
        )
        routed_queries = _with_leaves(self._asking(queries), route).withColumn(
            "is_query", lit(True)
        )
        leaf_entries = routed_queries.unionByName(
            self.rows.withColumn("is_query", lit(False))
        )
        leaf_entries = leaf_entries.withColumn("leaf", explode("leaves"))
        block_counts = (
            leaf_entries.groupBy("leaf")
            .agg(
                expr(f"ceil(count_if(NOT is_query) / {block_rows}) AS row_blocks"),
                expr(f"ceil(count_if(is_query) / {block_rows}) AS query_blocks"),
            )
            .filter("row_blocks > 0 AND query_blocks > 0")
        )
        # Safe to broadcast: there is one row per leaf, and the sample size bounds the leaf count.
        tiles = (
            leaf_entries.join(broadcast(block_counts), "leaf")
            .selectExpr(
                "*",
                "pmod(xxhash64(vec_id), if(is_query, query_blocks, row_blocks)) AS block",
                "explode(sequence(0L, if(is_query, row_blocks, query_blocks) - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(leaf, if(is_query, other, block), if(is_query, block, other)) AS tile",
                "is_query",
                "vec_id",
                "embedding",
            )
        )
        candidates = (
            tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(partial(vector_tasks.rerank_tiles, k), PAIR_SCHEMA)
        )
        # Duplicates across trees share a dense rank, so each task shuffles about k rows per query.
        window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        top_candidates = candidates.withColumn(
            "place", dense_rank().over(window)
        ).filter(col("place") <= k)
        deduplicated = top_candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        return _select_top_k(deduplicated, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _leaf_sizes(self) -> np.ndarray:
        entries = self.rows.select("vec_id", explode("leaves").alias("leaf"))
        leaf_counts = entries.distinct().groupBy("leaf").count().toArrow()
        sizes = np.zeros(self.forest.thresholds.size, np.int64)
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return sizes

    def _asking(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            size("embedding") == self.forest.normals.shape[2]
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Build and search a vector index, tuning the number of probes to the target ``recall``."""
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.probes_for(queries, k, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _with_leaves(vectors: DataFrame, add_leaves: partial) -> DataFrame:
    schema = StructType(list(vectors.schema)).add("leaves", ArrayType(IntegerType()))
    return materialize(vectors.mapInArrow(add_leaves, schema))


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
