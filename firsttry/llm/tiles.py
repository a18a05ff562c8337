"""Split pairwise comparisons within buckets into bounded-size tiles to distribute across tasks.

A pair of sets may share many buckets and is assigned to the first one in descending size order.
A set's first (*home*) bucket therefore covers all its pairs with sets that have the same home.
Most later buckets contain only such pairs and can be skipped, regardless of their size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from firsttry.operators.lookups import attach_lookup
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize

BLOCK_TOKENS = 2**19


def plan_tiles(buckets: DataFrame, sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Return one row per set and assigned ``tile``, with the set's ``earlier`` buckets.

    Each bucket is hash-partitioned into blocks of about ``sets_per_block`` sets with a bounded
    token count. A tile is created for each pair of blocks that may contain a new pair of sets.
    ``side`` distinguishes the two blocks and is 0 when a block is paired with itself.
    """
    sorted_buckets_expr = (
        "sort_array(collect_set(struct(n_sets, bucket)), false).bucket AS buckets"
    )
    sets_with_buckets = materialize(
        buckets.groupBy("set_id")
        .agg(expr(sorted_buckets_expr))
        .join(sets.select("set_id", "text_id", "copies", "size", "sketch"), "set_id")
    )
    members = sets_with_buckets.selectExpr(
        "*", "buckets[0] AS home", "posexplode(buckets) AS (place, bucket)"
    )
    block_expr = """if(home = met_in,
        new_blocks + pmod(xxhash64(text_id), met_blocks), pmod(xxhash64(text_id), new_blocks))"""
    other_blocks_expr = "sequence(0, new_blocks + if(home = met_in, 0, met_blocks) - 1)"
    return (
        attach_lookup(members, _plan_bucket_grids(members, sets_per_block), ["bucket"])
        .filter("new_blocks IS NOT NULL")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
            "slice(buckets, 1, place) AS earlier",
            "text_id",
            "copies",
            "sketch",
        )
    )


def partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by ``tile`` and sort each tile's rows by ``text_id``."""
    # Tiles are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "text_id")


def _plan_bucket_grids(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Return block counts for each bucket that still has pairs to compare.

    ``met_in`` is the most common earlier home bucket among its members.
    """

    def block_count_expr(n_sets: str, n_tokens: str) -> str:
        required_blocks = (
            f"greatest(({n_sets}) / {sets_per_block}, ({n_tokens}) / {BLOCK_TOKENS})"
        )
        return f"int(ceil(least({n_sets}, {required_blocks})))"

    return (
        members.groupBy("bucket", "home")
        .agg(count("*").alias("n"), F.sum("size").alias("tokens"))
        .groupBy("bucket")
        .agg(
            expr("max(if(home != bucket, struct(n, tokens, home), NULL)) AS met"),
            F.sum("n").alias("n"),
            F.sum("tokens").alias("tokens"),
        )
        .selectExpr(
            "bucket",
            "met.home AS met_in",
            f"nvl({block_count_expr('met.n', 'met.tokens')}, 0) AS met_blocks",
            f"{block_count_expr('n - nvl(met.n, 0)', 'tokens - nvl(met.tokens, 0)')} AS new_blocks",
        )
        .filter("new_blocks > 0")
    )
