"""Detect hot keys using a frequent-items sketch of bounded size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from firsttry.functions.names import quoted
from firsttry.session import get_shuffle_partitions

# A key is hot if its fraction of the rows exceeds 1 / shuffle partitions, clamped to this range.
HOT_KEY_THRESHOLD_RANGE = (1e-4, 0.05)
# This many counters per top-k item keep the count error below a quarter of the threshold.
COUNTERS_PER_KEY = 16
SAMPLE_ROWS_PER_HOT_KEY = 500


def get_hot_key_threshold(spark: SparkSession) -> float:
    min_threshold, max_threshold = HOT_KEY_THRESHOLD_RANGE
    return min(max(1 / get_shuffle_partitions(spark), min_threshold), max_threshold)


def sample_for_partitioning(df: DataFrame) -> DataFrame:
    """Sample up to about five million rows into one partition, to plan a table's partitioning.

    Sketching the full table would cost more, and a single task would have to merge all sketches.
    """
    return df.sample(
        get_partitioning_sample_fraction(df.sparkSession, df.count()), seed=0
    ).repartition(1)


def get_partitioning_sample_fraction(spark: SparkSession, n_rows: int) -> float:
    """Return the sampling fraction that ``sample_for_partitioning`` uses for ``n_rows`` rows."""
    return min(
        1.0, SAMPLE_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark) / max(n_rows, 1)
    )


def frequent_hashes_sql(keys: Sequence[str], min_fraction: float) -> str:
    """Build a SQL aggregate that returns up to ``ceil(2 / min_fraction)`` frequent key hashes.

    The result includes every key that accounts for at least ``min_fraction`` of the rows.
    """
    max_keys = ceil(2 / min_fraction)
    top_k_sql = (
        f"approx_top_k({key_hash_sql(keys)}, {max_keys}, {COUNTERS_PER_KEY * max_keys})"
    )
    return f"sort_array(filter({top_k_sql}, key -> key.count >= count(*) * {min_fraction / 2}D).item)"


def has_hash_sql(keys: Sequence[str], hashes: Sequence[int]) -> str:
    """Build a SQL predicate that matches a key against hashes from ``frequent_hashes_sql``."""
    return (
        f"{key_hash_sql(keys)} IN ({', '.join(map(str, hashes))})"
        if hashes
        else "false"
    )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of the key columns. The hash is never null."""
    return f"xxhash64({', '.join(map(quoted, keys))})"
