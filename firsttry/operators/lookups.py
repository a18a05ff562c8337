"""Null-safe many-to-one joins that handle skewed join keys.

A lookup table is broadcast only if its measured size is within the broadcast limit. Larger tables
use a salted shuffle join: the rows of each hot key are distributed across all tasks, and the
matching lookup row is replicated for each salt value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DataType, StructType

from firsttry.functions.names import quoted
from firsttry.operators.frequent import (
    sample_for_partitioning,
    frequent_hashes_sql,
    has_hash_sql,
    get_hot_key_threshold,
)
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_KEY = "spark.firsttry.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Estimated per-row and per-field cost in a broadcast hash table, excluding string and binary data.
ROW_OVERHEAD_BYTES = 128
FIELD_BYTES = 16

SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per join key, and its estimated size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a table and estimate its size.

        Assumes that only string and binary columns have variable width.
        """
        varlen_cols = [
            quoted(name)
            for name, dtype in table.dtypes
            if dtype in ("string", "binary")
        ]
        fixed_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * _count_leaf_fields(
            table.schema
        )
        widths = [
            str(fixed_bytes),
            *(f"nvl(octet_length({col}), 0)" for col in varlen_cols),
        ]
        materialized, metrics = materialize_with_metrics(
            table, size=expr(f"sum({' + '.join(widths)})")
        )
        return cls(materialized, keys, metrics["size"] or 0)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's skewed join keys, with methods to salt both sides of a join."""

    keys: Sequence[str]
    hashes: Sequence[int]
    n_salts: int

    @classmethod
    def find(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list["HotKeys"]:
        """Detect hot keys for several joins in one pass. They affect load balance, not results."""
        spark = rows.sparkSession
        n_salts = get_shuffle_partitions(spark)
        threshold = get_hot_key_threshold(spark)
        sketches = (frequent_hashes_sql(keys, threshold) for keys in key_sets)
        hot_hashes = sample_for_partitioning(rows).selectExpr(*sketches).first()
        return [
            cls(keys, hashes, n_salts)
            for keys, hashes in zip(key_sets, hot_hashes, strict=True)
        ]

    def spread(
        self, rows: DataFrame, salt_source: str = "spark_partition_id()"
    ) -> DataFrame:
        """Salt the many side of the join.

        The default salt source also separates identical rows and is stable across task retries.
        """
        salt = f"if({has_hash_sql(self.keys, self.hashes)}, int(pmod({salt_source}, {self.n_salts})), 0)"
        return rows.withColumn(SALT, expr(salt))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Salt the lookup side by replicating each hot key's row for every salt value."""
        max_salt = f"if({has_hash_sql(self.keys, self.hashes)}, {self.n_salts - 1}, 0)"
        return table.withColumn(SALT, expr(f"explode(sequence(0, {max_salt}))"))


def join_lookups(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join each lookup, using a broadcast or salted shuffle join depending on its size."""
    limit = get_broadcast_limit(rows.sparkSession)
    # Join the largest table first: it tends to have the longest keys, which later shuffles can omit.
    by_size = sorted(lookups, key=lambda lookup: lookup.size_bytes, reverse=True)
    large_lookups = [lookup for lookup in by_size if lookup.size_bytes > limit]
    hot_key_sets = (
        HotKeys.find(rows, [lookup.keys for lookup in large_lookups])
        if large_lookups
        else []
    )
    for lookup in lookups:
        if lookup.size_bytes <= limit:
            rows = join_null_safe(rows, broadcast(lookup.table), lookup.keys)
    for lookup, hot_keys in zip(large_lookups, hot_key_sets, strict=True):
        salted_keys = [*lookup.keys, SALT]
        rows = join_null_safe(
            hot_keys.spread(rows), hot_keys.replicate(lookup.table), salted_keys
        ).drop(SALT)
    return rows


def attach_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure one lookup table and left-join it onto the rows."""
    return join_lookups(rows, [Lookup.measure(table, keys)])


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def _count_leaf_fields(dtype: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 1
    )
