"""Range-partition a corpus into shards of equal byte size by histogram sort, entirely in the JVM.

Each round counts the exact bytes between candidate boundaries (probes) across all partitions. If a
target boundary is still too far from any probe, new probes subdivide the interval containing it.
The rounds read only keys and sizes; the documents themselves are shuffled once.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    substring,
    unhex,
    when,
    xxhash64,
)

from firsttry.llm.frames import pack_columns, unpack_columns
from firsttry.session import get_shuffle_partitions
from firsttry.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 8
PROBES_PER_ROUND = 4096
MIN_PROBES_PER_INTERVAL = 3
RANGES_PER_TASK = 4
MIN_LONG = -(2**63)


@dataclass(frozen=True)
class _Histogram:
    """The sorted non-empty key intervals between probes, with cumulative byte and row counts."""

    low: list[bytes]
    high: list[bytes]
    bytes_below: list[int]
    rows_below: list[int]
    largest_row: int

    @classmethod
    def count(cls, key_sizes_df: DataFrame, probes: Sequence[bytes]) -> "_Histogram":
        bins = sorted(
            _with_rank(key_sizes_df, probes)
            .groupBy("rank")
            .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size"))
            .collect()
        )
        _, low, high, sizes, counts, max_sizes = (
            zip(*bins, strict=True) if bins else [()] * 6
        )
        prefix_sums = (
            list(accumulate(values, initial=0)) for values in (sizes, counts)
        )
        return cls(
            list(map(bytes, low)),
            list(map(bytes, high)),
            *prefix_sums,
            max(max_sizes, default=0),
        )

    def holding(self, target: float) -> int:
        """Return the index of the interval where the cumulative byte count exceeds ``target``."""
        return min(bisect_right(self.bytes_below, target), len(self.low)) - 1

    def nearest_edge(self, target: float) -> int:
        """Return the index of the edge whose cumulative byte count is closest to ``target``."""
        lower_edge = self.holding(target)
        return min(
            lower_edge,
            lower_edge + 1,
            key=lambda edge: abs(self.bytes_below[edge] - target),
        )

    def error(self, target: float) -> float:
        return abs(self.bytes_below[self.nearest_edge(target)] - target)

    def missed(self, targets: Sequence[tuple[float, float]]) -> list[int]:
        """Return the interval index of each target that has no edge within its allowed error."""
        return [
            self.holding(target)
            for target, max_error in targets
            if self.error(target) > max_error
        ]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keys: Sequence[Column] | None = None,
    size: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (consecutive within a shard), in key order.

    ``keys`` are integer columns, sorted nulls first. The default, a text hash and then ``doc_id``,
    randomises the order and keeps identical texts adjacent; such a group is split across shards if
    needed for balance. ``size`` defaults to the text's UTF-8 byte length (0 for null) plus 8.

    A shard's byte size differs from the mean by at most the fraction ``tolerance`` or the largest
    row's size, whichever is greater. Rows with identical keys are ordered arbitrarily and are also
    split if needed for balance. With fewer rows than shards, some shards are empty. Empty input
    gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = keys or [xxhash64("text"), col("doc_id")]
    size = coalesce((record_size() if size is None else size).cast("long"), lit(0))
    packed_df = pack_columns(docs, key=_encode_sort_key(keys), size=size)

    # Split shards into smaller key ranges so that one task need not number a whole shard's slots.
    ranges_per_shard = ceil(
        RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession) / n_shards
    )
    key_sizes_df = materialize(packed_df.select("key", "size"))
    splitters, row_offsets, hot_keys = _find_splitters(
        key_sizes_df, n_shards, ranges_per_shard, tolerance
    )
    if hot_keys:
        packed_df, key_sizes_df = _break_ties(packed_df, key_sizes_df, hot_keys)
        splitters, row_offsets, _ = _find_splitters(
            key_sizes_df, n_shards, ranges_per_shard, tolerance
        )
    slot_offsets = [
        n - row_offsets[idx - idx % ranges_per_shard]
        for idx, n in enumerate(row_offsets)
    ]
    slot_offset = from_json(lit(json.dumps(slot_offsets)), "array<bigint>")[col("rank")]
    return unpack_columns(
        _with_rank(packed_df, splitters),
        size=col("size"),
        shard=expr(f"int(rank DIV {ranges_per_shard})"),
        slot=slot_offset
        + row_number().over(Window.partitionBy("rank").orderBy("key"))
        - 1,
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, tolerance: float = 0.01
) -> None:
    """Write the corpus as Parquet to a new directory, partitioned by shard."""
    sharded_df = assign_shards(docs, n_shards, tolerance=tolerance)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def record_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def _encode_sort_key(keys: Sequence[Column]) -> Column:
    """Encode the keys as one order-preserving binary value, eight bytes per key."""
    unsigned_keys = (
        coalesce(key.cast("long"), lit(MIN_LONG)).bitwiseXOR(MIN_LONG) for key in keys
    )
    return unhex(concat(*(lpad(F.hex(key), 16, "0") for key in unsigned_keys)))


def _break_ties(
    packed_df: DataFrame, key_sizes_df: DataFrame, hot_keys: Sequence[bytes]
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys of both DataFrames, appending a unique id to hot keys and zero to the rest.

    The hot rows are materialized so that the histogram and the shuffle see the same ids.
    """

    def append_salt(salt: Column, df: DataFrame) -> DataFrame:
        return df.withColumn("key", concat("key", _encode_sort_key([salt])))

    is_hot_key = col("key").isin(*hot_keys)
    hot_rows_df = materialize(
        packed_df.filter(is_hot_key).withColumn("serial", monotonically_increasing_id())
    )
    salted_df = append_salt(col("serial"), hot_rows_df)
    return tuple(
        append_salt(lit(0), df.filter(~is_hot_key)).unionByName(
            salted_df.select(df.columns)
        )
        for df in (packed_df, key_sizes_df)
    )


def _with_rank(df: DataFrame, boundaries: Sequence[bytes]) -> DataFrame:
    """Add ``rank``, the number of sorted boundaries at or below the key, using binary search."""
    packed_boundaries = lit(b"".join(boundaries))
    df = df.withColumn("rank", lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        next_rank = col("rank") + 2**power
        key_width = len(boundaries[0])
        boundary = substring(
            packed_boundaries, (next_rank - 1) * key_width + 1, key_width
        )
        can_advance = (next_rank <= len(boundaries)) & (boundary <= col("key"))
        df = df.withColumn("rank", when(can_advance, next_rank).otherwise(col("rank")))
    return df


def _find_splitters(
    key_sizes_df: DataFrame, n_shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[bytes], list[int], list[bytes]]:
    """Return the splitters, the row offset of every range, and the hot keys.

    The splitters are the start keys of all ranges but the first. A hot key is one whose rows would
    have to be split to meet a target boundary.
    """
    histogram = _Histogram.count(key_sizes_df, [])
    if not histogram.low:
        return [], [0], []
    range_bytes = histogram.bytes_below[-1] / (n_shards * ranges_per_shard)
    max_shard_error = (
        max(tolerance * range_bytes * ranges_per_shard, histogram.largest_row) / 2
    )
    max_range_error = max(range_bytes, histogram.largest_row) / 2
    targets = [
        (
            range_idx * range_bytes,
            max_range_error if range_idx % ranges_per_shard else max_shard_error,
        )
        for range_idx in range(1, n_shards * ranges_per_shard)
    ]
    while probes := _next_probes(histogram, targets):
        histogram = _Histogram.count(key_sizes_df, probes)
    edges = [histogram.nearest_edge(target) for target, _ in targets]
    splitters = [histogram.low[edge] for edge in edges if edge < len(histogram.low)]
    hot_keys = sorted({histogram.low[idx] for idx in histogram.missed(targets)})
    return splitters, [0, *(histogram.rows_below[edge] for edge in edges)], hot_keys


def _next_probes(
    histogram: _Histogram, targets: Sequence[tuple[float, float]]
) -> list[bytes]:
    """Return probes that refine the targets still outside their allowed error; empty when done."""
    splittable = [
        idx
        for idx in histogram.missed(targets)
        if histogram.low[idx] < histogram.high[idx]
    ]
    if not splittable:
        return []
    target_intervals = {histogram.holding(target) for target, _ in targets}
    probes = {key for idx in target_intervals for key in histogram.low[idx : idx + 2]}
    probes_per_target = max(
        PROBES_PER_ROUND // len(splittable), MIN_PROBES_PER_INTERVAL
    )
    for idx, n_targets in Counter(splittable).items():
        low, high = int.from_bytes(histogram.low[idx]), int.from_bytes(
            histogram.high[idx]
        )
        n_probes, key_width = probes_per_target * n_targets, len(histogram.low[idx])
        probes.update(
            (high - (high - low) * step // n_probes).to_bytes(key_width)
            for step in range(n_probes)
        )
    return sorted(probes)
