"""Detect benchmark passages in training documents using spaced-seed hashing, entirely in the JVM.

A document is contaminated if any 13 consecutive words match 13 consecutive words of a benchmark
item with at most two substitutions. Words are lowercased sequences of letters and digits.

A seed is the hash of the words selected by a mask, so substitutions at the mask's zero positions
do not change it. Documents and items are joined on seed, and each hit is verified by comparing the
surrounding words.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from firsttry.llm.frames import clean_text, pack_columns, unpack_columns
from firsttry.operators.lookups import Lookup, attach_lookup, join_lookups
from firsttry.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Maximum number of 64-bit slots in the seed Bloom filter, regardless of benchmark size.
BLOOM_FILTER_SLOTS = 2**22
BLOOM_SLOT_SQL = f"shiftrightunsigned(seed, 18) % {BLOOM_FILTER_SLOTS}"
BLOOM_BITS_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
)


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks that guarantee a hit in ``window`` words with ``substitutions`` changes."""

    masks: Sequence[str] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(changed_positions) for placement in placements
            ):
                raise ValueError(
                    f"No mask avoids substitutions at positions {changed_positions}."
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def context(self) -> range:
        """The word offsets, relative to a hit, that cover every window that can contain it."""
        return range(self.shortest - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per verified hit: ``doc_id, text_hash, position, item_id, substitutions``.

    ``position`` is a zero-based word index. A passage shared by several items is reported with the
    smallest ``item_id``. Candidates are pruned during the scan with a Bloom filter of benchmark
    seeds, so no text is shuffled.
    """
    benchmark_seeds = Lookup.measure(
        _generate_seeds(benchmark.select("item_id", _hash_words()), family)
        .select("item_id", "seed", _build_context(family).alias("theirs"))
        .groupBy("seed", "theirs")
        .agg(F.min("item_id").alias("item_id")),
        ["seed"],
    )
    bloom_filter = benchmark_seeds.table.groupBy(expr(f"{BLOOM_SLOT_SQL} AS slot")).agg(
        expr(f"bit_or({BLOOM_BITS_SQL}) AS bits")
    )
    might_contain = expr(
        f"{BLOOM_SLOT_SQL} = slot AND (({BLOOM_BITS_SQL}) & ~bits) = 0"
    )
    candidates = materialize(
        _generate_seeds(
            docs.select("doc_id", xxhash64("text").alias("text_hash"), _hash_words()),
            family,
        )
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .select(
            "doc_id",
            "text_hash",
            "position",
            "seed",
            _build_context(family).alias("ours"),
        )
    )
    return (
        join_lookups(candidates, [benchmark_seeds])
        .select(
            "doc_id",
            "text_hash",
            "position",
            "item_id",
            _count_min_substitutions(family),
        )
        .filter(col("substitutions") <= family.substitutions)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add ``contaminated``, the verified hit count ``n_hits`` and the smallest matched ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text``. Items shorter than the window must match
    exactly and in full. Null items are ignored, as are items shorter than every mask, which are too
    short to indicate contamination. Null and empty documents are never flagged, and an empty
    benchmark flags nothing. Duplicate rows get the same result.
    """
    hits = (
        find_overlaps(docs, benchmark, family)
        .groupBy("doc_id", "text_hash")
        .agg(
            count_distinct("position").alias("n_hits"),
            F.min("item_id").alias("item_id"),
        )
    )
    packed_docs = pack_columns(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    return unpack_columns(
        attach_lookup(packed_docs, hits, ["doc_id", "text_hash"]),
        contaminated=col("n_hits").isNotNull(),
        n_hits=coalesce("n_hits", lit(0)),
        item_id=col("item_id"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contaminated``, preserving the input columns."""
    packed_docs = pack_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return unpack_columns(
        flag_contaminated(packed_docs, benchmark, family).filter("NOT contaminated")
    )


def _hash_words() -> Column:
    words = regexp_extract_all(lower(clean_text()), lit(WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _generate_seeds(df: DataFrame, family: SeedFamily) -> DataFrame:
    """Return one row with a ``seed`` for each ``position`` and each mask that fits there."""
    seed_exprs = []
    for mask_index, mask in enumerate(family.masks):
        selected_words = ", ".join(
            f"words[position + {offset}]" for offset in _get_mask_offsets(mask)
        )
        seed_exprs.append(
            f"if(position + {len(mask)} <= size(words), xxhash64({mask_index}, {selected_words}), NULL)"
        )
    positions = f"sequence(0, greatest(size(words) - {family.shortest}, 0))"
    return (
        df.withColumn("position", expr(f"explode({positions})"))
        .withColumn("seed", expr(f"explode(array({', '.join(seed_exprs)}))"))
        .filter("seed IS NOT NULL")
    )


def _build_context(family: SeedFamily) -> Column:
    """Return the words around a position as struct fields ``w0, w1, ...``, null if out of range."""
    words = (get("words", col("position") + offset) for offset in family.context)
    return struct(*(word.alias(f"w{index}") for index, word in enumerate(words)))


def _count_min_substitutions(family: SeedFamily) -> Column:
    """Return the fewest substitutions in any window around a hit; null if none fits both texts."""
    indices = range(len(family.context))
    mismatches = [f"int(ours.w{i} != theirs.w{i})" for i in indices]
    window_mismatches = [
        " + ".join(mismatches[start : start + family.window])
        for start in range(len(indices) - family.window + 1)
    ]
    # An item shorter than the window fits entirely within the context.
    n_item_words = " + ".join(f"int(theirs.w{i} IS NOT NULL)" for i in indices)
    is_exact_match = " AND ".join(
        f"(theirs.w{i} IS NULL OR ours.w{i} = theirs.w{i})" for i in indices
    )
    short_item_sql = f"if({n_item_words} BETWEEN 1 AND {family.window - 1} AND {is_exact_match}, 0, NULL)"
    return expr(
        f"least({short_item_sql}, {', '.join(window_mismatches)}) AS substitutions"
    )
