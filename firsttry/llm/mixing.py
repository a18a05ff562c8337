"""Mix sources to target weights using hash-threshold sampling, entirely in the JVM.

Each document gets a sampling hash (``draw``). A source's word budget is filled by full passes over
the source, plus the documents whose hash is below a threshold. The threshold comes from a histogram
of word counts by hash prefix; only the bucket in which the budget is reached is refined with more
bits. Documents are never sorted. All budgets use the same hashes, so a smaller mix is always a
subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from firsttry.llm.frames import clean_text, pack_columns, unpack_columns
from firsttry.operators.lookups import (
    Lookup,
    attach_lookup,
    join_lookups,
    join_null_safe,
)
from firsttry.operators.ordered import add_row_numbers
from firsttry.sources.scratch import materialize, materialize_with_metrics

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 60
BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class Mix:
    """A sampling plan: size and hash per document, and passes and threshold per source and budget.

    A null source is treated as a regular source, and a null text has zero words. A source without
    words or weight has a target of 0 and contributes no documents. Each source's sampled word count
    is within half a document of its target. Rows with the same id and text share a hash, so they
    count as one document for this bound. An empty corpus produces an empty mix.
    """

    draws: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: float = 3.0,
        seed: int = 0,
    ) -> "Mix":
        """Plan nested mixes in one scan of ``docs``. Budgets are fractions of the total word count.

        ``weights`` has ``source`` and ``weight`` columns. Each target is capped at ``max_passes``
        times the source size, and the excess is redistributed to the other sources by weight.
        """
        doc_hashes = materialize(
            docs.select(
                "doc_id",
                "source",
                _count_words().alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        sizes = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
        valid_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").alias("weight"))
        )
        sources = materialize(
            join_null_safe(sizes, valid_weights, ["source"]).fillna(0, ["weight"])
        )
        target_structs = (
            struct(
                lit(float(budget)).alias("budget"),
                _compute_target_words(sources, budget, max_passes).alias("target"),
            )
            for budget in set(budgets)
        )
        targets = sources.select(
            "source", "source_size", inline(array(*target_structs))
        )
        return cls(doc_hashes, _find_thresholds(doc_hashes, targets), budgets, seed)

    def ledger(self, budget: float | None = None) -> DataFrame:
        """Return the number of ``copies`` of each document for a budget (default: the largest)."""
        copy_counts = self._with_copies(self.draws, budget)
        return copy_counts.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def take(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the mixed corpus, repeating each row of ``docs`` by its planned copy count."""
        packed = pack_columns(
            docs, source=col("source"), draw=_sampling_hash(self.seed)
        )
        repeats = explode(array_repeat(lit(0), col("copies")))
        return unpack_columns(
            self._with_copies(packed, budget).withColumn("repeat", repeats)
        )

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}."
            )
        thresholds = self.thresholds.filter(col("budget") == budget)
        copies = expr("nvl(passes + int(draw < threshold), 0)")
        return attach_lookup(df, thresholds, ["source"]).withColumn("copies", copies)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered = add_row_numbers(sources, [col("source").asc_nulls_last()], "place")
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _count_words() -> Column:
    return regexp_count(clean_text(), lit(WORD)).cast("long")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - DRAW_BITS)


def _compute_target_words(
    sources: DataFrame, budget: float, max_passes: float
) -> Column:
    """Compute targets by raising the words per unit weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    rate, n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * rate < cap)
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)).alias(
                "capped_words"
            ),
            F.sum(when(is_uncapped, weight)).cast("double").alias("open_weight"),
            count_if(is_uncapped).alias("n_open"),
        ).first()
        if totals.n_open in (0, n_uncapped):
            return least(cap, weight * rate)
        n_uncapped = totals.n_open
        rate = max(
            rate, (budget * totals.words - totals.capped_words) / totals.open_weight
        )


def _find_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold for each source and budget by iteratively narrowing the hash range.

    Each search has selected the hashes below ``threshold`` and needs ``lacks`` more words.
    """
    searches = targets.selectExpr(
        "*",
        "nvl(int(try_divide(target, source_size)), 0) AS passes",
        "0L AS threshold",
        "target - passes * source_size AS lacks",
    )
    for shift in range(DRAW_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        refined = _refine_thresholds(doc_hashes, searches.filter("lacks > 0"), shift)
        searches, metrics = materialize_with_metrics(
            searches.filter("lacks <= 0").unionByName(refined),
            n=expr("count_if(lacks > 0)"),
        )
        if not metrics["n"]:
            break
    return searches.drop("lacks")


def _refine_thresholds(
    doc_hashes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the sub-bucket of ``2 ** shift`` hashes where its target is reached."""
    group_columns = [name for name in searches.columns if name != "threshold"]
    histogram = (
        join_lookups(
            doc_hashes.filter("size > 0"), [Lookup.measure(searches, ["source"])]
        )
        .filter(f"draw - threshold BETWEEN 0 AND {2 ** (shift + BITS_PER_LEVEL) - 1}")
        .groupBy(*group_columns, shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    # A single-hash bucket ends the search. Include it if that gets the total closer to the target.
    return (
        histogram.withColumn("lacks", col("lacks") - (cumulative_words - col("words")))
        .filter("lacks > 0 AND lacks <= words")
        .withColumns(
            {
                "threshold": expr(
                    f"if(low = high, low + int(2 * lacks >= words), shiftleft(bucket, {shift}))"
                ),
                "lacks": expr("if(low = high, 0D, lacks)"),
            }
        )
        .select(searches.columns)
    )
