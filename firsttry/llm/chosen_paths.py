"""Bring similar sets together by chosen paths (Christiani, Pagh and Sivertsen, 2018).

A run starts with all sets in one bucket. A bucket picks ``1 / threshold`` of the token samples on
average, and sends each set on to the bucket of the token it has there, so that a pair at the
threshold expects to stay together in one child. Splitting ends at buckets that are small, or so
alike that it would gain nothing. Runs repeat until a pair is found with the target probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, xxhash64

from firsttry.llm.shingles import N_SAMPLES, SAMPLE_BYTES
from firsttry.operators.lookups import Lookup, attach_lookup, join_lookups
from firsttry.sources.scratch import materialize, materialize_with_metrics

PLANNED_DEPTH = 4
# A bucket is left whole if random members are on average this similar, as a share of the threshold.
ALIKE_THRESHOLD = 0.75
N_WITNESSES = 6
# The share of the allowed misses that screening by sketches may cause.
SCREENING_MISSES = 0.25


@dataclass(frozen=True)
class ChosenPaths:
    """``recall`` is the chance to find a pair right at the threshold; closer ones fare better."""

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "The threshold must be from 0.2 to 1, and the recall below 1."
            )

    @property
    def min_agreement(self) -> int:
        """The number of equal samples that a pair at the threshold all but certainly reaches."""
        allowed = SCREENING_MISSES * (1 - self.recall)
        return int(np.searchsorted(self._agreement_chances().cumsum(), allowed))

    def recall_of(self, depths: list[int]) -> float:
        """A lower bound on the recall of runs that went to these depths."""
        agreement = np.arange(N_SAMPLES + 1) / N_SAMPLES
        whole, extra = divmod(1 / self.threshold, 1)
        lost = [np.zeros_like(agreement)]
        for _ in range(max(depths, default=0)):
            in_one_child = 1 - agreement * (1 - lost[-1])
            lost.append(in_one_child**whole * (1 - extra + extra * in_one_child))
        missed = reduce(
            np.multiply, (lost[depth] for depth in depths), np.ones_like(agreement)
        )
        return float(
            (self._agreement_chances() * (1 - missed))[self.min_agreement :].sum()
        )

    def buckets(self, sets: DataFrame) -> DataFrame:
        """``bucket, n_sets, set_id`` for every final bucket of two sets or more.

        ``sets`` has a unique ``set_id`` and its ``samples``.
        """
        found, depths = [], []
        while self.recall_of(depths) < self.recall:
            expected = [max([PLANNED_DEPTH, *depths])]
            n_runs = 1
            while self.recall_of(depths + expected * n_runs) < self.recall:
                n_runs += 1
            reached = dict.fromkeys(range(len(depths), len(depths) + n_runs), 0)
            for depth, (runs, final) in enumerate(
                self._descend(sets, list(reached)), start=1
            ):
                reached |= dict.fromkeys(runs, depth)
                found.append(final)
            depths += reached.values()
        return reduce(DataFrame.unionByName, found)

    def _descend(
        self, sets: DataFrame, runs: list[int]
    ) -> Iterator[tuple[list[int], DataFrame]]:
        """Do the runs side by side. Per level: the runs that reach it, and its final buckets."""
        columns = ["bucket", "n_sets", "set_id"]
        roots = sets.select("set_id", "samples", explode(lit(runs)).alias("run"))
        roots = roots.withColumn("bucket", xxhash64(lit(self.seed), "run"))
        # Most sets are alone after one split, so only those that go on get their samples back.
        members = self._split(roots).drop("samples")
        size_limit = 0
        while runs:
            # Every level costs a round of jobs and some recall, so deeper buckets may be larger.
            size_limit += self.bucket_size
            counts = members.groupBy("bucket").agg(count("*").alias("n_sets"))
            sizes = Lookup.measure(counts.filter("n_sets > 1"), ["bucket"])
            placed = join_lookups(members, [sizes])
            is_small = col("n_sets") <= size_limit
            final = placed.filter(is_small).select(columns)
            if sizes.table.filter(~is_small).isEmpty():
                yield runs, final
                return
            crowded = placed.filter(~is_small)
            if "samples" not in crowded.columns:
                crowded = crowded.join(sets.select("set_id", "samples"), "set_id")
            crowded = materialize(crowded)
            judged, left = materialize_with_metrics(
                attach_lookup(crowded, self._judge(crowded), ["bucket"]),
                runs=expr("collect_set(if(alike, NULL, run))"),
            )
            yield runs, final.unionByName(judged.filter("alike").select(columns))
            runs = left["runs"]
            members = self._split(judged.filter("NOT alike"))

    def _split(self, members: DataFrame) -> DataFrame:
        n_picks = f"int({1 / self.threshold}D + pmod(bucket, 1024) / 1024)"
        pick = f"int(pmod(xxhash64(bucket, turn), {N_SAMPLES}))"
        token = f"substring(samples, {SAMPLE_BYTES} * {pick} + 1, {SAMPLE_BYTES})"
        return members.withColumn(
            "turn", expr(f"explode(sequence(1, {n_picks}))")
        ).selectExpr(
            "run", f"xxhash64(bucket, turn, {token}) AS bucket", "set_id", "samples"
        )

    def _judge(self, members: DataFrame) -> DataFrame:
        """Per bucket, whether a few random members show it to be ``alike``."""
        witnesses = (
            f"min_by(samples, xxhash64({n}, bucket, set_id))"
            for n in range(N_WITNESSES)
        )
        agrees = f"""at -> substring(witnesses[n], at, {SAMPLE_BYTES})
            = substring(witnesses[(n + 1) % {N_WITNESSES}], at, {SAMPLE_BYTES})"""
        places = f"sequence(1, {N_SAMPLES * SAMPLE_BYTES}, {SAMPLE_BYTES})"
        agreements = f"""aggregate(sequence(0, {N_WITNESSES - 1}), 0,
            (total, n) -> total + size(filter({places}, {agrees})))"""
        needed = ALIKE_THRESHOLD * self.threshold * N_SAMPLES * N_WITNESSES
        return (
            members.groupBy("bucket")
            .agg(expr(f"array({', '.join(witnesses)}) AS witnesses"))
            .selectExpr("bucket", f"{agreements} >= {needed}D AS alike")
        )

    def _agreement_chances(self) -> np.ndarray:
        """The binomial distribution of the number of equal samples, for a pair at the threshold."""
        same, n = self.threshold, N_SAMPLES
        return np.array(
            [comb(n, k) * same**k * (1 - same) ** (n - k) for k in range(n + 1)]
        )
