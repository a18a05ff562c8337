"""Select the final forest's size and depth by cross-validation without label leakage.

A feature table's success rates use every training label, so folds taken from it favour deep trees.
Folds are instead split from the log, and each fits its own vocabularies and rates. Each fold trains
one forest: smaller candidates use its first trees, and shallower ones use their top levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from firsttry.features.encoder import FeatureEncoder
from firsttry.models.catalog import FINAL_MODEL
from firsttry.models.forest import Forest
from firsttry.models.training import (
    DEFAULT_SEED,
    Model,
    TrainingSet,
    filter_labelled_rows,
)
from firsttry.models.tuning import N_FOLDS
from firsttry.operators.reshape import create_small_df
from firsttry.session import run_together
from firsttry.sources.scratch import materialize

GRID_TREES = tuple(range(160, 206, 5))
GRID_DEPTHS = (5, 15)
MAX_CONCURRENT_FOLDS = 3
FOLD_SCHEMA = "fold int, n_trees int, max_depth int, r2 double"
CANDIDATE_SCHEMA = "n_trees int, max_depth int, n_train bigint, mean_r2 double, is_best boolean, test_r2 double"


class Candidate(NamedTuple):
    n_trees: int
    max_depth: int


@dataclass(frozen=True)
class Holdout:
    """A training set and a holdout set, both encoded by an encoder fitted on training rows only."""

    training: TrainingSet
    held_out: DataFrame

    @classmethod
    def of(cls, train_df: DataFrame, test_df: DataFrame) -> "Holdout":
        encoder = FeatureEncoder.fit(train_df)
        encoded_train_df, encoded_test_df = (
            materialize(filter_labelled_rows(encoder.transform(df)))
            for df in (train_df, test_df)
        )
        return cls(TrainingSet(encoded_train_df), encoded_test_df)

    def r2(
        self, sizes: Sequence[int], depths: Sequence[int], seed: int
    ) -> dict[Candidate, float | None]:
        """Return R squared per size and depth, or None without training rows or label variance."""
        settings = FINAL_MODEL.settings | {
            "n_trees": max(sizes),
            "max_depth": max(depths),
        }
        model = replace(FINAL_MODEL, settings=settings).fit(self.training, seed)
        return {
            c: r2
            for depth in depths
            for c, r2 in self._r2_at(model, sizes, depth).items()
        }

    def _r2_at(
        self, model: Model, sizes: Sequence[int], depth: int
    ) -> dict[Candidate, float | None]:
        if isinstance(model, Forest):
            scored_df = model.predict_first(self.held_out, sizes, depth)
        else:
            predictions_expr = f"array_repeat(prediction, {len(sizes)}) AS predictions"
            scored_df = model.predict(self.held_out).selectExpr("cfa", predictions_expr)
        mse_exprs = (
            f"avg(pow(predictions[{index}] - cfa, 2))" for index in range(len(sizes))
        )
        scores = scored_df.selectExpr(
            *(f"1 - try_divide({mse}, var_pop(cfa))" for mse in mse_exprs)
        ).first()
        return {
            Candidate(size, depth): r2 for size, r2 in zip(sizes, scores, strict=True)
        }


def run_grid_search(
    train_df: DataFrame,
    test_df: DataFrame,
    tree_counts: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
    seed: int = DEFAULT_SEED,
    n_folds: int = N_FOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Return per-fold R squared scores and a per-candidate summary from train and test step logs.

    Folds are assigned by hashing the row id and seed, so duplicates share a fold. ``mean_r2``
    ignores folds with an undefined score. Only the best candidate is refitted on the full training
    log and given a ``test_r2``. Ties are broken by fewest trees, then lowest depth.
    """
    spark, sizes, depths = (
        train_df.sparkSession,
        sorted(set(tree_counts)),
        sorted(set(depths)),
    )
    if min(sizes, default=0) < 1 or min(depths, default=0) < 1:
        raise ValueError(
            "The grid must hold positive numbers of trees and positive depths."
        )
    fold_expr = f"pmod(xxhash64(row_id, {seed}L), {n_folds})"

    def score_fold(fold: int) -> dict[Candidate, float | None]:
        is_held_out = f"{fold_expr} = {fold}"
        holdout = Holdout.of(
            train_df.filter(f"NOT {is_held_out}"), train_df.filter(is_held_out)
        )
        return holdout.r2(sizes, depths, seed)

    fold_scores = run_together(spark, score_fold, range(n_folds), MAX_CONCURRENT_FOLDS)
    mean_scores = {
        c: _mean_ignoring_nulls([scores[c] for scores in fold_scores])
        for c in sorted(fold_scores[0])
    }
    # The mean is undefined either for all candidates or for none, and max returns the first on ties.
    best = max(mean_scores, key=lambda candidate: mean_scores[candidate] or 0)
    test_holdout = Holdout.of(train_df, test_df)
    test_r2 = test_holdout.r2([best.n_trees], [best.max_depth], seed)
    n_train = test_holdout.training.n_rows

    fold_rows = [
        (fold, *c, r2)
        for fold, scores in enumerate(fold_scores)
        for c, r2 in scores.items()
    ]
    summary_rows = [
        (*c, n_train, mean, c == best, test_r2.get(c))
        for c, mean in mean_scores.items()
    ]
    return create_small_df(spark, fold_rows, FOLD_SCHEMA), create_small_df(
        spark, summary_rows, CANDIDATE_SCHEMA
    )


def _mean_ignoring_nulls(scores: Sequence[float | None]) -> float | None:
    non_null_scores = [score for score in scores if score is not None]
    return fmean(non_null_scores) if non_null_scores else None
