"""Rank documents by quality with a Bradley-Terry model, and apply a quantile threshold.

A document's strength is linear in its features, and the probability that one document is preferred
to another is the logistic function of the difference of their strengths. Fitting is therefore a
logistic regression without intercept on the feature differences of preference pairs.
"""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from firsttry.llm.frames import resolve_binary_labels, limit_arrow_batch_size
from firsttry.llm.text_statistics import STATISTICS, text_statistics
from firsttry.operators.ordered import add_row_numbers
from firsttry.sources.scratch import materialize, materialize_with_metrics

# Resolution and range of the exact strength histogram used to compute quantiles.
BINS_PER_UNIT = 256
MAX_STRENGTH = 128


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature in ``STATISTICS``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, features_df: DataFrame, preferences_df: DataFrame, ridge: float = 5e-5
    ) -> "Ranker":
        """Minimise the logistic loss over all (``winner``, ``loser``) id pairs.

        Pairs with an unknown id are skipped, and features are averaged over duplicate ids. If
        there are no pairs, all weights are 0.
        """
        mean_features = array(*(avg(name) for name in STATISTICS))
        doc_features_df = features_df.groupBy("doc_id").agg(
            mean_features.alias("features")
        )
        # Emit each pair in both directions: the loss is the same, and the fit sees both labels.
        diff_expr = "zip_with(won, lost, (a, b) -> float((a - b) * (2 * label - 1))) AS features"
        pairs_df, metrics = materialize_with_metrics(
            preferences_df.select("winner", "loser")
            .join(doc_features_df.toDF("winner", "won"), "winner")
            .join(doc_features_df.toDF("loser", "lost"), "loser")
            .withColumn("label", explode(lit([0, 1])))
            .selectExpr("label", diff_expr),
            n=F.count("*"),
        )
        if not metrics["n"]:
            return cls((0.0,) * len(STATISTICS))
        regression = LogisticRegression(fitIntercept=False, regParam=ridge, tol=1e-5)
        model = regression.fit(
            pairs_df.withColumn("features", array_to_vector("features"))
        )
        return cls(tuple(model.coefficients.toArray().tolist()))

    def strength(self) -> Column:
        terms = zip(self.weights, STATISTICS, strict=True)
        return expr(" + ".join(f"{weight!r}D * {name}" for weight, name in terms))


def build_preference_pairs(labels_df: DataFrame, pairs_per_row: int = 2) -> DataFrame:
    """Build pairs of a ``winner`` with label 1 and a ``loser`` with label 0.

    Each minority-class row gets one slot, and in each round the majority-class rows are assigned
    to the slots round-robin. Every row is therefore paired unless a class is empty, and the pair
    count is linear, not quadratic, in the label count. ``labels_df`` has one row per ``doc_id``.
    """
    label_counts = dict(labels_df.groupBy("label").count().collect())
    minority_label = min((0, 1), key=lambda label: label_counts.get(label, 0))
    n_slots = max(label_counts.get(minority_label, 0), 1)
    is_minority = col("label") == minority_label
    numbered_df = add_row_numbers(
        labels_df, [~is_minority, xxhash64("doc_id"), "doc_id"], "number"
    )
    minority_df = numbered_df.filter(is_minority).selectExpr(
        "number AS slot", "doc_id AS holder"
    )
    # Each block of n_slots rows covers every slot once, starting from its own hashed offset.
    offset_expr = f"pmod(xxhash64(number DIV {n_slots}, turn), {n_slots})"
    pairs_df = (
        numbered_df.filter(~is_minority)
        .withColumn("turn", explode(sequence(lit(1), lit(pairs_per_row))))
        .withColumn("slot", expr(f"(number + {offset_expr}) % {n_slots}"))
        .join(minority_df, "slot")
    )
    winner_loser_cols = (
        ["holder", "doc_id"] if minority_label == 1 else ["doc_id", "holder"]
    )
    return pairs_df.select(winner_loser_cols).toDF("winner", "loser")


def score_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    drop_share: float | None = None,
    cut_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1, and ``kept`` for each input row.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good). ``kept`` is false for the
    lowest-ranked ``drop_share`` of documents, which defaults to the quantile that maximises label
    accuracy. The score increases with strength and equals ``cut_score`` at that quantile.

    Null text is scored as empty. Documents of equal strength fall on the same side of the
    threshold. Null labels and tied conflicting labels are ignored; if a class has no labels, all
    documents tie. Duplicate rows are each scored, other columns are ignored, and empty input gives
    an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    stats_df = docs.select("doc_id", text_statistics().alias("statistics"))
    features_df = materialize(stats_df.select("doc_id", "statistics.*"))
    # Drop labels with no matching document, or the rows paired with them would be lost to the fit.
    matched_labels_df = materialize(
        resolve_binary_labels(labels_df, "quality").join(
            features_df, "doc_id", "left_semi"
        )
    )
    ranker = Ranker.fit(features_df, build_preference_pairs(matched_labels_df))
    strengths_df = features_df.select("doc_id", ranker.strength().alias("strength"))
    histogram = _StrengthHistogram.count(strengths_df, matched_labels_df)
    threshold = histogram.quantile(
        histogram.best_share() if drop_share is None else drop_share
    )
    odds_against = exp(threshold - col("strength") - log(cut_score / (1 - cut_score)))
    scored_df = strengths_df.withColumn("score", 1 / (1 + odds_against))
    return scored_df.withColumn("kept", col("score") >= cut_score)


@dataclass(frozen=True)
class _StrengthHistogram:
    """Candidate thresholds at the midpoints between non-empty bins.

    Stores the fraction of documents below each threshold and the number of labels it misclassifies.
    """

    cuts: np.ndarray
    shares_below: np.ndarray
    errors: np.ndarray

    @classmethod
    def count(
        cls, strengths_df: DataFrame, labels_df: DataFrame
    ) -> "_StrengthHistogram":
        clipped_expr = f"greatest(least(strength, {MAX_STRENGTH}), -{MAX_STRENGTH})"
        rows = (
            strengths_df.join(labels_df, "doc_id", "left")
            .groupBy(expr(f"floor({clipped_expr} * {BINS_PER_UNIT})"))
            .agg(F.count("*"), expr("count_if(label = 1)"), expr("count_if(label = 0)"))
            .collect()
        )
        bins = np.array(sorted(rows) or [(0, 1, 0, 0)], float)
        centres = (bins[:, 0] + 0.5) / BINS_PER_UNIT
        edges = np.concatenate([centres[:1] - 2, centres, centres[-1:] + 2])
        n_below, positives_below, negatives_below = np.vstack(
            [np.zeros(3), bins[:, 1:].cumsum(0)]
        ).T
        errors = positives_below + negatives_below[-1] - negatives_below
        return cls((edges[:-1] + edges[1:]) / 2, n_below / n_below[-1], errors)

    def best_share(self) -> float:
        """Return the drop fraction with the fewest label errors, breaking ties by widest margin."""
        best_indices = np.flatnonzero(self.errors == self.errors.min())
        midpoint = (self.cuts[best_indices[0]] + self.cuts[best_indices[-1]]) / 2
        return self.shares_below[
            best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]
        ]

    def quantile(self, fraction: float) -> float:
        return float(self.cuts[np.abs(self.shares_below - fraction).argmin()])
