"""Vocabularies and label statistics, fitted once and applied to any step log."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from firsttry.features.keys import (
    CATEGORIES,
    KEY_COLUMNS,
    RATE_FEATURES,
    unpivot_keys,
    with_parsed_fields,
)
from firsttry.operators.lookups import ROW_OVERHEAD_BYTES, Lookup, join_lookups
from firsttry.operators.ordered import add_row_numbers
from firsttry.operators.reshape import union_with_label
from firsttry.schema import FEATURES
from firsttry.sources.outputs import OutputVersion


@dataclass(frozen=True)
class KeySummary:
    """Statistics for one key's lookup table. The means are defaults for values unseen in train."""

    n_values: int = 0
    first_position: int = 0
    size_bytes: int = 0
    mean_count: float | None = None
    mean_rate: float | None = None


def count_keys(train: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """Compute ``n_rows`` and ``n_correct`` on train, and ``n_test_rows``, for each key value."""
    splits = {"train": train} if test is None else {"train": train, "test": test}
    return (
        unpivot_keys(
            union_with_label(splits, "split"), ["split = 'train' AS in_train", "cfa"]
        )
        .groupBy("key_name", "key_value")
        .agg(
            expr("count_if(in_train) AS n_rows"),
            expr("count_if(in_train AND cfa = 1) AS n_correct"),
            expr("count_if(NOT in_train) AS n_test_rows"),
        )
    )


def fallbacks() -> list[Column]:
    """Return ``mean_count`` and ``mean_rate`` aggregates over the key values seen in train.

    Values are weighted equally regardless of row count, so this is not the overall success rate.
    """
    return [
        expr("avg(n_correct) FILTER (WHERE n_rows > 0) AS mean_count"),
        expr("avg(try_divide(n_correct, n_rows)) AS mean_rate"),
    ]


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes steps as the 15 model features. Lookup tables stay distributed at any size.

    Category codes start at 0, ordered by code point with null first. Out-of-vocabulary values get
    the next unused code. Rates use no smoothing or holdout, so a training row's rates include its
    own label, and a key value that occurs only once leaks that label.
    """

    keys: DataFrame
    summaries: dict[str, KeySummary]

    @classmethod
    def fit(cls, train: DataFrame, test: DataFrame | None = None) -> "FeatureEncoder":
        """Fit all keys in one pass. ``test`` extends the vocabularies; its labels are ignored."""
        keys = add_row_numbers(
            count_keys(train, test), ["key_name", "key_value"], "position"
        )
        key_stats = keys.groupBy("key_name").agg(
            expr("count(*) AS n_values"),
            expr("min(position) AS first_position"),
            expr(
                f"sum({ROW_OVERHEAD_BYTES} + nvl(octet_length(key_value), 0)) AS size_bytes"
            ),
            *fallbacks(),
        )
        summaries = {key: KeySummary(*stats) for key, *stats in key_stats.collect()}
        return cls(keys, {key: summaries.get(key, KeySummary()) for key in KEY_COLUMNS})

    @classmethod
    def load(cls, version: OutputVersion) -> "FeatureEncoder":
        summaries = version.read_note("key_summaries")
        return cls(
            version.read("keys"), {key: KeySummary(**s) for key, s in summaries.items()}
        )

    def save(self, version: OutputVersion) -> None:
        version.write("keys", self.keys)
        version.write_note(
            "key_summaries", {key: asdict(s) for key, s in self.summaries.items()}
        )

    def vocabularies(self) -> DataFrame:
        """Return ``category``, ``value``, ``code`` and the ``in_train`` and ``in_test`` flags."""
        offsets_sql = ", ".join(
            f"'{key}', {self.summaries[key].first_position}L" for key in CATEGORIES
        )
        return self.keys.filter(col("key_name").isin(*CATEGORIES)).selectExpr(
            "key_name AS category",
            "key_value AS value",
            f"position - map({offsets_sql})[key_name] AS code",
            "n_rows > 0 AS in_train",
            "n_test_rows > 0 AS in_test",
        )

    def transform(
        self, steps: DataFrame, keep: Sequence[str] = ("row_id", "cfa")
    ) -> DataFrame:
        """Return one row per step with the ``keep`` columns and the 15 features.

        A step's label, timestamps, durations, attempts and hints are unknown at prediction time,
        so they are not used as feature inputs.
        """
        parsed = with_parsed_fields(steps)
        joined = join_lookups(parsed, [self._lookup(key) for key in KEY_COLUMNS])
        defaults = {
            "personal_cfac": _to_double_literal(self.summaries["student"].mean_count)
        }
        for key, summary in self.summaries.items():
            defaults[RATE_FEATURES[key]] = _to_double_literal(summary.mean_rate)
            defaults[f"{key}_code"] = f"{summary.n_values}L"
        return joined.selectExpr(
            *(name for name in keep if name not in FEATURES),
            *(
                f"nvl({f}, {defaults[f]}) AS {f}" if f in defaults else f
                for f in FEATURES
            ),
        )

    def is_unseen(self, category: str) -> str:
        """Return a SQL predicate on the features that matches out-of-vocabulary values."""
        return f"{category}_code = {self.summaries[category].n_values}"

    def _lookup(self, key: str) -> Lookup:
        summary = self.summaries[key]
        columns = [
            f"key_value AS {KEY_COLUMNS[key]}",
            f"position - {summary.first_position} AS {key}_code",
            f"try_divide(n_correct, n_rows) AS {RATE_FEATURES[key]}",
        ]
        if key == "student":
            columns.append("if(n_rows > 0, double(n_correct), NULL) AS personal_cfac")
        table = self.keys.filter(f"key_name = '{key}'").selectExpr(*columns)
        return Lookup(table, [KEY_COLUMNS[key]], summary.size_bytes)


def _to_double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"{value!r}D"
