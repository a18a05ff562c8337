"""Training data preparation, and the interface and helpers shared by all models."""

from collections.abc import Callable, Hashable, Sequence
from math import ceil, sqrt
from threading import Lock
from typing import Protocol

from pyspark.ml import PredictionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from firsttry.functions.labels import is_labelled, success_counts
from firsttry.models.binning import BinnedRows
from firsttry.operators.lookups import attach_lookup
from firsttry.schema import FEATURES
from firsttry.sources.scratch import materialize, ensure_checkpoint_folder

DEFAULT_SEED = 7

# A tree learner scans each partition and then merges their statistics. To balance the two costs,
# the partition count grows with the square root of the row count, until partitions reach the task
# size limit. The count never depends on the cluster, as that would change the bootstrap samples.
PARTITION_SCALE = 256
MAX_PARTITION_ROWS = 5_000_000


class Model(Protocol):
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. The input must have no null features."""


def filter_complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a null in any feature column, as they cannot be scored."""
    return features.dropna(
        subset=[name for name in FEATURES if name in features.columns]
    )


def filter_labelled_rows(features: DataFrame) -> DataFrame:
    """Keep rows usable for training or evaluation: no null features and a label of 0 or 1."""
    return filter_complete_rows(features).filter(is_labelled())


def feature_array() -> Column:
    """Build an array of the 15 features as unscaled doubles, treating category codes as numeric."""
    return expr(f"array({', '.join(f'double({name})' for name in FEATURES)})")


def with_query_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``query_id`` and materialize the result."""
    return materialize(df.withColumn("query_id", monotonically_increasing_id()))


def compute_per_distinct_point(
    df: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run an expensive computation once per distinct feature vector and join the results back.

    ``compute`` receives the deduplicated features with a ``query_id``, and returns results keyed
    by that column.
    """
    points_df = with_query_ids(df.selectExpr(*FEATURES).distinct())
    return attach_lookup(
        df, points_df.join(compute(points_df), "query_id").drop("query_id"), FEATURES
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return df.withColumn("features", array_to_vector(feature_array()))


def with_model_outputs(df: DataFrame, models: Sequence[PredictionModel]) -> DataFrame:
    """Add ``outputs``, an array with each MLlib model's prediction."""
    scored_df = with_feature_vector(df)
    output_cols = [f"_output_{index}" for index in range(len(models))]
    for name, model in zip(output_cols, models, strict=True):
        scored_df = (
            model.setPredictionCol(name)
            .transform(scored_df)
            .drop("rawPrediction", "probability")
        )
    return scored_df.selectExpr(
        *df.columns, f"array({', '.join(output_cols)}) AS outputs"
    )


class TrainingSet:
    """The labelled rows of a feature table, including duplicates, shared across model fits.

    ``max_rows`` takes a reproducible sample of roughly that size. This is needed when the log is
    so large that a fully grown tree would not fit in memory. By default, all rows are used.
    ``fits_at_once`` is the number of concurrent fits. It affects task sizing but not results.
    """

    def __init__(
        self, features: DataFrame, max_rows: int | None = None, fits_at_once: int = 1
    ):
        self.spark = features.sparkSession
        self.fits_at_once = fits_at_once
        self.rows = filter_labelled_rows(features)
        if max_rows is not None:
            self.rows = self.rows.sample(
                min(max_rows / max(self.rows.count(), 1), 1.0), seed=0
            )
            self.rows = materialize(self.rows)
        self.n_rows, self.n_correct = self.rows.agg(*success_counts()).first()
        self._vectors: dict[int, DataFrame] = {}
        self._binned: dict[int, BinnedRows] = {}
        self._scored: dict[Hashable, tuple[Lock, list[tuple[DataFrame, DataFrame]]]] = (
            {}
        )
        self._lock = Lock()

    @property
    def mean_label(self) -> float | None:
        return self.n_correct / self.n_rows if self.n_rows else None

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_correct < self.n_rows

    @property
    def n_partitions(self) -> int:
        return ceil(
            max(
                1, sqrt(self.n_rows) / PARTITION_SCALE, self.n_rows / MAX_PARTITION_ROWS
            )
        )

    def vectors(self, min_partitions: int = 1) -> DataFrame:
        """Return ``features`` and ``label``, shuffled evenly and checkpointed on first use.

        The checkpoint fixes the partitioning and row order, so a task retried after an executor
        failure reads the same rows in the same order.
        """
        n_partitions = max(self.n_partitions, min_partitions)
        with self._lock:
            if n_partitions not in self._vectors:
                ensure_checkpoint_folder(self.spark)
                shuffled_df = (
                    self.rows.select("row_id", "cfa", *FEATURES)
                    .repartition(n_partitions)
                    .sortWithinPartitions(expr("xxhash64(row_id)"))
                )
                vectors_df = with_feature_vector(shuffled_df).selectExpr(
                    "features", "double(cfa) AS label"
                )
                self._vectors[n_partitions] = vectors_df.checkpoint()
            return self._vectors[n_partitions]

    def binned(self, n_partitions: int | None = None) -> BinnedRows:
        """Return the binned rows used for tree training, computing them on first use."""
        n_partitions = n_partitions or self.n_partitions
        with self._lock:
            if n_partitions not in self._binned:
                self._binned[n_partitions] = BinnedRows.of(
                    self.rows, self.n_rows, n_partitions
                )
            return self._binned[n_partitions]

    def scored_once(
        self, key: Hashable, df: DataFrame, score: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``score(df)``, memoized across all models that use the same ``key``."""
        # Plans that read the same directory compare equal even if its files have been replaced.
        input_files = frozenset(df.inputFiles())
        with self._lock:
            lock, cache_entries = self._scored.setdefault(
                (key, input_files), (Lock(), [])
            )
        with lock:
            for input_df, scored_df in cache_entries:
                if input_df.schema == df.schema and input_df.sameSemantics(df):
                    return scored_df
            cache_entries.append((df, scored_df := score(df)))
            return scored_df

    def feature_statistics(self, *aggregates: str) -> list[list[float | None]]:
        """Return a list of per-feature values for each named SQL aggregate function."""
        agg_exprs = (
            ", ".join(f"{func}({name})" for name in FEATURES) for func in aggregates
        )
        return list(
            self.rows.selectExpr(*(f"array({exprs})" for exprs in agg_exprs)).first()
        )
