"""Reports on feature quality and cold-start fallback usage in a test log."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from firsttry.features.encoder import count_keys, fallbacks
from firsttry.features.keys import RATE_FEATURES, unpivot_keys
from firsttry.functions.labels import is_labelled, success_counts
from firsttry.functions.numbers import rmse
from firsttry.operators.reshape import create_small_df
from firsttry.schema import FEATURES

# Categorical codes have no meaningful magnitude, so they are excluded from profiling.
NUMERIC_FEATURES = tuple(name for name in FEATURES if not name.endswith("_code"))


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Report the fallback value and the counts of unseen test rows and keys per label statistic."""
    key_stats = (
        count_keys(train, test)
        .groupBy("key_name")
        .agg(
            *fallbacks(),
            expr("count_if(n_rows > 0) AS n_train_keys"),
            expr("sum(n_test_rows) FILTER (WHERE n_rows = 0) AS n_unseen_rows"),
            expr("count_if(n_rows = 0) AS n_unseen_keys"),
        )
    )
    key_features = [("student", "personal_cfac"), *RATE_FEATURES.items()]
    features = create_small_df(
        train.sparkSession, key_features, "key_name string, feature string"
    )
    return features.join(key_stats, "key_name", "left").selectExpr(
        "feature",
        "nvl(n_train_keys, 0) AS n_train_keys",
        "if(feature = 'personal_cfac', mean_count, mean_rate) AS default_value",
        "nvl(n_unseen_rows, 0) AS n_unseen_rows",
        "nvl(n_unseen_keys, 0) AS n_unseen_keys",
    )


def rate_errors(features: DataFrame) -> DataFrame:
    """Compute each success rate's RMSE as a standalone predictor on labelled rows, per ``split``."""
    errors = _aggregate_by_feature(
        features.filter(is_labelled()),
        list(RATE_FEATURES.values()),
        expr("count(*) AS n_rows"),
        rmse("value").alias("rmse"),
    )
    return errors.fillna(0, "n_rows")


def leave_one_out_errors(train: DataFrame) -> DataFrame:
    """Compute each success rate's leave-one-out RMSE on the labelled training rows.

    Rows with the same key and label have the same error, so per-key counts are sufficient. A row
    whose key occurs only once has no leave-one-out rate and is only counted in ``n_alone``.
    """
    map_entries = ", ".join(
        f"'{key}', '{feature}'" for key, feature in RATE_FEATURES.items()
    )
    sq_error_correct = "pow(1 - try_divide(n_correct - 1, n_rows - 1), 2)"
    sq_error_wrong = "pow(try_divide(n_correct, n_rows - 1), 2)"
    return (
        unpivot_keys(train, ["cfa"])
        .groupBy("key_name", "key_value")
        .agg(*success_counts(), expr("count_if(cfa = 0) AS n_wrong"))
        .groupBy(expr(f"map({map_entries})[key_name] AS feature"))
        .agg(
            expr("sum(if(n_rows > 1, n_correct + n_wrong, 0)) AS n_scored"),
            expr("sum(if(n_rows = 1, n_correct + n_wrong, 0)) AS n_alone"),
            expr(
                f"sum(n_correct * {sq_error_correct} + n_wrong * {sq_error_wrong}) AS squares"
            ),
        )
        .selectExpr("* EXCEPT (squares)", "sqrt(try_divide(squares, n_scored)) AS rmse")
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Compute summary statistics and label correlation per ``split`` and numeric feature."""
    # corr() raises an error for a constant column, so compute the Pearson correlation manually.
    pair_filter = "FILTER (WHERE value IS NOT NULL AND cfa IN (0, 1))"
    stddev_product = f"stddev_pop(value) {pair_filter} * stddev_pop(cfa) {pair_filter}"
    has_variance = " AND ".join(
        f"min({x}) {pair_filter} < max({x}) {pair_filter}" for x in ("value", "cfa")
    )
    correlation = f"if({has_variance}, try_divide(covar_pop(value, cfa) {pair_filter}, {stddev_product}), NULL)"
    profile = _aggregate_by_feature(
        features,
        NUMERIC_FEATURES,
        expr("count(value) AS n_values"),
        expr("count_if(value IS NULL) AS n_nulls"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS std"),
        expr("min(value) AS min"),
        expr("max(value) AS max"),
        expr(f"{correlation} AS label_correlation"),
    )
    return profile.fillna(0, ["n_values", "n_nulls"])


def _aggregate_by_feature(
    features: DataFrame, feature_names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``value`` and ``cfa`` per split and feature, returning nulls for an empty split."""
    group_keys = ["split", "feature"]
    unpivoted = features.unpivot(
        ["split", "cfa"], list(feature_names), "feature", "value"
    )
    combinations = product(("train", "test"), feature_names)
    all_groups = create_small_df(
        features.sparkSession, combinations, "split string, feature string"
    )
    return all_groups.join(
        unpivoted.groupBy(group_keys).agg(*aggregates), group_keys, "left"
    )
