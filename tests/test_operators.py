"""Test the generic operators against hand-computed results and single-machine implementations."""

import random
from collections import Counter, defaultdict
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from firsttry.operators.histograms import Bins, compute_histograms
from firsttry.operators.jumps import range_jumps
from firsttry.operators.lookups import SALT, HotKeys, attach_lookup
from firsttry.operators.ordered import SLICE, Slicing, add_row_numbers, add_running_sums
from firsttry.operators.quality import (
    duplicate_counts,
    deduplicate_keep_first,
    null_counts,
)
from firsttry.operators.quantiles import QUARTILES, describe, quantiles
from firsttry.operators.reshape import create_small_df
from firsttry.session import default_settings
from tests.comparing import assert_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
groups = st.sampled_from([None, "hot"]) | st.text("abc", max_size=3)


@pytest.fixture
def many_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_describe_interpolates_quartiles_and_uses_sample_stddev(spark):
    df = create_small_df(
        spark, [(v, None) for v in (1, 2, 3, 10, None, nan)], "`a b` double, c int"
    )
    expected = [
        ("a b", 4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("c", 0, *[None] * 7),
    ]
    assert_rows(describe(df, ["a b", "c"]), expected, tolerance=1e-6)


@few_examples
@given(
    st.lists(st.tuples(groups, st.integers(-9, 9) | st.floats(-1e9, 1e9)), max_size=120)
)
def test_quantiles_match_numpy(spark, rows):
    values_by_group = defaultdict(list)
    for group, value in rows:
        values_by_group[group].append(float(value))
    probabilities = list(QUARTILES.values())
    expected = [
        (g, len(v), *np.quantile(v, probabilities).tolist())
        for g, v in values_by_group.items()
    ]
    df = create_small_df(spark, rows, "g string, v double")
    assert_rows(quantiles(df, ["g"], "v", QUARTILES), expected, tolerance=1e-6)


def test_ungrouped_quantiles_handle_infinities(spark):
    df = create_small_df(spark, [(-inf,), (-0.0,), (0.0,), (inf,), (inf,)], "v double")
    probabilities = {"lowest": 0, "middle": 0.5, "high": 0.9}
    assert_rows(quantiles(df, [], "v", probabilities), [(5, -inf, 0.0, inf)])


def test_histogram_includes_upper_bound_and_drops_out_of_range_values(spark):
    values = [(value,) for value in (-1, 0, 0.5, 1, 2, 4, 5, None, nan, inf)]
    result_df = compute_histograms(
        create_small_df(spark, values, "v double"), {"v": Bins(2, upper=4)}
    )
    assert_rows(
        result_df, [("v", 0, 0.0, 2.0, 3, 0.3, 0.6), ("v", 1, 2.0, 4.0, 2, 0.2, 1.0)]
    )


def test_histogram_assigns_each_integer_to_its_own_bin(spark):
    result_df = compute_histograms(spark.range(100), {"id": Bins(100, upper=100)})
    assert_rows(
        result_df.select("bin", "n_values"), [(index, 1) for index in range(100)]
    )


def test_histogram_handles_negative_bounds_with_no_values_in_range(spark):
    result_df = compute_histograms(spark.range(3), {"id": Bins(1, lower=-4, upper=-2)})
    assert_rows(result_df, [("id", 0, -4.0, -2.0, 0, None, None)])


def test_jump_threshold_is_inclusive_and_new_extremes_extend_range(spark):
    values = [None, 10, 459, 909, None, 1000, -440, -441, 2000]
    df = create_small_df(spark, [*enumerate(values), (3, 909)], "place int, v int")
    expected = [
        (3, "above", 10.0, 459.0),
        (6, "below", 10.0, 1000.0),
        (8, "above", -441.0, 1000.0),
    ]
    assert_rows(range_jumps(df, ["v"], "place").drop("column_name", "value"), expected)
    assert range_jumps(df, ["v"], "place", start="first_row").isEmpty()
    assert (
        range_jumps(df.filter("place > 0"), ["v"], "place", start="first_row").count()
        == 3
    )


@few_examples
@given(
    st.lists(
        st.tuples(groups, st.none() | st.integers(-60, 60)), min_size=30, max_size=120
    )
)
def test_jumps_per_group_match_sequential_scan(spark, rows):
    seen, expected = defaultdict(list), []
    for position, (group, value) in enumerate(rows):
        if value is not None:
            previous_values = seen[group] or [value]
            if value - max(previous_values) >= 5 or min(previous_values) - value >= 5:
                expected.append((position, group))
            seen[group].append(value)
    df = create_small_df(
        spark, [(i, *row) for i, row in enumerate(rows)], "i int, g string, v int"
    )
    assert_rows(
        range_jumps(df, ["v"], "i", ["g"], threshold=5).select("i", "g"), expected
    )


@few_examples
@given(st.dictionaries(st.integers(-(2**63), 2**63 - 1), groups, max_size=120))
def test_running_sums_match_sequential_count(spark, group_of):
    counts, expected = Counter(), []
    for position, group in sorted(group_of.items()):
        counts[group] += 1
        expected.append((position, group, counts[group]))
    df = create_small_df(spark, group_of.items(), "place bigint, g string")
    assert_rows(
        add_running_sums(df, Slicing.of(df, ["g"], "place"), {"n": "1"}), expected
    )


def test_slicing_splits_only_hot_groups_and_balances_skewed_values(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id % 100) AS g", "pow(id, 4) AS v"
    )
    slice_sizes_df = Slicing.of(df, ["g"], "v").assign(df).groupBy("g", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3000 / 10
    assert slice_sizes_df.filter("g IS NOT NULL").count() == 100


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    values = random.Random(3).sample(range(10_000), 500)
    df = create_small_df(spark, [(value,) for value in values], "v int").repartition(5)
    expected = [
        (value, position) for position, value in enumerate(sorted(values, reverse=True))
    ]
    assert_rows(add_row_numbers(df, [desc("v")], "place"), expected)


def make_skewed_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL ELSE string(id) END AS key"
    return spark.range(0, 3000, numPartitions=8).selectExpr("id", key_expr)


def test_hot_key_is_distributed_across_all_salts(spark):
    (hot_keys,) = HotKeys.find(make_skewed_rows(spark), [["key"]])
    bucket_sizes_df = (
        hot_keys.spread(make_skewed_rows(spark)).groupBy("key", SALT).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] == 1000 / 8


def test_lookup_join_preserves_all_rows_without_broadcast(spark, no_broadcast):
    lookup_df = create_small_df(
        spark, [(None, -1), ("1", 1), ("absent", 2)], "key string, found int"
    )
    joined_df = attach_lookup(make_skewed_rows(spark), lookup_df, ["key"])
    expected = [(i, -1 if i % 3 == 0 else 1 if i == 1 else None) for i in range(3000)]
    assert_rows(joined_df.select("id", "found"), expected)


def test_duplicate_checks_treat_nan_as_null(spark):
    df = create_small_df(
        spark, [(5, 1, None), (3, 1, nan), (4, 1, 2)], "id int, count int, v double"
    )
    assert_rows(duplicate_counts(df), [(3, 0)])
    assert_rows(duplicate_counts(df, ["count", "v"]), [(3, 1)])
    assert_rows(null_counts(df), [("id", 0), ("count", 0), ("v", 2)])
    assert_rows(deduplicate_keep_first(df, "id"), [(3, 1, None, 2), (4, 1, 2.0, 1)])
