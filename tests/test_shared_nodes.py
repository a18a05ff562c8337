"""Check histograms of nodes shared across trees against a per-tree reference implementation."""

import tracemalloc

import numpy as np
import pytest

from firsttry.models.growth import GrowthLimits, grow_trees, find_shared_nodes
from firsttry.models.tree_tasks import (
    N_BINS,
    bootstrap_weights,
    build_condition_bitmaps,
    follow,
    count_end_nodes,
)


def make_synthetic_block(block_id, n_rows):
    rng = np.random.default_rng(block_id)
    bins = rng.integers(N_BINS, size=(16, n_rows), dtype=np.uint8)
    bins[3] = 0
    bins[-1] = (bins[0] > 3) & (bins[1] > rng.integers(8, size=n_rows))
    return block_id, bins


def compute_reference_histograms(route, bins, weights):
    masks = [np.ones(len(weights), dtype=bool)]
    for parents, conditions in route:
        splits = zip(
            parents, *np.divmod(conditions // 2, N_BINS), conditions % 2, strict=True
        )
        masks = [
            masks[parent] & ((bins[feature] > threshold) == side)
            for parent, feature, threshold, side in splits
        ]
    return [
        [
            [
                np.bincount(feature_bins[mask], row_weights[mask], N_BINS)
                for feature_bins in bins[:-1]
            ]
            for mask in masks
        ]
        for row_weights in (weights, weights * bins[-1])
    ]


@pytest.mark.parametrize("n_rows", [301, 100_003])
def test_shared_and_unshared_node_histograms_match_reference(n_rows):
    blocks = [make_synthetic_block(0, n_rows), make_synthetic_block(1, 5)]
    levels = []
    bins = np.hstack([bins for _, bins in blocks])

    def compute_and_check_histograms(routes):
        levels.append(find_shared_nodes(routes))
        histograms = dict(levels[-1].count_labels(3, blocks))
        for tree, route in routes.items():
            weights = np.hstack([bootstrap_weights(3, tree, block) for block in blocks])
            assert np.array_equal(
                histograms[tree], compute_reference_histograms(route, bins, weights)
            )
        return histograms

    grow_trees(compute_and_check_histograms, range(9), GrowthLimits(max_depth=6))
    assert [len(node.trees) for node in levels[0].shared] == [9] and not levels[0].own
    assert levels[1].shared and levels[-1].own
    assert not list(levels[0].count_labels(3, []))


def test_node_is_shared_regardless_of_split_order():
    def make_route(*conditions):
        return [(np.array([0]), np.array([condition])) for condition in conditions]

    equivalent_routes = [
        make_route(10, 71),
        make_route(71, 10),
        make_route(20, 71, 10),
        make_route(67, 10, 71),
    ]
    level = find_shared_nodes(dict(enumerate([*equivalent_routes, make_route(10, 70)])))
    assert [node.trees for node in level.shared] == [[0, 1, 2, 3]]
    assert {tree: count_end_nodes(route) for tree, (route, _) in level.own.items()} == {
        4: 1
    }


def test_single_tree_root_histograms_match_reference():
    block = make_synthetic_block(0, 301)
    ((_, histograms),) = find_shared_nodes({0: []}).count_labels(None, [block])
    assert np.array_equal(
        histograms, compute_reference_histograms([], block[1], np.ones(301))
    )


def test_small_node_row_lookup_unpacks_few_bitmap_words(monkeypatch):
    (_, bins), byte_counts, original_unpackbits = (
        make_synthetic_block(0, 100_003),
        [],
        np.unpackbits,
    )

    def unpackbits_spy(packed, **kwargs):
        byte_counts.append(packed.size)
        return original_unpackbits(packed, **kwargs)

    monkeypatch.setattr(np, "unpackbits", unpackbits_spy)
    route = [(np.array([0, 0]), np.array([0, 61]))]
    node_indices, row_indices = follow(
        route, build_condition_bitmaps(bins, [route]), bins.shape[1]
    )
    for node_index, bin_index in enumerate([0, 31]):
        assert (
            sorted(row_indices[node_indices == node_index])
            == np.flatnonzero(bins[0] == bin_index).tolist()
        )
    assert sum(byte_counts) < len(row_indices)


def test_peak_memory_is_bounded_for_many_trees_on_identical_rows():
    block = (0, np.ones((16, 2**17), dtype=np.uint8))
    n_trees = 340
    level = find_shared_nodes(dict.fromkeys(range(n_trees), ()))
    tracemalloc.start()
    histograms = dict(level.count_labels(3, [block]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for tree in (0, 1, n_trees - 1):
        expected = compute_reference_histograms(
            [], block[1], bootstrap_weights(3, tree, block)
        )
        assert np.array_equal(histograms[tree], expected)
    assert peak_bytes < 2 * n_trees * 2**17


def test_selective_node_unpacks_only_part_of_block(monkeypatch):
    block = make_synthetic_block(0, 100_003)
    bit_counts = []
    original_unpackbits = np.unpackbits

    def unpackbits_spy(packed, **kwargs):
        bit_counts.append(8 * packed.size)
        return original_unpackbits(packed, **kwargs)

    monkeypatch.setattr(np, "unpackbits", unpackbits_spy)
    # The first 8 bins of feature 0 hold a quarter of the rows, scattered throughout the block.
    route = [(np.array([0]), np.array([14]))]
    ((_, histograms),) = find_shared_nodes({0: route}).count_labels(3, [block])
    assert np.array_equal(
        histograms,
        compute_reference_histograms(route, block[1], bootstrap_weights(3, 0, block)),
    )
    assert sum(bit_counts) < 0.3 * 100_003
