"""Executor-side shingle operations: compute MinHash signatures and compare sets within a tile."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firsttry.llm.arrays import (
    offsets,
    concat_ranges,
    coalesce_batches,
    splitmix64_mix,
    iter_sorted_groups,
)
from firsttry.llm.words import Words
from firsttry.operators.in_task import register_pickle_by_value

N_SAMPLES = 128
SAMPLE_BYTES = 4
COLUMNS_PER_BATCH = 4096


def shingle_sets(shingle_words: int, texts: pa.Array) -> dict:
    """Return the distinct shingle hashes of each text."""
    hashes, bounds = _hash_shingles(texts, shingle_words)
    sets = [np.unique(hashes[start:stop]) for start, stop in pairwise(bounds)]
    values = np.concatenate(sets).view(np.int64)
    return {"shingles": pa.ListArray.from_arrays(offsets(list(map(len, sets))), values)}


def sample_tokens(shingle_words: int, seed: int, texts: pa.Array) -> dict:
    """Return each text's shingle count and MinHash signature over ``N_SAMPLES`` permutations.

    Two sets share a MinHash value with probability equal to their Jaccard similarity. ``samples``
    keeps four bytes per value, for bucketing; ``sketch`` keeps one, for estimating similarity.
    """
    hashes, bounds = _hash_shingles(texts, shingle_words)
    sizes = np.diff(bounds)
    signatures = np.zeros((len(texts), N_SAMPLES), np.uint32)
    if len(hashes):
        multipliers = (
            splitmix64_mix(np.arange(N_SAMPLES, dtype=np.uint64) + seed * N_SAMPLES + 1)
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, bounds[:-1][sizes > 0])
            for multiplier in multipliers
        ]
        signatures[sizes > 0] = np.stack(min_hashes, axis=1)
    return {
        "size": sizes,
        "samples": [row.tobytes() for row in signatures],
        "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
    }


def screen_tiles(min_agreement: int, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Keep rows whose sketch matches another in the tile in ``min_agreement`` or more positions."""

    def filter_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
        is_candidate = (
            _count_sketch_matches(sketches.reshape(-1, N_SAMPLES)) >= min_agreement
        )
        return tile.filter(_filter_owned_pairs(tile, is_candidate).any(1))

    candidate_batches = coalesce_batches(
        map(filter_candidates, iter_sorted_groups(batches, "tile"))
    )
    return (batch.drop_columns(["sketch"]) for batch in candidate_batches)


def verify_tiles(threshold: float, batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Link texts in each tile by exact Jaccard similarity, yielding ``n_links`` and ``anchor``.

    The anchor is the root of the text's connected component in the tile. Anchors preserve
    connectivity, so a tile yields one row per linked text rather than one per pair. A tile's rows
    must be sorted by ``text_id``.
    """

    def find_links(tile: pa.RecordBatch) -> pa.RecordBatch:
        sizes = tile["shingles"].value_lengths().to_numpy()
        intersections = _compute_intersection_sizes(tile["shingles"])
        adjacency = _filter_owned_pairs(
            tile, intersections / (sizes[:, None] + sizes - intersections) >= threshold
        )
        text_ids = tile["text_id"]
        n_links = adjacency @ tile["copies"].to_numpy()
        columns = {
            "text_id": text_ids,
            "n_links": n_links,
            "anchor": text_ids.take(_find_component_roots(adjacency)),
        }
        return pa.record_batch(columns).filter(n_links > 0)

    return coalesce_batches(map(find_links, iter_sorted_groups(batches, "tile")))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word shingle hashes, and each text's offset into it."""
    words = Words(texts)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle size still produces a shingle.
    padded = np.zeros(len(words.hashes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + shingle_words * words.owners] = words.hashes
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes = splitmix64_mix(hashes + padded[offset : offset - shingle_words])
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    return hashes[concat_ranges(starts, n_shingles)], offsets(n_shingles)


def _count_sketch_matches(sketches: np.ndarray) -> np.ndarray:
    blocks = (
        sketches[start : start + 32, None] for start in range(0, len(sketches), 32)
    )
    return np.concatenate(
        [(block == sketches).sum(2, dtype=np.uint8) for block in blocks]
    )


def _filter_owned_pairs(tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
    """Keep only the pairs owned by this tile, so that each link is counted once.

    A pair belongs to the first bucket that contains both texts. In a tile of two blocks, the pairs
    within a block belong to that block's own tile.
    """
    sides = tile["side"].to_numpy()
    pair_mask &= sides[:, None] + sides == 0
    np.fill_diagonal(pair_mask, False)
    return (
        pair_mask & (_compute_intersection_sizes(tile["earlier"]) == 0)
        if pair_mask.any()
        else pair_mask
    )


def _compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, value_ids, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Only values that occur in more than one set, but not in all, need a column.
    needs_column = (counts > 1) & (counts < len(sets))
    set_indices = set_indices[needs_column[value_ids]]
    columns = (np.cumsum(needs_column) - 1)[value_ids[needs_column[value_ids]]]
    intersections = np.full((len(sets), len(sets)), float((counts == len(sets)).sum()))
    for start in range(0, n_columns := int(needs_column.sum()), COLUMNS_PER_BATCH):
        membership = np.zeros(
            (len(sets), min(COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + COLUMNS_PER_BATCH)
        membership[set_indices[in_batch], columns[in_batch] - start] = 1
        intersections += membership @ membership.T
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(1)
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots[next_roots]


register_pickle_by_value(__name__)
