"""NumPy and Arrow helpers for code that runs inside a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from firsttry.operators.in_task import register_pickle_by_value

OUTPUT_BATCH_ROWS = 4096


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)`` for each pair, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def split_by_size(sizes: np.ndarray, total: int) -> list[slice]:
    """Consecutive, non-empty slices of all items, whose sizes each add up to about ``total``."""
    firsts = np.flatnonzero(np.diff(offsets(sizes)[1:] // total, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*firsts, len(sizes)])]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The runs of rows with one value of an integer key, however the batches divide them."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *changes.tolist(), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    for _, run in groupby(runs(), key=lambda part: part[0]):
        parts = [rows for _, rows in run]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches, since each one that is handed to the JVM has a fixed cost."""
    waiting, n_rows = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        n_rows += len(batch)
        if n_rows >= OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(waiting)
            waiting, n_rows = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


register_pickle_by_value(__name__)
