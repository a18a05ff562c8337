"""Bin training rows to one byte per feature, making repeated passes cheap during tree fitting."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame

from firsttry.models.tree_tasks import N_BINS, Block, sort_by_bytes, to_bins
from firsttry.schema import FEATURES
from firsttry.sources.scratch import ensure_checkpoint_folder

# Approximate sample size for computing bin edges, as in MLlib. Binning and fitting use all rows.
QUANTILE_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**17
ROW_BYTES = len(FEATURES) + 1


@dataclass(frozen=True)
class BinnedRows:
    """Per-feature bin edges and checkpointed blocks of binned rows with a stable row order."""

    cuts: dict[str, np.ndarray]
    blocks: "RDD[Block]"

    @classmethod
    def of(cls, df: DataFrame, n_rows: int, n_partitions: int) -> "BinnedRows":
        bin_edges = _find_bin_edges(df, n_rows)

        def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = np.vstack(
                    [
                        to_bins(batch, bin_edges),
                        batch["cfa"].to_numpy().astype(np.uint8),
                    ]
                )
                buffers = [None, pa.py_buffer(bins.T.tobytes())]
                encoded = pa.Array.from_buffers(
                    pa.binary(ROW_BYTES), batch.num_rows, buffers
                )
                yield pa.record_batch({"code": encoded.cast(pa.binary())})

        def concatenate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded_rows = pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["code"]
                )
                yield pa.record_batch({"codes": pc.binary_join(encoded_rows, b"")})

        def build_blocks(chunks: Iterator) -> Iterator[Block]:
            encoded = np.frombuffer(
                b"".join(chunk.codes for chunk in chunks), dtype=np.uint8
            )
            encoded = sort_by_bytes(encoded.reshape(-1, ROW_BYTES))
            partition_id = TaskContext.get().partitionId()
            parts = (
                np.array_split(encoded, ceil(len(encoded) / BLOCK_ROWS))
                if len(encoded)
                else []
            )
            for index, part in enumerate(parts):
                yield partition_id + index * n_partitions, np.ascontiguousarray(part.T)

        ensure_checkpoint_folder(df.sparkSession)
        blocks = (
            df.select("cfa", *FEATURES)
            .mapInArrow(encode_rows, "code binary")
            .repartition(n_partitions)
            .mapInArrow(concatenate_rows, "codes binary")
            .rdd.mapPartitions(build_blocks)
            .cache()
        )
        blocks.checkpoint()
        blocks.count()
        return cls(bin_edges, blocks)


def _find_bin_edges(df: DataFrame, n_rows: int) -> dict[str, np.ndarray]:
    is_sampled = f"pmod(xxhash64(row_id, {', '.join(FEATURES)}), {n_rows}) < {QUANTILE_SAMPLE_ROWS}"
    sample = df.filter(is_sampled).groupBy("row_id", *FEATURES).count().toArrow()
    # Duplicates are sampled all or none, so weight them by their expected uniform-sample count.
    weights = np.maximum(
        sample["count"].to_numpy() * min(QUANTILE_SAMPLE_ROWS / n_rows, 1), 1
    )
    return {
        name: _compute_quantile_edges(sample[name].to_numpy().astype(float), weights)
        for name in FEATURES
    }


def _compute_quantile_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints that split the values into up to ``N_BINS`` bins of roughly equal weight."""
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= N_BINS:
        return midpoints
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    edges = []
    for midpoint, lower, upper in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if (lower + upper) / 2 > (len(edges) + 1) * cum_weights[-1] / N_BINS:
            edges.append(midpoint)
    return np.array(edges)
