"""Streaming ingestion: load raw files into a typed table and deduplicate deliveries."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firsttry.operators.quality import without_nan
from firsttry.schema import STEP_COLUMNS, STEP_SCHEMA
from firsttry.session import default_settings
from firsttry.sources.logs import load_lines, read_accepted, read_rejected
from firsttry.sources.outputs import OutputVersion
from firsttry.streaming.tables import StreamingTable, VersionedTable

FILE_STATS_SCHEMA = (
    "file_name string, n_accepted bigint, n_rejected bigint, n_correct bigint, "
    "min_row_id bigint, max_row_id bigint"
)

# State grows with the feed, so keep it on disk rather than on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class IngestedFiles(VersionedTable):
    """Loads incoming raw files into a typed table and a quarantine, with per-file statistics."""

    def read(self) -> DataFrame:
        """Return each file's accepted, rejected and correct row counts and ``row_id`` range."""
        return _merge_file_stats(
            self.spark.read.schema(FILE_STATS_SCHEMA).parquet(
                *self.folder.paths_of("tally")
            )
        )

    def accepted(self) -> DataFrame:
        return read_accepted(self.spark, self.folder.paths_of("lines"))

    def rejected(self) -> DataFrame:
        return read_rejected(self.spark, self.folder.paths_of("lines"))

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        output_paths = [version.path_of("lines")]
        load_lines(batch_df, *output_paths)
        accepted_df = read_accepted(self.spark, output_paths).selectExpr(
            "file_name",
            "1 AS n_accepted",
            "int(cfa = 1) AS n_correct",
            "row_id AS min_row_id",
            "row_id AS max_row_id",
        )
        rejected_df = read_rejected(self.spark, output_paths).selectExpr(
            "file_name", "1 AS n_rejected"
        )
        version.write(
            "tally",
            _merge_file_stats(
                accepted_df.unionByName(rejected_df, allowMissingColumns=True)
            ),
        )


class DeduplicatedSteps(StreamingTable):
    """Deduplicates a feed's step rows, regardless of how often or how late duplicates arrive.

    The state store holds a SHA-256 digest instead of the full row. Streaming deduplication has no
    map-side phase, so each task first deduplicates its Arrow batches. This stateless step reduces
    the shuffle for heavily duplicated rows.
    """

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with default_settings(self.spark, ROCKSDB_STATE_CONF):
            return super().start(stream_df, trigger_interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(STEP_SCHEMA).parquet(f"{self.path}/steps")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        field_exprs = ", ".join(
            f"string({name} + 0D)" if dtype == "double" else f"string({name})"
            for name, dtype in stream_df.selectExpr(*STEP_COLUMNS).dtypes
        )
        digest_expr = f"unhex(sha2(to_json(array({field_exprs})), 256)) AS digest"
        hashed_df = without_nan(stream_df).selectExpr(*STEP_COLUMNS, digest_expr)

        def deduplicate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    pc.index_in(pc.unique(batch["digest"]), batch["digest"])
                )

        locally_deduped_df = hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        deduped_df = locally_deduped_df.dropDuplicates(["digest"]).drop("digest")
        return deduped_df.writeStream.format("parquet").option(
            "path", f"{self.path}/steps"
        )


def _merge_file_stats(stats_df: DataFrame) -> DataFrame:
    count_columns = ("n_accepted", "n_rejected", "n_correct")
    return stats_df.groupBy("file_name").agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in count_columns),
        expr("min(min_row_id) AS min_row_id"),
        expr("max(max_row_id) AS max_row_id"),
    )
