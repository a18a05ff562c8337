"""Base classes for streaming tables: checkpointing, triggers and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firsttry.sources.outputs import OutputFolder, OutputVersion


class StreamingTable(ABC):
    """A table stored in the same directory as the checkpoint of the query that writes it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.path}/_checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""


class VersionedTable(StreamingTable):
    """A streaming table that writes one output version per micro-batch.

    All tables in a batch are committed atomically. After a restart, Spark replays any batch it had
    not recorded as complete; the replay is skipped if that batch's version was already committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.folder = OutputFolder(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Process one batch, either from ``foreachBatch`` or from a direct call."""
        if batch_id is not None and batch_id == self._last_batch_id():
            # A stateful query only commits its state once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.folder.new_version() as version:
            self._write(batch_df, version)
            if batch_id is not None:
                version.write_note("batch", {"id": batch_id})

    @abstractmethod
    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        """Write the batch's changes to its output version."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def _last_batch_id(self) -> int | None:
        streaming_versions = (
            version for version in self.folder.versions() if version.has("batch.json")
        )
        return next(
            (version.read_note("batch")["id"] for version in streaming_versions), None
        )
