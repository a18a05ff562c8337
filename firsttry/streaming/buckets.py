"""Bucketed table storage, so that a batch only touches the buckets it changes."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firsttry.sources import files
from firsttry.sources.outputs import OutputFolder, OutputVersion


@dataclass
class BucketedTable:
    """A table in an output directory, with each bucket stored as segments across versions.

    ``pieces`` maps each bucket ID to its segment paths. ``bucket`` is the SQL expression for a
    row's bucket ID. It must have a bounded range, and is saved in the table metadata so that the
    layout stays fixed once the table is created.
    """

    folder: OutputFolder
    name: str
    schema: str
    bucket: str
    pieces: dict[int, list[str]]

    @classmethod
    def open(
        cls, folder: OutputFolder, name: str, schema: str, bucket_expr: str
    ) -> "BucketedTable":
        """Open the table at the latest committed version, or an empty table if there is none."""
        latest = folder.latest()
        metadata = (
            latest.read_note(name) if latest else {"bucket": bucket_expr, "pieces": {}}
        )
        segments = {
            int(bucket_id): paths for bucket_id, paths in metadata["pieces"].items()
        }
        return cls(folder, name, schema, metadata["bucket"], segments)

    def buckets_of(self, df: DataFrame) -> list[int]:
        return df.selectExpr(f"collect_set({self.bucket})").first()[0]

    def read(
        self, buckets: Iterable[int] | None = None, segment_slice: slice = slice(None)
    ) -> DataFrame:
        """Read a slice of the segments in each given bucket. Defaults to the whole table."""
        bucket_ids = self.pieces if buckets is None else buckets
        paths = (
            path
            for bucket_id in bucket_ids
            for path in self.pieces.get(bucket_id, [])[segment_slice]
        )
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(*(f"{self.folder.path}/{path}" for path in paths))

    def add(
        self,
        version: OutputVersion,
        output_name: str,
        df: DataFrame,
        replacing: Iterable[int] = (),
    ) -> DataFrame:
        """Clear the ``replacing`` buckets, append ``df`` as segments, and return the new rows."""
        spark = self.folder.spark
        path = version.path_of(output_name)
        bucketed_df = df.selectExpr("*", f"{self.bucket} AS bucket").hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)
        for bucket_id in replacing:
            self.pieces.pop(bucket_id, None)
        partition_dirs = [
            name for name in files.list_names(spark, path) if name.startswith("bucket=")
        ]
        for name in partition_dirs:
            segment_path = f"{path}/{name}".removeprefix(f"{self.folder.path}/")
            self.pieces.setdefault(int(name.removeprefix("bucket=")), []).append(
                segment_path
            )
        return spark.read.schema(df.schema).parquet(
            *(f"{path}/{name}" for name in partition_dirs)
        )

    def save(self, version: OutputVersion) -> None:
        """Write the table metadata. Required for every version, even if the table is unchanged."""
        version.write_note(self.name, {"bucket": self.bucket, "pieces": self.pieces})
