"""Streaming file sources that read from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from firsttry.schema import FEED_SCHEMA, LINE_SCHEMA, STEP_SCHEMA
from firsttry.sources import files
from firsttry.sources.lines import with_file_name

MAX_FILES_PER_BATCH = 1000


def feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream deliveries from Parquet: ``delivery_id``, ``received_at`` and the step columns."""
    return _parquet_stream(spark, path, FEED_SCHEMA, files_per_batch)


def step_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream steps from Parquet files."""
    return _parquet_stream(spark, path, STEP_SCHEMA, files_per_batch)


def line_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from raw text files or a Parquet table of their lines."""
    if files.is_parquet(spark, path):
        return _parquet_stream(spark, path, LINE_SCHEMA, files_per_batch)
    return with_file_name(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    )


def _parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent_dir, separator, name = path.rpartition("/")
    path_glob = (
        f"{parent_dir}{separator}{{{name}}}" if files.is_file(spark, path) else path
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path_glob)
