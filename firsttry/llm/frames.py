"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_COLUMN = "row"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def clean_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB for the rest of the session, unless a limit is already set.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")


def pack_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias(ROW_COLUMN), *_alias_columns(temp_columns))


def unpack_columns(df: DataFrame, **added: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add result columns, replacing any with the same name."""
    names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in added
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in names), *_alias_columns(added)
    )


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest key hashes."""
    sample_hash = shiftrightunsigned(xxhash64(lit("sample"), *keys), 11) / 2**53
    # Pre-filter so that each task does not send its own ``max_rows`` rows to the final merge.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_hash < fraction).orderBy(sample_hash, *keys).limit(max_rows)


def resolve_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return the majority 0/1 ``label`` per ``doc_id``, ignoring nulls and dropping ties."""
    votes = labels.select("doc_id", col(label_column).cast("int").alias("vote"))
    return (
        votes.filter("doc_id IS NOT NULL AND vote IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("vote").alias("share"))
        .filter("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
