"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from firsttry.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, also made the context's checkpoint folder.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="firsttry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    path = f"{ensure_checkpoint_folder(spark)}/firsttry-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, freezes the result of any sampling, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return the named metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
