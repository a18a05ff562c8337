"""Load a step log from a Parquet table or raw files, quarantining malformed lines."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from firsttry.schema import LINE_SCHEMA, STEP_COLUMNS, STEP_SCHEMA, TIME_TEXT_COLUMNS
from firsttry.sources import files
from firsttry.sources.lines import parse_lines, read_lines
from firsttry.sources.outputs import OutputVersion

logger = logging.getLogger(__name__)

ACCEPTED_SCHEMA = f"file_name string, {STEP_SCHEMA}"
REJECTED_SCHEMA = f"{LINE_SCHEMA}, n_fields int, reason string, column_name string"


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    """Read the 19 step columns from a Parquet table."""
    return spark.read.parquet(path).selectExpr(*STEP_COLUMNS)


def load_log(
    source_path: str,
    version: OutputVersion,
    name: str = "log",
    time_texts: bool = False,
) -> DataFrame:
    """Load a job's input log from a Parquet table or raw TSV files.

    Raw files are parsed and staged under ``<name>_lines`` in the job's output, along with any
    quarantined lines. This avoids silently dropping lines or reparsing the log on every read.
    """
    spark = version.spark
    staging_path = version.path_of(f"{name}_lines")
    if files.is_parquet(spark, source_path):
        return read_steps(spark, source_path)
    load_lines(read_lines(spark, source_path), staging_path, time_texts)
    return read_accepted(spark, [staging_path], time_texts).drop("file_name")


def load_lines(
    lines: DataFrame, folder: str, time_texts: bool = False
) -> dict[str, int]:
    """Parse raw lines into a typed table and a quarantine table in one pass; return row counts.

    The tables are the ``outcome=accepted`` and ``outcome=rejected`` partitions of ``folder``. With
    ``time_texts``, the raw timestamp strings are also kept for later export.
    """
    return write_parsed_lines(parse_lines(lines, time_texts), folder)


def write_parsed_lines(parsed: DataFrame, folder: str) -> dict[str, int]:
    """Write parsed lines partitioned by outcome and return row counts. See ``load_lines``."""
    observation = Observation()
    (
        parsed.observe(
            observation,
            expr("count_if(reason IS NULL) AS n_accepted"),
            expr("count(reason) AS n_rejected"),
        )
        .selectExpr(
            "* EXCEPT (line)",
            "nvl2(reason, line, NULL) AS line",
            "nvl2(reason, 'rejected', 'accepted') AS outcome",
        )
        .write.partitionBy("outcome")
        .parquet(folder)
    )
    for outcome in ("accepted", "rejected"):
        files.make_folder(parsed.sparkSession, f"{folder}/outcome={outcome}")
    counts = observation.get
    if counts["n_rejected"]:
        logger.warning(
            "Set %d unreadable lines aside in %s", counts["n_rejected"], folder
        )
    return counts


def read_accepted(
    spark: SparkSession, folders: Iterable[str], time_texts: bool = False
) -> DataFrame:
    """Read the accepted rows that ``load_lines`` wrote to ``folders``."""
    text_fields = (
        f"{name} string" for name in TIME_TEXT_COLUMNS.values() if time_texts
    )
    return _read_outcome(
        spark, folders, "accepted", ", ".join([ACCEPTED_SCHEMA, *text_fields])
    )


def read_rejected(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """Read the lines that ``load_lines`` quarantined in ``folders``."""
    return _read_outcome(spark, folders, "rejected", REJECTED_SCHEMA)


def _read_outcome(
    spark: SparkSession, folders: Iterable[str], outcome: str, schema: str
):
    paths = (f"{folder}/outcome={outcome}" for folder in folders)
    return spark.read.schema(schema).parquet(*paths)
