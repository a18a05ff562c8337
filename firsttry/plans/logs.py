"""Jobs that ingest, deduplicate and export logs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, expr

from firsttry.operators.lookups import attach_lookup
from firsttry.operators.quality import deduplicate_keep_first
from firsttry.schema import LABEL_INDEX, STEP_COLUMNS, STEP_FIELDS
from firsttry.session import run_splits_in_parallel
from firsttry.sources.headers import validate_headers, parse_by_header
from firsttry.sources.lines import read_lines, read_ordered_lines
from firsttry.sources.logs import (
    load_lines,
    load_log,
    read_accepted,
    read_rejected,
    write_parsed_lines,
)
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.sources.tsv import export_log

logger = logging.getLogger(__name__)


def ingest(spark: SparkSession, train: str, test: str, output: str) -> OutputVersion:
    """Load raw train and test files into typed tables, and quarantine malformed lines."""
    with OutputFolder(spark, output).new_version() as version:

        def load_split(split: str, source: str) -> dict[str, int]:
            lines = read_lines(spark, source)
            return load_lines(lines, version.path_of(split), time_texts=split == "test")

        version.write_note(
            "report", run_splits_in_parallel(spark, load_split, train, test)
        )
    return version


def read_ingested_rows(
    version: OutputVersion, split: str, time_texts: bool = False
) -> DataFrame:
    """Read the typed table that ``ingest`` wrote for a split.

    Raw timestamp strings (``time_texts``) are only available for the test split.
    """
    return read_accepted(version.spark, [version.path_of(split)], time_texts)


def read_quarantined_lines(version: OutputVersion, split: str) -> DataFrame:
    """Read the lines that ``ingest`` quarantined for a split, with their rejection reasons."""
    return read_rejected(version.spark, [version.path_of(split)])


def load_by_header(spark: SparkSession, files: str, output: str) -> OutputVersion:
    """Load a folder of raw files into one typed log, mapping columns by each file's header.

    Valid rows are written to ``log/outcome=accepted`` and malformed lines to
    ``log/outcome=rejected``. Files with a missing, duplicate or unknown header are skipped and
    listed in ``refused_files``.
    """
    with OutputFolder(spark, output).new_version() as version:
        write_by_header(version, read_ordered_lines(spark, files))
    return version


def write_by_header(version: OutputVersion, lines: DataFrame) -> None:
    """Write the ``load_by_header`` outputs from an existing DataFrame of ordered lines."""
    headers = version.write("headers", validate_headers(lines))
    refused = version.write(
        "refused_files", headers.filter("is_refused").drop("is_refused")
    )
    counts = write_parsed_lines(parse_by_header(lines, headers), version.path_of("log"))
    if n_refused := refused.count():
        logger.warning(
            "Refused %d files; see %s", n_refused, version.path_of("refused_files")
        )
    version.write_note("report", counts | {"n_refused_files": n_refused})


def read_rows_by_header(version: OutputVersion) -> DataFrame:
    """Read rows accepted by ``load_by_header``, with each file's 1-based label column position."""
    position = array_position("names", STEP_FIELDS[LABEL_INDEX].header).cast("int")
    positions = version.read("headers").select(
        "file_name", position.alias("label_position")
    )
    df = attach_lookup(read_ingested_rows(version, "log"), positions, ["file_name"])
    return df.select(*positions.columns, *STEP_COLUMNS)


def deduplicate(
    spark: SparkSession, train: str, test: str, output: str
) -> OutputVersion:
    """Deduplicate the train and test logs, including rows that differ only in ``row_id``."""
    with OutputFolder(spark, output).new_version() as version:
        counts = run_splits_in_parallel(
            spark, partial(_write_deduplicated, version), train, test
        )
        version.write_note("report", counts)
    return version


def export(spark: SparkSession, log: str, output: str) -> OutputVersion:
    """Export a log as tab-separated files with the raw file's column headers."""
    with OutputFolder(spark, output).new_version() as version:
        export_log(load_log(log, version), version.path_of("log"))
    return version


def _write_deduplicated(
    version: OutputVersion, split: str, source: str
) -> dict[str, int]:
    row_counts = Observation()
    deduplicated = deduplicate_keep_first(
        load_log(source, version, split), "row_id"
    ).observe(
        row_counts,
        expr("nvl(sum(n_copies), 0) AS rows_before"),
        expr("count(*) AS rows_after"),
    )
    version.write(split, deduplicated)
    return row_counts.get
