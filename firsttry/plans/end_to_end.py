"""Resumable end-to-end pipeline from raw files to the completed test log."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from firsttry.models.scorer import StepScorer
from firsttry.plans.features import write_features
from firsttry.plans.logs import ingest, read_ingested_rows
from firsttry.plans.modelling import fit_final_model, write_completed_log
from firsttry.sources.outputs import OutputFolder, OutputVersion

logger = logging.getLogger(__name__)


def run_all(spark: SparkSession, train: str, test: str, output: str) -> OutputVersion:
    """Load raw files, build features, fit the final forest and write the completed test log.

    Stage outputs are stored in a folder keyed by a fingerprint of the input files. A rerun skips
    completed stages, while changed input files start a new run.
    """
    run_dir = f"{output}/run-{_fingerprint(spark, train, test)}"
    logs = OutputFolder(spark, f"{run_dir}/logs").latest() or ingest(
        spark, train, test, f"{run_dir}/logs"
    )
    train_log = read_ingested_rows(logs, "train").drop("file_name")
    test_log = read_ingested_rows(logs, "test", time_texts=True).drop("file_name")

    def run_stage(
        name: str, write_output: Callable[[OutputVersion], None]
    ) -> OutputVersion:
        folder = OutputFolder(spark, f"{run_dir}/{name}")
        if existing_version := folder.latest():
            logger.info("Keeping the finished stage %s", existing_version.path)
            return existing_version
        with folder.new_version() as version:
            write_output(version)
        return version

    features = run_stage(
        "features", lambda version: write_features(version, train_log, test_log)
    )
    model = run_stage("model", lambda version: fit_final_model(features).save(version))
    return run_stage(
        "completed",
        lambda version: write_completed_log(version, StepScorer.load(model), test_log),
    )


def _fingerprint(spark: SparkSession, *sources: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    checksum_sql = "bit_xor(xxhash64(path, length, modificationTime))"
    listings = [spark.read.format("binaryFile").load(source) for source in sources]
    checksums = [listing.selectExpr(checksum_sql).first()[0] for listing in listings]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:12]
