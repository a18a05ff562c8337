"""Reporting jobs for step logs."""

from pyspark.sql import SparkSession

from firsttry.operators.quality import column_types
from firsttry.reports.audit import Audit
from firsttry.reports.difficulty import exploration_report
from firsttry.reports.estimates import merge_student_sketches, sketch_active_students
from firsttry.reports.profile import profile_report
from firsttry.sources.logs import load_log
from firsttry.sources.outputs import OutputFolder, OutputVersion


def audit(spark: SparkSession, train: str, test: str, output: str) -> OutputVersion:
    """Count duplicate rows, duplicate keys and nulls in both logs, and list train range jumps."""
    with OutputFolder(spark, output).new_version() as version:
        log_audit = Audit.of(
            load_log(train, version, "train"), load_log(test, version, "test")
        )
        version.write(
            "audit",
            log_audit.report(version.write("range_jumps", log_audit.train_jumps())),
        )
    return version


def explore(spark: SparkSession, log: str, output: str) -> OutputVersion:
    """Report student and problem counts, correct step durations, and problem difficulty."""
    with OutputFolder(spark, output).new_version() as version:
        version.write("exploration", exploration_report(load_log(log, version)))
    return version


def profile(spark: SparkSession, log: str, output: str) -> OutputVersion:
    """Report all column types, plus summary statistics and histograms for seven measures."""
    with OutputFolder(spark, output).new_version() as version:
        steps_df = load_log(log, version)
        version.write("columns", column_types(steps_df))
        version.write("profile", profile_report(steps_df))
    return version


def active_students(spark: SparkSession, log: str, output: str) -> OutputVersion:
    """Write distinct-student sketches per unit and month, and estimate each rollup level."""
    with OutputFolder(spark, output).new_version() as version:
        sketches_df = version.write(
            "sketches", sketch_active_students(load_log(log, version))
        )
        version.write("active_students", merge_student_sketches(sketches_df))
    return version
