"""Fill missing labels in raw files, preserving all other content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from firsttry.models.scorer import StepScorer
from firsttry.operators.reshape import union_all
from firsttry.schema import FEATURE_INPUTS, LABEL_INDEX, STEP_COLUMNS
from firsttry.sources.lines import (
    LINE_ORDER,
    is_data_line_sql,
    validate_lines,
    read_ordered_lines,
)
from firsttry.sources.logs import load_log
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.sources.scratch import materialize

# Format predictions at full precision. A cast would use scientific notation for small values.
PLAIN_DECIMAL = "0.0" + "#" * 40


def fill_files(
    spark: SparkSession, train: str, files: list[str], output: str
) -> OutputVersion:
    """Fill missing labels in raw files with the final forest's predictions, preserving other fields.

    Each file is written to the partition ``files/source=<index in files>/file_name=<name>``, split
    into part files so that no single task has to write a large file. Reading the parts in name
    order gives the original line order. A trailing newline is added if missing, and any byte order
    mark is dropped. The ``lines`` table records the action taken for each line.
    """
    sources = (read_ordered_lines(spark, path) for path in files)
    lines = union_all(
        df.withColumn("source", lit(index)) for index, df in enumerate(sources)
    )
    order_cols = ["source", "file_name", *LINE_ORDER]
    with OutputFolder(spark, output).new_version() as version:
        scorer = StepScorer.fit(load_log(train, version))
        (
            version.write("lines", fill_missing_labels(lines, scorer))
            .repartitionByRange(*order_cols)
            .sortWithinPartitions(*order_cols)
            .selectExpr("source", "file_name", "line || line_end")
            .write.partitionBy("source", "file_name")
            .text(version.path_of("files"))
        )
    return version


def fill_missing_labels(lines: DataFrame, scorer: StepScorer) -> DataFrame:
    """Fill missing labels and return all lines with an ``action`` column.

    The action is ``skipped``, ``rejected``, ``given`` or ``filled``. Only unlabelled lines are
    encoded and scored, and only their label field changes. If there was no training data, that
    field is set to an empty string.
    """
    action = f"""CASE
        WHEN NOT {is_data_line_sql()} THEN 'skipped'
        WHEN reason IS NOT NULL THEN 'rejected'
        ELSE nvl2(cfa, 'given', 'filled')
    END"""
    columns = [*lines.columns, "action"]
    inputs = (
        f"if(action = 'filled', {name}, NULL) AS {name}" for name in FEATURE_INPUTS
    )
    validated = materialize(
        validate_lines(lines)
        .withColumn("action", expr(action))
        .selectExpr(*columns, *inputs)
    )
    unlabelled = validated.filter("action = 'filled'").selectExpr(
        "*", "int(NULL) AS cfa"
    )
    line_sql = replace_label_sql(f"nvl(format_number(cfa, '{PLAIN_DECIMAL}'), '')")
    filled = scorer.complete_labels(unlabelled).withColumn("line", expr(line_sql))
    return (
        validated.filter("action != 'filled'")
        .select(columns)
        .union(filled.select(columns))
    )


def replace_label_sql(label_sql: str) -> str:
    """Return SQL that replaces the label in a 19-field ``line`` with the given expression."""
    before = rf"substring_index(line, '\t', {LABEL_INDEX})"
    after = rf"substring_index(line, '\t', {LABEL_INDEX + 1 - len(STEP_COLUMNS)})"
    return rf"concat_ws('\t', {before}, {label_sql}, {after})"
