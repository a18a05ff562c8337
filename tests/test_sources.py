"""Tests for raw line parsing, file exports, versioned outputs and the checkpoint directory."""

from math import inf
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from firsttry.operators.reshape import create_small_df
from firsttry.schema import LINE_SCHEMA
from firsttry.sources.lines import parse_lines, read_lines
from firsttry.sources.outputs import MissingOutputError, OutputFolder
from firsttry.sources.scratch import materialize, ensure_checkpoint_folder
from tests.comparing import assert_rows
from tests.made_up import HEADER, raw_line, make_step, write_raw_file

edge_case_text = st.text("\"\t\n\r\\ \0﻿ #,'a\U0001f600", min_size=1) | st.text(
    min_size=1
)


def test_malformed_lines_report_first_matching_rejection_reason(spark):
    # The errors in these lines are synthetic.
    expected_reasons = {
        raw_line(
            make_step(1, cfa="1.0", hints="NaN", step_end_time="2024-02-29 01:02:03.5")
        ): None,
        "1\tcut short": "field_count",
        raw_line(make_step("")) + "\textra": "field_count",
        raw_line(make_step("NaN", hints="two")): "missing_row_id",
        raw_line(make_step(2, step_duration="12,5", hints="two")): "step_duration",
        raw_line(make_step(3, step_end_time="2024-02-30 01:02:03")): "step_end_time",
        raw_line(make_step(4, step_start_time="NaN")): "step_start_time",
        raw_line(make_step(5, problem_view=2**31)): "problem_view",
        raw_line(make_step(6, cfa="0.5")): "cfa",
        raw_line(make_step(" 7")): "row_id",
    }
    lines_df = create_small_df(
        spark, [("f", line) for line in ["", HEADER, *expected_reasons]], LINE_SCHEMA
    )
    assert_rows(
        parse_lines(lines_df).selectExpr("line", "nvl(column_name, reason)"),
        expected_reasons.items(),
    )


def test_parsing_preserves_string_values(spark, tmp_path):
    texts = [
        " padded ",
        "NA",
        "null",
        "NaN",
        "007",
        'a "quoted" word',
        '"',
        "back\\slash",
    ]
    lines = [raw_line(make_step(1, step_name=text)) for text in texts]
    parsed_df = parse_lines(
        read_lines(spark, write_raw_file(tmp_path / "a b+c.tsv", lines))
    )
    assert_rows(
        parsed_df.select("file_name", "step_name"),
        [("a b+c.tsv", text) for text in texts],
    )


def test_interrupted_run_keeps_previous_version_until_rerun(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(MissingOutputError):
        folder.require("numbers")

    with folder.new_version() as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), folder.new_version() as version:
        version.write("numbers", spark.range(2))
        raise InterruptedError
    assert folder.latest().read("numbers").count() == 1

    with folder.new_version() as version:
        version.write("numbers", spark.range(3))
    assert folder.read_latest("numbers", "id bigint").count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(1))
    assert all(
        Path(ensure_checkpoint_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))
