"""Test jobs that depend on a raw file's header or exact text. All input lines are synthetic."""

from pathlib import Path

import pytest

from firsttry.cli import main
from firsttry.features.encoder import FeatureEncoder
from firsttry.models.baselines import ConstantModel
from firsttry.models.scorer import StepScorer
from firsttry.operators.reshape import create_small_df
from firsttry.plans import filling, logs
from firsttry.schema import FEATURES, LABEL_INDEX, LINE_SCHEMA
from firsttry.session import default_settings
from tests.comparing import assert_rows
from tests.made_up import (
    HEADER,
    generate_learnable_steps,
    raw_line,
    make_step,
    make_steps_df,
    write_parquet,
)

STEPS = generate_learnable_steps(40, seed=3)


@pytest.fixture
def small_splits(spark):
    """Split each file into several input partitions to simulate reading a large file."""
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        yield


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def backwards(line: str) -> str:
    return "\t".join(reversed(line.split("\t")))


def test_columns_are_mapped_by_per_file_header(spark, tmp_path, small_splits):
    lines = list(map(raw_line, STEPS))
    malformed_line = raw_line(make_step(99, hints="two"))
    files = {
        "usual.tsv": [
            f"{line}\r" for line in [HEADER.replace("Hints", '"Hints"'), *lines]
        ],
        "turned.tsv": [
            *map(backwards, [HEADER, *lines, "", HEADER, malformed_line, lines[0]]),
            "cut",
        ],
        "lower.tsv": [HEADER.replace("Hints", "hints"), lines[0]],
        "twice.tsv": [f"{HEADER}\tRow", lines[0]],
        "late.tsv": ["", HEADER, lines[0]],
    }
    version = logs.load_by_header(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )

    expected = [("usual.tsv", 14, *row.values()) for row in STEPS]
    expected += [("turned.tsv", 6, *row.values()) for row in [*STEPS, STEPS[0]]]
    assert_rows(logs.read_rows_by_header(version), expected)
    assert_rows(
        logs.read_quarantined_lines(version, "log"),
        [
            ("turned.tsv", backwards(malformed_line), 19, "bad_value", "hints"),
            ("turned.tsv", "cut", 1, "field_count", None),
        ],
    )
    assert_rows(
        version.read("refused_files").select(
            "file_name", "missing", "repeated", "unknown"
        ),
        [
            ("lower.tsv", ["Hints"], [], ["hints"]),
            ("twice.tsv", [], ["Row"], []),
            ("late.tsv", HEADER.split("\t"), [], [""]),
        ],
    )


def test_fill_files_changes_only_missing_labels(spark, tmp_path, small_splits):
    def make_file_lines(missing_values: list[str]) -> list[str]:
        raw_overrides = {
            "step_end_time": "2023-09-12 13:29:49.0",
            "hints": "NaN",
            "corrects": "1.0",
        }
        labels = [*missing_values, "1.0", "0"]
        lines = [
            raw_line(row | raw_overrides | {"cfa": labels[i % 4]})
            for i, row in enumerate(STEPS)
        ]
        incomplete_line = raw_line(
            make_step(7, student_id=" é ", opportunity="?", cfa=missing_values[0])
        )
        malformed_line = raw_line(make_step(8, hints="two"))
        return [
            HEADER,
            *lines[::-1],
            "",
            "cut\tshort",
            malformed_line,
            f"{incomplete_line}\r",
            lines[0],
        ]

    input_dirs = [
        write_files(
            tmp_path / "first",
            {"a.tsv": make_file_lines(["", "NaN"]), "b.tsv": [HEADER]},
        ),
        write_files(tmp_path / "second", {"a.tsv": make_file_lines(["1", "0"])}),
    ]
    train_path = write_parquet(
        tmp_path / "train.parquet", [row | {"cfa": 0} for row in STEPS]
    )
    options = [f"--train={train_path}", f"--output={tmp_path}", "--files", *input_dirs]
    assert main(["fill-files", *options]) == 0

    def read_output_lines(source: int, name: str) -> list[str]:
        parts = (tmp_path / f"v000001/files/source={source}/file_name={name}").glob(
            "part-*"
        )
        return (
            b"".join(part.read_bytes() for part in sorted(parts))
            .decode()
            .split("\n")[:-1]
        )

    assert read_output_lines(0, "a.tsv") == make_file_lines(["0.0", "0.0"])
    assert read_output_lines(0, "b.tsv") == [HEADER]
    assert read_output_lines(1, "a.tsv") == make_file_lines(["1", "0"])


def test_predictions_are_written_at_full_precision_without_scientific_notation(spark):
    encoder = FeatureEncoder.fit(make_steps_df(spark, STEPS))
    lines_df = create_small_df(
        spark, [("a.tsv", raw_line(make_step(1, cfa="NaN")))], LINE_SCHEMA
    )
    for value, expected_text in [
        (1 / 3, "0.3333333333333333"),
        (1.25e-7, "0.000000125"),
        (None, ""),
    ]:
        scorer = StepScorer(
            encoder, ConstantModel(value), dict.fromkeys(FEATURES, 0.0), 0, None
        )
        assert (
            filling.fill_missing_labels(lines_df, scorer)
            .first()
            .line.split("\t")[LABEL_INDEX]
            == expected_text
        )
