"""Test the batch jobs through the CLI, using raw files and tables as input."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from firsttry.cli import main
from firsttry.models.scorer import StepScorer
from firsttry.plans import end_to_end
from firsttry.queries.feeds import EXTEND_CATEGORY_CODES_SQL, STREAM_STUDENT_RATES_SQL
from firsttry.queries.models import complete_test_labels, score_feed_with_saved_model
from firsttry.schema import FEATURES
from firsttry.sources.outputs import OutputFolder, OutputVersion
from firsttry.streaming.rates import StudentRates
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import (
    HEADER,
    generate_learnable_steps,
    raw_line,
    make_step,
    make_steps_df,
    write_raw_file,
)

TRAIN = generate_learnable_steps(400, seed=1)
TRUTH = generate_learnable_steps(120, seed=2)
TEST = [row | {"cfa": None} if row["row_id"] % 2 else row for row in TRUTH]
# Synthetic dirty data: a duplicate row, a different step reusing a row ID, and a null feature.
DIRTY_ROWS = [
    TEST[0],
    TEST[2] | {"row_id": 1},
    make_step(500, student_id=" NA ", opportunity="?"),
]


@pytest.fixture
def raw(tmp_path):
    train_lines = [
        *map(raw_line, [*TRAIN, TRAIN[0], make_step(401, problem_view=600)]),
        "made-up damage",
    ]
    return {
        "train": write_raw_file(tmp_path / "train" / "a.tsv", train_lines),
        "test": write_raw_file(
            tmp_path / "test" / "a.tsv", [*map(raw_line, TEST[::-1] + DIRTY_ROWS)]
        ),
        "output": str(tmp_path / "output"),
    }


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return the output version at the path it prints."""

    def run_command(*args, **options):
        assert (
            main([*args, *(f"--{name}={value}" for name, value in options.items())])
            == 0
        )
        return OutputVersion(spark, capsys.readouterr().out.strip())

    return run_command


def read_text_table(directory):
    """Read a directory of TSV part files without Spark, as an external tool would."""
    files = sorted(Path(directory).glob("part-*"))
    lines_per_file = (file.read_text().splitlines(keepends=True) for file in files)
    return [
        row for lines in lines_per_file for row in csv.DictReader(lines, delimiter="\t")
    ]


def test_rerunning_ingest_does_not_duplicate_rows(run, raw):
    first = run("ingest", **raw)
    second = run("ingest", **raw)
    assert second.read_note("report")["train"] == {"n_accepted": 402, "n_rejected": 1}
    assert second.read("train/outcome=accepted").count() == 402
    assert OutputFolder(first.spark, raw["output"]).latest() == second != first


def test_audit_writes_findings_range_jumps_and_quarantined_lines(run, raw):
    version = run("audit", **raw)
    train_audit_df = version.read("audit").filter(
        "split = 'train' AND column_name = '*'"
    )
    findings = dict(train_audit_df.select("finding", "value").collect())
    assert (findings["rows"], findings["duplicate_rows"], findings["range_jumps"]) == (
        402,
        1,
        1,
    )
    assert version.read("range_jumps").first()[:3] == (401, "problem_view", 600)
    assert version.read("train_lines/outcome=rejected").first().line == "made-up damage"


def test_deduplication_reports_row_counts_before_and_after(run, raw):
    version = run("deduplicate", **raw)
    rows_after = version.read("train").count()
    assert version.read_note("report")["train"] == {
        "rows_before": 402,
        "rows_after": rows_after,
    }


def test_reports_include_bin_edges_and_column_types(run, raw):
    profile = run("profile", log=raw["train"], output=raw["output"])
    last_bin = (
        profile.read("profile")
        .filter("column_name = 'cfa' AND statistic = 'bin_1'")
        .first()
    )
    assert (last_bin.lower_edge, last_bin.upper_edge) == (1, 2)
    assert profile.read("columns").count() == 19

    exploration_df = run("explore", log=raw["train"], output=raw["output"]).read(
        "exploration"
    )
    assert exploration_df.filter("upper_edge > lower_edge").count() == 100 + 100 + 15


def test_feature_files_are_plain_text_and_usable_as_model_input(run, raw, tmp_path):
    rows = read_text_table(run("build-features", **raw).path_of("train_features"))
    assert len(rows) == 402
    assert list(rows[0]) == ["row_id", *FEATURES, "cfa"]

    version = run(
        "predict", features=raw["output"], model="knn", output=tmp_path / "scores"
    )
    assert version.read("predictions").count() == len(TEST) + 2
    assert version.read_note("report")["n_test"] == 60


def test_compare_fails_with_clear_error_when_features_are_missing(
    spark, tmp_path, capsys
):
    assert (
        main(["compare", f"--features={tmp_path}", f"--output={tmp_path}/board"]) == 1
    )
    assert "run build-features first" in capsys.readouterr().err


def test_interrupted_run_resumes_and_fills_all_labels(run, raw, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("firsttry.plans.modelling.export_log", interrupt)
        run("run-all", **raw)
    assert not list(Path(raw["output"]).glob("*/completed/*/_FINISHED"))

    for finished_stage in ("ingest", "write_features", "fit_final_model"):
        monkeypatch.setattr(end_to_end, finished_stage, interrupt)
    output_rows = read_text_table(run("run-all", **raw).path_of("completed_log"))

    assert "\t".join(output_rows[0]) == HEADER
    assert [int(row["Row"]) for row in output_rows] == sorted(
        row["row_id"] for row in TEST + DIRTY_ROWS
    )
    assert output_rows[-1]["Anon Student Id"] == " NA "
    labels = {
        int(row["Row"]): float(row["Correct First Attempt"]) for row in output_rows
    }
    assert all(labels[row["row_id"]] == row["cfa"] for row in TRUTH[1::2])
    predictions, true_labels = zip(
        *((labels[row["row_id"]], row["cfa"]) for row in TRUTH[2::2]), strict=True
    )
    assert np.corrcoef(predictions, true_labels)[0, 1] > 0.3

    write_raw_file(Path(raw["train"], "more.tsv"), [])
    with pytest.raises(InterruptedError):
        run("run-all", **raw)


def test_run_all_preserves_timestamp_text_and_reports_rmse(run, raw, tmp_path):
    timestamps = [
        "2023-09-12 13:29:49.0",
        "2023-09-12 13:29:49",
        "2023-09-12 13:29:49.250",
        "",
    ]
    lines = [
        raw_line(row | {"step_end_time": ts}) for row, ts in zip(TRUTH, timestamps)
    ]
    version = run(
        "run-all", **raw | {"test": write_raw_file(tmp_path / "timed" / "a.tsv", lines)}
    )
    output_rows = read_text_table(version.path_of("completed_log"))
    assert [row["Step End Time"] for row in output_rows] == timestamps
    assert 0 < version.read_note("report")["rmse"] < 1


@pytest.mark.parametrize("swapped", [("Hints", "Corrects"), ("Row", "Anon Student Id")])
def test_ingest_rejects_file_with_reordered_columns(run, raw, swapped):
    header = HEADER.replace("\t".join(swapped), "\t".join(swapped[::-1]))
    Path(raw["test"], "b.tsv").write_text(f"{header}\n{raw_line(TEST[0])}\n")
    with pytest.raises(PySparkException, match="columns of b.tsv are out of order"):
        run("ingest", **raw)


def test_tune_accepts_grid_and_seed(run, raw, tmp_path):
    def get_tuning_scores(seed):
        options = {
            "features": raw["output"],
            "output": tmp_path / "tuned",
            "seed": seed,
        }
        candidates_df = run("tune", "--grid", "1", "2", **options).read("candidates")
        return dict(candidates_df.select("n_trees", "mean_r2").collect())

    run("build-features", **raw)
    first = get_tuning_scores(1)
    second = get_tuning_scores(2)
    assert first.keys() == second.keys() == {1, 2} and first != second


def test_completion_changes_only_missing_labels(spark, odd_dir):
    completed_df = complete_test_labels(spark, odd_dir)
    original_df = completed_df.withColumn("cfa", completed_df.given_cfa).drop(
        "given_cfa"
    )
    assert_matches_sql(original_df, odd_dir, "FROM test_steps")
    is_valid_label = "nvl(cfa = given_cfa, cfa BETWEEN 0 AND 1)"
    assert completed_df.filter(is_valid_label).count() == completed_df.count()


def test_missing_labels_stay_null_without_training_data(spark, tmp_path):
    data_dir = made_up.write_data_folder(tmp_path, {"test_steps": TEST[:2]})
    labels_df = complete_test_labels(spark, data_dir).select("row_id", "cfa")
    assert_rows(labels_df, [(1, None), (2, float(TEST[1]["cfa"]))])


def test_model_save_load_round_trip_preserves_scores(spark, tmp_path):
    steps = [
        *TRUTH[:20],
        DIRTY_ROWS[2],
        TRUTH[0] | {"student_id": "new", "step_name": None},
    ]
    feed = [made_up.make_delivery(index, row) for index, row in enumerate(steps)]
    data_dir = made_up.write_data_folder(
        tmp_path, {"train_steps": TRAIN, "step_feed": feed}
    )
    scores = (
        score_feed_with_saved_model(spark, data_dir).orderBy("delivery_id").collect()
    )

    assert [row.n_unseen for row in scores] == [0] * 20 + [5, 2]
    assert [row.prediction is None for row in scores] == [False] * 20 + [True, False]
    scorer = StepScorer.fit(spark.read.parquet(f"{data_dir}/train_steps.parquet"))
    reference_df = scorer.score(make_steps_df(spark, steps)).select(
        "row_id", "n_unseen", "prediction"
    )
    assert_rows(reference_df, [row[1:] for row in scores], tolerance=0)


def test_streams_and_queries_run_from_cli(spark, run, odd_dir, tmp_path):
    run(
        "stream",
        "student-rates",
        source=f"{odd_dir}/step_feed.parquet",
        output=tmp_path / "rates",
    )
    rates_df = StudentRates(spark, str(tmp_path / "rates")).read()
    assert_matches_sql(rates_df, odd_dir, STREAM_STUDENT_RATES_SQL)
    assert (
        run("query", "row_count", data=odd_dir, output=tmp_path)
        .read("row_count")
        .count()
        == 2
    )
