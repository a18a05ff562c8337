"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from contextlib import suppress
from functools import partial
from itertools import batched, groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firsttry.queries import feeds
from firsttry.queries.common import read_train
from firsttry.sources import files
from firsttry.sources.outputs import MissingOutputError
from firsttry.sources.scratch import ensure_checkpoint_folder
from firsttry.streaming.ingest import DeduplicatedSteps, IngestedFiles
from firsttry.streaming.monitors import DurationHistogram, RangeJumpMonitor, NullAudit
from firsttry.streaming.rates import DailyUnitRates, KeyRates, StudentRates
from firsttry.streaming.scoring import CompletedSteps, StreamedFeatures
from firsttry.streaming.sources import feed_stream, line_stream, step_stream
from firsttry.streaming.upserts import CurrentLog
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import (
    FEED_ARROW_SCHEMA,
    make_delivery,
    make_step,
    make_steps_df,
    write_parquet,
)

EDGE_CASE_TABLES = made_up.make_edge_case_tables()


def shuffle_into_three_batches(rows):
    shuffled = random.Random(9).sample(rows, len(rows))
    return [list(batch) for batch in batched(shuffled, len(rows) // 3 + 1)]


def run_stream_with_restart(
    spark,
    tmp_path,
    table_factory,
    rows,
    schema=FEED_ARROW_SCHEMA,
    source=feed_stream,
    train=None,
):
    """Process one micro-batch, restart the stream, process two more and return the table."""
    landing_dir = tmp_path / "landing"
    for batch_indices in ([0], [1, 2]):
        for index in batch_indices:
            write_parquet(
                landing_dir / f"{index}.parquet",
                shuffle_into_three_batches(rows)[index],
                schema,
            )
        table = table_factory(spark, str(tmp_path / "table"))
        if train is not None:
            table.seed(train)
        table.catch_up(source(spark, str(landing_dir), files_per_batch=1))
    return table


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (DeduplicatedSteps, feeds.STREAM_DEDUPLICATE_STEPS_SQL),
        (NullAudit, feeds.STREAM_NULL_AUDIT_SQL),
        (DurationHistogram, feeds.STREAM_DURATION_HISTOGRAM_SQL),
        (RangeJumpMonitor, feeds.STREAM_RANGE_JUMPS_SQL),
        (StudentRates, feeds.STREAM_STUDENT_RATES_SQL),
        (DailyUnitRates, feeds.STREAM_DAILY_UNIT_RATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_out_of_order_feed_matches_sql_after_restart(
    spark, tmp_path, odd_dir, kind, sql
):
    table = run_stream_with_restart(
        spark, tmp_path, kind, EDGE_CASE_TABLES["step_feed"]
    )
    assert_matches_sql(table.read(), odd_dir, sql)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (CurrentLog, feeds.MERGE_FEED_INTO_LOG_SQL),
        (KeyRates, feeds.REFRESH_SUCCESS_RATES_SQL),
    ],
    ids=["log", "rates"],
)
def test_compaction_and_replay_preserve_results(spark, tmp_path, odd_dir, kind, sql):
    table_factory = partial(kind, fold_after=3, bucket_span=100)
    train_df = read_train(spark, odd_dir)
    table = run_stream_with_restart(
        spark, tmp_path, table_factory, EDGE_CASE_TABLES["step_feed"], train=train_df
    )
    assert table.folder.latest().has("folded")
    assert_matches_sql(table.read(), odd_dir, sql)

    table.apply(spark.read.parquet(str(tmp_path / "landing" / "0.parquet")))
    assert_matches_sql(table.read(), odd_dir, sql)
    assert not list(Path(table.folder.latest().path_of("changes")).glob("bucket=*"))


def test_batch_reads_and_writes_only_affected_buckets(spark, tmp_path):
    table = StudentRates(spark, str(tmp_path / "table"), bucket_span=10)
    table.seed(
        make_steps_df(
            spark, [make_step(i, student_id=f"s{i}", cfa=0) for i in range(100)]
        )
    )
    # Corrupt the other buckets so that any attempt to read them fails.
    for file in tmp_path.glob("table/v000001/seeded/bucket=[!2]/part-*"):
        file.write_text("made-up damage")
    batch = [make_delivery(i, make_step(i, student_id="s25", cfa=1)) for i in (25, 100)]
    batch = spark.read.parquet(
        write_parquet(tmp_path / "feed.parquet", batch, FEED_ARROW_SCHEMA)
    )

    checkpoint_files_before = files.list_names(spark, ensure_checkpoint_folder(spark))
    StudentRates(spark, table.path).apply(batch)
    assert (
        files.list_names(spark, ensure_checkpoint_folder(spark))
        == checkpoint_files_before
    )
    written_tables = sorted(
        path.parent.name for path in tmp_path.glob("table/v000002/*/bucket=*")
    )
    assert written_tables == ["changes", "changes", "rates"]
    assert_rows(table.read().where("n_correct > 0"), [("s25", 2, 2, 1.0)])
    assert table.read().count() == 100


def test_multi_version_read_checks_only_latest_versions(spark, tmp_path, monkeypatch):
    table = StreamedFeatures(spark, str(tmp_path))
    for row_id in range(60):
        with suppress(InterruptedError), table.folder.new_version() as version:
            write_parquet(
                Path(version.path_of("rows"), "part.parquet"), [make_step(row_id)]
            )
            if row_id % 20 == 19:
                raise InterruptedError

    exists_calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert_rows(
        table.read().select("row_id"), [(n,) for n in range(60) if n % 20 != 19]
    )
    assert len(exists_calls) == 2


def test_redeliveries_are_deduplicated_before_single_state_store(spark, tmp_path):
    redeliveries = [make_delivery(i, make_step(i % 3)) for i in range(900)]
    write_parquet(tmp_path / "landing" / "a.parquet", redeliveries, FEED_ARROW_SCHEMA)
    table = DeduplicatedSteps(spark, str(tmp_path / "table"))
    query = table.start(feed_stream(spark, str(tmp_path / "landing")))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (3, 0)


def test_correction_moves_row_to_new_key_and_updates_fallbacks(spark, tmp_path):
    rates = KeyRates(spark, str(tmp_path / "rates"))
    rates.seed(
        make_steps_df(
            spark,
            [make_step(1, student_id="a", cfa=0), make_step(2, student_id="b", cfa=1)],
        )
    )
    correction = [make_delivery(1, make_step(1, student_id="b", cfa=1))]
    rates.apply(
        spark.read.parquet(
            write_parquet(tmp_path / "feed.parquet", correction, FEED_ARROW_SCHEMA)
        )
    )

    student_filter = "key_name = 'student'"
    assert_rows(rates.read().where(student_filter), [("student", "b", 2, 2, 1.0)])
    assert_rows(rates.fallbacks().where(student_filter), [("student", 2.0, 1.0)])


def test_late_delivery_clears_range_jump_flag(spark, tmp_path):
    table = RangeJumpMonitor(spark, str(tmp_path / "table"))
    landing_dir = tmp_path / "landing"

    def ingest_batch(file_name, hints_by_delivery):
        rows = [
            make_delivery(i, make_step(i, hints=hints))
            for i, hints in hints_by_delivery.items()
        ]
        write_parquet(landing_dir / file_name, rows, FEED_ARROW_SCHEMA)
        return table.catch_up(feed_stream(spark, str(landing_dir))).select(
            "delivery_id"
        )

    assert_rows(ingest_batch("first.parquet", {1: 0, 3: 500}), [(3,)])
    assert_rows(ingest_batch("late.parquet", {2: 100}), [])


@pytest.mark.parametrize(
    "moment", ["_write", "apply"], ids=["half written", "finished"]
)
@pytest.mark.parametrize("kind", [IngestedFiles, NullAudit])
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, odd_dir, kind, moment
):
    def read_stream():
        if kind is IngestedFiles:
            return line_stream(spark, f"{odd_dir}/train_lines.parquet")
        return feed_stream(spark, f"{odd_dir}/step_feed.parquet")

    failing_table = kind(spark, str(tmp_path))
    original_method = getattr(failing_table, moment)

    def call_then_fail(*args):
        original_method(*args)
        raise InterruptedError

    setattr(failing_table, moment, call_then_fail)
    with pytest.raises(StreamingQueryException):
        failing_table.catch_up(read_stream())
    assert failing_table.read().isEmpty() == (moment == "_write")

    sql = (
        feeds.STREAM_INGEST_FILES_SQL
        if kind is IngestedFiles
        else feeds.STREAM_NULL_AUDIT_SQL
    )
    assert_matches_sql(kind(spark, str(tmp_path)).catch_up(read_stream()), odd_dir, sql)


def test_raw_files_are_ingested_incrementally(spark, tmp_path, odd_dir):
    lines = sorted(EDGE_CASE_TABLES["train_lines"], key=lambda row: row["line_id"])
    for file_name, rows in groupby(lines, key=lambda row: row["file_name"]):
        landing_dir = made_up.write_raw_file(
            tmp_path / "landing" / file_name, [row["line"] for row in rows]
        )
        table = IngestedFiles(spark, str(tmp_path / "table"))
        counts_df = table.catch_up(line_stream(spark, landing_dir))

    assert_matches_sql(counts_df, odd_dir, feeds.STREAM_INGEST_FILES_SQL)
    totals_df = counts_df.selectExpr("sum(n_accepted)", "sum(n_rejected)")
    assert_rows(totals_df, [(table.accepted().count(), table.rejected().count())])


def test_features_are_independent_of_batch_boundaries(spark, tmp_path, odd_dir):
    stream_args = (
        EDGE_CASE_TABLES["test_steps"],
        made_up.STEP_ARROW_SCHEMA,
        step_stream,
        read_train(spark, odd_dir),
    )
    table = run_stream_with_restart(spark, tmp_path, StreamedFeatures, *stream_args)
    assert_matches_sql(
        table.read().drop("cfa"), odd_dir, feeds.STREAM_TEST_FEATURES_SQL
    )


def test_missing_labels_are_imputed_by_same_model_after_restart(spark, tmp_path):
    train_df = make_steps_df(spark, made_up.generate_learnable_steps(300, seed=1))
    labeled_rows = made_up.generate_learnable_steps(20, seed=2)
    unlabeled_rows = [
        labeled_rows[0] | {"row_id": 100 + i, "cfa": None, "problem_view": None}
        for i in range(30)
    ]
    stream_args = (
        labeled_rows + unlabeled_rows,
        made_up.STEP_ARROW_SCHEMA,
        step_stream,
        train_df,
    )
    completed_pdf = (
        run_stream_with_restart(spark, tmp_path, CompletedSteps, *stream_args)
        .read()
        .toPandas()
    )

    imputed_pdf = completed_pdf[completed_pdf.given_cfa.isna()]
    assert sorted(completed_pdf.row_id) == [
        row["row_id"] for row in labeled_rows + unlabeled_rows
    ]
    assert (completed_pdf.cfa == completed_pdf.given_cfa).sum() == len(labeled_rows)
    assert imputed_pdf.cfa.nunique() == 1 and imputed_pdf.cfa.between(0, 1).all()


def test_scoring_requires_fitted_model(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="seed"):
        StreamedFeatures(spark, str(tmp_path)).apply(make_steps_df(spark, []))
