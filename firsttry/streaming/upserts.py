"""Upsert new, redelivered and corrected steps into a stored log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firsttry.schema import STEP_COLUMNS, STEP_FIELDS
from firsttry.sources.outputs import OutputVersion
from firsttry.streaming.buckets import BucketedTable
from firsttry.streaming.tables import VersionedTable

MAX_BUCKETS = 2**14


class CurrentLog(VersionedTable):
    """The latest record per ``row_id``: the highest ``delivery_id``, or else the seeded row.

    ``action`` is ``kept`` for a seeded row, ``replaced`` for a delivery that supersedes one, and
    ``inserted`` otherwise. A delivery that is not newer than the stored row is ignored, which
    makes replays idempotent.

    The log is bucketed into ranges of ``bucket_span`` consecutive row IDs. A batch reads only the
    affected buckets and writes only the changed rows. A bucket with more than ``fold_after``
    segments is compacted into a single segment to keep reads cheap.
    """

    COLUMNS: Sequence[str] = STEP_COLUMNS
    # Columns needed from superseded row versions; other step columns are pruned on read.
    WITHDRAWN_COLUMNS: Sequence[str] = ("row_id",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_after: int = 50,
        bucket_span: int = 2**22,
    ):
        super().__init__(spark, path)
        self.fold_after = fold_after
        self.bucket_span = bucket_span
        column_types = {field.name: field.type for field in STEP_FIELDS}
        columns_ddl = ", ".join(f"{name} {column_types[name]}" for name in self.COLUMNS)
        self.schema = f"{columns_ddl}, delivery_id bigint, action string"

    def seed(self, steps_df: DataFrame) -> None:
        """Initialize from a log, deduplicated by ``row_id``. Does nothing if the table exists."""
        if self.folder.latest() is None:
            seed_df = steps_df.selectExpr(
                *self.COLUMNS, "bigint(NULL) AS delivery_id", "'kept' AS action"
            )
            log_table = self._log()
            with self.folder.new_version() as version:
                stored_df = log_table.add(
                    version, "seeded", _get_latest_versions(seed_df)
                )
                log_table.save(version)
                self._derive(version, added=stored_df, withdrawn=stored_df.limit(0))

    def read(self) -> DataFrame:
        """Return the latest version of each row."""
        return _read_current_rows(self._log())

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        log_table = self._log()
        incoming_df = _get_latest_versions(
            batch_df.selectExpr(*self.COLUMNS, "delivery_id")
        )
        affected_buckets = log_table.buckets_of(batch_df)
        previous_df = _get_latest_versions(
            log_table.read(affected_buckets)
            .selectExpr(*self.WITHDRAWN_COLUMNS, "delivery_id", "action")
            .join(incoming_df, "row_id", "semi")
        )
        action_expr = (
            "if(previous.action IN ('kept', 'replaced'), 'replaced', 'inserted')"
        )
        changes_df = log_table.add(
            version,
            "changes",
            previous_df.selectExpr("row_id", "struct(*) AS previous")
            .join(incoming_df, "row_id", "right")
            .filter(
                "previous.delivery_id IS NULL OR delivery_id > previous.delivery_id"
            )
            .selectExpr(
                *self.COLUMNS, "delivery_id", f"{action_expr} AS action", "previous"
            ),
        )
        added = changes_df.drop("previous")
        self._derive(
            version,
            added,
            changes_df.filter("previous IS NOT NULL").select("previous.*"),
        )
        if buckets_to_compact := [
            b for b in affected_buckets if len(log_table.pieces[b]) > self.fold_after
        ]:
            log_table.add(
                version,
                "folded",
                _read_current_rows(log_table, buckets_to_compact),
                replacing=buckets_to_compact,
            )
        log_table.save(version)

    def _derive(
        self, version: OutputVersion, added: DataFrame, withdrawn: DataFrame
    ) -> None:
        """Update any tables derived from the log, within the same output version."""

    def _log(self) -> BucketedTable:
        bucket_expr = f"int(pmod(nvl(row_id, 0) DIV {self.bucket_span}, {MAX_BUCKETS}))"
        return BucketedTable.open(self.folder, "log", self.schema, bucket_expr)


def upsert_deliveries(log_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert a feed into a log as ``CurrentLog`` does, keeping its columns and writing nothing."""
    seed_df = log_df.selectExpr("*", "bigint(NULL) AS delivery_id")
    return _get_latest_versions(seed_df.union(feed_df.select(seed_df.columns))).drop(
        "delivery_id"
    )


def _read_current_rows(
    log_table: BucketedTable, buckets: Sequence[int] | None = None
) -> DataFrame:
    """Merge each bucket's base segment with its later changes.

    The base segment is already unique by ``row_id``, so it only needs an anti-join and only the
    changes need to be ranked.
    """
    base_df = log_table.read(buckets, slice(1))
    changes_df = log_table.read(buckets, slice(1, None))
    return base_df.join(changes_df, "row_id", "anti").union(
        _get_latest_versions(changes_df)
    )


def _get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest version per ``row_id``. Spark applies a map-side top-1 before shuffling."""
    row_number_expr = (
        "row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC NULLS LAST)"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS place")
        .filter("place = 1")
        .drop("place")
    )
