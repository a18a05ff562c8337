"""Streaming data quality monitors over all deliveries, including duplicate and superseded ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from firsttry.operators.histograms import densify_bins, count_bins
from firsttry.operators.jumps import flag_jumps, find_new_extremes
from firsttry.operators.quality import cast_to_double, without_nan
from firsttry.reports.difficulty import DURATION_BINS
from firsttry.schema import MEASURES, STEP_COLUMNS
from firsttry.sources.outputs import OutputVersion
from firsttry.streaming.tables import VersionedTable


class NullAudit(VersionedTable):
    """Null counts per column and arrival date, to detect when a producer stops populating a field.

    The streaming state holds one row per day.
    """

    SCHEMA = (
        "received_day date, column_name string, n_deliveries bigint, n_nulls bigint"
    )

    def read(self) -> DataFrame:
        return self.folder.read_latest("nulls", f"{self.SCHEMA}, null_share double")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        null_count_exprs = ", ".join(
            f"'{name}', count_if({name} IS NULL)" for name in STEP_COLUMNS
        )
        daily_counts_df = (
            without_nan(stream_df)
            .groupBy(expr("date(received_at) AS received_day"))
            .agg(
                expr("count(*) AS n_deliveries"),
                expr(f"map({null_count_exprs}) AS nulls"),
            )
        )
        return super()._writer(daily_counts_df).outputMode("complete")

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        audit_df = batch_df.selectExpr(
            "*", "explode(nulls) AS (column_name, n_nulls)"
        ).selectExpr(
            "received_day",
            "column_name",
            "n_deliveries",
            "n_nulls",
            "n_nulls / n_deliveries AS null_share",
        )
        version.write("nulls", audit_df)


class DurationHistogram(VersionedTable):
    """Histogram and CDF of correct first attempt durations. The state holds one row per bin."""

    def read(self) -> DataFrame:
        counts_df = self.folder.read_latest(
            "bins", "column_name string, bin int, n_values bigint"
        )
        return densify_bins(counts_df, DURATION_BINS).selectExpr(
            "bin", "n_values", "density", "cdf"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            super()._writer(count_bins(stream_df, DURATION_BINS)).outputMode("complete")
        )

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        version.write("bins", batch_df)


class RangeJumpMonitor(VersionedTable):
    """Flags values far outside the range of all deliveries with a lower ``delivery_id``.

    A late-arriving delivery can clear the flag on one with a higher ID, so flags are recomputed
    for every batch. Only values that set a new minimum or maximum are retained: additional data
    can only widen the preceding range, so no other value can ever become a jump.
    """

    EXTREME_SCHEMA = (
        "delivery_id bigint, row_id bigint, column_name string, value double"
    )
    SCHEMA = (
        "delivery_id bigint, column_name string, row_id bigint, value double, direction string, "
        "earlier_min double, earlier_max double"
    )

    def read(self) -> DataFrame:
        return self.folder.read_latest("jumps", self.SCHEMA)

    def _write(self, batch_df: DataFrame, version: OutputVersion) -> None:
        pivot_exprs = (f"if(column_name = '{name}', value, NULL)" for name in MEASURES)
        previous_extremes_df = self.folder.read_latest("extremes", self.EXTREME_SCHEMA)
        incoming_df = cast_to_double(batch_df, MEASURES, keep=["delivery_id", "row_id"])
        candidates_df = incoming_df.union(
            previous_extremes_df.selectExpr("delivery_id", "row_id", *pivot_exprs)
        )
        extremes_df = find_new_extremes(
            candidates_df, MEASURES, "delivery_id", keep=["row_id"]
        )
        version.write("jumps", flag_jumps(version.write("extremes", extremes_df)))
