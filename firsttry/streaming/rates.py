"""Success rates maintained incrementally from a feed, including corrections.

Each batch adds its new row versions to the counts and retracts the versions they supersede, so the
full log is never re-aggregated. Rates are hash-bucketed by grouping key, and a batch rewrites only
the affected buckets. Groups whose row count drops to zero are removed.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firsttry.features.encoder import fallbacks
from firsttry.features.keys import unpivot_keys, with_hierarchy
from firsttry.functions.labels import success_rate, summed_counts
from firsttry.operators.reshape import union_all
from firsttry.session import get_shuffle_partitions
from firsttry.sources.outputs import OutputVersion
from firsttry.streaming.buckets import BucketedTable
from firsttry.streaming.upserts import CurrentLog

COUNT_COLUMNS = ("n_rows", "n_correct")


class StreamingRates(CurrentLog):
    """Maintains ``n_rows``, ``n_correct`` and ``cfar`` per group over the current rows."""

    GROUP_SCHEMA: str

    def read(self) -> DataFrame:
        return self._rates().read()

    @abstractmethod
    def _grouped(self, df: DataFrame) -> DataFrame:
        """Select the grouping columns and ``COUNT_COLUMNS`` for each row."""

    def _derive(
        self, version: OutputVersion, added: DataFrame, withdrawn: DataFrame
    ) -> None:
        signed_counts_df = union_all(
            df.selectExpr(
                "*", f"{sign} AS n_rows", f"if(cfa = 1, {sign}, 0) AS n_correct"
            )
            for df, sign in ((added, 1), (withdrawn, -1))
        )
        rates_table = self._rates()
        deltas_df = self._grouped(signed_counts_df)
        affected_buckets = (
            rates_table.buckets_of(deltas_df) if rates_table.pieces else []
        )
        totals_df = (
            union_all([rates_table.read(affected_buckets), deltas_df])
            .groupBy(*self._group_columns())
            .agg(*summed_counts())
        )
        rates_table.add(
            version,
            "rates",
            totals_df.filter("n_rows > 0").select("*", success_rate()),
            affected_buckets,
        )
        rates_table.save(version)
        self._summarise(version, rates_table)

    def _summarise(self, version: OutputVersion, rates_table: BucketedTable) -> None:
        """Update any tables derived from the rates, within the same output version."""

    def _group_columns(self) -> list[str]:
        return StructType.fromDDL(self.GROUP_SCHEMA).names

    def _rates(self) -> BucketedTable:
        schema = f"{self.GROUP_SCHEMA}, n_rows bigint, n_correct bigint, cfar double"
        bucket_expr = f"pmod(hash({', '.join(self._group_columns())}), {get_shuffle_partitions(self.spark)})"
        return BucketedTable.open(self.folder, "rates", schema, bucket_expr)


class StudentRates(StreamingRates):
    """Success rates per student. A correction can move a row from one student to another."""

    COLUMNS = WITHDRAWN_COLUMNS = ("row_id", "student_id", "cfa")
    GROUP_SCHEMA = "student_id string"

    def _grouped(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("student_id", *COUNT_COLUMNS)


class DailyUnitRates(StreamingRates):
    """Success rates per unit and event date, regardless of how late the data arrives."""

    COLUMNS = WITHDRAWN_COLUMNS = (
        "row_id",
        "first_transaction_time",
        "problem_hierarchy",
        "cfa",
    )
    GROUP_SCHEMA = "step_day date, problem_unit string"

    def _grouped(self, df: DataFrame) -> DataFrame:
        event_date_expr = "date(first_transaction_time) AS step_day"
        return with_hierarchy(df).selectExpr(
            event_date_expr, "problem_unit", *COUNT_COLUMNS
        )


class KeyRates(StreamingRates):
    """Lookup tables and fallback values for the rate features of all six keys."""

    COLUMNS = WITHDRAWN_COLUMNS = (
        "row_id",
        "student_id",
        "problem_hierarchy",
        "problem_name",
        "step_name",
        "kc",
        "cfa",
    )
    GROUP_SCHEMA = "key_name string, key_value string"

    def fallbacks(self) -> DataFrame:
        """Return the ``mean_count`` and ``mean_rate`` used for unseen values, per ``key_name``."""
        schema = "key_name string, mean_count double, mean_rate double"
        return self.folder.read_latest("fallbacks", schema)

    def _grouped(self, df: DataFrame) -> DataFrame:
        return unpivot_keys(df, COUNT_COLUMNS)

    def _summarise(self, version: OutputVersion, rates_table: BucketedTable) -> None:
        version.write(
            "fallbacks", rates_table.read().groupBy("key_name").agg(*fallbacks())
        )
