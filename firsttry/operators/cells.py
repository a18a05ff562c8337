"""Count, sample and process rows partitioned into spatial cells.

The neighbour join splits the feature space until every cell fits in a task. Cells have integer IDs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.functions.names import quoted
from firsttry.operators.frequent import key_hash_sql
from firsttry.operators.lookups import ROW_OVERHEAD_BYTES, Lookup, join_lookups
from firsttry.operators.reshape import create_small_df
from firsttry.sources.scratch import materialize, materialize_with_metrics

TASK_ROWS = 2**17
TASKS_PER_CORE = 4
MAX_TASKS = 2**18


@dataclass(frozen=True)
class Placed:
    """A DataFrame with a ``cell`` column, together with its row count per cell."""

    rows: DataFrame
    sizes: DataFrame
    n_cells: int
    n_rows: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, cells_df: DataFrame | None = None) -> "Placed":
        """Count the rows per cell, using ``cells_df`` instead of ``df`` if given.

        ``cells_df`` holds only the ``cell`` column of the same rows, which may be cheaper to get.
        The rows are read again later, so materialize them first if they are expensive to compute.
        """
        source_df = df if cells_df is None else cells_df
        sizes_df, metrics = materialize_with_metrics(
            source_df.groupBy("cell").agg(expr("count(*) AS cell_rows")),
            n_cells=expr("count(*)"),
            n_rows=expr("nvl(sum(cell_rows), 0)"),
            largest=expr("nvl(max(cell_rows), 0)"),
        )
        return cls(df, sizes_df, **metrics)

    @classmethod
    def in_one_cell(cls, materialized_df: DataFrame) -> "Placed":
        """Assign all rows of an already materialized DataFrame to the root cell."""
        n_rows = materialized_df.count()
        sizes_df = create_small_df(
            materialized_df.sparkSession, [(0, n_rows)], "cell bigint, cell_rows bigint"
        )
        df = materialized_df.withColumn("cell", expr("0L"))
        return cls(
            df,
            sizes_df.filter("cell_rows > 0"),
            n_cells=1,
            n_rows=n_rows,
            largest=n_rows,
        )

    def sample_oversized(
        self, limit: int, samples_per_part: int, max_parts: int
    ) -> DataFrame:
        """Sample each cell above ``limit`` rows, for splitting it into parts of ``limit / 2`` rows.

        Takes about ``samples_per_part`` rows per part, so each cell contributes at most roughly
        ``samples_per_part * max_parts`` rows.
        """
        n_parts_sql = f"least(2 * cell_rows / {limit}, {max_parts})"
        # Include the cell in the hash so that a child cell is sampled independently of its parent.
        columns_sql = ", ".join(
            quoted(name) for name in self.rows.columns if name != "cell"
        )
        row_hash_sql = f"xxhash64({columns_sql}, if(cell = 0, 'all', string(cell)))"
        uniform_sql = f"pmod(xxhash64('sample', {row_hash_sql}), {2**52}) / {2**52}"
        return materialize(
            self._with_sizes(self.rows)
            .filter(
                f"cell_rows > {limit} AND {uniform_sql} < {samples_per_part} * {n_parts_sql} / cell_rows"
            )
            .drop("cell_rows")
        )

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        rows_per_task: int = TASK_ROWS,
    ) -> DataFrame:
        """Cogroup bounded chunks of each cell with that cell's ``other_df`` rows and run ``func``.

        ``other_df`` is replicated to every chunk, so its size per cell must be bounded. Both tables
        passed to ``func`` have an extra ``chunk`` column.
        """
        n_chunks_sql = f"ceil(cell_rows / {rows_per_task})"
        chunk_sql = f"pmod({key_hash_sql(self.rows.columns)}, {n_chunks_sql}) AS chunk"
        chunked_df = self._with_sizes(self.rows).selectExpr(
            "* EXCEPT (cell_rows)", chunk_sql
        )
        replicated_df = (
            self._with_sizes(other_df)
            .filter("cell_rows IS NOT NULL")
            .selectExpr(
                "* EXCEPT (cell_rows)",
                f"explode(sequence(0, {n_chunks_sql} - 1)) AS chunk",
            )
        )
        # Spark would size these tasks by bytes, which underestimates their compute cost.
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        n_full_tasks = self.n_rows // rows_per_task
        n_tasks = max(
            1,
            min(self.n_cells + 2 * n_full_tasks, TASKS_PER_CORE * n_cores),
            n_full_tasks,
        )
        left, right = (
            df.repartition(min(n_tasks, MAX_TASKS), "cell", "chunk").groupBy(
                "cell", "chunk"
            )
            for df in (chunked_df, replicated_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda chunk, other: func(chunk, other), schema
        )

    def _with_sizes(self, df: DataFrame) -> DataFrame:
        size_lookup = Lookup(self.sizes, ["cell"], self.n_cells * ROW_OVERHEAD_BYTES)
        return join_lookups(df, [size_lookup])
