"""Numeric expressions that return null for undefined values instead of NaN or an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from firsttry.functions.names import quoted


def nan_to_null(column: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return expr(f"nanvl(double({quoted(column)}), NULL)")


def l2_normalise(columns: Sequence[str]) -> dict[str, Column]:
    """Divide each column by the row's L2 norm over ``columns``. All-zero rows stay zero."""
    sum_of_squares = " + ".join(
        f"double({name}) * {name}" for name in map(quoted, columns)
    )
    divisor = f"if({sum_of_squares} = 0, 1, sqrt({sum_of_squares}))"
    return {name: expr(f"{quoted(name)} / {divisor}") for name in columns}


def rmse(prediction: str = "prediction", actual: str = "cfa") -> Column:
    """Return the root mean squared error aggregate over rows where both columns are non-null."""
    error = f"(double({quoted(prediction)}) - {quoted(actual)})"
    return expr(f"sqrt(avg({error} * {error}))")
