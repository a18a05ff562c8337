"""Expressions on the ``cfa`` label: 1 if the first attempt was correct, 0 if not, null if unknown.

The success rate (``cfar``) includes unlabelled rows in its denominator, unlike ``avg(cfa)``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from firsttry.functions.names import quoted


def is_labelled() -> Column:
    return expr("cfa IN (0, 1)")


def success_counts() -> list[Column]:
    """Return aggregate expressions for ``n_rows`` and ``n_correct``."""
    return [expr("count(*) AS n_rows"), expr("count_if(cfa = 1) AS n_correct")]


def summed_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``n_rows`` and ``n_correct`` to a coarser grain."""
    return [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("n_rows", "n_correct")
    ]


def success_rate() -> Column:
    """Compute ``cfar`` as ``n_correct / n_rows``, or null if there are no rows."""
    return expr("try_divide(n_correct, n_rows) AS cfar")


def label_or_prediction(prediction: str = "prediction") -> Column:
    """Return the label as a double, or the unrounded prediction if the label is null."""
    return expr(f"coalesce(double(cfa), {quoted(prediction)})")
