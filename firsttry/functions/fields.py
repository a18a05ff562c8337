"""Parse the log's delimited string columns: the hierarchy and the ``~~``-separated lists."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit

from firsttry.functions.names import quoted

LIST_SEPARATOR = "~~"
# Spark's cast also accepts NaN, inf, 1d and 0x1p3. Rejecting these characters allows only decimals.
INVALID_NUMBER_LIST_CHAR_PATTERN = r"[^0-9eE.+\- ~]"


def hierarchy_unit(hierarchy: str = "problem_hierarchy") -> Column:
    """Return the untrimmed text before the first comma, or the whole string if it has no comma."""
    return expr(f"substring_index({quoted(hierarchy)}, ',', 1)")


def hierarchy_section(hierarchy: str = "problem_hierarchy") -> Column:
    """Return the second comma-separated field with its leading space, or null if there is none."""
    quoted_col = quoted(hierarchy)
    return expr(
        f"if(contains({quoted_col}, ','), split_part({quoted_col}, ',', 2), NULL)"
    )


def split_list(column: str) -> Column:
    """Split a delimited list into an array from left to right, keeping empty items."""
    return expr(f"split({quoted(column)}, '{LIST_SEPARATOR}')")


def list_length(column: str) -> Column:
    """Count list items, including empty and duplicate ones. Return 0 for null or empty strings."""
    quoted_col = quoted(column)
    separator_bytes = f"octet_length({quoted_col}) - octet_length(replace({quoted_col}, '{LIST_SEPARATOR}'))"
    return expr(
        f"if({quoted_col} != '', int(({separator_bytes}) / {len(LIST_SEPARATOR)}) + 1, 0)"
    )


def list_mean(column: str) -> Column:
    """Return the mean of a numeric list: 0 for null or empty strings, null if any item is invalid.

    A valid item is ASCII digits with an optional sign, decimal point, exponent and surrounding
    spaces. Items are cast, never evaluated, so ``3+1`` is invalid. A sum that overflows a double
    also returns null, so that infinite values never reach the models.
    """
    quoted_col = quoted(column)
    # Splitting on a single character avoids a regex, and valid numbers never contain a comma.
    numbers_sql = f"try_cast(split(replace({quoted_col}, '{LIST_SEPARATOR}', ','), ',') AS array<double>)"
    finite_or_null = "total -> if(abs(total) < double('inf'), total, NULL)"
    sum_sql = f"""CASE
        WHEN {quoted_col} IS NULL OR {quoted_col} = '' THEN 0D
        WHEN NOT {quoted_col} RLIKE r'{INVALID_NUMBER_LIST_CHAR_PATTERN}'
        THEN aggregate({numbers_sql}, 0D, (total, number) -> total + number, {finite_or_null})
    END"""
    return expr(sum_sql) / greatest(list_length(column), lit(1))
