"""Extend stored vocabularies without changing existing codes, so fitted models stay valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firsttry.features.keys import CATEGORIES, unpivot_keys
from firsttry.operators.lookups import join_null_safe
from firsttry.operators.ordered import add_row_numbers

VOCABULARY_SCHEMA = (
    "category string, value string, code bigint, first_delivery_id bigint"
)


def assign_new_codes(vocabularies: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed's unseen values with their category's next codes, in first-delivery order."""
    feed_values = (
        unpivot_keys(feed, ["delivery_id"], CATEGORIES)
        .toDF("category", "value", "delivery_id")
        .groupBy("category", "value")
        .agg(expr("min(delivery_id) AS first_delivery_id"))
    )
    new_values = join_null_safe(
        feed_values, vocabularies, ["category", "value"], "anti"
    )
    numbered = add_row_numbers(
        new_values, ["category", "first_delivery_id"], "position"
    )

    vocab_sizes = dict(vocabularies.groupBy("category").count().collect())
    first_positions = dict(numbered.groupBy("category").min("position").collect())
    offsets_sql = ", ".join(
        f"'{c}', {vocab_sizes.get(c, 0) - first_positions.get(c, 0)}L"
        for c in CATEGORIES
    )
    code_sql = f"position + map({offsets_sql})[category] AS code"
    return numbered.selectExpr("category", "value", code_sql, "first_delivery_id")
