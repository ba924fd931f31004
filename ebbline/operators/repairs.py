"""Suggested repairs for malformed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
)

from ebbline.operators.reshape import value_counts

# An amount with a dollar sign, thousands separators, or both.
_FORMATTED_AMOUNT = r"\A *(-?\$?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?) *\z"


def suggest_spelling_repairs(
    df: DataFrame, fields: Sequence[str], domains_df: DataFrame
) -> DataFrame:
    """Suggest repairs for invalid values that match exactly one allowed value once normalized.

    Matching ignores case and extra whitespace. Values are aggregated before the join, so it has
    one row per distinct value and no hot keys.
    """
    lookup_df = (
        domains_df.groupBy(
            "field_name", _normalize_text(col("allowed_value")).alias("spelling")
        )
        .agg(
            F.min("allowed_value").alias("repaired_value"),
            count("*").alias("candidates"),
        )
        .filter(col("candidates") == 1)
    )
    return (
        value_counts(df, fields)
        .withColumn("spelling", _normalize_text(col("field_value")))
        # An inner join would push down a filter on the join key, normalizing every input row.
        .join(lookup_df, ["field_name", "spelling"], "left")
        .filter(
            ~col("field_value").eqNullSafe(coalesce("repaired_value", "field_value"))
        )
        .select("field_name", "field_value", "row_count", "repaired_value")
    )


def suggest_amount_repairs(df: DataFrame, field: str) -> DataFrame:
    """Suggest repairs for numeric strings that contain a dollar sign or thousands separators."""
    formatted_df = df.filter(col(field).contains("$") | col(field).contains(","))
    amount = regexp_extract("field_value", _FORMATTED_AMOUNT, 1)
    return (
        value_counts(formatted_df, [field])
        .withColumn("repaired_value", regexp_replace(amount, "[$,]", ""))
        .filter(col("repaired_value") != "")
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse runs of tabs and Unicode spaces to one space, and trim it."""
    return trim(regexp_replace(lower(text), r"[\t\p{Zs}]+", " "))
