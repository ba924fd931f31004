"""Cleaning the loaded table: drop unbilled customers, parse total charges, merge categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, nullif, when
from pyspark.sql.types import DecimalType

from ebbline.functions.numbers import decimal_places, is_number, parse_decimal
from ebbline.functions.text import is_null_or_empty
from ebbline.operators.reshape import with_column_no_pushdown

# The billing system writes a single space as the total for customers who have not been billed yet.
UNBILLED = " "
TOTAL_TYPE = DecimalType(6, 2)

# No internet service implies no add-on, so the study merges the two categories in these
# two fields.
NO_INTERNET = "No internet service"
NO_ADD_ON = "No"
RECODED_FIELDS = ("online_security", "tech_support")


def total_or_null() -> Column:
    """Return ``total_charges`` with the unbilled sentinel replaced by null."""
    return nullif(col("total_charges"), lit(UNBILLED))


def typed_total(total_type: DecimalType = TOTAL_TYPE) -> Column:
    """Parse ``total_charges`` as a decimal, returning null if it is malformed or overflows."""
    return parse_decimal(col("total_charges"), total_type)


def is_billed() -> Column:
    """Check that the total is neither null nor the unbilled sentinel. Supports predicate pushdown."""
    return isnotnull("total_charges") & (col("total_charges") != UNBILLED)


def drop_unbilled(df: DataFrame) -> DataFrame:
    """Drop rows whose total is null or the unbilled sentinel."""
    return df.filter(is_billed())


def convert_total(df: DataFrame, total_type: DecimalType = TOTAL_TYPE) -> DataFrame:
    """Replace ``total_charges`` with :func:`typed_total`. No rows are dropped."""
    return df.withColumn("total_charges", typed_total(total_type))


def recode(df: DataFrame, fields: Sequence[str], old: str, new: str) -> DataFrame:
    """Replace exact matches of ``old`` with ``new`` in each of ``fields``."""
    return df.replace(old, new, subset=list(fields))


def recode_no_internet(
    df: DataFrame, fields: Sequence[str] = RECODED_FIELDS
) -> DataFrame:
    """Count "No internet service" as "No" in the given add-on fields."""
    return recode(df, fields, NO_INTERNET, NO_ADD_ON)


def clean(df: DataFrame, total_type: DecimalType = TOTAL_TYPE) -> DataFrame:
    """Apply all cleaning steps to produce the input for profiling."""
    return recode_no_internet(convert_total(drop_unbilled(df), total_type))


def audit_counts(total_type: DecimalType = TOTAL_TYPE) -> list[Column]:
    """Return aggregates that count the loaded rows affected by the steps of :func:`clean`."""
    total = total_or_null()
    has_total = total.isNotNull()
    return [
        count("*").alias("loaded_rows"),
        count_if(col("total_charges") == UNBILLED).alias("blank_rows"),
        count_if(is_null_or_empty(total)).alias("missing_before_drop"),
        count_if(has_total).alias("kept_rows"),
        count_if(has_total & is_null_or_empty(total)).alias("missing_after_drop"),
        count_if(has_total & typed_total(total_type).isNull()).alias(
            "lost_in_conversion"
        ),
    ]


def conversion_losses(df: DataFrame, total_type: DecimalType = TOTAL_TYPE) -> DataFrame:
    """Return rows whose total cannot be converted losslessly, adding ``converted`` and ``problem``.

    Rounding is detected from the source string, so it is caught at any number of decimal places.
    """
    total = col("total_charges")
    converted = col("converted")
    # Fast path: almost every total matches its converted value apart from trailing zeros.
    is_exact_match = total.contains(".") & converted.cast("string").startswith(total)
    problem = (
        when(is_exact_match, None)
        .when(~is_number(total), "not_a_number")
        .when(converted.isNull(), "too_large")
        .when(decimal_places(total) > total_type.scale, "rounded")
    )
    return (
        with_column_no_pushdown(df, "converted", typed_total(total_type))
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull() & total.isNotNull())
    )
