"""Row selection and preparation for model training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from ebbline.functions.numbers import is_finite
from ebbline.functions.outcomes import churn_label, has_outcome
from ebbline.functions.splits import TEST, TRAIN, keyed_side
from ebbline.operators.cleaning import typed_total
from ebbline.operators.reshape import with_column_no_pushdown


def with_typed_charges(df: DataFrame) -> DataFrame:
    """Parse ``total_charges`` as a decimal if it is a string column. No rows are dropped."""
    if dict(df.dtypes)["total_charges"] != "string":
        return df
    return with_column_no_pushdown(df, "total_charges", typed_total())


def is_scorable() -> Column:
    """Return whether both typed charges are non-null and finite. The result is never null."""
    monthly = col("monthly_charges")
    return monthly.isNotNull() & is_finite(monthly) & isnotnull("total_charges")


def labelled(df: DataFrame) -> DataFrame:
    """Filter to rows with a known outcome, parse their charges and add a ``label`` column."""
    return with_typed_charges(df.filter(has_outcome())).withColumn(
        "label", churn_label()
    )


def charge_examples(df: DataFrame) -> DataFrame:
    """Return labelled rows with valid monthly and total charges, for the two-charge models."""
    return labelled(df).filter(is_scorable())


def split_by_customer(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, keeping all of a customer's rows in the same set."""
    split = keyed_side(col("customer_id"))
    return df.filter(split == TRAIN), df.filter(split == TEST)
