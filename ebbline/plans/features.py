"""Feature preparation jobs: vectors, labels, categorical encoding and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from ebbline.functions.splits import keyed_side, assign_split
from ebbline.models.examples import is_scorable, with_typed_charges
from ebbline.operators.cleaning import clean, drop_unbilled
from ebbline.operators.encoding import category_index, encode
from ebbline.schema import CATEGORY_FIELDS, CHARGE_FIELDS
from ebbline.sources.tables import read_table


def labelled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector from the two charges and index the outcome by frequency, nulls last.

    Returns every row that has both charges. Spelling variants get their own labels, so rows with a
    label above 1 must be excluded from binary classification.
    """
    scorable_df = with_typed_charges(read_table(spark, data_dir, "subscribers")).filter(
        is_scorable()
    )
    encoded_df, _ = encode(scorable_df, scorable_df, ["churn"])
    return encoded_df.select(
        "row_id",
        "churn",
        array(*(col(name).cast("double") for name in CHARGE_FIELDS)).alias("features"),
        col("churn_index").cast("double").alias("label"),
    )


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the outcome and of every categorical field by frequency.

    ``value_index`` is zero-based and contiguous within each field, so the table can both encode
    inputs and decode predictions.
    """
    cleaned_df = clean(read_table(spark, data_dir, "subscribers"))
    return category_index(cleaned_df, ["churn", *CATEGORY_FIELDS])


def encode_open_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical fields of open accounts using indexes fitted on ``subscribers``.

    Unseen and null values get the index after the field's last, and ``unknown_fields`` counts them
    per account. New accounts never change the indexes that a model was trained with.
    """
    encoded_df, cardinalities = encode(
        read_table(spark, data_dir, "open_accounts"),
        read_table(spark, data_dir, "subscribers"),
        CATEGORY_FIELDS,
    )
    indexes = {name: col(f"{name}_index") for name in CATEGORY_FIELDS}
    unknown_count = sum(
        (index == cardinalities[name]).cast("int") for name, index in indexes.items()
    )
    return encoded_df.select(
        "row_id",
        array(*(index.cast("double") for index in indexes.values())).alias("features"),
        unknown_count.alias("unknown_fields"),
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign billed rows to a seeded, row-level 70:30 train/test split.

    The split is deterministic. A customer's rows can appear in both sets; use :func:`keyed_split`
    to avoid that.
    """
    billed_df = drop_unbilled(read_table(spark, data_dir, "subscribers"))
    return billed_df.select(
        "row_id", "churn", assign_split(col("row_id")).alias("side")
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign billed rows to a 70:30 train/test split by customer that is stable as data is added.

    No customer appears in both sets, so duplicate records cannot leak and inflate test scores. Rows
    with a null customer ID go to the training set.
    """
    billed_df = drop_unbilled(read_table(spark, data_dir, "subscribers"))
    return billed_df.select(
        "row_id", "customer_id", keyed_side(col("customer_id")).alias("side")
    )
