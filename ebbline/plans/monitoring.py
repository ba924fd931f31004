"""Monitoring jobs: trends in the update feed and data drift in the accounts being scored."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.periods import period_start
from ebbline.operators.cleaning import convert_total
from ebbline.operators.drift import distribution_drift
from ebbline.operators.history import (
    churn_by_price_change,
    comebacks,
    monthly_trend,
    transitions,
)
from ebbline.operators.sketches import distinct_counts, frequent_values
from ebbline.schema import BAND_WIDTHS, CUSTOMER_FIELDS, RECORD_FIELDS
from ebbline.sources.tables import read_table


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate for each contract type.

    Customers are counted once in each month they have a record, using the latest one. Months are
    based on event time (``as_of``), so a late-arriving record updates the month it refers to.
    """
    return monthly_trend(read_table(spark, data_dir, "subscriber_updates"), "contract")


def contract_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and subsequent churn for each pair of previous and next contract types.

    Each pair of consecutive records for a customer is a transition, even if the contract is
    unchanged. ``churned`` counts transitions whose later record is marked as churned.
    """
    return transitions(read_table(spark, data_dir, "subscriber_updates"), "contract")


def price_change_churn(
    spark: SparkSession, data_dir: str, band_width: int = 5
) -> DataFrame:
    """Compute the churn rate after an increase, decrease or no change in the monthly charge.

    Compares each customer's consecutive month-end records. A pair is included if the earlier record
    is active, the later has a known outcome and both have a charge. ``band`` is the lower bound of
    the price change bucket.
    """
    return churn_by_price_change(
        read_table(spark, data_dir, "subscriber_updates"), band_width
    )


def customer_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactivated customers by month and contract, with the mean time to reactivation.

    Gross churn overstates customer loss by these reactivations. Each customer is counted at most
    once per output row.
    """
    return comebacks(read_table(spark, data_dir, "subscriber_updates"))


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field distribution drift between the training population and open accounts.

    ``distance`` is the total variation distance: 0 for identical distributions and 1 for disjoint
    ones. ``unseen_rows`` counts accounts with a value or band absent from the training data, such
    as a new product.
    """
    training_df = convert_total(read_table(spark, data_dir, "subscribers"))
    scoring_df = convert_total(read_table(spark, data_dir, "open_accounts"))
    return distribution_drift(training_df, scoring_df, CUSTOMER_FIELDS, BAND_WIDTHS)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each field in the update feed, per month and overall.

    The overall row has a null ``month_start``. Cardinality that grows with the row count indicates
    an identifier, while a jump in a categorical field indicates new values.
    """
    updates = read_table(spark, data_dir, "subscriber_updates")
    by_month = updates.withColumn("month_start", period_start("as_of", "month"))
    return distinct_counts(by_month, RECORD_FIELDS, "month_start")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters per field in the update feed, such as placeholders and overused IDs.

    Returns every value with a frequency of at least 1% and none below 0.5%. The error in
    ``row_estimate`` is at most 0.25% of the feed's row count.
    """
    fields = [name for name in RECORD_FIELDS if name != "monthly_charges"]
    return frequent_values(read_table(spark, data_dir, "subscriber_updates"), fields)
