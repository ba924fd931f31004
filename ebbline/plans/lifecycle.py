"""Customer lifecycle jobs: subscriber history, recurring revenue and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.numbers import finite_or_null
from ebbline.operators.latest import latest_per_customer
from ebbline.operators.revenue import offer_effects, revenue_bridge
from ebbline.operators.snapshots import training_snapshots
from ebbline.operators.survival import with_expected_months
from ebbline.operators.versions import SubscriberHistory
from ebbline.schema import CHARGE_FIELDS
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import job_folder, publish

# Control group: customers selected for a campaign on the same criteria but given no offer.
CONTROL_OFFER = "Holdout"


def subscriber_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of customer records for point-in-time analysis.

    Each changed record starts a new version, valid until the next change. Rerunning with the same
    ``output_dir`` merges the feed into the stored history, including late-arriving rows and
    corrections. Use :meth:`SubscriberHistory.as_of` to query the records at a given time.
    """
    history = SubscriberHistory(
        spark, job_folder(spark, "subscriber_history", output_dir)
    )
    history.take(_read_all_records(spark, data_dir))
    return history.read()


def churn_training_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Publish point-in-time training snapshots of active customers at the start of each month.

    ``label`` indicates whether the customer churned within the horizon. To prevent data leakage,
    all other columns use only rows sent before the snapshot.
    """
    updates = read_table(spark, data_dir, "subscriber_updates")
    snapshots = training_snapshots(
        updates, ["contract", "tenure", *CHARGE_FIELDS], horizon_days
    )
    return publish(
        snapshots,
        f"{job_folder(spark, 'churn_training_snapshots', output_dir)}/snapshots",
    )


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile opening and closing monthly recurring revenue (MRR) for each month.

    MRR is the sum of monthly charges for customers whose current record is not marked as churned.
    Changes are split into new, returning and churned customers, expansion and contraction.
    """
    return revenue_bridge(_read_all_records(spark, data_dir))


def retention_offer_effects(
    spark: SparkSession, data_dir: str, horizon_days: int = 90
) -> DataFrame:
    """Compute each offer's churn reduction relative to the control group and its cost per save.

    Each customer is attributed to their first offer only. ``saved_share`` is negative if an offer
    increases churn, and ``cost_per_save`` is null if it does not reduce churn.
    """
    offers, updates = (
        read_table(spark, data_dir, name)
        for name in ("retention_offers", "subscriber_updates")
    )
    return offer_effects(offers, updates, CONTROL_OFFER, horizon_days)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, horizon_months: int = 36
) -> DataFrame:
    """Estimate each open account's remaining months and lifetime value within the horizon.

    Uses each customer's last loaded row and the observed churn hazard by tenure for the same
    contract type. The value is not discounted.
    """
    columns = ["customer_id", "contract", "tenure", "monthly_charges"]
    accounts = latest_per_customer(
        read_table(spark, data_dir, "open_accounts").select("row_id", *columns)
    )
    subscribers = read_table(spark, data_dir, "subscribers")
    lifetime_value = col("expected_months") * finite_or_null(col("monthly_charges"))
    return with_expected_months(
        accounts, subscribers, "contract", horizon_months
    ).select(*columns, "expected_months", lifetime_value.alias("lifetime_value"))


def _read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed with the initial load, which has null ``as_of`` and is ordered by row ID."""
    initial_load = read_table(spark, data_dir, "subscribers").withColumnRenamed(
        "row_id", "update_id"
    )
    updates = read_table(spark, data_dir, "subscriber_updates")
    return updates.unionByName(initial_load, allowMissingColumns=True)
