"""Customer trends and state transitions derived from the update feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    struct,
    when,
)

from ebbline.functions.numbers import band, safe_divide
from ebbline.functions.outcomes import churn_label, churn_rate, has_churned
from ebbline.functions.periods import period_start
from ebbline.operators.latest import latest_updates
from ebbline.operators.sequences import consecutive_records


def monthly_trend(updates: DataFrame, field: str) -> DataFrame:
    """Compute churn per month and ``field`` value from each customer's latest record of the month.

    ``previous_rate`` is the previous calendar month's rate. Each partition of its window has one
    row per month.
    """
    records_df = updates.select(
        "customer_id",
        "as_of",
        "update_id",
        field,
        has_churned().alias("left"),
        period_start("as_of", "month").alias("month_start"),
    )
    window = Window.partitionBy(field).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return (
        latest_updates(records_df, per=["month_start"])
        .groupBy("month_start", field)
        .agg(count("*").alias("customers"), count_if("left").alias("churned"))
        .withColumn("churn_rate", safe_divide("churned", "customers"))
        .withColumn(
            "previous_rate", when(is_consecutive, lag("churn_rate").over(window))
        )
    )


def transitions(updates: DataFrame, field: str) -> DataFrame:
    """Count transitions of ``field``, including unchanged values, and how many end in churn."""
    pairs_df = consecutive_records(
        updates.withColumn("left", has_churned()), [field, "left"]
    )
    return pairs_df.groupBy(
        col(f"earlier.{field}").alias(f"from_{field}"),
        col(f"later.{field}").alias(f"to_{field}"),
    ).agg(count("*").alias("transitions"), count_if("later.left").alias("churned"))


def churn_by_price_change(updates: DataFrame, band_width: int) -> DataFrame:
    """Compute churn in active customers' next recorded month, grouped by price change band.

    Only a customer's latest record per month is used, so a pooled account contributes one pair
    per month. ``direction`` distinguishes unchanged prices from the smallest increases.
    """
    price = col("monthly_charges").try_cast("decimal(12,2)")
    records_df = updates.select(
        *("customer_id", "as_of", "update_id"),
        period_start("as_of", "month").alias("month_start"),
        struct(churn_label().alias("label"), price.alias("price")).alias("later"),
    )
    window = Window.partitionBy("customer_id").orderBy("month_start")
    change = col("later.price") - col("earlier.price")
    direction = when(change > 0, "up").when(change < 0, "down").otherwise("unchanged")
    return (
        latest_updates(records_df, per=["month_start"])
        .withColumn("earlier", lag("later").over(window))
        .filter(
            (col("earlier.label") == 0) & isnotnull("later.label") & change.isNotNull()
        )
        .groupBy(
            direction.alias("direction"),
            band(change, band_width).cast("bigint").alias("band"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("later.label").cast("bigint").alias("churned"),
        )
        .select("*", churn_rate())
    )


def comebacks(updates: DataFrame) -> DataFrame:
    """Count churned customers whose next record is active, by reactivation month and contract.

    Each customer is counted once per output row and contributes their own mean days away.
    """
    days_away = datediff("later.day", "earlier.day")
    records_df = updates.withColumns(
        {"label": churn_label(), "day": col("as_of").cast("date")}
    )
    month_start = period_start("later.day", "month").alias("month_start")
    return (
        consecutive_records(records_df, ["label", "day", "contract"])
        .filter((col("earlier.label") == 1) & (col("later.label") == 0))
        .groupBy(month_start, "later.contract", "customer_id")
        .agg(avg(days_away).alias("days_away"))
        .groupBy("month_start", "contract")
        .agg(count("*").alias("comebacks"), avg("days_away").alias("mean_days_away"))
    )
