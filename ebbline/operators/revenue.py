"""Monthly recurring revenue movements and the effects of retention offers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    exists,
    flatten,
    isnotnull,
    lag,
    lit,
    make_dt_interval,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.numbers import exact_product, safe_divide, sum_or_zero
from ebbline.functions.outcomes import has_churned
from ebbline.functions.periods import period_start
from ebbline.operators.latest import drop_null_customer_ids, latest_updates
from ebbline.sources.workspace import checkpoint

_MONEY_TYPE = "decimal(18,2)"


def revenue_bridge(df: DataFrame) -> DataFrame:
    """Compute opening revenue, five movement categories and closing revenue per ``as_of`` month.

    Records with a null ``as_of`` are the state before the first month. Only deltas between a
    customer's month-end records are summed, so customers without updates add no work in later
    months.
    """
    charge = col("monthly_charges").try_cast("decimal(6,2)")
    states_df = df.select(
        *("customer_id", "as_of", "update_id"),
        period_start("as_of", "month").alias("month_start"),
        (~has_churned()).alias("is_active"),
        zeroifnull(when(~has_churned(), charge)).alias("revenue"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    changes_df = latest_updates(states_df, per=["month_start"]).select(
        "month_start",
        "is_active",
        lag("is_active").over(customer_window).alias("was_active"),
        (col("revenue") - zeroifnull(lag("revenue").over(customer_window))).alias(
            "change"
        ),
    )
    is_active, was_active, change = map(col, ("is_active", "was_active", "change"))
    movements = {
        "new_revenue": was_active.isNull(),
        "returned_revenue": ~was_active,
        "expansion": was_active & is_active & (change > 0),
        "contraction": was_active & is_active & (change < 0),
        "churned_revenue": was_active & ~is_active,
    }
    monthly_df = changes_df.groupBy("month_start").agg(
        F.sum(change).alias("net"),
        *(
            _sum_as_money(when(cond, change)).alias(name)
            for name, cond in movements.items()
        ),
    )
    # This unpartitioned window processes only one row per month.
    closing_revenue = F.sum("net").over(Window.orderBy("month_start"))
    return monthly_df.select(
        "month_start",
        (closing_revenue - col("net")).cast(_MONEY_TYPE).alias("opening_revenue"),
        *movements,
        closing_revenue.cast(_MONEY_TYPE).alias("closing_revenue"),
    ).filter(isnotnull("month_start"))


def offer_effects(
    offers_df: DataFrame, updates: DataFrame, control_offer: str, horizon_days: int
) -> DataFrame:
    """Compare each offer to the control on churn within the horizon after a customer's first offer.

    Customers are included whether or not they accepted (intention to treat) to avoid selection
    bias.
    """
    totals_df = checkpoint(
        _first_offer_outcomes(offers_df, updates, horizon_days)
        .groupBy("offer")
        .agg(
            count("*").alias("customers"),
            count_if("accepted").alias("acceptances"),
            count_if("left").alias("churned"),
            (count_if("left") / count("*")).alias("churn_rate"),
            _sum_as_money(col("cost")).alias("spend"),
        )
    )
    control = (
        totals_df.filter(col("offer") == control_offer).select(struct("*")).scalar()
    )
    # Cross-multiply with exact arithmetic so equal churn rates give exactly zero saved customers.
    scaled_diff = exact_product(control["churned"], col("customers")) - exact_product(
        col("churned"), control["customers"]
    )
    saved_customers = when(
        scaled_diff > 0, scaled_diff.cast("double") / control["customers"]
    )
    return totals_df.withColumns(
        {
            "saved_share": 1 - safe_divide("churn_rate", control["churn_rate"]),
            "cost_per_save": col("spend").cast("double") / saved_customers,
        }
    )


def _first_offer_outcomes(
    offers_df: DataFrame, updates: DataFrame, horizon_days: int
) -> DataFrame:
    """Return each customer's first offer, flagging churn within the horizon.

    Only the first and last churn timestamps of each day are needed: a horizon of whole days that
    contains any of a day's timestamps also contains one of those two.
    """
    window = Window.partitionBy("customer_id").orderBy("offered_at", "offer_id")
    first_offers_df = (
        drop_null_customer_ids(offers_df)
        .withColumn("no", row_number().over(window))
        .filter("no = 1")
    )
    churn_times_df = (
        drop_null_customer_ids(updates)
        .groupBy("customer_id", "as_of")
        .agg(max_by(has_churned(), "update_id").alias("left"))
        .filter("left")
        .groupBy("customer_id", col("as_of").cast("date"))
        .agg(array(F.min("as_of"), F.max("as_of")).alias("times"))
        .groupBy("customer_id")
        .agg(flatten(collect_list("times")).alias("times"))
    )
    start = col("offered_at")
    end = start + make_dt_interval(lit(horizon_days))
    churned = exists("times", lambda time: (start < time) & (time <= end))
    return first_offers_df.join(churn_times_df, "customer_id", "left").withColumn(
        "left", churned
    )


def _sum_as_money(amount: Column) -> Column:
    return sum_or_zero(amount).cast(_MONEY_TYPE)
