"""Survival analysis of customer tenure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    product,
    sequence,
    struct,
    transform,
    when,
)

from ebbline.functions.numbers import safe_divide
from ebbline.functions.outcomes import churn_counts, has_outcome

# Data is sparse beyond this tenure, so its hazard rate is reused for all later months.
MAX_HAZARD_MONTH = 60


def retention_curve(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate after each month of tenure.

    Customers who have not churned are right-censored: at risk up to their current tenure only.
    The windows run over one row per month of tenure, regardless of the number of customers.
    """
    tenure_counts = (
        df.filter(col("tenure") >= 0).groupBy(*group_by, "tenure").agg(*churn_counts())
    )
    window = Window.partitionBy(*group_by)
    retention_rate = 1 - col("churned") / col("at_risk")
    return tenure_counts.withColumn(
        "at_risk", F.sum("row_count").over(window.orderBy(desc("tenure")))
    ).select(
        *group_by,
        "tenure",
        "at_risk",
        "churned",
        (col("row_count") - col("churned")).alias("still_active"),
        product(retention_rate).over(window.orderBy("tenure")).alias("survival"),
    )


def with_expected_months(
    df: DataFrame, reference_df: DataFrame, field: str, horizon: int
) -> DataFrame:
    """Add ``expected_months``, the expected remaining lifetime within the next ``horizon`` months.

    Hazard rates come from customers in ``reference_df`` with the same ``field`` value (null-safe).
    The result is null if tenure is null or negative, or if no reference customer has that value.
    """
    max_month = lit(MAX_HAZARD_MONTH)

    def accumulate_months(acc: Column, offset: Column) -> Column:
        return get("stays", least(col("_month") + offset, max_month)) * (1 + acc)

    expected_months = aggregate(
        sequence(lit(horizon), lit(1)), lit(0.0), accumulate_months
    )
    lookup_df = (
        _monthly_retention_probabilities(reference_df, field)
        .withColumn("_month", explode(sequence(lit(0), max_month)))
        .select(
            col(field).alias("_value"),
            "_month",
            expected_months.alias("expected_months"),
        )
    )
    capped_tenure = when(col("tenure") >= 0, least("tenure", max_month))
    # Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed keys.
    join_condition = col(field).eqNullSafe(col("_value")) & (
        capped_tenure == col("_month")
    )
    return df.join(lookup_df, join_condition, "left").drop("_value", "_month")


def _monthly_retention_probabilities(reference_df: DataFrame, field: str) -> DataFrame:
    """Build the ``stays`` array (1 - hazard, indexed by tenure) for each value of ``field``."""
    capped_df = reference_df.filter(has_outcome() & (col("tenure") >= 0)).withColumn(
        "tenure", least("tenure", lit(MAX_HAZARD_MONTH + 1))
    )
    hazards = map_from_entries(
        collect_list(struct("tenure", safe_divide("churned", "at_risk")))
    )
    months = sequence(lit(0), lit(MAX_HAZARD_MONTH))
    retention_rates = transform(
        months, lambda t: coalesce(1 - col("hazards")[t], lit(1.0))
    )
    hazards_df = (
        retention_curve(capped_df, [field]).groupBy(field).agg(hazards.alias("hazards"))
    )
    return hazards_df.select(field, retention_rates.alias("stays"))
