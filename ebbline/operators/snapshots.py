"""Point-in-time customer snapshots at the start of each month, labeled with subsequent churn.

Rows are reduced to a few per customer and calendar month before being collected per customer, so
a pooled account with a large share of the feed does not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from ebbline.functions.outcomes import has_churned
from ebbline.functions.periods import period_start
from ebbline.operators.latest import drop_null_customer_ids, latest_updates
from ebbline.schema import RETAINED


def training_snapshots(
    updates: DataFrame, fields: Sequence[str], horizon_days: int
) -> DataFrame:
    """Build month-start snapshots of active customers with the latest known ``fields`` and a label.

    A row is known once both its ``as_of`` and ``sent_at`` have passed. Only ``label`` uses future
    data: it is 1 if the customer's corrected records show churn within ``horizon_days``. Months
    whose horizon the feed does not cover yet are excluded.
    """
    available_date = greatest("as_of", "sent_at").cast("date")
    next_month = add_months(trunc(available_date, "month"), 1)
    updates = drop_null_customer_ids(updates).withColumn("known_from", next_month)
    dates = lit([day.isoformat() for day in _snapshot_dates(updates, horizon_days)])
    snapshot_date = col("snapshot_date")

    known_records = F.filter(
        "latest", lambda record: record["known_from"] <= snapshot_date
    )
    current = get("known", 0)
    previous = get(
        F.filter("known", lambda record: record["as_of"] < current["as_of"]), 0
    )
    counts = F.filter("months", lambda month: month["known_from"] <= snapshot_date)[
        "records"
    ]
    churns_within_horizon = exists(
        flatten("months.churn_days"),
        lambda day: datediff(day, snapshot_date).between(0, horizon_days - 1),
    )
    return (
        _latest_records(updates, {*fields, "churn", "monthly_charges"})
        .join(_monthly_facts(updates), "customer_id")
        .withColumn("snapshot_date", explode(dates.cast("array<date>")))
        .withColumn("known", known_records)
        .filter(current["churn"] == RETAINED)
        .select(
            "snapshot_date",
            "customer_id",
            *(current[name].alias(name) for name in ("update_id", *fields)),
            datediff(snapshot_date, current["as_of"].cast("date")).alias("days_silent"),
            aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
                "known_records"
            ),
            previous["monthly_charges"].alias("previous_monthly"),
            churns_within_horizon.cast("double").alias("label"),
        )
    )


def _snapshot_dates(updates: DataFrame, horizon_days: int) -> list[date]:
    last_day = F.max("as_of").cast("date")
    last_day_by_month = dict(
        updates.groupBy(period_start("as_of", "month")).agg(last_day).collect()
    )
    feed_end = max(last_day_by_month.values(), default=None)
    return sorted(
        start for start in last_day_by_month if (feed_end - start).days >= horizon_days
    )


def _latest_records(updates: DataFrame, fields: set[str]) -> DataFrame:
    """Collect each customer's two latest records per ``known_from`` month, newest first.

    Snapshots use only the current and previous ``as_of``, so older records can be dropped.
    """
    df = updates.select(
        "customer_id", "as_of", "update_id", "known_from", *sorted(fields)
    )
    recency_window = Window.partitionBy("customer_id", "known_from").orderBy(
        desc("as_of")
    )
    sorted_records = sort_array(collect_list(struct(*df.columns[1:])), asc=False)
    return (
        latest_updates(df, per=["as_of", "known_from"])
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= 2)
        .groupBy("customer_id")
        .agg(sorted_records.alias("latest"))
    )


def _monthly_facts(updates: DataFrame) -> DataFrame:
    """Collect each customer's record count and churn dates per ``known_from`` month."""
    churn_day = when(col("left"), col("as_of").cast("date"))
    return (
        updates.groupBy("customer_id", "as_of")
        .agg(
            F.min("known_from").alias("known_from"),
            max_by(has_churned(), "update_id").alias("left"),
        )
        .groupBy("customer_id", "known_from")
        .agg(count("*").alias("records"), collect_set(churn_day).alias("churn_days"))
        .groupBy("customer_id")
        .agg(
            collect_list(struct("known_from", "records", "churn_days")).alias("months")
        )
    )
