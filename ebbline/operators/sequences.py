"""Skew-tolerant lag, lead and row numbering over customer histories.

A window over a full history needs one shuffle but runs in a single task, which suits short
histories. Long histories are split into calendar-hour buckets that are processed independently,
then linked using one row per bucket. That takes several shuffles, so short histories skip it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
)

from ebbline.operators.latest import drop_null_customer_ids, latest_updates

MAX_SHORT_HISTORY_ROWS = 4_096
MAX_CUT_HISTORIES = 10_000

_NULL_HOUR_SENTINEL = -(1 << 62)


def consecutive_records(updates: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return consecutive record pairs as ``customer_id`` and the structs ``earlier`` and ``later``.

    Each history is first deduplicated to the latest correction per ``as_of``.
    """
    df = updates.select(
        "customer_id", "as_of", "update_id", struct(*fields).alias("later")
    )
    regular_df, skewed_df = split_skewed_histories(df, find_skewed_customers(df))
    pairs_df = regular_df.withColumn(
        "earlier", lag("later").over(customer_history_window())
    ).unionByName(with_previous_value(skewed_df, "later", "earlier"))
    return pairs_df.filter(isnotnull("earlier")).select(
        "customer_id", "earlier", "later"
    )


def find_skewed_customers(updates: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of histories long enough to bucket, capped to allow a broadcast.

    A history outside the ``MAX_CUT_HISTORIES`` longest has too small a share of the rows to cause
    a straggler task, so it is not bucketed. Results do not depend on which histories are bucketed.
    """
    counts_df = drop_null_customer_ids(updates).groupBy("customer_id").count()
    skewed_df = counts_df.filter(col("count") > MAX_SHORT_HISTORY_ROWS)
    return (
        skewed_df.orderBy(desc("count"), "customer_id")
        .limit(MAX_CUT_HISTORIES)
        .drop("count")
    )


def split_skewed_histories(
    updates: DataFrame, skewed_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split updates into (regular, skewed) histories, deduplicated by customer and ``as_of``.

    Regular histories are partitioned and sorted by customer, so :func:`customer_history_window`
    needs no further shuffle.
    """
    skewed_ids_df = broadcast(skewed_ids_df)
    regular_df = (
        drop_null_customer_ids(updates)
        .join(skewed_ids_df, "customer_id", "left_anti")
        .repartition("customer_id")
    )
    skewed_df = updates.join(skewed_ids_df, "customer_id", "left_semi")
    return latest_updates(regular_df, per=["as_of"]), latest_updates(
        skewed_df, per=["as_of"]
    )


def customer_history_window() -> WindowSpec:
    """Return a per-customer window ordered by ``as_of``, nulls first.

    Each customer's full history is processed in a single task.
    """
    return Window.partitionBy("customer_id").orderBy("as_of")


def with_previous_value(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the customer's previous ``input_col`` value, ordering by ``as_of`` with nulls first."""
    hour_window, customer_window = _hour_bucket_windows()
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed_df = _with_hour_bucket(df).withColumns(
        {
            output_col: lag(input_col).over(hour_window),
            "_opens_hour": row_number().over(hour_window) == 1,
            "_last": last(input_col).over(full_hour_window),
        }
    )
    boundary_df = bucketed_df.filter("_opens_hour").withColumn(
        output_col, lag("_last").over(customer_window)
    )
    return (
        bucketed_df.filter("NOT _opens_hour")
        .union(boundary_df)
        .select(*df.columns, output_col)
    )


def with_sequence_number_and_end_time(
    df: DataFrame, sequence_col: str, end: str
) -> DataFrame:
    """Add a 1-based sequence number per customer, and the next record's ``as_of`` as ``end``."""
    hour_window, customer_window = _hour_bucket_windows()
    bucketed_df = _with_hour_bucket(df)
    hourly_df = (
        bucketed_df.groupBy("customer_id", "_hour")
        .agg(count("*").alias("_rows"), F.min("as_of").alias("_first"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(customer_window) - col("_rows"),
                "_next": lead("_first").over(customer_window),
            }
        )
    )
    return bucketed_df.join(hourly_df, ["customer_id", "_hour"]).select(
        *df.columns,
        (col("_before") + row_number().over(hour_window)).alias(sequence_col),
        coalesce(lead("as_of").over(hour_window), "_next").alias(end),
    )


def _with_hour_bucket(df: DataFrame) -> DataFrame:
    hour = unix_date(col("as_of").cast("date")).cast("bigint") * 24 + F.hour("as_of")
    return df.withColumn("_hour", coalesce(hour, lit(_NULL_HOUR_SENTINEL)))


def _hour_bucket_windows():
    hour_window = Window.partitionBy("customer_id", "_hour").orderBy("as_of")
    return hour_window, Window.partitionBy("customer_id").orderBy("_hour")
