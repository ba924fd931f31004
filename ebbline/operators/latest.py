"""Deduplication to the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

# The latest as_of takes precedence regardless of send time. A correction has the same as_of and a
# higher update_id.
UPDATE_ORDER = ("as_of", "update_id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``order_by`` descending with nulls last.

    Spark turns the rank filter into a ``WindowGroupLimit`` before the shuffle, so each task emits
    one row per key, even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def drop_null_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customer_id``."""
    return df.filter(col("customer_id").isNotNull())


def latest_per_customer(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``row_id`` for each non-null ``customer_id``."""
    return latest_per_key(drop_null_customer_ids(df), ["customer_id"], ["row_id"])


def latest_updates(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest update per non-null ``customer_id`` and any additional ``per`` columns."""
    return latest_per_key(
        drop_null_customer_ids(updates), ["customer_id", *per], UPDATE_ORDER
    )
