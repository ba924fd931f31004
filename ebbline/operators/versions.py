"""Versioned customer records with validity intervals (SCD Type 2)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from ebbline.operators.sequences import (
    find_skewed_customers,
    split_skewed_histories,
    customer_history_window,
    with_sequence_number_and_end_time,
    with_previous_value,
)
from ebbline.schema import RECORD_DDL, RECORD_FIELDS
from ebbline.sources.upserts import UpsertTable
from ebbline.sources.workspace import checkpoint

_HISTORY_DDL = (
    f"{RECORD_DDL}, update_id bigint, as_of timestamp_ntz, "
    "version_no bigint, valid_to timestamp_ntz"
)


class SubscriberHistory:
    """A persisted history table that tolerates out-of-order and duplicate updates in any batching.

    Unchanged records are also stored, with a null ``version_no``, because a late-arriving record or
    a correction immediately before them can turn them into changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        merge = partial(_assign_versions, by_customer=True)
        self.table = UpsertTable(
            spark,
            path,
            _HISTORY_DDL,
            "customer_id",
            merge,
            compact_every=1,
            aligned=True,
        )

    def take(self, updates: DataFrame) -> None:
        """Upsert records, recomputing versions only for the affected customers."""
        self.table.upsert(updates, self.table.next_batch_no())

    def read(self) -> DataFrame:
        """Return one row per version. A null ``valid_from`` or ``valid_to`` means unbounded."""
        versions = self.table.read().filter(isnotnull("version_no"))
        valid_from = col("as_of").alias("valid_from")
        return versions.select(*RECORD_FIELDS, "version_no", valid_from, "valid_to")

    def as_of(self, timestamp: str) -> DataFrame:
        """Return each customer's record, if any, as of a UTC time such as "2025-06-30 12:00"."""
        snapshot_time = lit(timestamp).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") <= snapshot_time)
        not_expired = isnull("valid_to") | (col("valid_to") > snapshot_time)
        return self.read().filter(has_started & not_expired).select(*RECORD_FIELDS)


def _assign_versions(updates: DataFrame, by_customer: bool = False) -> DataFrame:
    """Keep one record per customer and ``as_of``, and assign version numbers to changed records.

    Regular histories are partitioned by customer and skewed ones by hour. ``by_customer`` also
    rebalances skewed histories by customer, while still splitting any too large for one task.
    """
    record = struct(*RECORD_FIELDS[1:]).alias("record")
    records = updates.select("customer_id", record, "update_id", "as_of")
    regular_df, skewed_df = split_skewed_histories(
        records, checkpoint(find_skewed_customers(records))
    )
    skewed_versions = _assign_versions_by_hour(skewed_df)
    if by_customer:
        skewed_versions = skewed_versions.hint("rebalance", "customer_id")
    return (
        _assign_versions_by_customer(regular_df)
        .unionByName(skewed_versions)
        .drop("is_change")
    )


def _assign_versions_by_customer(records: DataFrame) -> DataFrame:
    window = customer_history_window()
    is_change = col("is_change")
    next_change_time = expr("lead(CASE WHEN is_change THEN as_of END) IGNORE NULLS")
    return _flag_changes(
        records.withColumn("before", lag("record").over(window))
    ).withColumns(
        {
            "version_no": when(is_change, count_if(is_change).over(window)),
            "valid_to": when(is_change, next_change_time.over(window)),
        }
    )


def _assign_versions_by_hour(records: DataFrame) -> DataFrame:
    flagged_df = checkpoint(
        _flag_changes(with_previous_value(records, "record", "before"))
    )
    versions = with_sequence_number_and_end_time(
        flagged_df.filter("is_change"), "version_no", "valid_to"
    )
    return versions.unionByName(
        flagged_df.filter("NOT is_change"), allowMissingColumns=True
    )


def _flag_changes(records: DataFrame) -> DataFrame:
    # Within structs, null equals null and NaN equals NaN.
    is_change = (~col("record").eqNullSafe(col("before"))).alias("is_change")
    return records.select("customer_id", "record.*", "update_id", "as_of", is_change)
