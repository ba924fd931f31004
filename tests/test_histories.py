"""Tests that short histories (processed whole) and long ones (split by hour) give equal results."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, input_file_name, lit, spark_partition_id

from ebbline.operators import sequences
from ebbline.operators.versions import _HISTORY_DDL, SubscriberHistory, _assign_versions
from ebbline.plans import lifecycle, lifecycle_sql, monitoring, monitoring_sql
from ebbline.sources.tables import read_table
from ebbline.sources.upserts import UpsertTable
from tests.odd_tables import with_row_ids, record, update
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    count_shuffled_rows,
)


def make_update_feed(
    spark, customers: int, length: int, minutes_apart: int
) -> DataFrame:
    """Build a synthetic update feed in which every second update per customer is a no-op."""
    step = f"(id DIV {customers})"
    columns = {name: lit(value) for name, value in record().items()} | {
        "customer_id": (col("id") % customers).cast("string"),
        "tenure": expr(f"int({step} DIV 2)"),
        "update_id": col("id"),
        "as_of": expr(
            f"timestamp_ntz'2025-03-08' + {step} * INTERVAL {minutes_apart} MINUTES"
        ),
    }
    return spark.range(0, customers * length, numPartitions=2).withColumns(columns)


def test_short_histories_are_versioned_in_one_shuffle(spark):
    updates_df = make_update_feed(spark, customers=40, length=50, minutes_apart=90)
    assert count_shuffled_rows(_assign_versions(updates_df)) == 2_000


def test_short_histories_are_paired_in_one_shuffle_plus_count_aggregation(spark):
    updates_df = make_update_feed(spark, customers=40, length=50, minutes_apart=90)
    assert (
        2_000
        <= count_shuffled_rows(sequences.consecutive_records(updates_df, ["tenure"]))
        <= 2_080
    )


def test_long_history_is_versioned_across_multiple_tasks(spark):
    versions_df = _assign_versions(
        make_update_feed(spark, customers=1, length=6_000, minutes_apart=1)
    )
    versions_pdf = versions_df.withColumn("task", spark_partition_id()).toPandas()
    versions_pdf = versions_pdf.dropna(subset="version_no").sort_values("as_of")
    assert list(versions_pdf.update_id) == list(range(0, 6_000, 2))
    assert list(versions_pdf.version_no) == list(range(1, 3_001))
    assert versions_pdf.valid_to.equals(versions_pdf.as_of.shift(-1))
    assert versions_pdf.task.value_counts().max() < len(versions_pdf) / 3


@pytest.mark.parametrize("cut", [1, 10_000])
def test_results_are_independent_of_which_histories_are_split(
    spark, odd_dir, monkeypatch, cut
):
    monkeypatch.setattr(sequences, "MAX_SHORT_HISTORY_ROWS", 0)
    monkeypatch.setattr(sequences, "MAX_CUT_HISTORIES", cut)
    history_df = lifecycle.subscriber_history(spark, odd_dir)
    assert_matches_sql(history_df, lifecycle_sql.SUBSCRIBER_HISTORY, odd_dir)
    transitions_df = monitoring.contract_transitions(spark, odd_dir)
    assert_matches_sql(transitions_df, monitoring_sql.CONTRACT_TRANSITIONS, odd_dir)


def test_writing_short_histories_adds_no_extra_shuffle(
    spark, tmp_path, shuffled_per_write
):
    updates_df = make_update_feed(spark, customers=100, length=20, minutes_apart=90)
    SubscriberHistory(spark, str(tmp_path)).take(updates_df)
    assert shuffled_per_write == [2_000]
    buckets = tmp_path.glob("changes/*/bucket*")
    assert [len([*bucket.glob("*.parquet")]) for bucket in buckets] == [1] * 8


def test_long_history_is_written_by_multiple_tasks(spark, tmp_path):
    history = SubscriberHistory(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        history.take(
            make_update_feed(spark, customers=1, length=6_000, minutes_apart=1)
        )
    rows_per_file = (
        history.read().groupBy(input_file_name()).count().toPandas()["count"]
    )
    assert rows_per_file.sum() == 3_000 and rows_per_file.max() < 1_000


def test_history_resumes_from_table_with_unaligned_buckets(spark, odd_dir, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        _HISTORY_DDL,
        "customer_id",
        _assign_versions,
        compact_every=1,
    )
    table.upsert(
        read_table(spark, odd_dir, "subscriber_updates").where("update_id % 2 = 0"), 0
    )
    history_df = lifecycle.subscriber_history(spark, odd_dir, str(tmp_path))
    assert_matches_sql(history_df, lifecycle_sql.SUBSCRIBER_HISTORY, odd_dir)


def test_history_drops_null_ids_and_duplicates_but_keeps_blank_ids(spark, make_tables):
    subscribers = with_row_ids(
        [record(customer_id=key, tenure=1) for key in (None, "", "", " ")]
    )
    updates = [
        update(1, "2025-01-01", customer_id=None),
        update(2, "2025-01-01", customer_id="", tenure=None),
        update(3, "2025-02-01", customer_id="", tenure=None),
    ]
    data_dir = make_tables(subscribers=subscribers, subscriber_updates=updates * 2)
    history_df = lifecycle.subscriber_history(spark, data_dir)
    assert_same_rows(
        history_df.select("customer_id", "version_no", "tenure", "valid_to"),
        [("", 1, 1, datetime(2025, 1, 1)), ("", 2, None, None), (" ", 1, 1, None)],
    )
