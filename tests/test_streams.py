"""Streams end with the same tables for any batching, order of arrival, stop and restart."""

import re
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.plans.ingestion_sql import CSV_QUARANTINE
from ebbline.sources.batches import BatchTable
from ebbline.sources.literals import literal_table
from ebbline.streaming import (
    current,
    current_sql,
    loading,
    loading_sql,
    monitors,
    monitors_sql,
)
from ebbline.streaming.seen import SeenIds
from tests import odd_tables
from tests.odd_tables import csv_line, record, update, write_export, write_part
from tests.support import assert_matches_sql, assert_same_rows, physical_plan

FEED_JOBS = [
    (current.stream_current_subscribers, current_sql.STREAM_CURRENT_SUBSCRIBERS),
    (current.stream_churn_crosstabs, current_sql.STREAM_CHURN_CROSSTABS),
    (monitors.stream_daily_charges, monitors_sql.STREAM_DAILY_CHARGES),
    (monitors.stream_monthly_accuracy, monitors_sql.STREAM_MONTHLY_ACCURACY),
    (monitors.stream_churn_alerts, monitors_sql.STREAM_CHURN_ALERTS),
]


def run_until_crash(run, after_writes: int) -> None:
    """Run a job that dies once it has written so many tables, before its checkpoint advances."""
    commit, writes = BatchTable.commit, count(1)

    def commit_and_die(*arguments):
        commit(*arguments)
        if next(writes) >= after_writes:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "commit", commit_and_die)
        with pytest.raises((StreamingQueryException, OSError), match="stopped"):
            run()


@pytest.mark.parametrize(
    "job, sql", FEED_JOBS, ids=[job.__name__ for job, _ in FEED_JOBS]
)
def test_feed_jobs_resume_without_losing_or_doubling(
    spark, make_tables, tmp_path, job, sql
):
    tables = odd_tables.generate_tables(size=200)
    data_dir = make_tables(model_leaves=tables["model_leaves"])
    tables_per_batch = 1 if job is current.stream_current_subscribers else 2

    def run():
        return job(spark, data_dir, str(tmp_path / "out"))

    for wave in range(3):
        write_part(
            data_dir,
            "subscriber_updates",
            tables["subscriber_updates"][wave::3],
            wave + 1,
        )
        if wave:
            run_until_crash(run, after_writes=min(wave, tables_per_batch))
        assert_matches_sql(run(), sql, data_dir)
    assert_matches_sql(run(), sql, data_dir)


def test_current_records_are_shuffled_once_per_batch_and_not_when_read(
    spark, make_tables, tmp_path, shuffled_per_write, by_bucket
):
    data_dir = make_tables()
    for wave in range(2):
        updates = [
            update(100 * wave + no, "2025-01-01", customer_id=str(no))
            for no in range(100)
        ]
        write_part(data_dir, "subscriber_updates", updates * 3, wave + 1)
        records = current.stream_current_subscribers(
            spark, data_dir, str(tmp_path / "out")
        )
    assert shuffled_per_write == [100, 100]
    assert "Exchange" not in physical_plan(records)
    assert_same_rows(records.select("update_id"), spark.range(100, 200))


def test_current_records_ignore_null_ids_and_repeats_but_no_odd_id(
    spark, make_tables, tmp_path, by_bucket
):
    nobody = update(1, "2025-02-01", customer_id=None)
    empty = update(2, "2025-02-01", customer_id="", gender=None)
    late = update(3, "2025-01-01", customer_id="", gender="Male")
    blank = update(4, "2025-03-01", customer_id=" ", gender="")
    data_dir = make_tables()
    for part, updates in enumerate(
        [[nobody], [empty, empty], [late, blank, nobody]], start=1
    ):
        write_part(data_dir, "subscriber_updates", updates, part)
        records = current.stream_current_subscribers(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        records.select("customer_id", "gender", "update_id", "first_as_of"),
        [("", None, 2, late["as_of"]), (" ", "", 4, blank["as_of"])],
    )


def test_a_late_update_revises_its_day(spark, make_tables, tmp_path):
    first = update(1, "2025-01-01 10:00", monthly_charges=10.0)
    data_dir = make_tables(
        subscriber_updates=[first, update(2, "2025-12-31", churn=None)]
    )
    monitors.stream_daily_charges(spark, data_dir, str(tmp_path / "out"))
    late = update(3, "2025-01-01 09:00", monthly_charges=20.0)
    write_part(data_dir, "subscriber_updates", [first, late], 1)
    days = monitors.stream_daily_charges(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        days.select("outcome", "update_count", "mean_monthly", "stddev_monthly"),
        [("No", 2, 15.0, 50**0.5), ("other", 1, 30.0, None)],
    )


def test_ids_are_told_apart_over_the_whole_range(spark, tmp_path):
    seen = SeenIds(spark, str(tmp_path), "id")

    def deliver(ids: list[int], batch_no: int) -> list[int]:
        rows = seen.first_deliveries(
            literal_table(spark, zip(ids), "id bigint"), batch_no
        )
        return sorted(row.id for row in rows.collect())

    early = [-(2**63), -1, 0, 63, 2**63 - 1]
    late = [-65, -64, 1, 31, 64, 2**32, 2**63 - 2]
    assert deliver(early * 2, 0) == early
    assert deliver(early + late * 2, 1) == late
    assert deliver(early + late * 2, 1) == late
    assert deliver([], 2) == []
    assert deliver(early + late, 3) == []


def test_lines_are_cleaned_or_quarantined_once(spark, make_tables, tmp_path):
    lines = odd_tables.generate_tables(size=200)["subscriber_lines"]
    data_dir = make_tables()
    for wave in range(2):
        write_part(data_dir, "subscriber_lines", lines[wave::2], wave + 1)
        cleaned = loading.stream_csv_clean(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(cleaned, loading_sql.STREAM_CSV_CLEAN, data_dir)
    quarantine = loading.LineCleaner(spark, str(tmp_path / "out")).quarantine()
    assert_matches_sql(quarantine, CSV_QUARANTINE, data_dir)


@pytest.mark.parametrize("after_writes", [1, 2, 3])
def test_each_export_is_loaded_exactly_once(spark, tmp_path, after_writes):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "out")
    # The second line is damaged on purpose.
    lines = [csv_line(record()), "cut,short", "", csv_line(record(total_charges=" "))]

    def run():
        return loading.load_new_exports(spark, str(inbox), folder)

    write_export(inbox, "first.csv", lines)
    run()
    write_export(inbox, "again.csv", lines)
    (inbox / "old.csv").write_text("id,total\n")
    run_until_crash(run, after_writes)
    run()

    assert_same_rows(
        run(),
        [
            ("first.csv", True, 3, 1, 1, 1),
            ("again.csv", True, 3, 1, 1, 1),
            ("old.csv", False, 0, 0, 0, 0),
        ],
    )
    loader = loading.ExportLoader(spark, folder)
    place = ["file_name", "line_no"]
    assert_same_rows(
        loader.cleaned().select(place), [("first.csv", 2), ("again.csv", 2)]
    )
    assert_same_rows(
        loader.quarantine().select(place), [("first.csv", 3), ("again.csv", 3)]
    )


def test_the_ledger_has_empty_files_and_tells_subfolders_apart(spark, tmp_path):
    inbox = tmp_path / "inbox"
    write_export(inbox / "jan", "e.csv", [csv_line(record())])
    write_export(inbox / "feb", "e.csv", [csv_line(record())] * 2)
    loading.load_new_exports(spark, str(inbox), str(tmp_path / "out"))
    (inbox / "nothing.csv").touch()
    assert_same_rows(
        loading.load_new_exports(spark, str(inbox), str(tmp_path / "out")),
        [
            ("jan/e.csv", True, 1, 0, 0, 1),
            ("feb/e.csv", True, 2, 0, 0, 2),
            ("nothing.csv", False, 0, 0, 0, 0),
        ],
    )


def test_a_batch_of_exports_is_parsed_by_one_write(spark, tmp_path, monkeypatch):
    commit, plans = BatchTable.commit, []

    def note_and_commit(table, rows, *arguments):
        plans.append(physical_plan(rows))
        commit(table, rows, *arguments)

    monkeypatch.setattr(BatchTable, "commit", note_and_commit)
    write_export(tmp_path / "inbox", "a.csv", [csv_line(record())])
    loading.load_new_exports(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))
    assert len(re.findall(r"explode\(.*split\(raw_line", "".join(plans))) == 1
