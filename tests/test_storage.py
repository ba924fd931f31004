"""Test table publishing, batch commits and upserts, including recovery from failed writes."""

import os
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, rand
from ebbline.plans.cleaning import clean_subscribers, cleaning_audit
from ebbline.sources import batches, upserts
from ebbline.sources.batches import BatchTable
from ebbline.sources.literals import literal_table
from ebbline.sources.tables import read_table
from ebbline.sources.upserts import UpsertTable, list_expired_folders
from ebbline.sources.workspace import find_paths, job_folder, publish, shared_root
from tests.odd_tables import update
from tests.support import assert_same_rows, physical_plan, settings


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def with_runtime_failure(rows):
    """Add a filter that makes the DataFrame fail at execution time."""
    return rows.filter(assert_true(rand() < 0, "stopped").isNull())


def test_job_folders_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert job_folder(session, "report").startswith("hdfs:///shared/report-")
    assert job_folder(session, "report") != job_folder(session, "report")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn"))


def test_publishing_never_overwrites(spark, tmp_path):
    published = publish(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        publish(spark.range(5), f"{tmp_path}/table")
    assert published.count() == 3


def test_cleaning_publishes_table_and_audit(spark, odd_dir, tmp_path):
    cleaned = clean_subscribers(spark, odd_dir, str(tmp_path))
    audit = spark.read.parquet(f"{tmp_path}/cleaning_audit")
    assert_same_rows(audit, cleaning_audit(spark, odd_dir))
    assert (
        cleaned.count()
        == spark.table("cleaned_subscribers").count()
        == audit.first().kept_rows
    )


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/a table", "id bigint")
    assert table.read().isEmpty()
    table.commit(spark.range(2), 0)
    with pytest.raises(Exception, match="stopped"):
        table.commit(with_runtime_failure(spark.range(2, 4)), 1)
    assert_same_rows(table.read(), spark.range(2))
    table.commit(spark.range(2, 4), 1)
    table.commit(spark.range(2, 4), 1)
    assert_same_rows(table.read(), spark.range(4))
    assert_same_rows(table.read_latest(), spark.range(2, 4))


def greatest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def test_upserts_are_compacted_and_earlier_versions_stay_readable(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, "key", greatest, compact_every=2, buckets=1
    )
    for batch_no in range(1, 6):
        table.upsert(
            literal_table(spark, [(0, batch_no), (batch_no, 0)], schema), batch_no
        )

    assert_same_rows(table.read(), [(0, 5), *((key, 0) for key in range(1, 6))])
    assert_same_rows(table.read(before=3), [(0, 2), (1, 0), (2, 0)])
    before, after = table.revision(5)
    assert_same_rows(before, [(0, 4)])
    assert_same_rows(after, [(0, 5), (5, 0)])

    folders = {
        Path(path).parents[1]
        for path in (*table.read().inputFiles(), *after.inputFiles())
    }
    assert {
        (folder.parent.name, int(folder.name.split("-")[1])) for folder in folders
    } == {
        ("snapshots", 3),
        ("changes", 4),
        ("changes", 5),
        ("snapshots", 5),
    }
    with pytest.raises(ValueError, match="cannot follow"):
        table.upsert(literal_table(spark, [], schema), 0)


@pytest.fixture
def bucketed(spark, tmp_path):
    """Return a table of 200 keys in ten buckets and a function that upserts key 7 in batch n."""
    schema = "key bigint, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, "key", greatest, compact_every=2, buckets=10
    )
    table.upsert(literal_table(spark, ((key, 0) for key in range(200)), schema), 0)
    return table, lambda n: table.upsert(literal_table(spark, [(7, n)], schema), n)


def test_small_batch_reads_and_compacts_only_affected_bucket(bucketed, tmp_path):
    table, upsert_batch = bucketed
    upsert_batch(1)
    before, after = table.revision(1)
    assert (before.collect(), after.collect()) == ([(7, 0)], [(7, 1)])
    [affected_bucket] = {Path(path).parent.name for path in after.inputFiles()}
    upsert_batch(2)
    assert [folder.name for folder in tmp_path.glob("snapshots/*/bucket*")] == [
        affected_bucket
    ]


def test_read_shuffles_only_changed_keys(spark, bucketed, monkeypatch):
    table, upsert_batch = bucketed
    upsert_batch(1)
    expected = [(key, int(key == 7)) for key in range(200)]
    assert_same_rows(table.read(), expected)
    plan_tree = physical_plan(table.read()).partition("\n\n")[0]
    unshuffled, shuffled = re.split(r"- Exchange", plan_tree)
    assert "LeftAnti" in unshuffled and unshuffled.count("Scan parquet") == 3
    assert "BroadcastHashJoin LeftSemi" in shuffled
    monkeypatch.setattr(upserts, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(table.read(), expected)


def test_superseded_snapshots_and_changes_can_be_expired(spark, bucketed, tmp_path):
    table, upsert_batch = bucketed
    for batch_no in range(1, 7):
        upsert_batch(batch_no)
    expired = [
        Path(path.removeprefix("file:"))
        for path in list_expired_folders(spark, str(tmp_path))
    ]
    assert sorted(folder.parent.name[:9] for folder in expired) == [
        "batch-000",
        *["changes"] * 4,
        "snapshots",
    ]
    for folder in expired:
        shutil.rmtree(folder)
    reopened = UpsertTable(
        spark, str(tmp_path), "key bigint, value int", "key", greatest
    )
    assert_same_rows(reopened.read(), [(key, 6 * (key == 7)) for key in range(200)])
    assert_same_rows(reopened.revision(6)[0], [(7, 5)])


def test_active_writer_does_not_relist_all_batches(bucketed, monkeypatch):
    table, upsert_batch = bucketed
    patterns = []

    def spy_find_paths(spark, folder, pattern):
        patterns.append(pattern)
        return find_paths(spark, folder, pattern)

    monkeypatch.setattr(batches, "find_paths", spy_find_paths)
    upsert_batch(1)
    table.revision(1)
    assert patterns and "batch-*/_SUCCESS" not in patterns


@pytest.mark.parametrize("partitions, files_per_bucket", [(3, 1), (4, 1), (11, 3)])
def test_each_task_writes_one_aligned_bucket(
    spark, tmp_path, partitions, files_per_bucket
):
    schema = "key bigint, value int"
    table = UpsertTable(
        spark, str(tmp_path), schema, "key", greatest, buckets=4, aligned=True
    )
    session_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.maxConcurrentOutputFileWriters": "0",
    }
    rows = spark.range(400).selectExpr("id % 200 AS key", "int(id DIV 200) AS value")
    with settings(spark, session_conf):
        with pytest.raises(Exception, match="stopped"):
            table.upsert(with_runtime_failure(rows), 0)
        table.upsert(rows, 0)
        assert {name: spark.conf.get(name) for name in session_conf} == session_conf

    assert_same_rows(table.read(), [(key, 1) for key in range(200)])
    task_ids = [Path(path).name.split("-")[1] for path in table.read().inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 4 * files_per_bucket


@pytest.mark.parametrize("path_of", [str, os.path.relpath])
def test_compaction_handles_special_characters_in_path_and_leaves_catalog_unchanged(
    spark, tmp_path, by_bucket, path_of
):
    folder = path_of(tmp_path / "it's [a] {b,c} 100%20")
    schema = "key bigint, value int"
    table = UpsertTable(
        spark,
        folder,
        schema,
        "key",
        greatest,
        compact_every=2,
        aligned=True,
        unique=True,
    )
    tables_before = spark.catalog.listTables()
    for batch_no, keys in enumerate([range(40), [7], [], range(20), range(10, 50)]):
        table.upsert(
            literal_table(spark, ((key, batch_no) for key in keys), schema), batch_no
        )
    assert_same_rows(table.read(), [(key, 3 if key < 10 else 4) for key in range(50)])
    assert_same_rows(table.read(before=3), [(key, int(key == 7)) for key in range(40)])
    assert any("/snapshots/" in path for path in table.read().inputFiles())
    assert spark.catalog.listTables() == tables_before
