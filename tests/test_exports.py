"""Tests for reading directories of CSV exports. The malformed lines are synthetic."""

import gzip
from ebbline.plans.study import read_study_records
from ebbline.streaming.loading import ExportLoader
from tests.odd_tables import HEADER, csv_line, record, write_export
from tests.support import assert_same_rows, settings

VALID_LINE = csv_line(record())
MALFORMED_LINES = [
    VALID_LINE.rpartition(",")[0],
    f"{VALID_LINE},extra",
    HEADER,
    csv_line(record(tenure="n/a")),
    csv_line(record(senior_citizen=" 1")),
    csv_line(record(monthly_charges="NaN")),
    ",".join([VALID_LINE] * 2_000),
]


def test_study_train_test_split_is_independent_of_file_partitioning(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_export(tmp_path, name, [csv_line(record(tenure=i)) for i in range(300)])
    baseline_df = read_study_records(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        small_partitions_df = read_study_records(spark, str(tmp_path))
    assert (
        small_partitions_df.rdd.getNumPartitions()
        > 4 * baseline_df.rdd.getNumPartitions()
    )
    assert_same_rows(small_partitions_df, baseline_df)
    assert 140 < baseline_df.filter("side = 'test'").count() < 220
