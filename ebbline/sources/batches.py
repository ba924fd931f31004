"""Crash-safe Parquet tables written in numbered batches.

Each write attempt uses its own folder and is committed once Spark writes the ``_SUCCESS`` marker.
Readers never see a partial batch, and replayed batches are skipped, which gives ``foreachBatch``
exactly-once semantics. A table requires a single writer at a time and increasing batch numbers.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.bucketing import Bucketing
from ebbline.sources.literals import literal_table
from ebbline.sources.workspace import escape_glob, find_paths

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class BatchTable:
    """A table of numbered, write-once batches stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._known: dict[int, str] = {}
        self._known_before = 0

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Map committed batch numbers to their folders, optionally only those below ``before``.

        ``before`` must be a batch that has already started, so earlier batches are final and can
        be cached. A sequential writer lists the table once, then looks up one batch at a time.
        """
        if before is None:
            return self._find("batch-*")
        if before > self._known_before:
            is_next = before == self._known_before + 1
            self._known = self._known | self._find(
                _batch_attempts_glob(before - 1) if is_next else "batch-*"
            )
            self._known_before = before
        return {
            batch_no: folder
            for batch_no, folder in self._known.items()
            if batch_no < before
        }

    def folder_of(self, batch_no: int) -> str | None:
        """Return the batch's folder, or None if the batch is not committed."""
        return self._find(_batch_attempts_glob(batch_no)).get(batch_no)

    def commit(
        self,
        rows: DataFrame,
        batch_no: int,
        partition_by: Sequence[str] = (),
        bucketing: Bucketing | None = None,
    ) -> None:
        """Write a batch, skipping it if it is already committed."""
        if not self.folder_of(batch_no):
            attempt_folder = f"{self.folder}/{_batch_attempts_glob(batch_no).replace('*', uuid.uuid4().hex)}"
            writer = rows.write.option(_SUCCESS_MARKER_OPTION, True).partitionBy(
                *partition_by
            )
            if bucketing:
                bucketing.write(rows.sparkSession, writer, attempt_folder)
            else:
                writer.parquet(attempt_folder)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_folders(self.committed().values())

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single committed batch."""
        return self.read_folders([self.folder_of(batch_no)])

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        batches = self.committed(before)
        return self.read_folders([batches[max(batches)]] if batches else [])

    def read_partition(self, partition: str) -> DataFrame:
        """Read a ``column=value`` partition across batches. The partition column reads as null."""
        folders = self.committed().values()
        return self.read_folders(
            path
            for folder in folders
            for path in find_paths(self.spark, folder, partition)
        )

    def read_folders(
        self, folders: Iterable[str], bucketing: Bucketing | None = None
    ) -> DataFrame:
        """Read the given batch or partition folders.

        Pass the ``bucketing`` they were written with to get a result partitioned by the bucket key.
        """
        folders = list(folders)
        if not folders:
            return literal_table(self.spark, [], self.schema)
        if bucketing:
            return bucketing.read(self.spark, self.schema, folders)
        return self.spark.read.schema(self.schema).parquet(*map(escape_glob, folders))

    def _find(self, attempts_glob: str) -> dict[int, str]:
        markers = find_paths(self.spark, self.folder, f"{attempts_glob}/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {int(folder.rsplit("-", 2)[1]): folder for folder in folders}


def _batch_attempts_glob(batch_no: int) -> str:
    return f"batch-{batch_no:010d}-*"
