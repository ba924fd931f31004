"""A merge-on-read Parquet table whose upsert cost scales with the batch size.

Keys are hashed into buckets, each stored as its latest snapshot plus subsequent changes. A batch
writes only its own rows and reads only the buckets it affects. A bucket is compacted only after
enough changes have accumulated.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from functools import cache, partial
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from ebbline.functions.numbers import sum_or_zero
from ebbline.session import temporary_settings
from ebbline.sources.batches import BatchTable
from ebbline.sources.bucketing import Bucketing
from ebbline.sources.workspace import find_paths

MAX_BROADCAST_BYTES = 100 << 20
# Bucketed merges already avoid a shuffle, so broadcasting only saves a sort.
MAX_BUCKETED_BROADCAST_BYTES = 1 << 20

_BYTES_PER_ENTRY = 64
# Bucket folders are named like "bucket_of_200=7", so the table layout records the bucket count.
_BUCKET_COLUMN_PREFIX = "bucket_of_"
# Folders named like "bucket_of_aligned_200=7" use the same hash function as Spark's shuffle.
_ALIGNED_BUCKET_COLUMN_PREFIX = f"{_BUCKET_COLUMN_PREFIX}aligned_"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class UpsertTable:
    """A table that uses ``merge`` to combine the rows for each ``key``, usually into one row.

    ``merge`` accepts any rows with the table's schema. It must process keys independently and be
    insensitive to row order, batching and duplicates. A new table has ``buckets`` buckets, by
    default one per shuffle partition. A bucket is compacted after ``compact_every`` change batches.

    Set ``aligned`` if the output of ``merge`` is partitioned by the key, as after a ``groupBy``. A
    new table's buckets then match those partitions, so the same tasks merge and write the rows.
    An existing table keeps its bucket layout.

    Also set ``unique``, for the table's lifetime, if ``merge`` returns one row per key. Hot keys
    then cannot skew a bucket, so one task can merge a bucket with its changes without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 20,
        buckets: int | None = None,
        aligned: bool = False,
        unique: bool = False,
    ):
        self._spark = spark
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        self._key = key
        self._merge = merge
        self._compact_every = compact_every
        self._unique = unique
        prefix = _ALIGNED_BUCKET_COLUMN_PREFIX if aligned else _BUCKET_COLUMN_PREFIX
        self._new_column = (
            f"{prefix}{buckets or int(spark.conf.get(_SHUFFLE_PARTITIONS))}"
        )
        self._buckets_in = cache(partial(_buckets_in, spark))

    def upsert(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert a batch, skipping it if already committed. Batch numbers must increase."""
        if self._changes.folder_of(batch_no):
            return
        is_consecutive = batch_no > 0 and self._changes.folder_of(batch_no - 1)
        if not is_consecutive and batch_no < (min_batch_no := self.next_batch_no()):
            raise ValueError(
                f"Batch {batch_no} cannot follow batch {min_batch_no - 1}."
            )
        live_folders = self._live_before(batch_no)
        bucket_col = next(iter(live_folders), self._new_column).partition("=")[0]
        self._commit(
            self._changes,
            self._by_bucket(self._merge(rows), bucket_col),
            batch_no,
            bucket_col,
        )

        affected_buckets = (
            [*live_folders[bucket], folder]
            for bucket, folder in self._touched(batch_no).items()
        )
        if buckets_to_compact := [
            folders
            for folders in affected_buckets
            if len(folders) > self._compact_every
        ]:
            unchanged_df, merged_df = self._settle(buckets_to_compact)
            rows = unchanged_df.withColumn(bucket_col, self._bucket(bucket_col))
            rows = rows.unionByName(self._by_bucket(merged_df, bucket_col))
            self._commit(self._snapshots, rows, batch_no, bucket_col)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before`` if given."""
        snapshots, changes = (
            {
                batch_no: path
                for batch_no, path in table.committed().items()
                if before is None or batch_no < before
            }
            for table in (self._snapshots, self._changes)
        )
        live_folders = _live_folders(snapshots, changes, self._buckets_in)
        unchanged_df, merged_df = self._settle(live_folders.values())
        return unchanged_df.unionByName(merged_df)

    def revision(self, batch_no: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows whose keys are in an upserted batch.

        Only the affected buckets are read. If the keys are small enough to broadcast, other rows
        in those buckets are filtered out during the scan and never shuffled.
        """
        affected_buckets = self._touched(batch_no)
        live_folders = self._live_before(batch_no)
        prior_folders = [
            folder for bucket in affected_buckets for folder in live_folders[bucket]
        ]
        changes_df, existing_df = map(
            self._changes.read_folders, (affected_buckets.values(), prior_folders)
        )
        if not prior_folders:
            return existing_df, changes_df
        keys_df = changes_df.select(self._key)
        keys_df = (
            broadcast(keys_df)
            if self._are_few(keys_df, MAX_BROADCAST_BYTES)
            else keys_df
        )
        before_df = self._merge(existing_df.join(keys_df, self._key, "left_semi"))
        return before_df, self._merge(before_df.unionByName(changes_df))

    def next_batch_no(self) -> int:
        """Return the lowest valid number for a new batch."""
        return max(self._changes.committed(), default=-1) + 1

    def _settle(self, buckets: Collection[list[str]]) -> tuple[DataFrame, DataFrame]:
        """Apply each bucket's changes and return the unchanged (unshuffled) rows and merged rows.

        If the changed keys are too large to broadcast, buckets with changes are merged in full.
        This also avoids a shuffle when a bucketed read is possible.
        """
        read_folders = self._changes.read_folders
        unchanged_df = read_folders(
            folders[0] for folders in buckets if len(folders) == 1
        )
        if not (
            changed_buckets := [folders for folders in buckets if len(folders) > 1]
        ):
            return unchanged_df, read_folders([])
        changes_df = read_folders(
            folder for folders in changed_buckets for folder in folders[1:]
        )
        bucketing = self._bucketing_to_read(changed_buckets[0][0])
        max_bytes = MAX_BUCKETED_BROADCAST_BYTES if bucketing else MAX_BROADCAST_BYTES
        if not self._are_few(keys_df := changes_df.select(self._key), max_bytes):
            return unchanged_df, self._merge(
                read_folders(chain(*changed_buckets), bucketing)
            )
        base_df = read_folders(folders[0] for folders in changed_buckets)
        unchanged_df = unchanged_df.unionByName(
            base_df.join(broadcast(keys_df), self._key, "left_anti")
        )
        base_df = base_df.join(broadcast(keys_df), self._key, "left_semi")
        return unchanged_df, self._merge(base_df.unionByName(changes_df))

    def _bucketing(self, column: str) -> Bucketing | None:
        if self._unique and _is_aligned(column):
            return Bucketing(self._key, _bucket_count(column))
        return None

    def _bucketing_to_read(self, folder: str) -> Bucketing | None:
        """Return the folder's bucket spec, if any, unless shuffle partitions outnumber buckets."""
        bucket_col = folder.rpartition("/")[2].partition("=")[0]
        if _bucket_count(bucket_col) < int(self._spark.conf.get(_SHUFFLE_PARTITIONS)):
            return None
        return self._bucketing(bucket_col)

    def _live_before(self, batch_no: int) -> dict[str, list[str]]:
        return _live_folders(
            self._snapshots.committed(batch_no),
            self._changes.committed(batch_no),
            self._buckets_in,
        )

    def _touched(self, batch_no: int) -> dict[str, str]:
        return self._buckets_in(self._changes.folder_of(batch_no))

    def _are_few(self, keys_df: DataFrame, max_bytes: int) -> bool:
        entry_bytes = octet_length(col(self._key).cast("string")) + _BYTES_PER_ENTRY
        return keys_df.agg(sum_or_zero(entry_bytes)).first()[0] <= max_bytes

    def _commit(
        self, table: BatchTable, rows: DataFrame, batch_no: int, column: str
    ) -> None:
        with temporary_settings(
            rows.sparkSession, _write_settings(rows.sparkSession, column)
        ):
            table.commit(rows, batch_no, [column], self._bucketing(column))

    def _by_bucket(self, merged_df: DataFrame, column: str) -> DataFrame:
        """Add the bucket column and rebalance by it, unless the merge output is already aligned.

        Rebalancing keeps the file count per bucket low while splitting buckets skewed by a hot key.
        """
        bucketed_df = merged_df.withColumn(column, self._bucket(column))
        return (
            bucketed_df
            if _is_aligned(column)
            else bucketed_df.hint("rebalance", column)
        )

    def _bucket(self, column: str) -> Column:
        key_hash = F.hash(self._key) if _is_aligned(column) else xxhash64(self._key)
        return pmod(key_hash, _bucket_count(column))


def list_expired_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """List the folders no longer needed to read an upsert table or replay its last batch.

    This does not delete anything. The folders are safe to remove once earlier readers finish.
    """
    tables = [
        BatchTable(spark, f"{table_dir}/{name}", "")
        for name in ("snapshots", "changes")
    ]
    last_batch_no = max(tables[1].committed(), default=0)
    snapshots, changes = (table.committed(last_batch_no) for table in tables)
    list_buckets = cache(partial(_buckets_in, spark))
    live_folders = {*chain(*_live_folders(snapshots, changes, list_buckets).values())}
    expired_folders = []
    for batch_folder in (*snapshots.values(), *changes.values()):
        folders = {*list_buckets(batch_folder).values()}
        expired_folders += (
            folders - live_folders if folders & live_folders else [batch_folder]
        )
    return sorted(expired_folders)


def _is_aligned(column: str) -> bool:
    return column.startswith(_ALIGNED_BUCKET_COLUMN_PREFIX)


def _bucket_count(column: str) -> int:
    return int(column.rpartition("_")[2])


def _write_settings(spark: SparkSession, column: str) -> dict[str, str]:
    """Return settings that give each merge task one aligned bucket. They do not affect results."""
    if not _is_aligned(column):
        return {}
    num_buckets = _bucket_count(column)
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return {
        _SHUFFLE_PARTITIONS: str(ceil(num_partitions / num_buckets) * num_buckets),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Sort by bucket only if a task encounters a second bucket. By default, tasks always sort
        # and hold their rows in memory twice: once for the merge and once for the write.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }


def _buckets_in(spark: SparkSession, batch: str) -> dict[str, str]:
    return {
        path.rpartition("/")[2]: path
        for path in find_paths(spark, batch, f"{_BUCKET_COLUMN_PREFIX}*")
    }


def _live_folders(
    snapshots: dict[int, str],
    changes: dict[int, str],
    list_buckets: Callable[[str], dict[str, str]],
) -> dict[str, list[str]]:
    """Map each bucket to the folders of its latest snapshot and subsequent changes.

    A snapshot already includes the changes from its own batch.
    """
    live_folders = defaultdict(list)
    for batch_no in sorted(changes | snapshots):
        if batch_no in changes:
            for bucket, folder in list_buckets(changes[batch_no]).items():
                live_folders[bucket].append(folder)
        if batch_no in snapshots:
            live_folders |= {
                bucket: [folder]
                for bucket, folder in list_buckets(snapshots[batch_no]).items()
            }
    return live_folders
