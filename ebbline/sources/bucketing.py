"""Native Spark bucketing for Parquet folders, for shuffle-free joins and aggregations by key.

Spark only supports bucketing for catalog tables, so the folders are temporarily registered as an
external table while writing or planning a read. Dropping the table does not delete the files.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ebbline.sources.workspace import escape_glob, hadoop_path

_WRITE_OPTIONS = {
    # Treat the path literally, even if it contains glob characters such as brackets.
    "__globPaths__": False,
    # Table creation uses an overwrite, which writes no _SUCCESS marker in dynamic mode.
    "partitionOverwriteMode": "static",
}


@dataclass(frozen=True)
class Bucketing:
    """Bucket spec. A row's bucket ID is ``pmod(hash(key), buckets)``, used as a filename suffix."""

    key: str
    buckets: int

    def write(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Write bucketed files to a new folder."""
        # Qualify the path, since the catalog resolves relative paths against the warehouse.
        file_system, path = hadoop_path(spark, folder)
        qualified_path = file_system.makeQualified(path).toString()
        bucketed_writer = writer.bucketBy(self.buckets, self.key).options(
            **_WRITE_OPTIONS
        )
        with _temp_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, format="parquet", path=qualified_path
            )

    def read(
        self, spark: SparkSession, schema: str, folders: Iterable[str]
    ) -> DataFrame:
        """Read folders written with this bucket spec. One task reads all files in a bucket."""
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION :folders",
                {"folders": _build_folders_glob(folders)},
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.ebbline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _build_folders_glob(folders: Iterable[str]) -> str:
    """Build a single glob like "root/{a/{x,y},b/{x}}", since a table has only one location.

    Expanding it takes one listing per parent folder. Names below the root are generated by this
    library, so they need no escaping.
    """
    names_by_parent = defaultdict(list)
    for folder in folders:
        parent, _, name = folder.rpartition("/")
        names_by_parent[parent].append(name)
    root = commonprefix([*names_by_parent]).rpartition("/")[0] + "/"
    patterns = (
        f"{parent.removeprefix(root)}/{_glob_alternation(names_by_parent[parent])}"
        for parent in names_by_parent
    )
    return escape_glob(root) + _glob_alternation(patterns)


def _glob_alternation(patterns: Iterable[str]) -> str:
    return "{" + ",".join(patterns) + "}"
