"""Shared storage for results and intermediate tables. Data is never overwritten or deleted."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Matches marker, checksum and in-progress files.
_SPARK_ARTIFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_"
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder; a cluster must name its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="ebbline-")
    root = root.rstrip("/")
    if not checkpoint_dir or urlparse(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path in shared storage."""
    return str(output_dir or f"{shared_root(spark)}/{job_name}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that they survive executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def pin_partitioning(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with partitioning fixed and size statistics hidden from the optimizer.

    Nothing is persisted: the data stays in the JVM and is recomputed on each use.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.toJavaRDD(), jdf.schema()), spark
    )


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table. Fails if ``path`` exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob, on any Hadoop file system."""
    file_system, path = hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Recursively list the files in ``folder`` as (relative path, full path) pairs.

    Unlike Spark's readers, this includes empty files and names starting with ``_`` or ``.``. Only
    Spark and Hadoop artifacts are skipped.
    """
    file_system, root = hadoop_path(spark, folder)

    def walk(path: JavaObject, prefix: str) -> Iterator[tuple[str, str]]:
        for status in file_system.listStatus(path):
            full_path = status.getPath().toString()
            name = full_path.rpartition("/")[2]
            if _SPARK_ARTIFACT_PATTERN.fullmatch(name):
                continue
            if status.isDirectory():
                yield from walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name, full_path

    return sorted(walk(root, ""))


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path
