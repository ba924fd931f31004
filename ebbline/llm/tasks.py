"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import hashlib
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ebbline.llm.arrays import byte_view
from ebbline.sources.workspace import hadoop_path, shared_root

# Peak memory is tens of times the text size, so batches are processed in slices of this size.
SLICE_BYTES = 2 << 20

_DISTRIBUTION_LOCK = threading.Lock()


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps an array of texts to one result per text.

    Nulls are passed to ``func`` as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """
    distribute_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(func(texts), arrow_type)

    udf = arrow_udf(apply, spark_type)
    return lambda text: udf(sanitise_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after distributing this package to the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitise_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes``. A text is never split, however long."""
    byte_offsets = byte_view(texts)[1][:-1]
    slice_starts = np.unique(byte_offsets // max_bytes, return_index=True)[1].tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:end]


def expand_struct(df: DataFrame, keep_cols: list[str], struct_col: Column) -> DataFrame:
    """Select ``keep_cols`` followed by the fields of ``struct_col``, evaluating the struct once."""
    return df.select(
        struct(*keep_cols).alias("kept"), struct_col.alias("result")
    ).select("kept.*", "result.*")


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute a file to all current and future executors and return its ``SparkFiles`` name."""
    return _distribute(spark, content, suffix, spark.sparkContext.addFile)


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers."""
    _distribute(spark, _build_package_archive(), ".zip", spark.sparkContext.addPyFile)


def _distribute(
    spark: SparkSession, content: bytes, suffix: str, add_file: Callable[[str], None]
) -> str:
    sc = spark.sparkContext
    file_name = f"ebbline-{hashlib.sha256(content).hexdigest()[:32]}{suffix}"
    with _DISTRIBUTION_LOCK:
        if not any(path.endswith(file_name) for path in sc.listFiles):
            staging_dir = f"{shared_root(spark)}/files-{sc.applicationId}"
            file_system, path = hadoop_path(spark, f"{staging_dir}/{file_name}")
            with closing(file_system.create(path)) as stream:
                stream.write(content)
            add_file(file_system.makeQualified(path).toUri().toString())
    return file_name


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()
