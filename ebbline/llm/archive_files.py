"""Streaming archive I/O inside Spark tasks, on any file system supported by Arrow."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.literals import literal_table
from ebbline.sources.workspace import hadoop_path, list_files

MAX_LINE_BYTES = 1 << 24

# Errors raised by corrupt data. File system errors are excluded so that they trigger a task retry.
GZIP_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError)

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20


def list_archives(spark: SparkSession, input_dir: str, suffix: str) -> DataFrame:
    """List the relative ``name`` and full ``path`` of each file with the suffix, gzipped or not."""
    suffixes = suffix, f"{suffix}.gz"
    files = (
        file
        for file in list_files(spark, input_dir)
        if file[0].lower().endswith(suffixes)
    )
    return literal_table(spark, files, "name string, path string")


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create a directory, failing if it exists, and return its fully qualified path for tasks."""
    file_system, path = hadoop_path(spark, output_dir)
    if file_system.exists(path):
        raise FileExistsError(output_dir)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


@contextmanager
def reading(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, transparently decompressing single- or multi-member gzip."""
    file_system, path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(path, None), _BUFFER_BYTES
    ) as file:
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek()[:2] == _GZIP_MAGIC
            else file
        )


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed tasks are safe to retry."""
    file_system, path = _resolve_filesystem(path)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@") if "://" in path else path)
