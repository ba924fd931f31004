"""Convert directories of legacy ARC files to WARC, and read WARC files.

Each ARC file is streamed twice: once to index its payload digests and once to write its WARC file.
Between the two passes, Spark finds duplicate payloads by digest, so payloads are never shuffled.
Record IDs and file names are derived from the input, which makes tasks idempotent: a retry writes
the same bytes to the same path.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.arc_format import FILE_DESCRIPTION, ArcReader, ArcRecord
from ebbline.llm.archive_files import (
    GZIP_ERRORS,
    list_archives,
    create_output_dir,
    reading,
    writing,
)
from ebbline.llm.joins import look_up
from ebbline.llm.tasks import SLICE_BYTES, map_batches
from ebbline.llm.warc_format import (
    has_digest_mismatch,
    digest,
    format_record,
    read_records,
    split_http,
)
from ebbline.sources.workspace import checkpoint, pin_partitioning

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE = "application/http;msgtype=response"
_UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")
_INVALID_URI_CHARS = re.compile(r"[^!-~]+")

_INDEX_SCHEMA = (
    "path string, position long, record_id string, url string, date string, "
    "http_headers string, payload_digest string"
)
_MANIFEST_SCHEMA = (
    "source string, path string, n_records long, n_revisits long, n_truncated long, "
    "n_skipped_lines long, error string"
)
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, is_intact boolean, http_headers string, "
    "payload binary"
)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to a ``.warc.gz`` file in a new directory.

    HTTP captures become ``response`` records and other captures become ``resource`` records. A file
    description becomes a ``warcinfo`` record plus a ``metadata`` record holding the original.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the one with the lowest ``precedence`` keeps its payload and the rest become ``revisit``
    records. ``precedence`` is an expression over ``path``, ``position``, ``url``, ``date`` and
    ``http_headers``. Nulls sort first, and ties are broken by the lowest record ID.

    Returns a manifest with one row of counts per file. Corrupt input does not fail the job:
    readable records are converted, and the manifest reports truncated records, skipped lines and
    decompression errors.
    """
    files_df = list_archives(spark, arc_dir, ".arc")
    n_files = files_df.count()
    warc_dir = create_output_dir(spark, warc_dir)

    def index_payloads(file: dict) -> Iterator[tuple]:
        for record in _ArcFile(file["path"]):
            headers, payload = split_http(record.block)
            if (
                headers
                and len(payload) >= min_revisit_bytes
                and not record.is_truncated
            ):
                identifiers = (
                    file["path"],
                    record.position,
                    *_warc_identifiers(file["name"], record),
                )
                yield *identifiers, headers.decode("latin-1"), digest(payload)

    def convert_file(file: dict) -> Iterator[tuple]:
        output_path = f"{warc_dir}/{file['name']}.warc.gz"
        originals = {
            revisit["position"]: revisit["original"]
            for revisit in file["revisits"] or ()
        }
        source = _ArcFile(file["path"])
        n_records = 0
        n_truncated = 0
        with writing(output_path) as output:
            for record in source:
                n_records, n_truncated = (
                    n_records + 1,
                    n_truncated + record.is_truncated,
                )
                for fields, block in _warc_records(file["name"], record, originals):
                    output.write(format_record(fields, block, gzip_level))
        counts = n_records, len(originals), n_truncated, source.skipped_lines
        yield file["path"], output_path, *counts, source.error

    capture = struct(struct(precedence).alias("precedence"), "record_id", "url", "date")
    captures_df = checkpoint(
        _map_files(files_df, n_files, index_payloads, _INDEX_SCHEMA).select(
            "path", "position", "payload_digest", capture.alias("capture")
        )
    )
    originals_df = (
        captures_df.groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    # Group revisits by file, because the task that converts a file needs all of its revisits.
    revisits_df = (
        look_up(captures_df, originals_df, "payload_digest", "capture.record_id")
        .where(col("capture.record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("position", "original")).alias("revisits"))
    )
    return checkpoint(
        _map_files(
            files_df.join(revisits_df, "path", "left"),
            n_files,
            convert_file,
            _MANIFEST_SCHEMA,
        )
    )


def read_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    Missing fields are null. ``is_intact`` is true if the block matches its declared length and,
    when present, its SHA-1 digest. A revisit record has an empty ``payload``, and its ``refers_to``
    is the ``record_id`` of the response that holds the payload. If decompression fails, the file's
    last row is an empty placeholder with ``is_intact`` set to false.
    """

    def read_file(file: dict) -> Iterator[tuple]:
        with reading(file["path"]) as stream:
            try:
                for fields, block in read_records(stream):
                    yield file["name"], *_record_row(fields, block)
            except GZIP_ERRORS:
                yield file["name"], *_record_row({}, b"")

    files_df = list_archives(spark, warc_dir, ".warc")
    return _map_files(files_df, files_df.count(), read_file, _RECORD_SCHEMA)


class _ArcFile:
    """Iterate over a file's readable records, then expose ``skipped_lines`` and ``error``."""

    def __init__(self, path: str):
        self._path = path
        self.skipped_lines, self.error = 0, None

    def __iter__(self) -> Iterator[ArcRecord]:
        with reading(self._path) as stream:
            reader = ArcReader(stream)
            try:
                yield from reader
            except GZIP_ERRORS as error:
                self.error = str(error)
            self.skipped_lines = reader.skipped_lines


def _record_row(fields: dict[str, str], block: bytes) -> tuple:
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = split_http(block) if is_http else (b"", block)
    expected_digest = fields.get("warc-block-digest", "")
    is_intact = fields.get("content-length") == str(
        len(block)
    ) and not has_digest_mismatch(expected_digest, block)
    field_names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    values = [fields.get(f"warc-{name}") for name in field_names]
    return *values, is_intact, headers.decode("latin-1"), payload


def _warc_identifiers(
    file_name: str, record: ArcRecord, role: str = ""
) -> tuple[str, str, str]:
    """Return the WARC record ID, target URI and date for an ARC record."""
    url = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0], errors="surrogateescape"), record.url
    )
    date = f"{record.captured_at.isoformat()}Z"
    name = f"{file_name} {record.position}{role} {date} {url}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", url, date


def _warc_records(
    file_name: str, record: ArcRecord, originals: dict[int, dict]
) -> Iterator[tuple[dict, bytes]]:
    """Convert an ARC record to WARC records, yielding the header fields and block of each."""
    record_id, url, date = _warc_identifiers(file_name, record)
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-IP-Address": (
            None if record.address in _UNKNOWN_ADDRESSES else record.address
        ),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            " ".join(record.content_type.split()) if "/" in record.content_type else ""
        ),
    }
    if record.url.startswith(FILE_DESCRIPTION):
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _warc_identifiers(file_name, record, "info")[0],
            "WARC-Date": date,
            "Content-Type": "application/warc-fields",
        }
        warcinfo_body = (
            f"format: WARC File Format 1.1\r\ndescription: converted from {url}\r\n"
        )
        yield warcinfo_fields, warcinfo_body.encode()
        yield fields | {
            "WARC-Type": "metadata",
            "Content-Type": "text/plain",
        }, record.block
        return

    headers, payload = split_http(record.block)
    fields["WARC-Payload-Digest"] = digest(payload)
    if headers:
        fields |= {"WARC-Type": "response", "Content-Type": _HTTP_RESPONSE}
    if original := originals.get(record.position):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    yield fields, headers if original else record.block


def _map_files(
    files_df: DataFrame,
    n_files: int,
    process_file: Callable[[dict], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``process_file`` over files, with about one task per file and bounded batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches):
        for batch in batches:
            for file in batch.to_pylist():
                for rows in _batch_rows(process_file(file)):
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    # Otherwise Spark would estimate the output size from the file list and broadcast the records.
    return map_batches(
        pin_partitioning(files_df.repartitionByRange(max(n_files, 1), "path")),
        process_partition,
        schema,
    )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of about ``SLICE_BYTES``, assuming only a row's last value can be large."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 1024 + len(row[-1] or "")
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
