"""Reading and writing individual WARC 1.1 records (ISO 28500)."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from ebbline.llm.archive_files import MAX_LINE_BYTES, read_up_to

_END_OF_HEADERS = re.compile(rb"\n\r?\n")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the blank line) and payload.

    A non-HTTP block is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _END_OF_HEADERS.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def has_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return whether a declared SHA-1 differs from the content's. Writers use base32 or hex."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm != "sha1":
        return False
    actual = hashlib.sha1(content).digest()
    return expected not in (actual.hex(), base64.b32encode(actual).decode().lower())


def format_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialise a record, omitting empty fields and adding the block digest and content length.

    Each record is a separate gzip member, so readers can start at any record.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(errors="replace"), block)
    return gzip.compress(record, level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block, skipping non-record bytes."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        fields, name = {}, ""
        while line := stream.readline(MAX_LINE_BYTES).rstrip().decode(errors="replace"):
            if name and line[0] in " \t":
                fields[name] += f" {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        yield fields, read_up_to(stream, int(length[:18]) if length.isdecimal() else 0)
