"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record is a header line followed by a content block, whose byte length is the header's last field.
Each file starts with a ``filedesc:`` record that declares the version, which determines the header
fields of subsequent records.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from ebbline.llm.archive_files import MAX_LINE_BYTES, read_up_to

FILE_DESCRIPTION = "filedesc:"

# Legacy crawlers left spaces in URLs and content types, so the regex anchors on the date field.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<address>[0-9A-Fa-f.:-]+) (?P<date>\d{8,17}) (?P<content_type>.{0,255}?) ?"
_HEADER_LINES = {
    1: re.compile(rf"{_COMMON_FIELDS}(?<= )(?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS}(?<= )(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) "
        r"(?P<offset>\d+|-) (?P<file>\S+) (?P<length>\d{1,18})",
        re.ASCII,
    ),
}


class ArcRecord(NamedTuple):
    """A capture or file description record. ``position`` is its zero-based index in the file."""

    position: int
    url: str
    address: str
    captured_at: datetime
    content_type: str
    block: bytes
    is_truncated: bool


class ArcReader:
    """Iterate over the records in a stream of one or more concatenated ARC files of either version.

    Lines that are not valid headers for the current version are skipped and counted in
    ``skipped_lines``. If the stream ends before a declared length, the record is marked truncated.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_lines = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, position = 1, 0
        while raw_line := self._stream.readline(MAX_LINE_BYTES):
            if not (line := raw_line.strip().decode(errors="surrogateescape")):
                continue
            is_filedesc = line.startswith(FILE_DESCRIPTION)
            # The version 1 regex matches a version 2 header well enough to extract its length.
            header = _HEADER_LINES[1 if is_filedesc else version].fullmatch(line)
            if not header:
                self.skipped_lines += 1
                continue
            length = int(header["length"])
            block = read_up_to(self._stream, length)
            if is_filedesc:
                version = 2 if block.startswith(b"2 ") else 1
            url, address, date, content_type = header.groups()[:4]
            yield ArcRecord(
                position,
                url,
                address,
                _parse_timestamp(date),
                content_type,
                block,
                len(block) < length,
            )
            position += 1


def _parse_timestamp(digits: str) -> datetime:
    """Parse UTC YYYYMMDDhhmmss, right-padding with zeros. Invalid dates default to 1970-01-01."""
    digits = digits.ljust(14, "0")
    try:
        return datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return datetime(1970, 1, 1)
