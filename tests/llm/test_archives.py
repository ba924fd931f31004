"""Round-trip tests for ARC-to-WARC conversion, using synthetic captures and corruption."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest

from ebbline.llm.arc_format import ArcReader
from ebbline.llm.archives import REVISIT_PROFILE, convert_arc_to_warc, read_warc
from ebbline.llm.warc_format import format_record
from tests.support import assert_same_rows, physical_plan

HTTP_OK_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE_PAYLOAD = bytes(range(250)) * 4
HEADER_LIKE_PAYLOAD = (
    b"\n\nhttp://x.test/ 192.0.2.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff"
)


def arc_record(
    version: int, url: str, block: bytes, date="19961104142103", mime_type="text/html"
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {mime_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(version: int, *captures: tuple, packed: bool = False) -> bytes:
    file_header = ("filedesc://old.arc", b"%d 0 Test\nURL IP-address ...\n" % version)
    records = [arc_record(version, *capture) for capture in (file_header, *captures)]
    return b"".join(map(gzip.compress, records) if packed else records)


@pytest.fixture
def convert(spark, tmp_path):
    """Helper that converts ``{name: content}`` ARC files and returns the manifest and records."""

    def run_conversion(files: dict[str, bytes], output: str = "warc"):
        (tmp_path / "arc").mkdir(exist_ok=True)
        for name, content in files.items():
            (tmp_path / "arc" / name).parent.mkdir(exist_ok=True)
            (tmp_path / "arc" / name).write_bytes(content)
        manifest_df = convert_arc_to_warc(
            spark, f"{tmp_path}/arc", f"{tmp_path}/{output}"
        )
        records_df = read_warc(spark, f"{tmp_path}/{output}")
        return manifest_df.orderBy("source").collect(), records_df.collect()

    return run_conversion


def test_record_headers_are_parsed_by_arc_version():
    capture = (
        "http://a.test/two words",
        HEADER_LIKE_PAYLOAD,
        "199611041421",
        "text/html; charset=x",
    )
    reader = ArcReader(
        io.BytesIO(arc_file(2, capture) + b"stray\n" + arc_file(1, capture))
    )
    captured_at = datetime(1996, 11, 4, 14, 21)
    expected = (
        capture[0],
        "192.0.2.1",
        captured_at,
        capture[3],
        HEADER_LIKE_PAYLOAD,
        False,
    )
    assert list(reader)[1::2] == [(1, *expected), (3, *expected)]
    assert reader.skipped_lines == 1


def test_captures_round_trip_with_type_date_and_digest(convert):
    payloads = {
        "empty": b"",
        "tricky": HEADER_LIKE_PAYLOAD,
        "huge": LARGE_PAYLOAD * 20_000,
    }
    captures = [
        (f"http://a.test/{name}", HTTP_OK_HEADERS + payload)
        for name, payload in payloads.items()
    ]
    edge_case_captures = [
        ("dns:a.test", b"192.0.2.1", "20001399000000"),
        ("http://a.test/é x", b"HTTP/1.0 200\n\nx"),
    ]
    _, records = convert(
        {
            "_ 100%.arc": arc_file(1, *captures),
            "sub/b.arc.gz": arc_file(2, *edge_case_captures, packed=True),
        }
    )
    assert all(record.is_intact for record in records)
    assert len({record.record_id for record in records}) == len(records) == 9
    capture_records = [
        record
        for record in records
        if record.record_type not in ("warcinfo", "metadata")
    ]
    date = "1996-11-04T14:21:03Z"
    assert_same_rows(
        [
            (record.record_type, record.url, record.date, record.payload)
            for record in capture_records
        ],
        [
            *(
                ("response", f"http://a.test/{name}", date, data)
                for name, data in payloads.items()
            ),
            ("resource", "dns:a.test", "1970-01-01T00:00:00Z", b"192.0.2.1"),
            ("response", "http://a.test/%C3%A9%20x", date, b"x"),
        ],
    )
    for record in capture_records:
        assert (
            base64.b32decode(record.payload_digest[5:])
            == hashlib.sha1(record.payload).digest()
        )


def test_duplicate_large_payloads_become_revisits_of_earliest_capture(
    convert, tmp_path
):
    def make_captures(*years: int) -> list[tuple]:
        payloads = {"large": LARGE_PAYLOAD, "small": LARGE_PAYLOAD[1:]}
        return [
            (f"http://{s}/{y}", HTTP_OK_HEADERS + payloads[s], f"{y}0101000000")
            for y in years
            for s in payloads
        ]

    files = {
        "a.arc": arc_file(1, *make_captures(2003, 2002)),
        "b.arc": arc_file(2, *make_captures(2001, 2002)),
    }
    manifest, records = convert(files)
    [original] = [record for record in records if record.payload == LARGE_PAYLOAD]
    revisits = [record for record in records if record.record_type == "revisit"]
    assert original.url == "http://large/2001" and [
        row.n_revisits for row in manifest
    ] == [2, 1]
    assert [
        (r.refers_to, r.payload_digest, r.http_headers, r.payload) for r in revisits
    ] == [
        (original.record_id, original.payload_digest, HTTP_OK_HEADERS.decode(), b"")
    ] * 3

    warc_bytes = (tmp_path / "warc/a.arc.warc.gz").read_bytes()
    assert f"WARC-Profile: {REVISIT_PROFILE}\r\n".encode() in gzip.decompress(
        warc_bytes
    )
    convert({}, output="again")
    assert (tmp_path / "again/a.arc.warc.gz").read_bytes() == warc_bytes
    with pytest.raises(FileExistsError):
        convert({})


def test_corrupt_files_are_partially_converted(convert):
    captures = [
        ("http://a.test/1", HTTP_OK_HEADERS + b"whole"),
        ("http://a.test/2", HTTP_OK_HEADERS + LARGE_PAYLOAD),
    ]
    manifest, records = convert(
        {
            "cut.arc": arc_file(1, *captures)[:-996],
            "cut.arc.gz": arc_file(1, *captures, packed=True)[:-100],
            "junk.arc": b"no\narchive\n",
        }
    )
    assert [(*row[2:6], bool(row.error)) for row in manifest] == [
        (3, 0, 1, 0, False),
        (2, 0, 0, 0, True),
        (0, 0, 0, 2, False),
    ]
    payloads = [
        record.payload for record in records if record.record_type == "response"
    ]
    assert sorted(payloads) == [LARGE_PAYLOAD[:5], b"whole", b"whole"]


def test_read_warc_flags_modified_and_truncated_records(spark, tmp_path):
    record = format_record({"WARC-Type": "resource"}, b"content", level=1)
    (tmp_path / "altered.warc").write_bytes(
        gzip.decompress(record).replace(b"content", b"CONTENT")
    )
    (tmp_path / "cut.warc.gz").write_bytes(record + record[:-20])
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("file", "payload", "is_intact"),
        [
            ("altered.warc", b"CONTENT", False),
            ("cut.warc.gz", b"content", True),
            ("cut.warc.gz", b"", False),
        ],
    )


def test_read_warc_verifies_hex_digests(spark, tmp_path):
    digest = hashlib.sha1(b"content").hexdigest()
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 7\r\n\r\n".encode()
    (tmp_path / "hex.warc").write_bytes(
        header + b"content\r\n\r\n" + header + b"CONTENT\r\n\r\n"
    )
    records_df = read_warc(spark, str(tmp_path)).select("payload", "is_intact")
    assert_same_rows(records_df, [(b"content", True), (b"CONTENT", False)])


def test_warc_records_are_not_auto_broadcast(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(format_record({}, b"", level=1))
    records_df = read_warc(spark, str(tmp_path))
    assert "Broadcast" not in physical_plan(
        records_df.join(records_df.select("url"), "url")
    )


def test_empty_directory_returns_no_records(convert):
    assert convert({}) == ([], [])
