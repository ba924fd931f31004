"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbline.llm.jobs import secret_findings
from ebbline.llm.key_formats import private_key_kind
from ebbline.llm.secret_scan import (
    PLAIN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import make_edge_case_rows, documents, read_sample_rows
from tests.support import assert_same_rows

RANDOM_BYTES = random.Random(1).randbytes(400)


def der(tag: int, *contents: bytes) -> bytes:
    content = b"".join(contents)
    length_bytes = bytes(
        [len(content)] if len(content) < 128 else [0x82, *divmod(len(content), 256)]
    )
    return bytes([tag]) + length_bytes + content


def integers(*numbers: int) -> bytes:
    return b"".join(der(2, n.to_bytes(n.bit_length() // 8 + 1, "big")) for n in numbers)


def algorithm_identifier(oid: str) -> bytes:
    return der(0x30, der(6, bytes.fromhex(oid)))


def ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem_encode(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    body = "\n".join(textwrap.wrap(b64(data), 64))
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def token(header: dict, *segment_sizes: int) -> str:
    segments = [
        json.dumps(header).encode(),
        *(RANDOM_BYTES[:size] for size in segment_sizes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA = der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 9))
KEYS = {
    "rsa_key": RSA,
    "dsa_key": der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "ec_key": der(0x30, integers(1), der(4, RANDOM_BYTES[:32])),
    "pkcs8_key": der(
        0x30,
        integers(0),
        algorithm_identifier("2b6570"),
        der(4, der(4, RANDOM_BYTES[:32])),
    ),
    "pkcs12_store": der(0x30, integers(3), algorithm_identifier("2a864886f70d010701")),
    "encrypted_key": der(
        0x30, algorithm_identifier("2a864886f70d01050d"), der(4, RANDOM_BYTES[:64])
    ),
    "openssh_key": b"openssh-key-v1\0"
    + ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + ssh_strings(RANDOM_BYTES[:51], b"same" * 2 + RANDOM_BYTES[:80]),
    "pgp_key": b"\xc5\x30\x04time\x16" + RANDOM_BYTES[:42] + b"\xb4\x04name",
}
SIGNED_JWT = token({"alg": "HS256"}, 20, 32)
CONFIRMED_SECRET_CASES = [
    *((kind, pem_encode(key)) for kind, key in KEYS.items()),
    ("rsa_key", b64(RSA)),
    ("rsa_key", RSA.hex().upper()),
    ("rsa_key", "\n  ".join(textwrap.wrap(b64(RSA), 76))),
    ("rsa_key", pem_encode(RSA).replace("\n", "\\n")),
    ("rsa_key", pem_encode(RSA, "CERTIFICATE")),
    (
        "encrypted_key",
        pem_encode(RANDOM_BYTES, headers=f"DEK-Info: AES-128-CBC,{'AB' * 16}\n\n"),
    ),
    ("jwt", SIGNED_JWT),
    ("jwe", token({"alg": "dir", "enc": "A128GCM"}, 0, 12, 40, 16)),
    ("encoded", b64(b'{"password": "made-up-value"}')),
    ("encoded", b64(b64(pem_encode(RSA).encode()).encode())),
]
FALSE_POSITIVE_CASES = [
    b64(RANDOM_BYTES),
    pem_encode(RANDOM_BYTES),
    pem_encode(RSA[:-1]),
    pem_encode(RSA + b"\0"),
    pem_encode(der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 9))),
    pem_encode(der(0x30, integers(P * Q, 65537)), "RSA PUBLIC KEY"),
    token({"alg": "HS256"}, 20, 31),
    token({"alg": "none"}, 20, 0),
    token({"alg": ["HS256"]}, 20, 32),
    b64(b"An ordinary sentence that happens to be encoded."),
    "Basic principles",
    "some basic understanding of eyewitnessreports.example.org",
    pem_encode(RANDOM_BYTES).replace("\n", "\n# "),
]
# Line separators for keys embedded in comments, email, source code, HTML and nested JSON.
LINE_SEPARATORS = [
    "\n# ",
    "\n// ",
    "\n * ",
    "\r\n> > ",
    '\\n" +\n  "',
    "',\n'",
    "<br/>\n",
    "\\\\n",
]


def find_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    findings = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end, _ in findings
        if kind not in PLAIN_KINDS
    ]


def reference_plain_findings(text: str | None) -> tuple:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assignment_pattern, text or "") if len(m[2]) >= 8
        ],
        "access": [
            m for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16
        ],
        "hex": [m for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32],
    }
    spans = sorted(
        ((m, kind) for kind in matches_by_kind for m in matches_by_kind[kind]),
        key=lambda s: s[0].start(),
    )
    serialized_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}" for match, kind in spans
    )
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    "kind, secret",
    CONFIRMED_SECRET_CASES,
    ids=[kind for kind, _ in CONFIRMED_SECRET_CASES],
)
def test_reports_confirmed_secrets_with_spans(kind, secret):
    assert find_confirmed_secrets(f"Voilà 😀 {secret}. More text") == [(kind, secret)]


@pytest.mark.parametrize("mark", LINE_SEPARATORS)
def test_detects_keys_regardless_of_line_separator(mark):
    pem_blocks = [
        (kind, text)
        for kind, text in CONFIRMED_SECRET_CASES
        if text.startswith("-----BEGIN")
    ]
    pgp_with_header = pem_encode(KEYS["pgp_key"], headers="Comment: made up\n\n")
    for kind, block in [
        *pem_blocks,
        ("pgp_key", pgp_with_header.replace("-----END", "=AbCd\n-----END")),
    ]:
        reformatted = block.replace("\n", mark)
        for secret in (reformatted, reformatted.replace("/", "\\/")):
            assert find_confirmed_secrets(f"Before{mark}{secret}{mark}after") == [
                (kind, secret)
            ]


def test_unterminated_key_excludes_trailing_text():
    key = KEYS["openssh_key"]
    unterminated_pem = pem_encode(key + b"\0" * (-len(key) % 3)).partition(
        "\n-----END"
    )[0]
    [(kind, secret)] = find_confirmed_secrets(f"{unterminated_pem}, more text.")
    assert kind == "openssh_key" and unterminated_pem.endswith(secret)


@pytest.mark.parametrize(
    "prefix", ["Bearer%20", "key_", "eyewitnessreport.", f"{SIGNED_JWT}."]
)
def test_detects_jwts_after_a_prefix(prefix):
    text = f"{prefix}{SIGNED_JWT}.html"
    assert find_confirmed_secrets(text) == [("jwt", SIGNED_JWT)] * text.count(
        SIGNED_JWT
    )


@pytest.mark.parametrize(
    "text", FALSE_POSITIVE_CASES, ids=range(len(FALSE_POSITIVE_CASES))
)
def test_reports_no_false_positives(text):
    assert find_secrets(f"See {text} here") == []


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=3))
def test_corrupted_keys_never_raise(key, offset, replacement):
    assert private_key_kind(key[:offset] + replacement + key[offset + 1 :]) in (
        None,
        *KEYS,
    )
    assert private_key_kind(replacement) is None


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "-----BEGIN A-----",
        "eyJhbGciOiJIUz",
        "eyJhbGciOiJIUz.",
        "A" * 64 + "\n",
        "token ",
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_batch_prefilter_has_no_false_negatives(spark):
    texts = [
        *(secret for _, secret in CONFIRMED_SECRET_CASES),
        f"authorization: basic {b64(b'ann:made-up')}",
    ]
    scanned_rows = (
        scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.secrets)) for row in scanned_rows] == list(
        map(find_secrets, texts)
    )
    assert scanned_rows[-1].secrets[0].kind == "basic_auth"


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_plain_findings_match_regex_reference(spark, small_dir, make_corpus, tables):
    edge_case_rows = make_edge_case_rows(
        f"😀 API_KEY' : \"{'ab' * 16}\" token=short secret=token=1234 AKIA{'X' * 12}",
        f"AKIA{'X' * 11} {'f' * 31} ſecret=12345678 toKen=12345678 token=token:12345678",
    )
    rows = {"odd": edge_case_rows, "empty": []}.get(tables)
    data_dir = small_dir if rows is None else make_corpus(documents=rows)
    doc_rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    findings_df = secret_findings(spark, data_dir).drop("spans")
    assert_same_rows(
        findings_df,
        [(doc_id, *reference_plain_findings(text)) for doc_id, text in doc_rows],
    )


def test_redaction_replaces_only_secrets(spark):
    raw_text = f' é token = "{"ab" * 20}", {SIGNED_JWT} and {pem_encode(RSA)}!'
    expected_text = ' é token = "[REDACTED]", [REDACTED] and [REDACTED]!'
    assert find_secrets(expected_text) == []
    redacted_df = redact_secrets(documents(spark, make_edge_case_rows(raw_text)))
    assert_same_rows(redacted_df, documents(spark, make_edge_case_rows(expected_text)))
