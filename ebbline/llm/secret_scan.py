"""Secret detection and redaction.

Matches of three plain regex patterns are reported directly. Other long base64 and hex strings are
only candidates: each is decoded and reported only if it parses as a private key, a signed token,
login credentials, or text that itself contains a secret. This avoids false positives on checksums,
images and certificates.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from ebbline.llm.key_formats import decode_base64, private_key_kind, token_kind
from ebbline.llm.tasks import make_text_udf

PLAIN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

# Patterns and minimum lengths, in PLAIN_KINDS order. The last group captures the secret value.
_SECRET_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_PLAIN_PATTERNS = (
    (
        re.compile(
            rf"{_SECRET_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
        ),
        8,
    ),
    (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    (re.compile(r"([0-9a-f]{32,})"), 32),
)

# Key files embedded in JSON or source code have escaped line breaks.
_LINE_BREAK = r"(?:\s|\\[rn])"
_ARMOR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))*)(-----END \1-----)?"
)
_ARMOR_BREAK = re.compile(r"\\{1,4}[rn]|</?(?:br|p|div) ?/?>")
_ARMOR_HEADER = re.compile(r"^[^\w\n]*\w[\w-]*: .*$", re.MULTILINE)
_ARMOR_CHECKSUM = re.compile(r"^[^\w\n=]*=[A-Za-z0-9+/]{4}[^\w\n]*$", re.MULTILINE)
_ARMOR_RUN = re.compile(r"[A-Za-z0-9+/=]+")
_ARMOR_CIPHER = re.compile(r"DEK-Info: [\w-]+,((?:[0-9A-Fa-f]{16}){1,2})\b")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_WRAPPED_BASE64 = re.compile(
    rf"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{{60,76}}{_LINE_BREAK}{{1,16}})+)([A-Za-z0-9+/]*={{0,2}})"
)
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2}){16,}")
_JWT_CANDIDATE = re.compile(r"(?<![\w-])[\w-]{12,}(?:\.[\w-]*){2,}", re.ASCII)
# Base64 encoding of an opening brace followed by a quote or whitespace.
_BASE64_JSON_PREFIX = re.compile(r"ey[AI-L]|ew[0ko]")
_BASIC_AUTH = re.compile(r"\b(?i:basic) ([A-Za-z0-9+/]{8,}={0,2})", re.ASCII)
_CREDENTIALS = re.compile(rb"[\w.@+\\-]{2,}:[!-~]{3,}")
_TEXT = re.compile(rb"[\t\n\r -~]+")

# Vectorised Arrow prefilter. Every secret the patterns above report contains a match of this one.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_ASSIGNMENT}|basic [a-z0-9+/]{{8}})|AKIA|-----BEGIN |[A-Za-z0-9+/_-]{{24}}"
    r"|e[wy][\w-]{10,}\.[\w-]*\."
)
_MAX_DECODE_DEPTH = 3


class Secret(NamedTuple):
    """The span of a detected secret in code points, with an exclusive end.

    ``value_start`` is where the secret value begins, after any prefix such as ``password=``.
    """

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and the ``secrets`` found by :func:`find_secrets` for each row of ``docs``.

    Null or empty texts yield an empty array. Null and duplicate ids pass through; other columns
    are ignored.
    """

    def scan_batch(texts: pa.Array) -> list[list[Secret]]:
        return [find_secrets(text) if text else [] for text in _prefilter_texts(texts)]

    schema = "array<struct<kind: string, start: long, end: long, value_start: long>>"
    secrets = make_text_udf(docs.sparkSession, scan_batch, schema)(text_col)
    return docs.select(id_col, secrets.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret with ``placeholder``, preserving all rows and columns.

    Overlapping secrets share one placeholder. If given, ``length_col`` is recomputed for redacted
    texts. All other rows, including those with null text, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            text and _redact_text(text, placeholder) for text in _prefilter_texts(texts)
        ]

    redacted = make_text_udf(docs.sparkSession, redact_batch, "string")(text_col)
    length_update = (
        {length_col: coalesce(length(redacted), length_col)} if length_col else {}
    )
    return docs.withColumns({text_col: coalesce(redacted, text_col), **length_update})


def find_secrets(text: str, encodings: int = _MAX_DECODE_DEPTH) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start offset.

    On ties, plain kinds come first, in :data:`PLAIN_KINDS` order. Spans of the same kind never
    overlap. Nested encodings are decoded up to ``encodings`` levels deep.
    """
    secrets = [
        Secret(kind, *match.span(), match.start(pattern.groups))
        for kind, (pattern, min_length) in zip(PLAIN_KINDS, _PLAIN_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    validated_spans = chain(
        _find_armored_keys(text),
        _find_tokens(text),
        _find_basic_auth(text),
        _find_encoded_secrets(text, encodings),
    )
    last_end = 0
    for kind, start, end in sorted(
        validated_spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= last_end:
            secrets.append(Secret(kind, start, end, start))
            last_end = end
    return sorted(secrets, key=lambda secret: secret.start)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None in place of those that cannot contain a secret."""
    match_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        texts[row].as_py() if is_match else None
        for row, is_match in enumerate(match_mask)
    ]


def _redact_text(text: str, placeholder: str) -> str | None:
    parts, last_end = [], 0
    for start, end in sorted(
        (secret.value_start, secret.end) for secret in find_secrets(text)
    ):
        if start >= last_end:
            parts += [text[last_end:start], placeholder]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]]) if parts else None


def _find_armored_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Find private keys in BEGIN/END blocks, classifying them by content rather than by label."""
    for block in _ARMOR.finditer(text):
        content = _ARMOR_BREAK.sub("\n", block[2].replace("\\/", "/"))
        body = _ARMOR_CHECKSUM.sub("", _ARMOR_HEADER.sub("", content))
        cipher = _ARMOR_CIPHER.search(content)
        candidate_payloads = ["".join(body.split())]
        # Without an END line, trailing prose could be mistaken for part of the key.
        if block[3]:
            candidate_payloads.append(_strip_line_markers(body))
        for data in map(decode_base64, candidate_payloads):
            if kind := private_key_kind(data):
                yield kind, *block.span()
            elif cipher and data and len(data) % (len(cipher[1]) // 2) == 0:
                yield "encrypted_key", *block.span()


def _strip_line_markers(body: str) -> str:
    """Extract base64 from commented-out lines, email quotes or concatenated string literals."""
    return "".join(
        run for run in _ARMOR_RUN.findall(body) if len(run) > 3 or run.strip("+/")
    )


def _find_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Find JSON Web Tokens.

    The header may start in any dot-separated part, even after a prefix such as ``Bearer%20``.
    """
    for match in _JWT_CANDIDATE.finditer(text):
        parts = match[0].split(".")
        part_start = match.start()
        for index, part in enumerate(parts):
            if header_match := _BASE64_JSON_PREFIX.search(part):
                start = part_start + header_match.start()
                token_parts = [
                    part[header_match.start() :],
                    *parts[index + 1 : index + 5],
                ]
                for token in (token_parts[:3], token_parts):
                    if kind := token_kind(token):
                        yield kind, start, start + len(".".join(token))
                        break
            part_start += len(part) + 1


def _find_basic_auth(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _BASIC_AUTH.finditer(text):
        if len(match[1]) % 4 == 0 and _CREDENTIALS.fullmatch(decode_base64(match[1])):
            yield "basic_auth", *match.span(1)


def _find_encoded_secrets(text: str, encodings: int) -> Iterator[tuple[str, int, int]]:
    candidates = [
        (bytes.fromhex(match[0]), match.span()) for match in _HEX.finditer(text)
    ]
    candidates += [
        (decode_base64(match[0]), match.span()) for match in _BASE64.finditer(text)
    ]
    for match in _WRAPPED_BASE64.finditer(text):
        # The text after the full-width lines may be the last line or an unrelated word; try both.
        for lines in (match[0].rstrip(), match[1].rstrip()):
            span = match.start(), match.start() + len(lines)
            candidates.append((decode_base64(re.sub(_LINE_BREAK, "", lines)), span))
    for data, span in candidates:
        if kind := private_key_kind(data):
            yield kind, *span
        elif encodings and _TEXT.fullmatch(data):
            nested_secrets = find_secrets(data.decode(), encodings - 1)
            if any(secret.kind != "hex" for secret in nested_secrets):
                yield "encoded", *span
