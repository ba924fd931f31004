"""Detect private keys by parsing their binary structure, rejecting public keys and other data."""

import base64
import json

# ASN.1 tags for INTEGER, OCTET STRING, OBJECT IDENTIFIER and SEQUENCE, plus the constructed bit.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DER_DEPTH = 16

# DER-encoded OID prefixes for PKCS #5, #7 and #12 under 1.2.840.113549.1.
_PKCS5, _PKCS7, _PKCS12 = (
    bytes.fromhex(f"2a864886f70d01{arc:02x}") for arc in (5, 7, 12)
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP secret-key packet tag, packet versions and public-key algorithm IDs.
_PGP_SECRET_KEY = 5
_PGP_VERSIONS = {4, 5, 6}
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def private_key_kind(data: bytes) -> str | None:
    """Return the key type if ``data`` as a whole parses as a private key, otherwise None."""
    for parse in (_der_key_kind, _openssh_key_kind, _pgp_key_kind):
        try:
            if kind := parse(_ByteReader(data)):
                return kind
        except _MalformedKeyError:
            continue
    return None


def token_kind(parts: list[str]) -> str | None:
    """Return ``jwt`` or ``jwe`` if the dot-separated parts match the token header, else None."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    last_part_size = len(decode_base64(parts[-1]))
    if len(parts) == 3 and last_part_size in _SIGNATURE_BYTES.get(header["alg"], ()):
        return "jwt"
    return (
        "jwe"
        if len(parts) == 5 and "enc" in header and last_part_size in (16, 24, 32)
        else None
    )


class _MalformedKeyError(Exception):
    """Raised when the data does not match its declared lengths or has invalid framing."""


class _ByteReader:
    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, size: int) -> memoryview:
        if size > len(self.rest):
            raise _MalformedKeyError
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def sized(self, prefix_size: int) -> memoryview:
        return self.take(self.number(prefix_size))


def _parse_der_elements(
    reader: _ByteReader, depth: int = 0
) -> list[tuple[int, list | memoryview]]:
    """Parse DER into (tag, content) pairs. Child elements must exactly fill their parent."""
    elements = []
    while reader.rest:
        tag, size = reader.number(1), reader.number(1)
        if size == 0x80 or depth > _MAX_DER_DEPTH:
            raise _MalformedKeyError
        content = reader.sized(size - 0x80) if size > 0x80 else reader.take(size)
        nested = tag & _CONSTRUCTED
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(_ByteReader(content), depth + 1)
                    if nested
                    else content
                ),
            )
        )
    return elements


def _der_key_kind(reader: _ByteReader) -> str | None:
    if reader.rest[:1] != bytes([_SEQUENCE]):
        return None
    (_, fields), *trailing = _parse_der_elements(reader)
    if trailing or len(fields) < 2:
        return None
    tags, values = (list(column) for column in zip(*fields))
    integers = [
        int.from_bytes(value, "big") for tag, value in fields if tag == _INTEGER
    ]

    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, p, q = integers[:6]
        return (
            "rsa_key"
            if version <= 1 and min(p, q) > 1 and modulus % (p * q) == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        version, p, q = integers[:3]
        return "dsa_key" if version == 0 and q > 1 and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec_key" if integers[0] == 1 and 20 <= len(values[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:
        has_single_key = len(_parse_der_elements(_ByteReader(values[2]))) == 1
        return (
            "pkcs8_key"
            if integers[0] <= 1 and _algorithm_oid(values[1]) and has_single_key
            else None
        )
    if tags[:2] == [_INTEGER, _SEQUENCE]:
        is_keystore = integers[0] == 3 and _algorithm_oid(values[1]).startswith(_PKCS7)
        return "pkcs12_store" if is_keystore else None
    if tags == [_SEQUENCE, _OCTETS] and _algorithm_oid(values[0]).startswith(
        (_PKCS5, _PKCS12)
    ):
        return "encrypted_key"
    return None


def _algorithm_oid(fields: list) -> bytes:
    return bytes(fields[0][1]) if fields and fields[0][0] == _OID else b""


def _openssh_key_kind(reader: _ByteReader) -> str | None:
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return None
    cipher, _, _ = (reader.sized(4) for _ in range(3))
    for _ in range(reader.number(4)):
        reader.sized(4)
    private_section = _ByteReader(reader.sized(4))
    # An unencrypted private section starts with two identical checkint values.
    checkints_match = private_section.number(4) == private_section.number(4)
    return "openssh_key" if checkints_match or cipher != b"none" else None


def _pgp_key_kind(reader: _ByteReader) -> str | None:
    tag, body = _read_pgp_packet(reader)
    if tag != _PGP_SECRET_KEY or len(body) < 32:
        return None
    while reader.rest:
        _read_pgp_packet(reader)
    return (
        "pgp_key" if body[0] in _PGP_VERSIONS and body[5] in _PGP_ALGORITHMS else None
    )


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, memoryview]:
    """Read one RFC 4880 packet in the old or new format and return its tag and body."""
    header_byte = reader.number(1)
    if header_byte < 0x80:
        raise _MalformedKeyError
    if header_byte < 0xC0:
        return header_byte >> 2 & 0x0F, reader.sized(1 << (header_byte & 0x03))
    size = reader.number(1)
    if size == 255:
        size = reader.number(4)
    elif size >= 192:
        size = (size - 192 << 8) + reader.number(1) + 192
    return header_byte & 0x3F, reader.take(size)
