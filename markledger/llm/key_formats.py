"""Detect private keys and signed tokens by validating their decoded structure.

Public keys and certificates are also well-formed, but are not secrets and are not reported.
"""

from __future__ import annotations

import json
import math
import re
from typing import NamedTuple, Protocol

# DER tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
# A multi-prime RSA key has the most fields of any sequence in a supported key format.
_MAX_DER_FIELDS = 10
# OID prefixes of password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# A DER-encoded key is a sequence that starts with version 0 or 1, or with its encryption scheme.
_DER_LENGTH_PATTERN = rb"(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_DER_KEY_START = re.compile(
    rb"\x30%b(?:\x02\x01[\x00\x01]|\x30%b\x06)"
    % (_DER_LENGTH_PATTERN, _DER_LENGTH_PATTERN),
    re.S,
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes in bytes for each algorithm in RFC 7518 and RFC 8037.
_RSA_SIZES = range(128, 1025, 64)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "RS256": _RSA_SIZES,
    "RS384": _RSA_SIZES,
    "RS512": _RSA_SIZES,
    "PS256": _RSA_SIZES,
    "PS384": _RSA_SIZES,
    "PS512": _RSA_SIZES,
    "EdDSA": (64, 114),
}


class PrivateKeyMatch(NamedTuple):
    """A private key that occupies the first ``size`` bytes of the input."""

    kind: str
    size: int


class ByteSource(Protocol):
    """A byte sequence of unknown length. Slices that extend past the end are truncated."""

    def __getitem__(self, span: slice, /) -> bytes: ...


class _ContentSpan(NamedTuple):
    """The byte range of a DER element's or OpenSSH string's content, which is read lazily."""

    start: int
    end: int
    tag: int = 0

    @property
    def size(self) -> int:
        return self.end - self.start


def _read_bytes(data: ByteSource, start: int, size: int) -> bytes:
    chunk = data[start : start + size]
    if len(chunk) < size:
        raise ValueError("a length reaches beyond the data")
    return chunk


def _read_uint(data: ByteSource, start: int, size: int) -> int:
    return int.from_bytes(_read_bytes(data, start, size), "big")


def _parse_der_element(
    data: ByteSource, offset: int, limit: float = math.inf
) -> _ContentSpan:
    tag, size = _read_bytes(data, offset, 2)
    start = offset + 2
    if size >= 0x80:
        start, size = (
            start + size - 0x80,
            _read_uint(data, start, size - 0x80) or math.inf,
        )
    if size == math.inf or start + size > limit:
        raise ValueError("a length is missing, or reaches beyond what encloses it")
    return _ContentSpan(start, start + size, tag)


def _parse_der_fields(data: ByteSource, parent: _ContentSpan) -> list[_ContentSpan]:
    """Parse the child elements of ``parent``, which must span its content exactly."""
    fields, offset = [], parent.start
    while offset < parent.end and len(fields) < _MAX_DER_FIELDS:
        fields.append(_parse_der_element(data, offset, parent.end))
        offset = fields[-1].end
    if offset < parent.end:
        raise ValueError("more fields than any key has")
    return fields


def _read_algorithm_oid(data: ByteSource, identifier: _ContentSpan) -> bytes:
    """Return the OID prefix of an AlgorithmIdentifier, or empty bytes if it has no leading OID."""
    for first_field in _parse_der_fields(data, identifier)[:1]:
        if first_field.tag == _OBJECT_ID:
            return _read_bytes(
                data,
                first_field.start,
                min(first_field.size, len(_PBE_OID_PREFIXES[0])),
            )
    return b""


def _wraps_one_element(data: ByteSource, wrapper: _ContentSpan) -> bool:
    inner = _parse_der_element(data, wrapper.start, wrapper.end)
    is_well_formed = not inner.tag & _DER_CONSTRUCTED_BIT or _parse_der_fields(
        data, inner
    )
    return inner.end == wrapper.end and bool(is_well_formed)


def _classify_der_key(data: ByteSource, fields: list[_ContentSpan]) -> str | None:
    def read_integers(*indices: int) -> list[int]:
        return [
            _read_uint(data, fields[index].start, fields[index].size)
            for index in indices
        ]

    tags = [field.tag for field in fields]
    if tags in ([_INTEGER] * 9, [_INTEGER] * 9 + [_SEQUENCE]):
        is_multi_prime, modulus, p, q = read_integers(0, 1, 4, 5)
        if min(p, q) > 1 and (
            modulus == p * q or is_multi_prime and modulus % (p * q) == 0
        ):
            return "rsa_private_key"
    elif tags == [_INTEGER] * 6:
        version, p, q, private_exponent = read_integers(0, 1, 2, 5)
        if version == 0 and 0 < private_exponent < q and p % q == 1:
            return "dsa_private_key"
    elif tags[:2] == [_INTEGER, _OCTET_STRING]:
        is_well_formed = all(_wraps_one_element(data, field) for field in fields[2:])
        if read_integers(0) == [1] and 20 <= fields[1].size <= 72 and is_well_formed:
            return "ec_private_key"
    elif tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]:
        if _read_algorithm_oid(data, fields[1]) and _wraps_one_element(data, fields[2]):
            return "pkcs8_private_key"
    elif (
        tags == [_SEQUENCE, _OCTET_STRING]
        and _read_algorithm_oid(data, fields[0]) in _PBE_OID_PREFIXES
    ):
        return "encrypted_private_key"
    return None


def _parse_der_key(data: ByteSource) -> PrivateKeyMatch | None:
    root = _parse_der_element(data, 0)
    kind = _classify_der_key(data, _parse_der_fields(data, root))
    return PrivateKeyMatch(kind, root.end) if kind else None


def _parse_ssh_string(
    data: ByteSource, offset: int, limit: float = math.inf
) -> _ContentSpan:
    end = offset + 4 + _read_uint(data, offset, 4)
    if end > limit:
        raise ValueError("a length reaches beyond what encloses it")
    return _ContentSpan(offset + 4, end)


def _parse_openssh_key(data: ByteSource) -> PrivateKeyMatch | None:
    if data[0 : len(OPENSSH_MAGIC)] != OPENSSH_MAGIC:
        return None
    cipher = _parse_ssh_string(data, len(OPENSSH_MAGIC))
    kdf_name = _parse_ssh_string(data, cipher.end)
    kdf_options = _parse_ssh_string(data, kdf_name.end)
    public_key = _parse_ssh_string(data, kdf_options.end + 4)
    private_section = _parse_ssh_string(data, public_key.end)
    key_type = _parse_ssh_string(data, public_key.start, public_key.end)
    if (
        _read_uint(data, kdf_options.end, 4) != 1
        or not private_section.size
        or private_section.size % 8
    ):
        return None
    # An unencrypted private section starts with two identical check integers, then the key type.
    if cipher.size == 4 and _read_bytes(data, cipher.start, 4) == b"none":
        checkint = _read_bytes(data, private_section.start, 4)
        key_type_size = key_type.end - public_key.start
        if _read_bytes(data, private_section.start + 4, 4) != checkint:
            return None
        if _read_bytes(data, private_section.start + 8, key_type_size) != _read_bytes(
            data, public_key.start, key_type_size
        ):
            return None
    return PrivateKeyMatch("openssh_private_key", private_section.end)


def has_private_key_prefix(data: ByteSource) -> bool:
    """Return whether ``data`` starts with a DER or OpenSSH private key prefix."""
    prefix = data[0 : len(OPENSSH_MAGIC)]
    return prefix.startswith(b"openssh") or bool(_DER_KEY_START.match(prefix))


def parse_private_key(data: ByteSource) -> PrivateKeyMatch | None:
    """Parse a PKCS #1, PKCS #8, SEC 1, DSA or OpenSSH private key at the start of ``data``, if any.

    The parser uses the nested length fields to skip between headers, so keys may be any size, and
    rejecting a false positive takes only a few small reads regardless of its declared length.
    """
    if not has_private_key_prefix(data):
        return None
    try:
        key = (
            _parse_der_key(data)
            if data[0:1][0] == _SEQUENCE
            else _parse_openssh_key(data)
        )
        return key if key and _read_bytes(data, key.size - 1, 1) else None
    except ValueError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether ``header`` is JSON with a known ``alg`` that matches the signature length."""
    try:
        return len(signature) in _SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
