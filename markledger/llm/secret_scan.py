"""Detection and redaction of secrets in text.

Three regex patterns report unconfirmed matches that only look like secrets. In addition, base64 and
hex runs are decoded and parsed, and are reported as confirmed only if they contain a private key, a
signed token or login credentials. Keys can be any size, and their lines can be indented, commented,
quoted, escaped or embedded in HTML, logs or tables. Keys written as byte lists are also detected.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.decoding import (
    BASE64,
    BYTE_SEPARATOR,
    HEX,
    ByteListEncoding,
    DecodedBytes,
    Encoding,
    RunDecoder,
    detect_field_layout,
    from_base64,
    normalize_margin,
)
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.key_formats import (
    OPENSSH_MAGIC,
    is_signed_token,
    has_private_key_prefix,
    parse_private_key,
)
from markledger.llm.workers import Columns, map_chunks, prepare_workers

PATTERN_KINDS = ("assign", "access", "hex")
REDACTION = "[REDACTED]"
SCAN_SCHEMA = """
    doc_id long,
    findings array<struct<
        kind string, start long, end long, secret_start long, confirmed boolean>>"""

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_STRING = re.compile(r"[0-9a-f]{24,}")

# "eyJ" is the start of a base64-encoded JSON object.
_JWT = re.compile(r"(eyJ(?<![\w-]eyJ)[\w-]+)\.[\w-]*\.([\w-]+)", re.ASCII)
_BASIC_AUTH = re.compile(
    r"Basic ((?:[A-Za-z0-9+/]{4})+[A-Za-z0-9+/]{2}[A-Za-z0-9+/=]{2})"
)
_CREDENTIALS = re.compile(rb"[\w.@+-]{2,}:[\x20-\x7E]{4,}")


def _at_word_start(prefix: str, rest: str, word_char: str = "[A-Za-z0-9]") -> str:
    """Build a regex that matches only at the start of a word or after escaped whitespace."""
    escapes = (r"\\[rnt]", r"\\u000[aAdD]", "%0[aAdD]", "%20")
    lookbehinds = "|".join(f"(?<={escape}{prefix})" for escape in escapes)
    return f"{prefix}(?:(?<!{word_char}{prefix})|{lookbehinds}){rest}"


# DER starts with the byte 0x30, a length and a tag. OpenSSH keys start with a magic string.
_KEY_ENCODINGS = (
    Encoding(BASE64, _at_word_start("M", "(?:[B-H][AEIMQUYcgkosw048][Cw]|I[E-T])")),
    Encoding(BASE64, base64.b64encode(OPENSSH_MAGIC[:6]).decode()),
    Encoding(
        HEX, _at_word_start("30", f"(?:[0-7]{HEX.digit}(?:02|30)|8[1-4])", HEX.digit)
    ),
    Encoding(HEX, f"6(?i:{OPENSSH_MAGIC[:6].hex()[1:]})"),
    ByteListEncoding(
        f"30{BYTE_SEPARATOR}(?:[0-7]{HEX.digit}{BYTE_SEPARATOR}(?:02|30)|8[1-4])"
    ),
    ByteListEncoding(f"6[fF]{BYTE_SEPARATOR}70{BYTE_SEPARATOR}65"),
)
_KEY_FILE_ENCODING = Encoding(BASE64, base64.b64encode(b"-----BEGI").decode())
_PRINTABLE = re.compile(rb"[\t\r\n -~]*")
_PEM_FOOTER = re.compile(r"\s*-----END [^-]*-----(?:\r?\n)*")


class Finding(NamedTuple):
    """A detected span, in code points. Text before ``secret_start`` is a non-secret prefix."""

    kind: str
    start: int
    end: int
    secret_start: int
    confirmed: bool


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_VALUE_LENGTH:
            yield Finding("assign", *match.span(), match.start(2), False)
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX_STRING)):
        for match in pattern.finditer(text):
            yield Finding(kind, *match.span(), match.start(), False)


class _KeyCandidate(NamedTuple):
    end: int
    kind: str
    is_even: bool


def _parse_key_candidates(data: DecodedBytes) -> list[_KeyCandidate]:
    key = parse_private_key(data)
    return (
        [_KeyCandidate(data.place_after(key.size), key.kind, data.is_even(key.size))]
        if key
        else []
    )


def _find_keys_with_encoding(text: str, encoding: Encoding) -> Iterator[Finding]:
    """Yield the private keys in one encoding, using each key's length fields to find its end.

    Text before a key on its first line may be a prefix repeated on every line, so the key is parsed
    both with and without that assumption. If neither gives evenly wrapped lines, it is also parsed
    as one field of otherwise different lines. The valid candidate that ends last is used.
    """
    decoder = RunDecoder(text, encoding)
    pos = 0
    searched_to = 0
    while match := encoding.opening.search(text, pos):
        start, pos = match.start(), match.start() + 1
        if not has_private_key_prefix(data := decoder.decoded_from(start)):
            continue
        candidates = _parse_key_candidates(data)
        line_start = text.rfind("\n", searched_to, start) + 1
        is_first_on_line = line_start or not searched_to
        searched_to = pos
        if is_first_on_line and line_start < start:
            candidates += _parse_key_candidates(
                decoder.decoded_from(start, normalize_margin(text[line_start:start]))
            )
        is_evenly_wrapped = any(candidate.is_even for candidate in candidates)
        if (
            is_first_on_line
            and not is_evenly_wrapped
            and (layout := detect_field_layout(text, line_start, start))
        ):
            field_candidates = _parse_key_candidates(
                decoder.decoded_from(start, layout)
            )
            candidates += [
                candidate for candidate in field_candidates if candidate.is_even
            ]
        if candidates:
            pos, kind, _ = max(candidates)
            yield Finding(kind, start, pos, start, True)


def _find_private_keys(text: str) -> list[Finding]:
    return [
        key
        for encoding in _KEY_ENCODINGS
        for key in _find_keys_with_encoding(text, encoding)
    ]


def _decode_printable_prefix(data: DecodedBytes) -> str:
    size = 1 << 12
    while len(text := _PRINTABLE.match(data[0:size])[0]) == size:
        size *= 4
    return text.decode()


def _find_encoded_key_files(text: str) -> Iterator[Finding]:
    """Yield PEM key files that were base64-encoded whole, including the header and footer."""
    decoder = RunDecoder(text, _KEY_FILE_ENCODING)
    pos = 0
    while match := _KEY_FILE_ENCODING.opening.search(text, pos):
        data = decoder.decoded_from(match.start())
        pem_text = _decode_printable_prefix(data)
        size = max((key.end for key in _find_private_keys(pem_text)), default=0)
        if size and (footer := _PEM_FOOTER.match(pem_text, size)):
            size = footer.end()
        pos = data.place_after(size or len(pem_text))
        if size:
            yield Finding("encoded_key_file", match.start(), pos, match.start(), True)


def _find_validated_secrets(text: str) -> Iterator[Finding]:
    yield from _find_private_keys(text)
    yield from _find_encoded_key_files(text)
    for match in _JWT.finditer(text):
        if is_signed_token(from_base64(match[1]), from_base64(match[2])):
            yield Finding("signed_token", *match.span(), match.start(), True)
    for match in _BASIC_AUTH.finditer(text):
        if _CREDENTIALS.fullmatch(from_base64(match[1])):
            yield Finding("basic_login", *match.span(), match.start(1), True)


def find_secrets(text: str) -> list[Finding]:
    """Return all findings sorted by start. On ties, ``PATTERN_KINDS`` come first, in order."""
    findings = [*_find_pattern_matches(text), *_find_validated_secrets(text)]
    return sorted(findings, key=lambda finding: finding.start)


def redact(text: str) -> str:
    """Replace each secret, or each group of overlapping secrets, with one ``REDACTION``."""
    parts, last_end = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in find_secrets(text)
    ):
        if start >= last_end:
            parts += text[last_end:start], REDACTION
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan each row independently and return ``doc_id`` and ``findings``, without a shuffle.

    Findings of the same kind never overlap, but different kinds can. Findings contain offsets,
    never the secret itself. Null or empty texts have no findings, and long texts are not truncated.
    Duplicate rows and null ids are scanned like any other row, extra columns are ignored, and empty
    input returns no rows.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        findings = [find_secrets(text) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "findings": findings}

    return map_chunks(docs.select(doc_id(), sanitize_text()), scan_batch, SCAN_SCHEMA)


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        (redact(text.as_py()) if text.is_valid else None for text in texts), texts.type
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact the secrets that ``scan_secrets`` finds in ``text``, keeping all rows and columns.

    In an assignment, only the value is redacted, not the name. Null texts stay null.
    """
    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        "text", F.arrow_udf(_redact_batch, "string")(F.make_valid_utf8("text"))
    )
