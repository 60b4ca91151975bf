"""Serialization, parsing and validation of individual WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION_PREFIX = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
# Extension fields that link a record, and the record it revisits, to rows in a pages table.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REQUIRED_FIELDS = {"warc-record-id", "warc-date", "warc-type", "content-length"}
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
# Match a complete field with its continuation lines, or a partial field at the end of the buffer.
_FIELD_NAME_PATTERN = rb"[\w!#$%&'*+.^`|~-]"
_FIELD_VALUE_PATTERN = rb"[^\r\n\0]*+(?:\r\n[ \t][^\r\n\0]*+)*+"
_FIELD_PATTERN = re.compile(
    rb"(%b++):(%b)\r\n(?=.)" % (_FIELD_NAME_PATTERN, _FIELD_VALUE_PATTERN), re.DOTALL
)
_PARTIAL_FIELD_PATTERN = re.compile(
    rb"%b*+(?::%b)?(?:\r\n?)?\Z" % (_FIELD_NAME_PATTERN, _FIELD_VALUE_PATTERN)
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_INITIAL_READ_BYTES = 1 << 11


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation. The message names the failed check.

    No record starts before ``resume_at``. If the header is valid, ``claimed_end`` is the declared
    end offset of its block.
    """

    def __init__(self, problem: str, resume_at: int = 0, claimed_end: int = 0) -> None:
        super().__init__(problem)
        self.resume_at = resume_at
        self.claimed_end = claimed_end


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block.

    ``is_verified`` is true if a block or payload digest matched. ``doubt`` holds the reason the
    record may be unreliable, if any.
    """

    fields: dict[str, str]
    block: bytes
    is_verified: bool = False
    doubt: str | None = None

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. The header is empty for non-HTTP blocks."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            header, _, payload = self.block.partition(BLANK_LINE)
            return header, payload
        return b"", self.block


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null ``fields`` and adding the block's length and digest."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **integrity_fields}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def read_at(stream: BinaryIO, offset: int, size: int) -> bytes:
    stream.seek(offset)
    return stream.read(size)


def _iter_header_fields(
    stream: BinaryIO, offset: int
) -> Iterator[tuple[str, str, int]]:
    """Yield each field's name, value and end offset up to the blank line, with no size limit."""
    buffer = read_at(stream, offset, _INITIAL_READ_BYTES)
    pos = 0
    while not buffer.startswith(b"\r\n", pos):
        if field_match := _FIELD_PATTERN.match(buffer, pos):
            value = _LINE_FOLD_PATTERN.sub(
                " ", field_match[2].decode(errors="replace")
            ).strip(" \t")
            pos = field_match.end()
            yield field_match[1].decode().lower(), value, offset + pos
            continue
        offset = offset + pos
        buffer = buffer[pos:]
        pos = 0
        # It is safe to resume here: a header starting on an earlier line would fail here too.
        if not _PARTIAL_FIELD_PATTERN.match(buffer):
            raise CorruptRecordError("malformed header", resume_at=offset)
        chunk = read_at(
            stream, offset + len(buffer), max(len(buffer), _INITIAL_READ_BYTES)
        )
        if not chunk:
            raise CorruptRecordError("header without end", resume_at=offset)
        buffer += chunk


def _parse_header(stream: BinaryIO, offset: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``offset`` and return its fields and the block's start offset."""
    fields, end = {}, offset + len(_VERSION_LINES[0])
    if read_at(stream, offset, end - offset) not in _VERSION_LINES:
        raise CorruptRecordError("no version line")
    for name, value, field_end in _iter_header_fields(stream, end):
        # A duplicate field indicates a truncated header that runs into the next one.
        if name in _REQUIRED_FIELDS and name in fields:
            raise CorruptRecordError("required field missing or repeated")
        fields[name], end = value, field_end
    if not _REQUIRED_FIELDS <= fields.keys():
        raise CorruptRecordError("required field missing or repeated", resume_at=end)
    return fields, end + len(b"\r\n")


def _verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex digest against ``data``. Return None if it is absent or unsupported."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))


def parse(stream: BinaryIO, offset: int, size: int) -> tuple[Record, int]:
    """Parse the record at ``offset`` in a stream of ``size`` bytes.

    Return the record and its end offset, or raise ``CorruptRecordError`` if validation fails.
    """
    fields, block_start = _parse_header(stream, offset)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed length")
    block_end = block_start + int(fields["content-length"])
    if block_end + len(BLANK_LINE) > size:
        raise CorruptRecordError("record cut short", claimed_end=block_end)
    # Check the terminator first to avoid loading a huge block when the length is corrupt.
    if read_at(stream, block_end, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong length", claimed_end=block_end)
    record = Record(fields, read_at(stream, block_start, block_end - block_start))
    digest_type = "block"
    digest_matches = _verify_digest(fields.get("warc-block-digest"), record.block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if digest_matches is None and fields["warc-type"] != "revisit" and not is_partial:
        declared_digest = fields.get("warc-payload-digest")
        digest_type = "payload"
        digest_matches = _verify_digest(declared_digest, record.http_parts()[1])
    if digest_matches is False:
        raise CorruptRecordError(f"wrong {digest_type} digest", claimed_end=block_end)
    return record._replace(is_verified=bool(digest_matches)), block_end + len(
        BLANK_LINE
    )
