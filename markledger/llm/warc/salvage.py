"""Recover all valid records from an archive and report the corrupt byte ranges between them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from markledger.llm.warc.members import GZIP_MAGIC, GzipMember
from markledger.llm.warc.records import (
    VERSION_PREFIX,
    CorruptRecordError,
    Record,
    parse,
    read_at,
)

POSSIBLY_EMBEDDED = "within the declared length of a damaged record"

_START_MARKER_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, VERSION_PREFIX)))
)
_SCAN_CHUNK_BYTES = 1 << 13


class Entry(NamedTuple):
    """A byte range of a file, with either its parsed record or the error that makes it a gap."""

    start: int
    end: int
    record: Record | None
    problem: str | None


class _Segment(NamedTuple):
    """Consecutive entries up to offset ``end``, and the error that follows them, if known."""

    entries: Iterator[Entry]
    end: int
    problem: str | None = None


def _find_next_marker(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or ``size`` if none."""
    for start in range(offset, size, _SCAN_CHUNK_BYTES):
        match = _START_MARKER_PATTERN.search(
            read_at(stream, start, _SCAN_CHUNK_BYTES + len(VERSION_PREFIX))
        )
        if match:
            return start + match.start()
    return size


def _recover_partial_member(member: GzipMember) -> _Segment:
    """Recover the records that can still be decompressed from a corrupt gzip member."""
    record_ends = (entry.end for entry in salvage(member, member.size) if entry.record)
    last_valid_end = max(record_ends, default=0)
    if not last_valid_end:
        raise CorruptRecordError(member.problem)
    return _Segment(
        salvage(member, last_valid_end),
        member.offset_of(last_valid_end),
        member.problem,
    )


def _stretch_at(stream: BinaryIO, offset: int, size: int) -> _Segment:
    in_member = isinstance(stream, GzipMember)
    if in_member or read_at(stream, offset, len(GZIP_MAGIC)) != GZIP_MAGIC:
        record, end = parse(stream, offset, size)
        # If the member's checksum fails, accept only records verified by their own digest.
        if in_member and stream.problem and not record.is_verified:
            raise CorruptRecordError(stream.problem, claimed_end=end)
        return _Segment(iter([Entry(offset, end, record, None)]), end)
    member = GzipMember(stream, offset)
    if member.problem:
        return _recover_partial_member(member)
    return _Segment(salvage(member, member.size), member.end)


def salvage(stream: BinaryIO, size: int) -> Iterator[Entry]:
    """Yield the records and gaps of a compressed, uncompressed or mixed archive in order.

    After a validation failure, scan for the next gzip member or version line that passes all
    checks. The skipped bytes are reported as one gap with the first error encountered. Entries
    inside a member use the member's byte range, which for a corrupt member ends at its last valid
    record.

    A record that starts inside the declared block of a corrupt record is kept, with ``doubt`` set:
    either the corrupt record was truncated, or its payload contains an embedded archive.
    """
    offset, gap, max_claimed_end = 0, None, 0
    while offset < size:
        try:
            entries, end, problem = _stretch_at(stream, offset, size)
        except CorruptRecordError as error:
            gap = gap or Entry(offset, size, None, str(error))
            max_claimed_end = max(max_claimed_end, error.claimed_end)
            offset = _find_next_marker(stream, max(offset + 1, error.resume_at), size)
            continue
        if gap and gap.start < offset:
            yield gap._replace(end=offset)
        for entry in entries:
            if entry.record and offset < max_claimed_end:
                entry = entry._replace(
                    record=entry.record._replace(doubt=POSSIBLY_EMBEDDED)
                )
            yield entry._replace(start=offset, end=end)
        offset = end
        gap = Entry(end, size, None, problem) if problem else None
    if gap:
        yield gap
