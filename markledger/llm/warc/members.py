"""Streaming reader for one gzip member of an archive, up to its end or the point of corruption."""

from __future__ import annotations

import io
import math
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from markledger.llm.warc.records import read_at

GZIP_MAGIC = b"\x1f\x8b\x08"
CUT_SHORT = "gzip member cut short"
CORRUPT = "corrupt gzip member"
# Buffer limit in decompressed bytes. A larger member, such as a file compressed as a whole, is
# decompressed a second time to read its records, keeping only this many recent bytes in memory.
HELD_MEMBER_BYTES = 16 << 20

_READ_CHUNK_BYTES = 1 << 13
_GZIP_WBITS = 31
# Maximum size of one length/distance pair in a deflate stream.
_MAX_CODE_BYTES = 6


class GzipMember(io.RawIOBase):
    """The ``size`` decompressed bytes of the member at ``start``, up to its end or any corruption.

    If the checksum is valid, ``problem`` is None and ``end`` is the member's end offset in the archive.
    """

    def __init__(self, archive: BinaryIO, start: int) -> None:
        self._archive = archive
        self._start = start
        self._bytewise_from = math.inf
        self._measure()
        if self.problem == CORRUPT:
            # A chunk that fails to decompress yields no output, so retry it byte by byte.
            self._bytewise_from = self.end
            self._measure()

    def offset_of(self, size: int) -> int:
        """Return an archive offset just before the point where ``size`` bytes are decompressed.

        The last few bits could, by chance, have come from a member that follows the corruption.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = self._start
        remaining = size - 1
        while remaining > 0:
            compressed = read_at(self._archive, offset, _READ_CHUNK_BYTES)
            remaining -= len(decompressor.decompress(compressed, remaining))
            offset += len(compressed) - len(decompressor.unconsumed_tail)
        return offset - _MAX_CODE_BYTES

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if offset < self._first:
            self._rewind()
        self._at = offset
        return offset

    def read(self, size: int = -1) -> bytes:
        end = min(self._at + size, self.size)
        while self._first + len(self._held) < end:
            evicted_bytes = min(
                max(self._at - HELD_MEMBER_BYTES - self._first, 0), len(self._held)
            )
            del self._held[:evicted_bytes]
            self._first += evicted_bytes
            self._held += next(self._parts)
        data = bytes(self._held[self._at - self._first : end - self._first])
        self._at += len(data)
        return data

    def _rewind(self) -> None:
        self._held, self._first, self._at = bytearray(), 0, 0
        self._parts = (chunk for chunk, _, _ in self._steps())

    def _measure(self) -> None:
        self._rewind()
        self.size = 0
        for chunk, end, problem in self._steps():
            self.size, self.end, self.problem = self.size + len(chunk), end, problem
            if self.size <= HELD_MEMBER_BYTES:
                self._held += chunk
        if self.size > HELD_MEMBER_BYTES:
            self._rewind()

    def _steps(self) -> Iterator[tuple[bytes, int, str | None]]:
        """Yield (decompressed chunk, archive offset reached, error). Only the last can have an error."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = self._start
        while not decompressor.eof:
            read_size = _READ_CHUNK_BYTES if offset < self._bytewise_from else 1
            compressed = read_at(self._archive, offset, read_size)
            try:
                chunk = decompressor.decompress(compressed)
            except zlib.error:
                yield b"", offset, CORRUPT
                return
            offset += len(compressed) - len(decompressor.unused_data)
            yield chunk, offset, None if compressed else CUT_SHORT
            if not compressed:
                return
