"""Decode base64 and hex embedded in code and web pages: wrapped, quoted, commented or escaped.

Encoded digits are buffered lazily as a parser requests bytes, and are scanned only once even if
several candidates start within them. Source offsets are tracked so each finding has an exact span.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

# JSON, URL and HTML escape sequences for "+", "/" and "=".
_ESCAPED_PLUS = r"\\u002[bB]|%2[bB]|&#43;|&#[xX]2[bB];|&plus;"
_ESCAPED_SLASH = r"\\u002[fF]|%2[fF]|&#47;|&#[xX]2[fF];|&sol;"
_PADDING = re.compile(r"(?:=|\\u003[dD]|%3[dD]|&#61;|&#[xX]3[dD];|&equals;){0,2}")

# Separators allowed between two lines of encoded data. Several contain valid digits themselves.
_DECORATIONS = (
    r"\\[rnt]|\\u000[9aAdD]|%0[9aAdD]|%20",  # escaped whitespace
    r"</?[A-Za-z](?:(?!{opening})[^<>])*+>|&#?\w++;",  # HTML tag or entity
    r"""[+/]{{1,3}}(?=[\s"'`!])""",  # comment marker or string concatenation operator
    r"""[bBrRuUfL](?=["'][\w+/]{{4}})""",  # string literal prefix
    r"[^\w+/]",
)
# Punctuation joins two chunks only if it includes a line break, an escape, markup or a quote.
_LINE_JOINERS = re.compile(r"""\A\s+\Z|[\r\n\\%<&"'`]""")
# An ellipsis marks truncated data, and dashes mark the end of a PEM block.
_TERMINATORS = re.compile(r"\.\.\.|…|-----")
# Byte literal prefixes in source code, and separators between bytes listed on one line.
_BYTE_PREFIX = r"""0[xX]|(?:[bB]["'])?\\x|\(byte\)"""
BYTE_SEPARATOR = rf"(?![A-Za-z0-9])(?:{_BYTE_PREFIX}|[\s,:\\-])++"

_DIGITS_TO_SPACES = str.maketrans("0123456789", " " * 10)
_DIGITS_TO_ZEROS = str.maketrans("0123456789", "0" * 10)
# Numbers in a margin, and the spaces before each token, may vary in width from line to line.
_MARGIN_PART = re.compile(r" *+(?:[0-9]+|(?P<fixed>[^ ]))")
_SPACES = re.compile(" +")
_WORD = re.compile("[A-Za-z0-9+/]+")


def from_base64(digits: str | bytes) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a trailing partial byte."""
    digits = (digits.encode() if isinstance(digits, str) else digits).rstrip(b"=")
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + b"=="
    )


def _decode_hex(digits: bytes) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2].decode())


class Alphabet(NamedTuple):
    """An encoding alphabet: the regex for one ``digit``, and ``digits`` per ``size`` bytes."""

    digit: str
    digits: int
    size: int
    decode: Callable[[bytes], bytes]


BASE64 = Alphabet("[A-Za-z0-9+/]", 4, 3, from_base64)
HEX = Alphabet("[0-9A-Fa-f]", 2, 1, _decode_hex)


class Encoding:
    """An alphabet and the regex that matches the start of a candidate encoded in it."""

    def __init__(self, alphabet: Alphabet, opening: str) -> None:
        self.alphabet = alphabet
        self.opening = re.compile(opening)
        escape_pattern = (
            f"|(?P<plus>{_ESCAPED_PLUS})|(?P<slash>{_ESCAPED_SLASH})"
            if alphabet is BASE64
            else ""
        )
        self.stretch = re.compile(f"{alphabet.digit}+{escape_pattern}")
        separator_pattern = "|".join(_DECORATIONS).format(opening=opening)
        self.gap = re.compile(
            f"(?:(?!{_ESCAPED_PLUS}|{_ESCAPED_SLASH})(?:{separator_pattern}))++"
        )

    def joins(self, gap: str) -> bool:
        return bool(_LINE_JOINERS.search(gap))


class ByteListEncoding(Encoding):
    """Hex with delimited bytes, as in an array literal, an escaped string or a hex dump."""

    def __init__(self, opening: str) -> None:
        super().__init__(HEX, opening)
        self.stretch = re.compile(f"{HEX.digit}{{2}}(?![A-Za-z0-9])")
        separator_pattern = "|".join(_DECORATIONS).format(opening=opening)
        self.gap = re.compile(f"(?:{_BYTE_PREFIX}|{separator_pattern})++")

    def joins(self, gap: str) -> bool:
        return True


class FieldLayout(NamedTuple):
    """The position of wrapped data on each line: its width and the number of words after it."""

    width: int
    words_after: int


class DigitRun:
    """A lazily buffered sequence of encoded digits that starts at an offset and may span lines.

    If ``margin`` is a line prefix, such as a log prefix, line number or diff marker, every later
    line must have the same prefix, ignoring the values and widths of numbers. Anything after a
    line's digits is skipped. If ``margin`` is a ``FieldLayout``, the rest of each line may vary,
    as log levels or commit hashes do. The run then ends at the first line that does not fill the
    field.
    """

    def __init__(
        self, text: str, start: int, encoding: Encoding, margin: str | FieldLayout = ""
    ) -> None:
        self._text = text
        self._encoding = encoding
        self._margin = margin
        self._digits = bytearray()
        self._next = encoding.stretch.match(text, start)
        # For each contiguous chunk: the index of its first digit, and its span in the text.
        self._firsts = []
        self._starts = []
        self._ends = []

    def decoded_from(self, offset: int) -> DecodedBytes | None:
        """Return the decoded bytes from text ``offset``, or None if no digit is buffered there."""
        self._gather(1)
        chunk_index = bisect_right(self._starts, offset) - 1
        if chunk_index < 0 or offset >= self._ends[chunk_index]:
            return None
        return DecodedBytes(
            self,
            self._firsts[chunk_index] + offset - self._starts[chunk_index],
            self._encoding.alphabet,
        )

    def digits(self, start: int, end: int) -> bytes:
        self._gather(end)
        return bytes(self._digits[start:end])

    def place_after(self, digits: int) -> int:
        """Return the text offset after the first ``digits`` digits and any trailing padding."""
        chunk_index = bisect_right(self._firsts, digits - 1) - 1
        chunk_end = (
            self._firsts[chunk_index + 1]
            if chunk_index + 1 < len(self._firsts)
            else len(self._digits)
        )
        if digits < chunk_end:
            return self._starts[chunk_index] + digits - self._firsts[chunk_index]
        return _PADDING.match(self._text, self._ends[chunk_index]).end()

    def is_even(self, start: int, end: int) -> bool:
        """Return whether the range covers whole, equal-width chunks. The last may be shorter."""
        start_chunk = bisect_right(self._firsts, start) - 1
        stop_chunk = bisect_right(self._firsts, end - 1)
        chunk_end = (
            self._firsts[stop_chunk]
            if stop_chunk < len(self._firsts)
            else len(self._digits)
        )
        *full_widths, last_width = (
            b - a
            for a, b in pairwise([*self._firsts[start_chunk:stop_chunk], chunk_end])
        )
        return chunk_end == end and all(
            last_width <= width == full_widths[0] for width in full_widths
        )

    def _gather(self, digits: int) -> None:
        while len(self._digits) < digits and (match := self._next):
            self._firsts.append(len(self._digits))
            self._starts.append(match.start())
            self._ends.append(match.end())
            self._digits += (
                {"plus": "+", "slash": "/"}.get(match.lastgroup, match[0]).encode()
            )
            self._next = self._stretch_at(match.end()) or self._stretch_after_gap(
                match.end()
            )

    def _stretch_at(self, offset: int) -> re.Match | None:
        return self._encoding.stretch.match(self._text, offset)

    def _stretch_after_gap(self, offset: int) -> re.Match | None:
        if isinstance(self._margin, FieldLayout):
            return self._stretch_in_field(offset, self._margin)
        if self._margin:
            line_start = self._text.find("\n", offset) + 1
            end = (
                _find_margin_end(self._text, line_start, self._margin)
                if line_start
                else None
            )
            continues = end is not None
        else:
            gap = self._encoding.gap.match(self._text, offset)
            continues = (
                gap and self._encoding.joins(gap[0]) and not _TERMINATORS.search(gap[0])
            )
            end = gap.end() if gap else offset
        return self._stretch_at(end) if continues else None

    def _stretch_in_field(self, offset: int, layout: FieldLayout) -> re.Match | None:
        line_start = self._text.find("\n", offset) + 1
        if not line_start or offset - self._starts[-1] != layout.width:
            return None
        words = deque(
            _iter_remaining_words(self._text, line_start), maxlen=layout.words_after + 1
        )
        matches_layout = (
            len(words) > layout.words_after and len(words[0][0]) <= layout.width
        )
        return self._stretch_at(words[0].start()) if matches_layout else None


def _iter_remaining_words(text: str, offset: int) -> Iterator[re.Match]:
    line_end = text.find("\n", offset)
    return _WORD.finditer(text, offset, line_end if line_end >= 0 else len(text))


def detect_field_layout(text: str, line_start: int, start: int) -> FieldLayout | None:
    """Return the layout of the digits at ``start``, or None if they are the line's only word."""
    words = _iter_remaining_words(text, start)
    layout = FieldLayout(len(next(words)[0]), sum(1 for _ in words))
    return (
        layout if layout.words_after or _WORD.search(text, line_start, start) else None
    )


def normalize_margin(line_prefix: str) -> str:
    """Replace decimal digits with zeros so that prefixes of adjacent lines compare equal."""
    return line_prefix.translate(_DIGITS_TO_ZEROS)


def _match_margin_parts(text: str, offset: int, margin: str) -> int | None:
    for expected in _MARGIN_PART.finditer(margin.rstrip(" ")):
        actual = _MARGIN_PART.match(text, offset)
        if not actual or actual["fixed"] != expected["fixed"]:
            return None
        offset = actual.end()
    if not margin.endswith(" "):
        return offset
    spaces = _SPACES.match(text, offset)
    return spaces.end() if spaces else None


def _find_margin_end(text: str, line_start: int, margin: str) -> int | None:
    """Return the offset where ``margin`` ends on this line, matching by token or else by width.

    When a number directly precedes the data, only the width can determine where it ends.
    """
    if not margin.endswith("0") and (
        end := _match_margin_parts(text, line_start, margin)
    ):
        return end
    end = line_start + len(margin)
    matches_margin = text[line_start:end].translate(
        _DIGITS_TO_SPACES
    ) == margin.translate(_DIGITS_TO_SPACES)
    return end if matches_margin else None


class DecodedBytes:
    """A lazy byte view of a run, starting at a given digit. Only requested slices are decoded."""

    def __init__(self, run: DigitRun, start_index: int, alphabet: Alphabet) -> None:
        self._run = run
        self._first = start_index
        self._alphabet = alphabet

    def __getitem__(self, span: slice) -> bytes:
        _, digits_per_block, bytes_per_block, decode = self._alphabet
        block_index, block_offset = divmod(span.start, bytes_per_block)
        encoded = self._run.digits(
            self._first + block_index * digits_per_block, self._digits_up_to(span.stop)
        )
        return decode(encoded)[block_offset:]

    def place_after(self, size: int) -> int:
        """Return the text offset where the first ``size`` bytes end."""
        return self._run.place_after(self._digits_up_to(size))

    def is_even(self, size: int) -> bool:
        """Return whether the first ``size`` bytes are line-wrapped at a uniform width."""
        return self._run.is_even(self._first, self._digits_up_to(size))

    def _digits_up_to(self, size: int) -> int:
        return self._first - (-size * self._alphabet.digits // self._alphabet.size)


class RunDecoder:
    """Decodes one text at multiple offsets, in ascending order, reusing cached runs."""

    def __init__(self, text: str, encoding: Encoding) -> None:
        self._text, self._encoding = text, encoding
        self._runs: dict[str | FieldLayout, DigitRun] = {}

    def decoded_from(self, offset: int, margin: str | FieldLayout = "") -> DecodedBytes:
        run = self._runs.get(margin)
        if not (decoded := run and run.decoded_from(offset)):
            self._runs[margin] = DigitRun(self._text, offset, self._encoding, margin)
            decoded = self._runs[margin].decoded_from(offset)
        return decoded
