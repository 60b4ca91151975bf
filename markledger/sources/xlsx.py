"""Python stage of workbook ingestion: decode an xlsx file into blocks of text rows.

Spark has no spreadsheet data source, so tasks unpack the archive here. Only the stored value of
each cell is parsed; see :mod:`markledger.sources.workbooks` for the surrounding Spark job.
"""

from __future__ import annotations

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

BLOCK_ROWS = 4096

_CELLS_TYPE = pa.map_(pa.int32(), pa.string())
BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "cohort_id": pa.int64(),
        "kind": pa.string(),
        "file_path": pa.string(),
        "sheet_idx": pa.int32(),
        "sheet_name": pa.string(),
        "read_error": pa.string(),
        "block_no": pa.int32(),
        "first_row": _CELLS_TYPE,
        "second_row": _CELLS_TYPE,
        "rows": pa.list_(pa.struct({"row_idx": pa.int32(), "cells": _CELLS_TYPE})),
    }
)

# Cell values that are treated as missing.
MISSING_MARKERS = frozenset(
    {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A"}
)

# Exceptions raised by corrupt archives, XML and cell values.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MAX_INDEX = 2**31 - 1
_STREAMING_THRESHOLD_BYTES = 4 << 20
_HEADER_BYTES = 512

Row = tuple[int, dict[int, str]]


class _ColumnNumberCache(dict):
    """Lazily computed mapping of column letters to column numbers (A is 1, AA is 27)."""

    def __missing__(self, letters: str) -> int:
        if not 1 <= len(letters) <= 3:
            raise ValueError(f"bad column {letters!r}")
        prefix_number = self[letters[:-1]] if len(letters) > 1 else 0
        self[letters] = (
            26 * prefix_number + string.ascii_uppercase.index(letters[-1]) + 1
        )
        return self[letters]


_COLUMN_NUMBERS = _ColumnNumberCache()


class Workbook:
    """An open xlsx archive. ``tabs`` lists each sheet's name and archive member in tab order."""

    def __init__(self, content: bytes | None) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content or b""))
        main_part = self._relations("").get("officeDocument", "xl/workbook.xml")
        parts = self._relations(main_part)
        self.tabs = [
            (sheet.attrib["name"], parts.get(_relation_id(sheet)))
            for sheet in self._elements(main_part, "sheet")
        ]
        if not self.tabs:
            raise ValueError("the archive holds no sheets")
        items = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_parse_rich_text(item) for item in items]

    def rows(self, part: str | None) -> Iterator[Row]:
        """Yield a sheet's non-empty rows as a row index and a mapping of column number to text."""
        row_idx = 0
        for row in self._elements(part, "row"):
            prev_idx = row_idx
            row_idx = int(row.get("r", row_idx + 1))
            if not prev_idx < row_idx <= _MAX_INDEX:
                raise ValueError(f"row {row_idx} follows row {prev_idx}")
            namespace = row.tag.removesuffix("row")
            cells, col_idx = {}, 0
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                col_idx = (
                    _COLUMN_NUMBERS[address.rstrip(string.digits)]
                    if address
                    else col_idx + 1
                )
                text = self._cell_text(cell, namespace)
                if text not in MISSING_MARKERS:
                    cells[col_idx] = text
            if cells:
                yield row_idx, cells

    def headings(self, part: str) -> list[str]:
        """Return the values in a sheet's first stored row without parsing the remaining rows."""
        parser = ElementTree.XMLPullParser()
        with self._archive.open(part) as stream:
            while chunk := stream.read(_HEADER_BYTES):
                parser.feed(chunk)
                for _, element in parser.read_events():
                    if element.tag.rpartition("}")[2] == "row":
                        texts = (
                            self._cell_text(cell, _namespace(element))
                            for cell in element
                        )
                        return [text for text in texts if text not in MISSING_MARKERS]
        return []

    def count_rows(self, part: str) -> int:
        """Count a sheet's stored rows by their closing tags, without decoding any cells."""
        closing_tag, count, overlap = b"</row>", 0, b""
        with self._archive.open(part) as stream:
            while chunk := stream.read(1 << 20):
                buffer = overlap + chunk
                count += buffer.count(closing_tag)
                overlap = buffer[1 - len(closing_tag) :]
        return count

    def _cell_text(self, cell: ElementTree.Element, namespace: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        return _format_number(raw_value) if cell_type == "n" else raw_value

    def _elements(self, part: str | None, name: str) -> Iterator[ElementTree.Element]:
        """Yield the elements called ``name`` in the root's namespace. Large parts are streamed."""
        if self._archive.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
            root = ElementTree.fromstring(self._archive.read(part))
            yield from root.iter(_namespace(root) + name)
            return
        with self._archive.open(part) as stream:
            _, root = next(ElementTree.iterparse(stream, ["start"]))
            tag = _namespace(root) + name
            stream.seek(0)
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _relations(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self._archive.namelist():
            return {}
        targets = {}
        for rel in self._elements(rels_path, "Relationship"):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.get("Type", ""))
            ] = target
        return targets


def _relation_id(sheet: ElementTree.Element) -> str | None:
    return next((value for key, value in sheet.items() if key.endswith("}id")), None)


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return the plain text or the concatenated rich text runs, excluding phonetic hints."""
    namespace = _namespace(item)
    elements = [item, *item.findall(namespace + "r")]
    return "".join([element.findtext(namespace + "t", "") for element in elements])


def _format_number(raw_value: str) -> str:
    """Format integers as plain digits and other numbers as the shortest round-trip string."""
    if raw_value.isdigit():
        return str(int(raw_value))
    number = float(raw_value)
    return str(int(number)) if number.is_integer() else repr(number)


def _chunk_rows(rows: Iterator[Row]) -> Iterator[list[Row]]:
    return iter(lambda: list(islice(rows, BLOCK_ROWS)), [])


def _error_block(error: Exception) -> dict:
    return {"read_error": f"{type(error).__name__}: {error}", "block_no": 0, "rows": []}


def _decode_sheet_blocks(workbook: Workbook, part: str | None) -> Iterator[dict]:
    """Yield a sheet's blocks, or a single error block if the sheet is corrupt.

    A corrupt sheet must not produce any cells, so the whole sheet is validated before anything
    is emitted. A multi-block sheet is then read a second time rather than held in memory.
    """
    try:
        blocks = _chunk_rows(workbook.rows(part))
        first_block = next(blocks, [])
        num_remaining = sum(1 for _ in blocks)
    except _CORRUPTION_ERRORS as error:
        yield _error_block(error)
        return
    top_rows = dict(first_block[:2])
    header = {"first_row": top_rows.get(1, {}), "second_row": top_rows.get(2, {})}
    for block_no, rows in enumerate(
        _chunk_rows(workbook.rows(part)) if num_remaining else [first_block]
    ):
        yield {**header, "block_no": block_no, "rows": rows}


def _decode_file_blocks(
    content: bytes | None, sheet_limit: int | None
) -> Iterator[dict]:
    try:
        workbook = Workbook(content)
    except _CORRUPTION_ERRORS as error:
        yield {"sheet_idx": 0, **_error_block(error)}
        return
    for sheet_idx, (sheet_name, part) in enumerate(
        workbook.tabs[:sheet_limit], start=1
    ):
        for block in _decode_sheet_blocks(workbook, part):
            yield {"sheet_idx": sheet_idx, "sheet_name": sheet_name, **block}


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode uploads into blocks, holding one file and about one block in memory at a time."""
    pending, pending_rows = [], 0
    for batch in batches:
        for offset in range(batch.num_rows):
            (upload,) = batch.slice(offset, 1).to_pylist()
            for block in _decode_file_blocks(
                upload.pop("file_bytes"), upload.pop("sheet_limit")
            ):
                pending.append(upload | block)
                pending_rows += 1 + len(block["rows"])
                if pending_rows >= BLOCK_ROWS:
                    yield pa.RecordBatch.from_pylist(pending, BLOCK_SCHEMA)
                    pending, pending_rows = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, BLOCK_SCHEMA)
