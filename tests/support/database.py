"""DuckDB test database for running the queries' SQL statements against a data directory.

Workbooks and CSV text are parsed independently of the library, using a DOM parser with exact
decimals and Python's ``csv`` module.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from markledger.queries.sql import build_statement
from markledger.sources.tables import SCHEMAS
from tests.support.compare import assert_rows

_MISSING_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "#N/A",
}
_SHEET_SCHEMA = {
    "file_id": pa.int64(),
    "sheet_idx": pa.int32(),
    "sheet_name": pa.string(),
}
_CELL_SCHEMA = {
    **_SHEET_SCHEMA,
    "row_idx": pa.int32(),
    "col_idx": pa.int32(),
    "cell_text": pa.string(),
}
_FIELD_SCHEMA = {
    "export_id": pa.int64(),
    "record_no": pa.int32(),
    "name": pa.string(),
    "field": pa.string(),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _elements(archive: zipfile.ZipFile, member: str, tag: str) -> list[minidom.Element]:
    return minidom.parseString(archive.read(member)).getElementsByTagName(tag)


def _text(element: minidom.Element, tag: str) -> str:
    return "".join(
        node.data
        for child in element.getElementsByTagName(tag)
        for node in child.childNodes
    )


def _parse_cell(
    cell: minidom.Element, shared_strings: list[str]
) -> tuple[int, int, str]:
    letters, digits = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
    col_idx = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )
    cell_type = cell.getAttribute("t")
    text = _text(cell, "v")
    if cell_type in ("inlineStr", "e"):
        text = _text(cell, "t")
    elif cell_type == "s":
        text = shared_strings[int(text)]
    elif cell_type == "b":
        text = {"0": "False", "1": "True"}[text]
    elif cell_type != "str" and text:
        text = str(int(Decimal(text))) if Decimal(text) % 1 == 0 else str(float(text))
    return int(digits), col_idx, text


def _read_tabs(content: bytes | None) -> Iterator[tuple[int, str | None, list | None]]:
    """Yield each sheet's index, name and cells. Cells are None for a corrupt sheet or file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheets = _elements(archive, "xl/workbook.xml", "sheet")
    except (zipfile.BadZipFile, KeyError):
        yield 0, None, None
        return
    member_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _text(item, "t")
            for item in _elements(archive, "xl/sharedStrings.xml", "si")
        ]
    for sheet_idx, sheet in enumerate(sheets, start=1):
        try:
            cell_elements = _elements(
                archive, member_paths[sheet.getAttribute("r:id")], "c"
            )
            cells = [_parse_cell(cell, shared_strings) for cell in cell_elements]
        except (ExpatError, KeyError):
            cells = None
        yield sheet_idx, sheet.getAttribute("name"), cells


def _fields(text: str | None) -> Iterator[tuple[int, str, str | None]]:
    reader = csv.reader(io.StringIO((text or "").removeprefix("\N{BOM}"), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    for record_no, record in enumerate(records, start=1):
        for name in set(header):
            yield record_no, name, dict(enumerate(record)).get(header.index(name))


class Database:
    """DuckDB views over the tables in ``data_dir``, plus tables of parsed workbook and CSV data."""

    def __init__(self, data_dir: str | Path) -> None:
        self.data_dir = str(data_dir)
        self._connection = duckdb.connect()
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        self._decode_workbooks()
        exports = self.rows("SELECT export_id, csv_text FROM overall_exports")
        fields = [
            (export_id, *field)
            for export_id, text in exports
            for field in _fields(text)
        ]
        self._register("decoded_records", _FIELD_SCHEMA, fields)

    def _decode_workbooks(self) -> None:
        sheets, cells = [], []
        for file_id, content in self.rows(
            "SELECT file_id, file_bytes FROM workbook_files"
        ):
            for *sheet, sheet_cells in _read_tabs(content):
                sheets.append((file_id, *sheet, sheet_cells is None))
                cells += [
                    (file_id, *sheet, *c)
                    for c in sheet_cells or ()
                    if c[2] not in _MISSING_MARKERS
                ]
        self._register(
            "decoded_sheets", {**_SHEET_SCHEMA, "damaged": pa.bool_()}, sheets
        )
        self._register("decoded_cells", _CELL_SCHEMA, cells)

    def _register(
        self, name: str, columns: dict[str, pa.DataType], rows: list[tuple]
    ) -> None:
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        self._connection.from_arrow(
            pa.Table.from_pylist(records, pa.schema(columns))
        ).create(name)

    def rows(self, sql: str) -> list[tuple]:
        """Execute a SQL statement and return all rows."""
        return self._connection.sql(sql).fetchall()

    def assert_matches(
        self, actual_df: DataFrame, query_name: str, **overrides: str
    ) -> int:
        """Assert ``actual_df`` matches the named SQL query's schema and rows; return the row count."""
        expected = self._connection.sql(build_statement(query_name, **overrides))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        expected_rows = expected.fetchall()
        assert_rows(actual_df, expected_rows)
        return len(expected_rows)
