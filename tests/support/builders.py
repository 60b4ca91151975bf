"""Builders for small in-memory test inputs. All students, marks and files are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markledger.operators.feed import entries_to_attempts
from markledger.sources.sheets import LandedSheets
from markledger.sources.tables import SCHEMAS

# A sheet is a list of rows of cell texts, or the raw XML inside <sheetData>.
Grid = Sequence[Sequence[str | None]]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=timezone.utc)


_DEFAULTS = {
    "cohort_id": 1,
    "register_no": "100001",
    "is_arrear": "N",
    "kind": "results",
    "file_path": "marks.xlsx",
    "sheet_idx": 1,
    **dict.fromkeys(
        ("received_at", "uploaded_at", "landed_at", "saved_at"), utc(2024, 6, 1)
    ),
}


def _make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, with sequential IDs from 1 and defaults for non-nullable columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    defaults = {} if table == "cohorts" else _DEFAULTS
    records = [
        {schema.names[0]: n, **defaults, **row} for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Build a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_make_arrow_table(table, rows))


def append(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically append a Parquet file to a table, so streams never read a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def store(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def mark(
    register_no: str,
    semester: int | None,
    code: str | None,
    grade: str | None,
    **overrides,
):
    """Build a marks feed entry."""
    entry = {
        "register_no": register_no,
        "semester": semester,
        "subject_code": code,
        "grade": grade,
    }
    return {**entry, "credit": 3.0, **overrides}


def attempts(spark: SparkSession, entries: Iterable[Mapping]) -> DataFrame:
    """Convert marks feed entries to a DataFrame of attempts."""
    return entries_to_attempts(make_df(spark, "mark_entries", entries))


def grid(text: str) -> Grid:
    """Parse comma-separated lines into a grid, treating empty fields as missing cells."""
    lines = text.strip().splitlines()
    return [[cell or None for cell in line.strip().split(",")] for line in lines]


def make_sheet_tables(sheets: Iterable[Mapping]) -> dict[str, list[dict]]:
    """Build ``result_sheets`` and ``sheet_cells`` rows. Each sheet must have a ``grid`` key."""
    result_sheets = [
        {"sheet_id": n, **sheet} for n, sheet in enumerate(sheets, start=1)
    ]
    cells = [
        {**sheet, "row_idx": row_idx, "col_idx": col_idx, "cell_text": text}
        for sheet in result_sheets
        for row_idx, row in enumerate(sheet["grid"], start=1)
        for col_idx, text in enumerate(row, start=1)
    ]
    return {"result_sheets": result_sheets, "sheet_cells": cells}


def landed(spark: SparkSession, sheets: Mapping[str, Grid]) -> LandedSheets:
    """Build ``LandedSheets`` for one cohort from named grids, with sheet IDs starting at 1."""
    tables = make_sheet_tables(
        {"sheet_name": name, "grid": rows} for name, rows in sheets.items()
    )
    return LandedSheets.from_tables(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )


def _build_sheet_xml(rows: Grid) -> str:
    def build_cell_xml(address: str, text: str) -> str:
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        f'<row r="{n}">'
        + "".join(
            build_cell_xml(f"{ascii_uppercase[i]}{n}", text)
            for i, text in enumerate(row)
            if text
        )
        + "</row>"
        for n, row in enumerate(rows, start=1)
    )


def workbook(
    sheets: Mapping[str, Grid | str | None], shared: Sequence[str] = ()
) -> bytes:
    """Build an xlsx file. Sheet parts are numbered in reverse tab order; None omits the part."""
    members = {
        name: f"worksheets/sheet{len(sheets) - n}.xml" for n, name in enumerate(sheets)
    }
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [("worksheet", member) for member in members.values()]
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{member}"/>'
        for n, (kind, member) in enumerate(
            [*targets, ("sharedStrings", "/xl/sharedStrings.xml")]
        )
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{tabs}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(shared)}</sst>',
    }
    for name, rows in sheets.items():
        if rows is not None:
            data = f"<sheetData>{rows if isinstance(rows, str) else _build_sheet_xml(rows)}</sheetData>"
            parts[members[name]] = f'<worksheet xmlns="{_MAIN_NS}">{data}</worksheet>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in parts.items():
            archive.writestr(f"xl/{member}", text)
    return content.getvalue()


def make_upload(
    kind: str, content: bytes | None, cohort_id: int = 1, name: str = "a"
) -> dict:
    """Build a ``workbook_files`` row. Uploads with the same cohort, kind and name share a path."""
    path = f"{cohort_id}/{kind}-{name}.xlsx"
    return {
        "kind": kind,
        "cohort_id": cohort_id,
        "file_path": path,
        "file_bytes": content,
    }
