"""Tests for decoding workbooks and CSV files. Malformed inputs are corrupted deliberately."""

from __future__ import annotations

from random import Random

import pytest
from markledger.sources import xlsx
from markledger.sources.files import read_export_files, read_upload_files
from markledger.sources.workbooks import (
    decode_workbooks,
    build_sheet_inventory,
    extract_workbook_cells,
)
from tests.support.builders import make_df, grid, store, make_upload, workbook
from tests.support.compare import assert_rows

SHARED_STRINGS = [
    '<si><t xml:space="preserve"> 007\n</t></si>',
    "<si><r><t>CS101 </t></r><r><rPr><b/></rPr><t>(4)</t></r><rPh><t>hint</t></rPh></si>",
]
CELL_XML_CASES = {
    '<c t="s"><v>0</v></c>': " 007\n",
    '<c t="s"><v>1</v></c>': "CS101 (4)",
    '<c t="inlineStr"><is><r><t>A</t></r><r><t>&amp;B</t></r></is></c>': "A&B",
    '<c t="str"><f>UPPER("pass")</f><v>PASS</v></c>': "PASS",
    "<c><f>1+4</f><v>5.0</v></c>": "5",
    "<c><v>7.5700000000000003</v></c>": "7.57",
    "<c><v>3.12345678901E11</v></c>": "312345678901",
    "<c><v>12345678901234567891</v></c>": "12345678901234567891",
    '<c t="b"><v>0</v></c>': "False",
    '<c t="e"><v>#REF!</v></c>': None,
    '<c t="str"><v>N/A</v></c>': None,
    '<c t="str"><v>N/A </v></c>': "N/A ",
    "<c><f>1+4</f></c>": None,
    "<c/>": None,
}
HEADER = "register_no,gender,cgpa,all_clear"


def read_first_sheet_rows(content: bytes) -> list:
    book = xlsx.Workbook(content)
    return list(book.rows(book.tabs[0][1]))


def decode(spark, *contents):
    uploads = (make_upload("results", content) for content in contents)
    return decode_workbooks(make_df(spark, "workbook_files", uploads))


def exports(spark, *csv_texts):
    return make_df(spark, "overall_exports", ({"csv_text": text} for text in csv_texts))


@pytest.mark.parametrize(("stored", "text"), CELL_XML_CASES.items())
def test_decodes_cell_xml_to_text(stored, text):
    rows = read_first_sheet_rows(
        workbook({"S": f"<row>{stored}</row>"}, SHARED_STRINGS)
    )
    assert rows == ([(1, {1: text})] if text else [])


def test_sparse_cells_keep_row_and_column_indices():
    rows_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row>'
    rows_xml += '<row><c r="XFD4"><v>3</v></c></row>'
    assert read_first_sheet_rows(workbook({"S": rows_xml})) == [
        (3, {28: "1", 29: "2"}),
        (4, {16384: "3"}),
    ]


def test_corruption_is_isolated_to_affected_file_or_sheet(spark):
    mixed_bytes = workbook(
        {
            "Cut": "<row><c><v>1</v></c></row><row><c>",
            "Good": grid("a,,b\n\nc"),
            "Lost": None,
            "Blank": [],
            "Bad string": '<row><c t="s"><v>9</v></c></row>',
        }
    )
    inventory_df = build_sheet_inventory(
        decode(spark, mixed_bytes, None, b"", b"not a workbook", mixed_bytes[:-40])
    )
    assert_rows(
        inventory_df.select(
            "file_id", "sheet_idx", "status", "cell_count", "last_row", "last_col"
        ),
        [
            *(
                (1, sheet_idx, "unreadable_sheet", 0, None, None)
                for sheet_idx in (1, 3, 5)
            ),
            (1, 2, "ok", 3, 3, 3),
            (1, 4, "blank", 0, None, None),
            *(
                (file_id, 0, "unreadable_file", 0, None, None)
                for file_id in (2, 3, 4, 5)
            ),
        ],
    )


def test_single_byte_corruption_does_not_fail_batch(spark):
    valid_bytes = workbook({"S": grid("a,b\n1,2")}, SHARED_STRINGS)
    corrupt_files = [
        valid_bytes[:offset]
        + bytes([valid_bytes[offset] ^ mask])
        + valid_bytes[offset + 1 :]
        for offset in range(len(valid_bytes))
        for mask in (0x01, 0x04, 0x06, 0x80, 0xFF)
    ]
    assert decode(spark, *corrupt_files).select("file_id").distinct().count() == len(
        corrupt_files
    )


def test_long_sheet_is_split_into_blocks_and_fully_rejected_if_tail_is_corrupt(spark):
    n_rows = 2 * xlsx.BLOCK_ROWS + 1
    padding = " " * 600
    rows_xml = "".join(
        f"<row>{padding}<c><v>{n}</v></c></row>" for n in range(1, n_rows + 1)
    )
    blocks_df = decode(
        spark, workbook({"Sound": rows_xml, "Damaged": rows_xml + "<row>"})
    )
    assert blocks_df.where("first_row[1] = '1' AND second_row[1] = '2'").count() == 3
    assert_rows(
        extract_workbook_cells(blocks_df),
        [(1, 1, "Sound", n, 1, str(n)) for n in range(1, n_rows + 1)],
    )


def test_file_readers_infer_cohort_id_from_partition_directory(spark, tmp_path):
    for name in (
        "cohort_id=8/b.xlsx",
        "cohort_id=7/centre/a.XLSX",
        "cohort_id=7/students.csv",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name[-6:])
    uploads_df = read_upload_files(
        spark, {"results": str(tmp_path), "catalog": f"{tmp_path}/none"}
    )
    assert_rows(
        uploads_df.select("file_id", "cohort_id", "kind", "file_bytes"),
        [(1, 7, "results", b"a.XLSX"), (2, 8, "results", b"b.xlsx")],
    )
    exports_df = read_export_files(spark, str(tmp_path))
    assert_rows(
        exports_df.select("export_id", "cohort_id", "csv_text"), [(1, 7, "ts.csv")]
    )


@pytest.mark.parametrize("padding", [0, 5 << 20])
def test_row_in_foreign_namespace_is_ignored_for_any_sheet_size(padding):
    valid_row = '<row r="1"><c r="A1"><v>7</v></c></row>'
    foreign_row = '<z:row xmlns:z="urn:z" r="1"/>'
    book = xlsx.Workbook(
        workbook({"S": valid_row + " " * padding + f"<extLst>{foreign_row}</extLst>"})
    )
    assert list(book.rows(book.tabs[0][1])) == [(1, {1: "7"})]
