"""Tests for sheet routing, parsing and validation rules."""

from __future__ import annotations

from markledger.operators import layouts, tabular, vertical
from markledger.operators.catalog import clean_catalog, suggest_codes
from markledger.operators.cohorts import with_current_semester
from markledger.operators.status import extract_declared_results
from markledger.sources.sheets import LandedSheets
from tests.support.builders import make_df, grid, landed
from tests.support.compare import assert_rows


def make_catalog(spark, *entries):
    columns = ("subject_code", "credit", "semester")
    rows = (dict(zip(columns, entry, strict=False)) for entry in entries)
    return clean_catalog(make_df(spark, "subject_catalog", rows))


def vertical_attempts(spark, grids, catalog_df):
    cohorts_df = make_df(spark, "cohorts")
    sheets = landed(spark, grids).transform(
        lambda df: with_current_semester(df, cohorts_df)
    )
    return vertical.vertical_attempts(sheets, catalog_df)


def test_cgpa_column_is_not_detected_as_gpa(spark):
    sheets = landed(spark, {"a": grid("Reg No,CGPA,SGPA"), "b": grid("Reg No,CGPA")})
    roles_df = layouts.with_roles(sheets.heads).select(
        "sheet_name", "gpa_col", "cgpa_col"
    )
    assert_rows(roles_df, [("a", 3, 2), ("b", None, 2)])


def test_alias_order_takes_precedence_over_column_order(spark):
    sheets = landed(spark, {"a": grid("Reg No,No of arrears,Subjects Reappear")})
    assert layouts.with_roles(sheets.heads).first().reappear_col == 3


def test_subject_headers_are_deduplicated_only_on_exact_match(spark):
    sheets = landed(
        spark, {"a": grid("CS101 (4),CS101 (4),cs101(4),MA1011 (1.5.0),CS101")}
    )
    assert_rows(
        layouts.list_subject_columns(sheets.heads),
        [(1, 1, "CS101", 4.0), (1, 3, "CS101", 4.0), (1, 4, "MA1011", None)],
    )


def test_wide_and_vertical_layouts_classify_grades_differently(spark):
    wide_sheet = grid(
        "Reg No,AA101 (1),BB101 (1),CC101 (1),DD101 (1)\n100001,S,A +,-,AB"
    )
    vertical_sheet = grid("100001\nName\n8,AA101,S\n8,BB101,A +\n8,CC101,-\n8,DD101,AB")
    wide_df = tabular.wide_attempts(
        tabular.student_rows(landed(spark, {"a": wide_sheet}))
    )
    vertical_df = vertical_attempts(spark, {"a": vertical_sheet}, make_catalog(spark))
    assert dict(wide_df.select("grade", "result").collect()) == {
        "S": "Pass",
        "AB": "Fail",
    }
    assert dict(vertical_df.select("grade", "result").collect()) == {
        "S": "Fail",
        "A+": "Pass",
        "-": "Fail",
        "AB": "Fail",
    }


def test_wide_sheet_with_title_row_is_parsed_as_vertical(spark):
    sheet = grid("Statement of grades\nS.No,Register Number,CS101 (4)\n1,100001,A")
    attempts_df = vertical_attempts(spark, {"Sem 1": sheet}, make_catalog(spark))
    assert_rows(
        attempts_df.select("register_no", "subject_code"),
        [("Statement of grades", "100001")],
    )


def test_gpa_counts_only_credited_passes_in_current_semester(spark):
    entries = [
        ("A1", "4", "8"),
        ("A2", "2"),
        ("FAILED", "4", "8"),
        ("MOVED", "4", "7"),
        ("NIL", "0"),
    ]
    catalog_df = make_catalog(spark, *entries)
    mixed_sheet = grid(
        "1\nName\n8,A1,O\n8,A2,C\n8,FAILED,U\n8,MOVED,C\n8,NIL,C\n8,NEW,C\n7,A1,C"
    )
    attempts_df = vertical_attempts(
        spark, {"a": mixed_sheet, "b": grid("1\nName\n8,A1,U")}, catalog_df
    )
    assert_rows(
        vertical.sheet_gpa(attempts_df),
        [(1, 1, "1", 6.0, "8.33"), (2, 1, "1", 0.0, None)],
    )


def test_missing_result_header_falls_back_to_id_column(spark):
    grids = {
        "exact": grid(
            "Register number of candidate,Register Number,result\n1,2.0,pass\n3,x,PASS"
        ),
        "no result": grid("Register Number,Final result\n7.0,PASS"),
        "short header": grid("Reg No,Result\n100001,PASS"),
    }
    declared_df = extract_declared_results(landed(spark, grids))
    assert_rows(
        declared_df.select("register_no", "raw_result"), [("2", "PASS"), ("7", "7.0")]
    )


def test_multi_block_dataframe_parses_as_one_sheet(spark):
    wide_df = spark.range(2, 10_002).selectExpr(
        "id AS row_idx",
        "id + 100000 AS `Reg. No`",
        "if(id % 2 = 0, 'A', 'U') AS `CS101 (1.5)`",
    )
    sheet = LandedSheets.from_frame(wide_df, 9, "Sem 2")
    attempts_df = tabular.wide_attempts(tabular.student_rows(sheet))
    assert_rows(
        attempts_df.groupBy("cohort_id", "semester", "credit", "result").count(),
        [(9, 2, 1.5, "Pass", 5000), (9, 2, 1.5, "Fail", 5000)],
    )


def test_code_suggestions_use_character_edit_distance_for_any_length(spark):
    catalog_codes = ["CS101", "CS102", "AB", "L" * 24, "M" * 27, "N" * 5000]
    expected = {
        "CS10": ("CS101", 1, 2),
        "ÇŠ102": ("CS102", 2, 1),
        "C S1 01": ("CS101", 2, 1),
        "X": ("AB", 2, 1),
        "L" * 26: ("L" * 24, 2, 1),
        "M" * 25: ("M" * 27, 2, 1),
        "M" * 24: (None, None, 0),
        "N" * 4999 + "X": ("N" * 5000, 1, 1),
        "SC210": (None, None, 0),
    }
    unknown_df = make_df(
        spark, "subject_catalog", ({"subject_code": code} for code in expected)
    )
    suggestions_df = suggest_codes(
        unknown_df, make_catalog(spark, *((code,) for code in catalog_codes))
    )
    assert {row[0]: row[1:] for row in suggestions_df.collect()} == expected
