"""Tests for loading settings from JSON and applying them during parsing."""

from __future__ import annotations

import pytest

from markledger.models.aliases import suggest_aliases, apply_alias_suggestions
from markledger.operators.tabular import student_rows, wide_attempts
from markledger.settings import DEFAULTS, Settings
from tests.support.builders import grid, landed
from tests.support.compare import assert_rows


def test_missing_null_and_unknown_keys_keep_defaults():
    assert Settings.from_json('{"current_semester": null, "colour": "red"}') == DEFAULTS


@pytest.mark.parametrize(
    "text",
    ["[]", '{"arrear_sheet_keywords": "arrear"}', '{"current_semester": "5"}', "{"],
)
def test_malformed_config_raises_value_error(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)


def test_parsing_uses_configured_patterns_keywords_and_grades(spark):
    settings = Settings.from_json(r"""{
            "register_header_regex": "^roll",
            "register_value_regex": "\\d\\d[A-Z]+\\d+",
            "subject_header_regex": "(\\w+) / (\\d)",
            "cgpa_header_regex": "^c\\.g",
            "no_of_subjects_reappear_aliases": [],
            "arrear_sheet_keywords": ["RETAKE"],
            "pass_grades": ["d"]
        }""")
    sheet = grid("ROLL,art1 / 2 credits,C.G.P.A\n21CS1,D,7.1\n21cs2,D,7.2\n21CS3,A,7.3")
    attempts_df = wide_attempts(
        student_rows(landed(spark, {"Retake": sheet}), settings), settings
    )
    assert_rows(
        attempts_df.select(
            "register_no", "subject_code", "credit", "result", "cgpa", "is_arrear"
        ),
        [("21CS1", "ART1", 2.0, "Pass", "7.1", "Y")],
    )


def test_applied_alias_suggestions_extend_existing_header_patterns(spark):
    rows = "\n100001,A\n100002,A"
    grids = {
        "Sem 1": grid("Reg No,CS101 (4)" + rows),
        "Sem 2": grid("Hall Ticket,MA201 [3]" + rows),
    }
    sheets = landed(spark, grids)
    settings = apply_alias_suggestions(DEFAULTS, suggest_aliases(sheets).collect())
    attempts_df = wide_attempts(student_rows(sheets, settings), settings)
    assert_rows(
        attempts_df.select("subject_code", "credit"),
        [("CS101", 4.0), ("MA201", 3.0)] * 2,
    )
