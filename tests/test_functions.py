"""Edge-case tests for column functions."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from markledger.functions import demographics, grades, headers, numbers, registers, text
from markledger.functions.dates import utc_date, utc_month
from markledger.settings import Settings
from tests.support.builders import make_df, utc

CASES = {
    text.strip: {"\xa0 a\n b\t\u2003": "a\n b", "a": "a", " \n": "", None: None},
    text.strip_to_null: {" a b ": "a b", "\xa0": None, "": None, None: None},
    text.normalize_text: {" Reg.\xa0\n NO ": "reg. no", None: None},
    text.normalize_token: {" re  appear\t": "RE  APPEAR"},
    numbers.to_number: {
        " 7.50\xa0": 7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1e1": -10.0,
        "NaN": None,
        "7f": None,
        "4d": None,
        "7,5": None,
        "Infinity": None,
        "1e999": None,
        ".": None,
        "": None,
        None: None,
    },
    numbers.to_whole_number: {"5.0": 5, "5.9": 5, "-0.9": 0, "1e10": None, "IV": None},
    numbers.to_average: {"0": 0.0, "10": 10.0, "10.01": None, "-1": None},
    grades.normalize_grade: {" a\xa0+ ": "A+"},
    grades.grade_points: {
        "O": 10,
        "a +": 9,
        "A": 8,
        "b+": 7,
        "B": 6,
        "C": 5,
        "S": 0,
        None: 0,
    },
    grades.is_passing_grade: {
        "S": True,
        " passed\t": True,
        "A +": False,
        "U": False,
        None: False,
    },
    grades.result_from_grade: {
        "p": "Pass",
        " wh1": "Fail",
        "AB": "Fail",
        "A +": None,
        "-": None,
    },
    grades.result_from_words: {
        " Passed": "Pass",
        "f": "Fail",
        "absent ": "absent ",
        None: None,
    },
    registers.normalize_register: {
        " 0123.0\n": "0123",
        "1.0.0": "1.0",
        "21cs1": "21CS1",
    },
    registers.is_valid_register: {
        "012345": True,
        "12345": False,
        "123456.0": False,
        "": False,
    },
    registers.rejection_reason: {
        "012345": None,
        None: "blank",
        "N/a": "blank",
        "Semester total": "label",
        "REG NO": "label",
        "123456.0": "float_suffix",
        "123": "too_short",
        "123.0": "malformed",
    },
    demographics.normalize_gender: {
        " BOYS": "Male",
        "f": "Female",
        "x": "Unknown",
        None: "Unknown",
    },
    demographics.fuzzy_community: {
        "m.b.c": "MBC",
        "MBC/DNC": "BC",
        "SCA": "SCA",
        "SCA (X)": "SC",
        "Christian": "ST",
        "General": "GENERAL",
        "OBC / Others": "OBC",
        "other": "Others",
        ".": "Unknown",
        None: "Unknown",
    },
    demographics.strict_community: {
        "m.b.c": "MBC",
        "MBC/DNC": "MBC/DNC",
        "General": "OC",
        "others": "Others",
        "other": "OTHER",
        "a  b": "A  B",
        None: "Unknown",
    },
    headers.semester_from_name: {
        "Results SEMESTER\xa04": 4,
        "sem12": 12,
        "Even Sem 2025": 2025,
        "Sem-5": -1,
        "SEM_5": -1,
        "Sem V": -1,
        "Sem 5A": -1,
        "Sem 99999999999": -1,
    },
}


def evaluate(spark, function, values) -> list:
    cells_df = make_df(spark, "sheet_cells", ({"cell_text": value} for value in values))
    return [row[0] for row in cells_df.select(function(F.col("cell_text"))).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_edge_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


@settings(max_examples=15, deadline=None, database=None)
@given(strategies.lists(strategies.text("aB.é \t\r\n\xa0\u2028\u3000"), min_size=20))
def test_whitespace_handling_matches_python(spark, values):
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]
    assert evaluate(spark, text.normalize_text, values) == [
        " ".join(value.lower().split()) for value in values
    ]


def test_strip_handles_long_strings(spark):
    long_text = "a" + " " * 1_000_000 + "b"
    assert evaluate(spark, text.strip, [f" {long_text} "]) == [long_text]


def test_register_validation_rejects_labels_with_permissive_regex(spark):
    permissive_settings = Settings(register_value_regex=".+")
    values = ["21CS001", "n/a", "Semester total"]
    actual = evaluate(
        spark, lambda col: registers.is_valid_register(col, permissive_settings), values
    )
    assert actual == [True, False, False]


def test_percentage_rounding_matches_numpy_including_ties(spark):
    pairs_df = spark.range(400 * 400).selectExpr(
        "id % 400 AS part", "id div 400 + 1 AS whole"
    )
    table = pairs_df.withColumn("share", numbers.percentage("part", "whole")).toArrow()
    numerator, denominator, actual = (column.to_numpy() for column in table.columns)
    assert np.array_equal(actual, np.round(numerator / denominator * 100, 2))


def test_percentage_is_null_for_zero_total_and_averages_have_two_decimals(spark):
    result_df = spark.range(1).select(
        numbers.percentage(F.lit(0), F.lit(0)),
        numbers.format_average(F.lit(10.0)),
        numbers.format_average(F.lit(8.125)),
    )
    assert tuple(result_df.first()) == (None, "10.00", "8.12")


def test_date_and_month_use_utc(spark):
    timestamp = F.lit(utc(2024, 3, 1, 0, 30))
    day, month = (
        spark.range(1).select(utc_date(timestamp), utc_month(timestamp)).first()
    )
    assert day.isoformat() == month.isoformat() == "2024-03-01"
