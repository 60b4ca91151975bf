"""Grade normalisation and pass/fail rules.

There are two pass rules, which differ intentionally. Wide sheets and the marks feed use the list
of passing grades, which includes S and P. Single-student sheets use grade points, where S and P
score zero.

Nearly all grades are already clean, so each rule looks up the raw value first and normalises it
only if there is no match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import (
    ColumnOrName,
    is_one_of,
    normalize_token,
    remove_whitespace,
    translate,
    string_array_literal,
)
from markledger.settings import DEFAULTS, Settings

PASS = "Pass"
FAIL = "Fail"

# Values in a sheet's result column that indicate a pass or a fail.
PASS_WORDS = ("PASS", "P", "PASSED")
FAIL_WORDS = ("FAIL", "F", "FAILED")


def normalize_grade(grade: ColumnOrName) -> Column:
    """Upper-case and remove all whitespace, so that ``a +`` becomes ``A+``."""
    return F.upper(remove_whitespace(grade))


def grade_points(grade: ColumnOrName, settings: Settings = DEFAULTS) -> Column:
    """Return the points for a grade, or 0 if it is null or not on the grading scale."""
    scale = {name.upper(): points for name, points in settings.grade_points.items()}
    return F.coalesce(
        translate(grade, scale), translate(normalize_grade(grade), scale), F.lit(0)
    )


def is_passing_grade(grade: Column, settings: Settings = DEFAULTS) -> Column:
    """Return whether the grade is in the list of passing grades (false for null)."""
    is_exact_match = F.array_contains(string_array_literal(settings.pass_grades), grade)
    return F.coalesce(
        is_exact_match | is_one_of(grade, settings.pass_grades), F.lit(False)
    )


def result_from_grade(grade: ColumnOrName, settings: Settings = DEFAULTS) -> Column:
    """Return ``Pass`` or ``Fail`` for a known grade, otherwise null."""
    result_map = {name.upper(): PASS for name in settings.pass_grades}
    for name in settings.fail_grades:
        result_map.setdefault(name.upper(), FAIL)
    return F.coalesce(
        translate(grade, result_map), translate(normalize_token(grade), result_map)
    )


def result_from_words(stated: ColumnOrName) -> Column:
    """Normalise a result cell to ``Pass`` or ``Fail``, leaving unrecognised values unchanged."""
    result_map = dict.fromkeys(PASS_WORDS, PASS) | dict.fromkeys(FAIL_WORDS, FAIL)
    return F.coalesce(translate(normalize_token(stated), result_map), stated)


def result_from_points(points: Column, settings: Settings = DEFAULTS) -> Column:
    """Return ``Pass`` if the points meet the pass threshold, otherwise ``Fail``."""
    return F.when(points >= settings.pass_points, PASS).otherwise(FAIL)
