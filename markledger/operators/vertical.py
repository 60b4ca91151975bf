"""Parse single-student sheets: id in row 1, name in row 2, then semester, code and grade rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.grades import (
    grade_points,
    normalize_grade,
    result_from_points,
)
from markledger.functions.headers import first_non_blank_header, build_header_row
from markledger.functions.numbers import format_average, to_whole_number
from markledger.functions.text import strip, to_yes_no_flag
from markledger.keys import STUDENT_KEY
from markledger.operators.averages import counts_toward_gpa
from markledger.operators.catalog import with_catalog
from markledger.operators.layouts import id_column
from markledger.relational import lookup, with_computed_columns
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import HeaderTransform, Sheets

ATTEMPT_VERDICT = "attempt"

# The last column read from the rows below the name row.
GRADE_COL = 3
_NAME_ROW = 2

# Issue log message template and its argument columns for each row validation error.
ROW_ISSUES = {
    "bad_semester": (
        "Unrecognised semester value '%s' at row %d",
        "semester_text",
        "row_idx",
    ),
    "missing_code": ("Missing subject code at row %d", "row_idx"),
    "missing_grade": (
        "Missing grade for subject %s at row %d",
        "subject_code",
        "row_idx",
    ),
}

_CELL_COLUMNS = ("semester_text", "code_text", "grade_text")


def _starts_with(col_name: str, prefix: str) -> Column:
    return F.lower(col_name).startswith(prefix)


def with_student_info(headers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``id_col``, the first row's ``register_no`` and the ``is_transcript`` flag."""
    first_row = {
        "id_col": id_column(settings),
        "register_no": first_non_blank_header("headers"),
    }
    is_transcript = F.expr(
        "read_error IS NULL AND id_col IS NULL AND register_no IS NOT NULL"
    )
    return with_computed_columns(headers, first_row).withColumn(
        "is_transcript", is_transcript
    )


def with_row_verdict(rows: DataFrame) -> DataFrame:
    """Classify rows as in :func:`validate_rows`. Blank rows and the name row get a null verdict."""
    text_cols = {
        name: F.coalesce(strip(F.col("cells")[col_idx]), F.lit(""))
        for col_idx, name in enumerate(_CELL_COLUMNS, start=1)
    }
    verdict = (
        F.when((F.col("row_idx") == _NAME_ROW) | (F.concat(*_CELL_COLUMNS) == ""), None)
        .when(_starts_with("semester_text", "sem"), "header")
        .when(F.col("semester").isNull(), "bad_semester")
        .when(F.col("code_text") == "", "missing_code")
        .when(
            _starts_with("code_text", "sub") & _starts_with("grade_text", "grade"),
            "header",
        )
        .when(F.col("grade_text") == "", "missing_grade")
        .otherwise(ATTEMPT_VERDICT)
    )
    issues = (
        F.when(F.col("verdict") == error_code, F.format_string(*format_args))
        for error_code, format_args in ROW_ISSUES.items()
    )
    # Compute the semester first, so a filter on it drops rows before the other columns are derived.
    rows = with_computed_columns(rows, {"semester": to_whole_number(F.col("cells")[1])})
    return (
        with_computed_columns(
            with_computed_columns(rows, text_cols), {"verdict": verdict}
        )
        .withColumns(
            {
                "subject_code": F.upper("code_text"),
                "grade": normalize_grade("grade_text"),
            }
        )
        .withColumn("issue", F.coalesce(*issues))
    )


def validate_rows(sheets: Sheets, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each non-blank row from row 3 onward as an attempt, a repeated header or an error.

    Rows include their sheet's ``register_no`` and ``student_name``, their own ``semester``,
    ``subject_code`` and ``grade``, and for errors the ``issue`` to log. A blank semester is also
    an error: it is never forward-filled from the previous row.
    """

    def select_transcripts(headers: DataFrame) -> DataFrame:
        transcripts = with_student_info(headers, settings).where("is_transcript")
        return transcripts.withColumn(
            "student_name", first_non_blank_header(build_header_row("second_row"))
        )

    return with_row_verdict(sheets.transform(select_transcripts).rows()).where(
        "verdict IS NOT NULL"
    )


def attempt_rows(sheets: Sheets, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows classified as attempts, without grade points or results."""
    return validate_rows(sheets, settings).where(F.col("verdict") == ATTEMPT_VERDICT)


def vertical_attempts(
    sheets: Sheets, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the attempts enriched with grade points, results and catalog data.

    The sheets must have a ``current_semester`` column. Every attempt from an earlier semester
    counts as an arrear, even if it was passed the first time.
    """
    return (
        with_catalog(attempt_rows(sheets, settings), catalog)
        .withColumn("grade_point", grade_points("grade", settings))
        .withColumn("result", result_from_points(F.col("grade_point"), settings))
        .withColumn(
            "is_arrear", to_yes_no_flag(F.col("semester") < F.col("current_semester"))
        )
    )


def sheet_gpa(
    attempts: DataFrame, settings: Settings = DEFAULTS, header_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each sheet's current-semester credits and credit-weighted GPA, as a string.

    Failed subjects are excluded from both sums, as are subjects that the catalog assigns to
    another semester. The GPA is null if no credits qualify.
    """
    current_semester = F.col("current_semester")
    is_eligible = (
        (F.col("semester") == current_semester)
        & (F.coalesce("catalog_semester", current_semester) == current_semester)
        & counts_toward_gpa(settings)
    )
    credit = F.when(is_eligible, F.col("credit")).otherwise(0.0)
    gpa = format_average(
        F.try_divide(F.sum(credit * F.col("grade_point")), F.sum(credit))
    )
    return attempts.groupBy("sheet_id", *STUDENT_KEY, *header_cols).agg(
        F.sum(credit).alias("credits"), gpa.alias("gpa")
    )


def with_sheet_gpa(
    attempts: DataFrame,
    settings: Settings = DEFAULTS,
    header_cols: Sequence[str] = (),
    enrich_sheets: HeaderTransform = lambda sheets: sheets,
) -> DataFrame:
    """Add the sheet's GPA to each of its current-semester attempts, including failed ones.

    This uses a join rather than a window, because a long table under a title banner is also
    parsed as a single-student sheet and would skew the window. The same join adds any columns
    from ``enrich_sheets``, which receives one row per sheet with the student key and
    ``header_cols``.
    """
    is_current = F.col("semester") == F.col("current_semester")
    gpas = enrich_sheets(sheet_gpa(attempts, settings, header_cols)).drop(
        *STUDENT_KEY, *header_cols, "credits"
    )
    return lookup(attempts, gpas, ["sheet_id"]).withColumn(
        "gpa", F.when(is_current, F.col("gpa"))
    )
