"""Parse sheets with a header row and one row per student, with or without subject columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.grades import (
    normalize_grade,
    result_from_grade,
    result_from_words,
)
from markledger.functions.registers import is_valid_register, rejection_reason
from markledger.functions.text import is_one_of, normalize_text, strip
from markledger.keys import COHORT_KEY
from markledger.operators.layouts import (
    tabular_layout,
    with_sheet_name_metadata,
    with_roles,
)
from markledger.relational import with_computed_columns
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import Sheets

PLACEHOLDER_COL = 0

_VALUE_COLUMNS = {
    "raw_id": "id_col",
    "result": "result_col",
    "gpa": "gpa_col",
    "cgpa": "cgpa_col",
    "no_of_subjects_reappear": "reappear_col",
}


def _body_rows(sheets: Sheets, settings: Settings) -> DataFrame:
    """Return the data rows of readable sheets with an id column, using canonical column names."""

    def select_tabular_sheets(headers: DataFrame) -> DataFrame:
        readable = with_sheet_name_metadata(
            headers.where(F.col("read_error").isNull()), settings
        )
        tabular = with_roles(readable, settings).where(F.col("id_col").isNotNull())
        return tabular.withColumn("layout", tabular_layout())

    values = {
        name: F.try_element_at("cells", column)
        for name, column in _VALUE_COLUMNS.items()
    }
    rows = sheets.transform(select_tabular_sheets).rows()
    return with_computed_columns(
        rows, {"register_no": strip(values["raw_id"])}
    ).withColumns(values)


def student_rows(sheets: Sheets, settings: Settings = DEFAULTS) -> DataFrame:
    """The rows with a valid register number. Their other values are passed on as typed."""
    return _body_rows(sheets, settings).where(
        is_valid_register(F.col("register_no"), settings)
    )


def rejected_rows(
    sheets: Sheets, settings: Settings = DEFAULTS, header_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that :func:`student_rows` drops, with the reason and all their cells."""
    reason = rejection_reason(F.col("register_no"), settings).alias("reason")
    return (
        _body_rows(sheets, settings)
        .select(
            "sheet_id", "row_idx", *COHORT_KEY, "raw_id", reason, "cells", *header_cols
        )
        .where(F.col("reason").isNotNull())
    )


def _unpivot_grades(rows: DataFrame, settings: Settings) -> DataFrame:
    """Unpivot student rows over their subject columns, preserving rows that have none."""
    cells = rows.select("*", F.inline_outer("subjects"))
    raw_grade = F.try_element_at("cells", "col_idx")
    graded = with_computed_columns(
        cells, {"grade_result": result_from_grade(raw_grade, settings)}
    )
    return graded.withColumn("grade", strip(raw_grade))


def attempts_and_placeholders(
    rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot student rows into one row per recognized grade.

    For sheets without subject columns, each student row yields one placeholder instead, which has
    a null subject and keeps the row-level result.
    """
    return (
        _unpivot_grades(rows, settings)
        .where(F.col("col_idx").isNull() | F.col("grade_result").isNotNull())
        .withColumn("result", F.coalesce("grade_result", "result"))
        .fillna(PLACEHOLDER_COL, ["col_idx"])
    )


def wide_attempts(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Unpivot student rows into one row per recognized grade, with its pass or fail result."""
    return attempts_and_placeholders(rows, settings).where(
        F.col("subject_code").isNotNull()
    )


def _non_blank_grade_cells(rows: DataFrame, settings: Settings) -> DataFrame:
    return _unpivot_grades(rows, settings).where(
        ~is_one_of("grade", settings.blank_markers)
    )


def results_with_fallback(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a result per non-blank grade cell, using the row's result for unrecognized grades."""
    return _non_blank_grade_cells(rows, settings).select(
        "sheet_id",
        "row_idx",
        "col_idx",
        "register_no",
        "subject_code",
        "grade",
        F.coalesce("grade_result", result_from_words("result")).alias("result"),
        F.col("grade_result").isNull().alias("used_fallback"),
    )


def dropped_grades(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count, per cohort, the grade cell values that are neither a grade nor a blank marker.

    A value is ``repairable`` if removing its spaces leaves a recognized grade.
    """
    return (
        _non_blank_grade_cells(rows, settings)
        .where(F.col("grade_result").isNull())
        .groupBy(*COHORT_KEY, normalize_text("grade").alias("token"))
        .agg(F.count("*").alias("cells"), F.count_distinct("sheet_id").alias("sheets"))
        .withColumn(
            "repairable",
            result_from_grade(normalize_grade("token"), settings).isNotNull(),
        )
    )
