"""Queries that parse landed sheets into exam attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import STUDENT_KEY
from markledger.operators import layouts, status, tabular, vertical
from markledger.operators.cohorts import with_current_semester
from markledger.operators.master import build_master
from markledger.queries.inputs import (
    load_example_settings,
    read_biodata,
    read_catalog,
    read_cohorts,
    read_sheets,
    read_vertical_sheets,
)
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import aggregate_sheet_headers
from markledger.sources.tables import read_table
from markledger.storage import land

_WIDE_ATTEMPT_COLUMNS = (
    "sheet_id",
    "row_idx",
    "col_idx",
    *STUDENT_KEY,
    "semester",
    "subject_code",
    "credit",
    "grade",
    "result",
)
_ROW_SUMMARY_COLUMNS = ("gpa", "cgpa", "no_of_subjects_reappear")


def classify_sheets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each sheet's layout and parse the semester and arrear flag from its name."""
    classified = layouts.classify_layouts(read_sheets(spark, data_dir), settings)
    return layouts.with_sheet_name_metadata(classified, settings).select(
        "sheet_id",
        "cohort_id",
        "layout",
        "id_col",
        "valid_rows",
        "semester",
        "is_arrear",
    )


def resolve_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the id, result, GPA, CGPA and reappear-count columns of sheets with an id header."""
    roles = layouts.with_roles(
        aggregate_sheet_headers(read_table(spark, data_dir, "sheet_cells")), settings
    )
    return roles.where(F.col("id_col").isNotNull()).select(
        "sheet_id", *layouts.ROLE_COLUMNS
    )


def resolve_columns_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the id and result columns used by the status report.

    The result column falls back to the id column when no result header is found.
    """
    roles = status.with_status_columns(
        aggregate_sheet_headers(read_table(spark, data_dir, "sheet_cells"))
    )
    return roles.where(F.col("id_col").isNotNull()).select(
        "sheet_id", "id_col", "result_col"
    )


def detect_subject_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find columns with a ``CODE (credit)`` header and parse the subject code and credit."""
    headers = aggregate_sheet_headers(read_table(spark, data_dir, "sheet_cells"))
    return layouts.list_subject_columns(headers, settings)


def sheet_student_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the student rows of tabular sheets with canonical column names."""
    return tabular.student_rows(read_sheets(spark, data_dir), settings).select(
        "sheet_id",
        "row_idx",
        "cohort_id",
        "layout",
        "register_no",
        "semester",
        "is_arrear",
        "result",
        *_ROW_SUMMARY_COLUMNS,
    )


def unpivot_wide_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot wide sheets to one row per student and attempted subject, passed or failed."""
    student_rows = tabular.student_rows(read_sheets(spark, data_dir), settings)
    return tabular.wide_attempts(student_rows, settings).select(
        *_WIDE_ATTEMPT_COLUMNS, *_ROW_SUMMARY_COLUMNS, "is_arrear"
    )


def wide_attempts_custom_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sheets using the settings for roll numbers and ``CODE [credit]`` headers."""
    settings = load_example_settings("roll_number_colleges.json")
    return unpivot_wide_attempts(spark, data_dir, settings).drop(*_ROW_SUMMARY_COLUMNS)


def result_from_grade(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a result for each non-blank grade; unknown grades fall back to the row's result."""
    student_rows = tabular.student_rows(read_sheets(spark, data_dir), settings)
    return tabular.results_with_fallback(student_rows, settings)


def vertical_row_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each single-student sheet row as an attempt, a header or an error with a message."""
    validated = vertical.validate_rows(read_vertical_sheets(spark, data_dir), settings)
    return validated.select("sheet_id", "row_idx", "verdict", "issue")


def _load_vertical_attempts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    cohorts = read_cohorts(spark, data_dir)
    sheets = read_vertical_sheets(spark, data_dir).transform(
        lambda df: with_current_semester(df, cohorts, settings)
    )
    return vertical.vertical_attempts(sheets, read_catalog(spark, data_dir), settings)


def parse_vertical_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse single-student sheets into attempts with identity, grade points and catalog credits."""
    return _load_vertical_attempts(spark, data_dir, settings).select(
        "sheet_id",
        "row_idx",
        *STUDENT_KEY,
        "student_name",
        "semester",
        "subject_code",
        "subject_name",
        "credit",
        "catalog_semester",
        "grade",
        "grade_point",
        "result",
        "is_arrear",
    )


def semester_gpa(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the current semester's credit-weighted GPA for each single-student sheet."""
    return vertical.sheet_gpa(
        _load_vertical_attempts(spark, data_dir, settings), settings
    )


def build_master_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine all sheets into one long-format table with credits, GPA, demographics and flags."""
    # Both lookup tables are joined several times, so clean and materialise them once.
    catalog, biodata = run_concurrently(
        spark,
        [
            lambda: land(read_catalog(spark, data_dir), "lookup"),
            lambda: land(read_biodata(spark, data_dir), "lookup"),
        ],
    )
    sheets = read_sheets(spark, data_dir)
    cohorts = read_cohorts(spark, data_dir)
    return build_master(sheets, catalog, biodata, cohorts, settings)


def load_declared_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sheet row's declared result using the status report's stricter header rules."""
    return status.extract_declared_results(read_sheets(spark, data_dir))
