"""Classify result sheet layouts and resolve column roles from their headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.headers import (
    arrear_flag_from_name,
    find_column,
    semester_from_name,
    parse_subject_columns,
)
from markledger.functions.registers import is_valid_register
from markledger.functions.text import strip
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import LandedSheets
from markledger.storage import fits_broadcast, land

UNREADABLE = "unreadable"
EMPTY = "empty"
VERTICAL = "vertical"
REJECTED = "rejected"
SUMMARY_ONLY = "summary_only"
WIDE = "wide"

ROLE_COLUMNS = ("id_col", "result_col", "gpa_col", "cgpa_col", "reappear_col")


def id_column(settings: Settings = DEFAULTS) -> Column:
    """Return the index of the register number column, or null for a vertical sheet."""
    return find_column("headers", pattern=settings.register_header_regex)


def with_table_shape(
    sheet_headers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``id_col`` and ``subjects``, the array of the sheet's subject columns."""
    subjects = parse_subject_columns(F.col("headers"), settings.subject_header_regex)
    return sheet_headers.withColumns(
        {"id_col": id_column(settings), "subjects": subjects}
    )


def with_roles(sheet_headers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``subjects`` and the column indexes named in ``ROLE_COLUMNS``, null where absent."""
    # "CGPA" contains "GPA", so exclude the CGPA column when searching for the GPA column.
    non_cgpa_headers = F.filter(
        "headers", lambda header: ~header["col_idx"].eqNullSafe(F.col("cgpa_col"))
    )
    roles = {
        "result_col": find_column(
            "headers", settings.result_headers, settings.result_header_regex
        ),
        "cgpa_col": find_column(
            "headers", settings.cgpa_headers, settings.cgpa_header_regex
        ),
        "reappear_col": find_column(
            "headers", settings.no_of_subjects_reappear_aliases
        ),
    }
    gpa_col = find_column(
        non_cgpa_headers, settings.gpa_headers, settings.gpa_header_regex
    )
    return (
        with_table_shape(sheet_headers, settings)
        .withColumns(roles)
        .withColumn("gpa_col", gpa_col)
    )


def with_sheet_name_metadata(
    sheet_headers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``semester`` and ``is_arrear``, parsed from the sheet name."""
    is_arrear = arrear_flag_from_name("sheet_name", settings.arrear_sheet_keywords)
    return sheet_headers.withColumns(
        {"semester": semester_from_name("sheet_name"), "is_arrear": is_arrear}
    )


def tabular_layout() -> Column:
    """Classify a sheet that has valid student rows as wide or summary-only."""
    return F.when(F.size("subjects") > 0, WIDE).otherwise(SUMMARY_ONLY)


def sheet_layout(has_body: Column, default_layout: Column) -> Column:
    """Classify a sheet's layout from its ``read_error``, ``id_col`` and ``valid_rows``."""
    return (
        F.when(F.col("read_error").isNotNull(), UNREADABLE)
        .when(~has_body, EMPTY)
        .when(F.col("id_col").isNull(), VERTICAL)
        .when(F.col("valid_rows") == 0, REJECTED)
        .otherwise(default_layout)
    )


def list_subject_columns(
    sheet_headers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per subject column, with the code and credit parsed from its header."""
    subjects = parse_subject_columns(F.col("headers"), settings.subject_header_regex)
    return sheet_headers.select("sheet_id", F.inline(subjects))


def _with_id_col(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``id_col``, which is set for cells in an id column and null otherwise.

    If ``shapes`` is too large to broadcast, match against the column indexes that any sheet uses
    as its id column (at most 16,384, the file format's limit). Validating a few extra cells is
    cheaper than a shuffle join.
    """
    if fits_broadcast(shapes):
        id_columns = shapes.select(
            "sheet_id", F.col("id_col").alias("col_idx"), "id_col"
        )
        return cells.join(F.broadcast(id_columns), ["sheet_id", "col_idx"], "left")
    (id_col_indexes,) = shapes.agg(F.collect_set("id_col")).first()
    return cells.withColumn(
        "id_col", F.when(F.col("col_idx").isin(id_col_indexes), F.col("col_idx"))
    )


def classify_layouts(sheets: LandedSheets, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each sheet's ``layout`` and ``valid_rows``, the number of valid ids in ``id_col``.

    Headers are resolved first so that the id pattern is only evaluated on id columns. Validation
    runs map-side, so only counts are shuffled, never cells.
    """
    shapes = land(
        with_table_shape(sheets.heads, settings).drop("headers", "second_row"), "shapes"
    )
    in_id_col = F.col("id_col").isNotNull()
    is_valid = F.when(in_id_col, is_valid_register(strip("cell_text"), settings))
    count_entry = F.when(in_id_col, F.struct("id_col", "valid_ids"))
    valid_id_counts = (
        _with_id_col(sheets.cells.where(F.col("row_idx") > 1), shapes)
        .groupBy("sheet_id", "id_col")
        .agg(F.count_if(is_valid).alias("valid_ids"))
        .groupBy("sheet_id")
        .agg(F.map_from_entries(F.collect_list(count_entry)).alias("valid_ids"))
    )
    return (
        shapes.join(valid_id_counts, "sheet_id", "left")
        .withColumn(
            "valid_rows", F.coalesce(F.try_element_at("valid_ids", "id_col"), F.lit(0))
        )
        .withColumn(
            "layout", sheet_layout(F.col("valid_ids").isNotNull(), tabular_layout())
        )
        .drop("valid_ids")
    )
