"""Schemas, readers and writers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from markledger.storage import ManifestLog, exists

SCHEMAS = {
    "cohorts": """
        cohort_id bigint, college_code string, programme string, intake_year int,
        current_semester int, total_semesters int, semester_numbers array<int>""",
    "workbook_files": """
        file_id bigint, cohort_id bigint, kind string, file_path string, uploaded_at timestamp,
        file_bytes binary""",
    "result_sheets": """
        sheet_id bigint, cohort_id bigint, file_path string, sheet_idx int, sheet_name string,
        read_error string, landed_at timestamp""",
    "sheet_cells": "sheet_id bigint, cohort_id bigint, row_idx int, col_idx int, cell_text string",
    "mark_entries": """
        entry_id bigint, cohort_id bigint, register_no string, semester int, subject_code string,
        credit double, grade string, gpa string, cgpa string, is_arrear string,
        exam_session string, remarks string, published_at timestamp, received_at timestamp""",
    "declared_results": """
        cohort_id bigint, register_no string, semester int, raw_result string,
        received_at timestamp""",
    "biodata": """
        bio_id bigint, cohort_id bigint, register_no string, student_name string, gender string,
        community string, received_at timestamp""",
    "subject_catalog": """
        line_id bigint, subject_code string, subject_name string, credit string, semester string""",
    "overall_exports": """
        export_id bigint, cohort_id bigint, file_path string, saved_at timestamp,
        csv_text string""",
}

# Subdirectory where the landing job writes versioned snapshots of these two tables.
LANDINGS_DIR = "landings"
LANDED_TABLES = ("result_sheets", "sheet_cells")
# The analysis does not require these tables, so they may be missing when a landing exists.
_OPTIONAL_TABLES = ("cohorts", "subject_catalog", "biodata")

# Limit each micro-batch to about two scan tasks' worth of input per cluster core.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory.

    If that path is missing and workbooks have been landed, the sheet and cell tables are read from
    the latest landing, and optional tables are returned empty.
    """
    path = f"{data_dir}/{table}.parquet"
    if table in LANDED_TABLES + _OPTIONAL_TABLES and not exists(spark, path):
        _, manifest = ManifestLog(spark, f"{data_dir}/{LANDINGS_DIR}").latest()
        if manifest and table in _OPTIONAL_TABLES:
            return empty_table(spark, table)
        if manifest:
            path = f"{data_dir}/{LANDINGS_DIR}/{manifest['folder']}/{table}.parquet"
    return read_parquet(spark, path, table)


def write_table(df: DataFrame, data_dir: str, table: str) -> None:
    """Conform ``df`` to the declared schema of ``table`` and write it as a new table."""
    df.to(StructType.fromDDL(SCHEMAS[table])).write.parquet(
        f"{data_dir}/{table}.parquet"
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``, for optional inputs."""
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream that picks up newly added files."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
