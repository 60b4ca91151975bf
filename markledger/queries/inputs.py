"""Helpers that read stored tables as operator inputs and resolve query output locations."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from markledger.operators.biodata import clean_biodata
from markledger.operators.catalog import clean_catalog
from markledger.operators.feed import entries_to_attempts
from markledger.operators.vertical import GRADE_COL
from markledger.plans.analysis import Analysis, analyse_landed
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import ReportStore
from markledger.sources.sheets import LandedSheets
from markledger.sources.tables import read_table
from markledger.storage import scratch_path


def read_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the marks feed and convert its entries to attempts."""
    return entries_to_attempts(read_table(spark, data_dir, "mark_entries"), settings)


def read_biodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the biodata, returning one row per student."""
    return clean_biodata(read_table(spark, data_dir, "biodata"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the university's catalog, returning one row per subject."""
    return clean_catalog(read_table(spark, data_dir, "subject_catalog"))


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cohorts and their settings."""
    return read_table(spark, data_dir, "cohorts")


def read_sheets(spark: SparkSession, data_dir: str) -> LandedSheets:
    """Read the landed result sheets and their cells."""
    return LandedSheets.from_tables(
        read_table(spark, data_dir, "result_sheets"),
        read_table(spark, data_dir, "sheet_cells"),
    )


def read_vertical_sheets(spark: SparkSession, data_dir: str) -> LandedSheets:
    """Read the landed sheets, keeping only the columns used by the single-student layout."""
    return read_sheets(spark, data_dir).up_to_column(GRADE_COL)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded workbooks, including superseded ones."""
    return read_table(spark, data_dir, "workbook_files")


def load_landed_analysis(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Analysis:
    """Analyse the landed sheets using the university's catalog and biodata."""
    readers = (read_sheets, read_catalog, read_biodata, read_cohorts)
    return analyse_landed(*(read(spark, data_dir) for read in readers), settings)


def read_student_sources(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, Analysis, DataFrame]:
    """Read the four student sources: feed attempts, uploads, landed sheets and archived exports."""
    return (
        read_attempts(spark, data_dir, settings),
        read_uploads(spark, data_dir),
        load_landed_analysis(spark, data_dir, settings),
        read_table(spark, data_dir, "overall_exports"),
    )


def load_example_settings(name: str) -> Settings:
    """Load one of the example JSON configurations bundled with this package."""
    return Settings.from_json(
        resources.files(__package__).joinpath(name).read_text("utf-8")
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> ReportStore:
    """Return a report store at ``output_dir``, defaulting to a new scratch directory."""
    return ReportStore(spark, resolve_output_path(spark, output_dir))


def resolve_output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or scratch_path(spark, "output")
