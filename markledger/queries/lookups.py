"""Cleaning and data quality queries for the subject catalog and biodata lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.operators import biodata, catalog
from markledger.operators.vertical import attempt_rows
from markledger.queries.inputs import read_biodata, read_catalog, read_vertical_sheets
from markledger.queries.sheets import detect_subject_columns
from markledger.settings import DEFAULTS, Settings
from markledger.sources.tables import read_table


def clean_subject_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with typed columns, deduplicated to the last row per subject."""
    return read_catalog(spark, data_dir)


def catalog_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find subjects on single-student sheets that have no catalog entry or no catalog credit."""
    attempts = attempt_rows(read_vertical_sheets(spark, data_dir), settings)
    return catalog.find_catalog_gaps(attempts, read_catalog(spark, data_dir))


def suggest_catalog_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the most likely catalog code for each unmatched subject code."""
    unmatched = catalog_gaps(spark, data_dir, settings).where(
        F.col("gap") == "missing_subject"
    )
    return catalog.suggest_codes(unmatched, read_catalog(spark, data_dir))


def header_credit_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find subjects whose credits differ between the sheet headers and the catalog."""
    subject_columns = detect_subject_columns(spark, data_dir, settings)
    return catalog.header_credit_conflicts(
        subject_columns, read_catalog(spark, data_dir)
    )


def clean_biodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised gender and community, deduplicated to the last row per student."""
    return read_biodata(spark, data_dir)


def biodata_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's students by gender, by community and as a crosstab of the two."""
    return biodata.count_demographics(read_biodata(spark, data_dir))


def biodata_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students without biodata, orphaned biodata records and duplicate ids."""
    return biodata.find_biodata_mismatches(
        read_table(spark, data_dir, "mark_entries"),
        read_table(spark, data_dir, "biodata"),
    )


def community_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find community values that the equity and status reports normalise differently."""
    return biodata.community_rule_differences(read_table(spark, data_dir, "biodata"))
