"""Student statuses declared by colleges, and their reconciliation against the marks feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.operators import status
from markledger.operators.biodata import normalize_status_biodata
from markledger.queries.inputs import read_attempts
from markledger.settings import DEFAULTS, Settings
from markledger.sources.tables import read_table


def student_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each student's declared results to Reappear, All Clear or Unknown."""
    return status.student_statuses(
        read_table(spark, data_dir, "declared_results"), settings
    )


def status_with_biodata(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the students in the status summary, with the number of times each is counted."""
    biodata = normalize_status_biodata(read_table(spark, data_dir, "biodata"))
    return status.with_biodata_counts(
        student_status(spark, data_dir, settings), biodata
    )


def status_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each cohort's declared statuses in total, by gender, by community and by both."""
    biodata = normalize_status_biodata(read_table(spark, data_dir, "biodata"))
    return status.status_summary(student_status(spark, data_dir, settings), biodata)


def reconcile_clear_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each student's never-failed, no-backlog and declared-clear statuses agree."""
    attempts = read_attempts(spark, data_dir, settings)
    return status.reconcile_statuses(
        attempts, student_status(spark, data_dir, settings)
    )
