"""Backlog queries over the marks feed: subjects that students have yet to pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.operators import backlog, cohorts
from markledger.queries.inputs import read_attempts, read_cohorts
from markledger.settings import DEFAULTS, Settings


def outstanding_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and codes of outstanding subjects per student and semester."""
    return backlog.outstanding_arrears(read_attempts(spark, data_dir, settings))


def arrear_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot arrear counts to one row per student, with zero-filled columns for semesters 1 to 8."""
    standings = backlog.student_standings(read_attempts(spark, data_dir, settings))
    return backlog.pivot_arrears(standings, settings)


def semester_axis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the semester range of each cohort's backlog report and the out-of-range entries."""
    attempts = read_attempts(spark, data_dir, settings)
    return cohorts.semester_axis(attempts, read_cohorts(spark, data_dir), settings)


def arrear_clearance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return, per subject, how many first failures were later cleared and in how many attempts."""
    return backlog.clearance_by_subject(read_attempts(spark, data_dir, settings))


def backlog_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly counts of opened, cleared and outstanding arrears per cohort."""
    return backlog.monthly_trend(read_attempts(spark, data_dir, settings))


def co_failed_subject_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return subject pairs often failed by the same students, for planning remedial classes."""
    return backlog.co_failed_pairs(read_attempts(spark, data_dir, settings))
