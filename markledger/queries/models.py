"""Model-based queries on the stored tables: ratings, forecasts, clusters and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.models import aliases, difficulty, forecasts, profiles, timetable
from markledger.queries.inputs import read_attempts, read_sheets
from markledger.settings import DEFAULTS, Settings


def subject_difficulty(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subject's mean grade points, both raw and adjusted for student ability."""
    return difficulty.rate_subjects(read_attempts(spark, data_dir, settings))


def resit_timetable(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign an exam slot to each backlog subject so that no student has a scheduling conflict."""
    return timetable.schedule_resits(read_attempts(spark, data_dir, settings))


def predict_failure_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each student's failure risk in their latest semester, training on earlier ones."""
    return forecasts.failure_risk(read_attempts(spark, data_dir, settings), settings)


def predict_next_gpa(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each student's latest GPA from earlier grades and return it with the actual GPA."""
    return forecasts.next_gpa(read_attempts(spark, data_dir, settings), settings)


def cluster_student_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster students into four profiles by the level and variability of their grades."""
    return profiles.cluster_students(read_attempts(spark, data_dir, settings))


def suggest_header_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest aliases and patterns for unrecognised headers based on their column values."""
    return aliases.suggest_aliases(read_sheets(spark, data_dir), settings)
