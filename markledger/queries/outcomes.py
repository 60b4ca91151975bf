"""Aggregations of the marks feed by subject, semester, cohort and college."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.operators import classes, outcomes, retention
from markledger.operators.biodata import with_demographics
from markledger.operators.students import student_records, student_totals
from markledger.queries.inputs import read_attempts, read_biodata, read_cohorts
from markledger.settings import DEFAULTS, Settings


def subject_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return student count, pass count and pass percentage per cohort, semester and subject."""
    return outcomes.subject_outcomes(read_attempts(spark, data_dir, settings))


def semester_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return participation and pass rate per cohort and semester."""
    return outcomes.semester_overview(read_attempts(spark, data_dir, settings))


def gender_community(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all-clear counts and percentage by gender and community for each cohort."""
    students = student_totals(read_attempts(spark, data_dir, settings))
    return classes.gender_community(
        with_demographics(students, read_biodata(spark, data_dir))
    )


def class_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return appeared, first class, second class, passed and yet-to-pass counts per cohort."""
    students = student_records(read_attempts(spark, data_dir, settings))
    students = with_demographics(students, read_biodata(spark, data_dir))
    return classes.class_performance(students, settings=settings)


def grade_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of letter grades per subject and exam session."""
    return outcomes.grade_distribution(
        read_attempts(spark, data_dir, settings), settings
    )


def hardest_subjects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each college's bottom five subjects by pass rate, with the university-wide rates."""
    attempts = read_attempts(spark, data_dir, settings)
    return outcomes.hardest_subjects(attempts, read_cohorts(spark, data_dir))


def revaluation_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return how often grades were revised per college and subject, to find unreliable marking."""
    attempts = read_attempts(spark, data_dir, settings)
    return outcomes.revaluations(attempts, read_cohorts(spark, data_dir))


def college_pass_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up student counts and pass rates by college, programme and intake, with subtotals."""
    students = student_totals(read_attempts(spark, data_dir, settings))
    return outcomes.college_rollup(students, read_cohorts(spark, data_dir))


def subject_equity_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each gender's and community's subject pass rate with that of all other students."""
    attempts = read_attempts(spark, data_dir, settings)
    return outcomes.equity_gaps(attempts, read_biodata(spark, data_dir))


def approx_student_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate distinct student counts by subject, by session, by both and overall."""
    return outcomes.estimate_distinct_candidates(
        read_attempts(spark, data_dir, settings)
    )


def approx_cgpa_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate CGPA percentiles per programme across all colleges."""
    students = student_records(read_attempts(spark, data_dir, settings))
    return classes.cgpa_cut_offs(students, read_cohorts(spark, data_dir))


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count students who joined, left or have no backlog to date, per intake and semester."""
    return retention.cohort_retention(read_attempts(spark, data_dir, settings))
