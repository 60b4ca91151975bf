"""Student-level queries on the marks feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.keys import STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators import averages, classes, feed, promotion, students
from markledger.queries.inputs import (
    read_attempts,
    read_biodata,
    read_catalog,
    read_cohorts,
)
from markledger.settings import DEFAULTS, Settings
from markledger.sources.tables import read_table


def enrich_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each feed entry with catalog data, demographics, grade points and flags."""
    return feed.enrich(
        read_attempts(spark, data_dir, settings),
        read_catalog(spark, data_dir),
        read_biodata(spark, data_dir),
        read_cohorts(spark, data_dir),
        settings,
    )


def student_semester_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise attempts, passes and reported grade averages per student and semester."""
    return students.semester_summary(read_attempts(spark, data_dir, settings))


def latest_regular_gpa(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's latest reported GPA and CGPA, preferring regular attempts."""
    attempts = read_attempts(spark, data_dir, settings)
    return students.student_records(attempts).select(*STUDENT_KEY, "gpa", "cgpa")


def student_overall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one cumulative record per student, with demographics and the all-clear flag."""
    attempts = read_attempts(spark, data_dir, settings)
    biodata = read_biodata(spark, data_dir)
    cohorts = read_cohorts(spark, data_dir)
    overall = students.student_overall(attempts, biodata, cohorts, settings)
    return overall.select(*students.OVERALL_COLUMNS)


def all_clear_registers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List students with no failed attempts, in order of first appearance."""
    attempts = read_attempts(spark, data_dir, settings)
    return students.all_clear_registers(students.student_totals(attempts))


def order_student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the entries within each cohort, ordered by student and then by semester."""
    entries = read_table(spark, data_dir, "mark_entries").select(
        "entry_id", *STUDENT_SEMESTER_KEY, "is_arrear", "subject_code", "grade"
    )
    return students.with_ledger_order(entries, entry_order="entry_id")


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each student's consolidated transcript from their latest grades."""
    return feed.build_transcripts(read_table(spark, data_dir, "mark_entries"))


def computed_gpa_cgpa(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each semester's GPA and the running CGPA from grades and catalog credits."""
    attempts = read_attempts(spark, data_dir, settings)
    return averages.compute_gpa_and_cgpa(
        attempts, read_catalog(spark, data_dir), settings
    )


def gpa_progression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's reported GPA by semester, flagging sharp drops."""
    return averages.gpa_progression(read_attempts(spark, data_dir, settings))


def classify_degree(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each student to their category in the class performance report."""
    attempts = read_attempts(spark, data_dir, settings)
    return classes.degree_classes(students.student_records(attempts), settings)


def cohort_rank_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the merit list, ranking all-clear students by CGPA per cohort and university-wide."""
    attempts = read_attempts(spark, data_dir, settings)
    return classes.merit_list(students.student_records(attempts), settings)


def promotion_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each student's eligibility for the next semester from earned credits and backlog."""
    attempts = read_attempts(spark, data_dir, settings)
    return promotion.promotion_standings(
        attempts, read_catalog(spark, data_dir), settings
    )
