"""Transformations and data quality checks for the exam office's feed of mark entries.

The report operators take *attempts*: rows with ``cohort_id``, ``register_no``, ``semester``,
``subject_code``, ``is_arrear``, ``gpa``, ``cgpa``, the boolean ``pass_flag`` and an orderable
``entry_order``. A row without a subject is a placeholder from a name list. It records the student
but is not counted as an attempt. The feed and the master table both convert to this schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.grades import (
    grade_points,
    is_passing_grade,
    normalize_grade,
    result_from_grade,
    result_from_points,
)
from markledger.functions.text import empty_to_null, normalize_token, to_yes_no_flag
from markledger.keys import ENROLMENT_KEY, SITTING_KEY, STUDENT_KEY
from markledger.operators.catalog import with_catalog
from markledger.operators.cohorts import (
    is_current_sitting,
    with_cohort_context,
    with_recorded_demographics,
)
from markledger.relational import keep_last_per_key, with_computed_columns
from markledger.settings import DEFAULTS, Settings

# Deduplication order: the latest publication for a subject wins; null timestamps sort first.
PUBLICATION_ORDER = ("published_at", "entry_id")


def entries_to_attempts(entries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert batch or streaming entries to the attempts schema and add ``grade_point``."""
    has_subject = F.col("subject_code").isNotNull()
    return entries.withColumns(
        {
            "pass_flag": has_subject & is_passing_grade(F.col("grade"), settings),
            "grade_point": F.when(has_subject, grade_points("grade", settings)),
            "entry_order": F.col("entry_id"),
        }
    )


def drop_placeholders(attempts: DataFrame) -> DataFrame:
    """Drop rows with a null ``subject_code``."""
    return attempts.where(F.col("subject_code").isNotNull())


def filter_regular_sittings(attempts: DataFrame) -> DataFrame:
    """Return regular attempts, excluding placeholders and re-sits."""
    return drop_placeholders(attempts).where(F.col("is_arrear") == "N")


def enrich(
    attempts: DataFrame,
    catalog: DataFrame,
    biodata: DataFrame,
    cohorts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the dashboard fact table: each entry with catalog data, demographics and flags."""
    facts = attempts.select(
        "entry_id", *ENROLMENT_KEY, "is_arrear", "grade_point", "pass_flag"
    )
    facts = with_cohort_context(facts, cohorts, biodata, settings)
    return with_catalog(with_recorded_demographics(facts, biodata), catalog).select(
        "entry_id",
        *ENROLMENT_KEY,
        "subject_name",
        F.col("credit").alias("catalog_credit"),
        "catalog_semester",
        "grade_point",
        "pass_flag",
        to_yes_no_flag(is_current_sitting()).alias("is_current_semester"),
        "gender",
        "community",
    )


def find_duplicate_sittings(attempts: DataFrame) -> DataFrame:
    """Find sittings with multiple entries and report whether the outcome or grade changed."""
    grade = F.coalesce(normalize_token("grade"), F.lit(""))
    finding = (
        F.when(F.min("pass_flag") != F.max("pass_flag"), "outcome_changed")
        .when(F.min("grade") != F.max("grade"), "grade_changed")
        .otherwise("resent")
    )
    return (
        drop_placeholders(attempts)
        .withColumn("grade", grade)
        .groupBy(*SITTING_KEY)
        .agg(
            F.count("*").alias("entries"),
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            finding.alias("finding"),
        )
        .where(F.col("entries") > 1)
    )


def pass_rule_differences(
    attempts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find grade values for which the wide and single-student sheet pass rules disagree.

    A null ``on_wide_sheet`` means that a wide sheet would skip the grade rather than fail it.
    """
    grade = F.col("spelling")
    result_cols = {
        "grade": normalize_token(grade),
        "on_wide_sheet": result_from_grade(grade, settings),
        "on_student_sheet": result_from_points(grade_points(grade, settings), settings),
    }
    grade_counts = (
        drop_placeholders(attempts).groupBy(F.col("grade").alias("spelling")).count()
    )
    return (
        with_computed_columns(grade_counts, result_cols)
        .where("grade != '' AND on_wide_sheet IS DISTINCT FROM on_student_sheet")
        .groupBy(*result_cols)
        .agg(F.sum("count").alias("entries"))
    )


def build_transcripts(entries: DataFrame) -> DataFrame:
    """Format each student's latest grades as one string of ``semester:code:grade`` items.

    Entries are deduplicated first, so each collected list is bounded by the curriculum size.
    """
    graded = drop_placeholders(entries).where(F.col("semester") >= 1)
    latest_grades = keep_last_per_key(
        graded.select(*ENROLMENT_KEY, "grade", *PUBLICATION_ORDER),
        ENROLMENT_KEY,
        PUBLICATION_ORDER,
    )
    grade = F.coalesce(empty_to_null(normalize_grade("grade")), F.lit("?"))
    text = F.concat_ws(":", "semester", "subject_code", grade).alias("text")
    items = F.sort_array(F.collect_list(F.struct("semester", "subject_code", text)))
    return latest_grades.groupBy(*STUDENT_KEY).agg(
        F.count("*").alias("subjects"),
        F.array_join(items["text"], "; ").alias("transcript"),
    )
