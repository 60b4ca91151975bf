"""Detect and correct marks assigned to the wrong semester, and find missing semesters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.text import to_yes_no_flag
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.backlog import collect_never_passed
from markledger.operators.cohorts import is_current_sitting, with_current_semester
from markledger.operators.feed import drop_placeholders
from markledger.operators.layouts import (
    WIDE,
    classify_layouts,
    with_sheet_name_metadata,
)
from markledger.operators.students import with_all_clear
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import Sheets
from markledger.storage import land


def doubtful_sheets(
    sheets: Sheets, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find wide sheets whose name gives an ``old_semester`` that is out of range for the cohort."""
    wide_sheets = with_sheet_name_metadata(
        classify_layouts(sheets, settings).where(F.col("layout") == WIDE), settings
    )
    return (
        with_current_semester(wide_sheets, cohorts, settings)
        .where(~F.col("semester").between(1, F.col("current_semester")))
        .withColumnRenamed("semester", "old_semester")
        .select(
            *COHORT_KEY, "sheet_id", "sheet_name", "current_semester", "old_semester"
        )
    )


def with_inferred_semester(
    suspect_sheets: DataFrame, master: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each sheet's ``new_semester``, inferred from the catalog by majority vote.

    Each distinct subject on a sheet votes for its catalog semester, if it has one. Unless a
    semester gets more than half of the votes, the sheet keeps its ``old_semester``.
    """
    attempts = master.select("sheet_id", "subject_code")
    subjects = lookup(attempts, suspect_sheets, ["sheet_id"], "left_semi")
    votes = lookup(subjects.distinct(), catalog, ["subject_code"], "inner")
    majority_semesters = (
        votes.dropna(subset=["catalog_semester"])
        .groupBy("sheet_id", "catalog_semester")
        .count()
        .groupBy("sheet_id")
        .agg(
            F.max_by("catalog_semester", "count").alias("new_semester"),
            (2 * F.max("count") > F.sum("count")).alias("is_majority"),
        )
        .where("is_majority")
        .drop("is_majority")
    )
    inferred = lookup(suspect_sheets, majority_semesters, ["sheet_id"])
    return inferred.withColumn(
        "new_semester", F.coalesce("new_semester", "old_semester")
    )


def refile(master: DataFrame, voted: DataFrame) -> DataFrame:
    """Apply each sheet's new semester to the master. Only changed rows have an ``old_semester``."""
    corrections = voted.where("new_semester != old_semester").select(
        "sheet_id", "old_semester", "new_semester", "current_semester"
    )
    is_current = F.when(
        F.col("new_semester").isNotNull(), to_yes_no_flag(is_current_sitting())
    )
    return (
        lookup(master, corrections, ["sheet_id"])
        .withColumn("semester", F.coalesce("new_semester", "semester"))
        .withColumn(
            "is_current_semester", F.coalesce(is_current, "is_current_semester")
        )
        .drop("new_semester", "current_semester")
    )


def refiling_impact(refiled: DataFrame) -> DataFrame:
    """Return the old and new backlog size of each student affected by a semester correction."""
    backlog_keys = {
        "old_backlog": F.struct(F.coalesce("old_semester", "semester"), "subject_code"),
        "new_backlog": F.struct("semester", "subject_code"),
    }
    backlog_counts = (
        F.size(collect_never_passed(key)).cast("bigint").alias(name)
        for name, key in backlog_keys.items()
    )
    return (
        drop_placeholders(refiled)
        .groupBy(*STUDENT_KEY)
        .agg(F.count("old_semester").alias("moved_attempts"), *backlog_counts)
        .where("moved_attempts > 0")
    )


def find_incomplete_records(
    attempts: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find students with no attempts in at least one semester from the first to the current one.

    ``missing_for_cohort`` counts the semesters that are missing for the entire cohort, which
    suggests a missing sheet rather than a missing row.
    """
    attempted_semester = F.when(F.col("subject_code").isNotNull(), F.col("semester"))
    student_totals = attempts.groupBy(*STUDENT_KEY).agg(
        F.collect_set(attempted_semester).alias("sat"),
        F.count("subject_code").alias("total_subjects_attempted"),
        F.count_if("pass_flag").alias("total_subjects_passed"),
    )
    students = land(with_all_clear(student_totals), "students")
    observed_semesters = students.select(
        *COHORT_KEY, F.explode_outer("sat").alias("semester")
    )
    cohort_semesters = with_current_semester(
        observed_semesters.groupBy(*COHORT_KEY).agg(
            F.collect_set("semester").alias("held")
        ),
        cohorts,
        settings,
    )
    expected_semesters = F.when(
        F.col("current_semester") >= 1, F.sequence(F.lit(1), "current_semester")
    )
    return (
        lookup(students, cohort_semesters, COHORT_KEY)
        .withColumn("missing", F.array_except(expected_semesters, "sat"))
        .where(F.array_size("missing") > 0)
        .select(
            *STUDENT_KEY,
            F.size("missing").cast("bigint").alias("missing_count"),
            F.array_join(F.col("missing").cast("array<string>"), ", ").alias(
                "missing_semesters"
            ),
            F.size(F.array_except("missing", "held"))
            .cast("bigint")
            .alias("missing_for_cohort"),
            "all_clear",
        )
    )
