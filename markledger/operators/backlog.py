"""Compute backlogs: the subjects that students have attempted but not yet passed.

A pass clears a subject only for the semester it is recorded under, regardless of whether it was
recorded before or after the failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.functions.dates import utc_month
from markledger.functions.text import join_sorted
from markledger.keys import COHORT_KEY, ENROLMENT_KEY, STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.cohorts import displayed_semesters
from markledger.operators.feed import drop_placeholders
from markledger.operators.students import with_all_clear
from markledger.ordering import number_rows
from markledger.relational import lookup
from markledger.settings import DEFAULT_SEMESTERS, DEFAULTS, Settings

# Prefix of the per-semester columns in a backlog sheet; the semester number is appended.
ARREAR_COLUMN_PREFIX = "arrear_sem_"


def filter_backlog_attempts(attempts: DataFrame) -> DataFrame:
    """Keep rows with a subject and a semester, since only these can open or clear a backlog."""
    return drop_placeholders(attempts).where(F.col("semester").isNotNull())


def collect_never_passed(item: Column) -> Column:
    """Collect the distinct values of ``item`` that were failed and never passed in the group.

    Both sets are deduplicated before the shuffle, so their size per student is bounded by the
    curriculum.
    """
    passed = F.col("pass_flag")
    return F.array_except(
        F.collect_set(F.when(~passed, item)), F.collect_set(F.when(passed, item))
    )


def outstanding_subjects(attempts: DataFrame) -> DataFrame:
    """Collect outstanding subjects into the ``owed`` array, per student and attempted semester."""
    outstanding = collect_never_passed(F.col("subject_code")).alias("owed")
    return (
        filter_backlog_attempts(attempts)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(outstanding)
    )


def outstanding_arrears(attempts: DataFrame) -> DataFrame:
    """Count and list each student's outstanding subjects per semester."""
    return outstanding_subjects(attempts).select(
        *STUDENT_SEMESTER_KEY,
        F.size("owed").cast("bigint").alias("arrear_count"),
        join_sorted("owed").alias("subjects"),
    )


def _semester_standings(attempts: DataFrame) -> DataFrame:
    """Count attempts, passes and arrears per student and semester, including placeholder rows."""
    return attempts.groupBy(*STUDENT_SEMESTER_KEY).agg(
        F.count("subject_code").alias("attempted"),
        F.count_if("pass_flag").alias("passed"),
        F.size(collect_never_passed(F.col("subject_code"))).alias("owed"),
        F.min("entry_order").alias("first_entry"),
    )


def _sum_outstanding_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("owed")).otherwise(0))


def student_backlogs(attempts: DataFrame) -> DataFrame:
    """Return each student's total attempts, passes and ``backlog``, with the ``all_clear`` flag."""
    return with_all_clear(
        _semester_standings(attempts)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.sum("attempted").alias("total_subjects_attempted"),
            F.sum("passed").alias("total_subjects_passed"),
            _sum_outstanding_where(F.col("semester").isNotNull()).alias("backlog"),
        )
    )


def student_standings(attempts: DataFrame) -> DataFrame:
    """Return one row per student, with a ``position`` in their cohort by first appearance.

    ``owed`` maps each semester in which the student has a row to its outstanding subject count.
    """
    map_entry = F.when(F.col("semester").isNotNull(), F.struct("semester", "owed"))
    students = (
        _semester_standings(attempts)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("owed"),
            F.min("first_entry").alias("arrival"),
        )
    )
    return number_rows(students, COHORT_KEY, ["arrival"]).drop("arrival")


def _outstanding_in_semester(semester: Column) -> Column:
    return F.coalesce(F.try_element_at("owed", semester), F.lit(0)).cast("bigint")


def pivot_arrears(standings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot backlogs to wide format, with one column per configured semester (default 1 to 8).

    The schema is the same for all cohorts and never depends on the data. Use
    ``build_long_backlog`` for semesters outside these columns.
    """
    semesters = sorted(set(settings.semester_numbers)) or range(
        1, DEFAULT_SEMESTERS + 1
    )
    counts = (
        _outstanding_in_semester(F.lit(n)).alias(f"{ARREAR_COLUMN_PREFIX}{n}")
        for n in semesters
    )
    return standings.select(*STUDENT_KEY, *counts, "position")


def _with_cohort_semesters(
    standings: DataFrame, cohorts: DataFrame, settings: Settings
) -> DataFrame:
    observed_semesters = standings.select(
        *COHORT_KEY, F.explode_outer(F.map_keys("owed")).alias("semester")
    )
    return lookup(
        standings,
        displayed_semesters(observed_semesters, cohorts, settings),
        COHORT_KEY,
    )


def pivot_arrears_by_cohort(
    standings: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot backlogs over each cohort's semesters into ``counts``, a map of header to count."""

    def to_map_entry(semester: Column) -> Column:
        return F.struct(
            F.concat(F.lit(ARREAR_COLUMN_PREFIX), semester),
            _outstanding_in_semester(semester),
        )

    counts = F.map_from_entries(F.transform("semesters", to_map_entry)).alias("counts")
    return _with_cohort_semesters(standings, cohorts, settings).select(
        *STUDENT_KEY, counts, "position"
    )


def build_long_backlog(
    standings: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return long-format backlogs: one row per student and semester displayed for their cohort."""
    return (
        _with_cohort_semesters(standings, cohorts, settings)
        .withColumn("semester", F.explode_outer("semesters"))
        .select(
            *STUDENT_SEMESTER_KEY,
            _outstanding_in_semester(F.col("semester")).alias("arrear_count"),
            "position",
        )
    )


def clearance_by_subject(attempts: DataFrame) -> DataFrame:
    """Count first-attempt failures later cleared per subject, with the mean attempts to pass.

    The attempt number of the first pass is one more than the number of failures published before
    it, so it can be counted without sorting each student's attempts.
    """
    sort_key = F.struct(F.col("published_at").isNull(), "published_at", "entry_order")
    keyed_attempts = filter_backlog_attempts(attempts).select(
        *ENROLMENT_KEY, "pass_flag", sort_key.alias("moment")
    )
    first_pass = F.min(F.when(F.col("pass_flag"), F.col("moment")))
    first_attempt_failures = (
        keyed_attempts.groupBy(*ENROLMENT_KEY)
        .agg(F.min("moment").alias("first_attempt"), first_pass.alias("first_pass"))
        .where(~F.col("first_attempt").eqNullSafe(F.col("first_pass")))
    )
    is_first_attempt = F.col("moment") == F.col("first_attempt")
    cleared_count = F.count_if(is_first_attempt & F.col("first_pass").isNotNull())
    failures_before_pass = F.count_if(F.col("moment") < F.col("first_pass"))
    return (
        lookup(
            keyed_attempts.where(~F.col("pass_flag")),
            first_attempt_failures,
            ENROLMENT_KEY,
            "inner",
        )
        .groupBy("subject_code")
        .agg(
            F.count_if(is_first_attempt).alias("failed_first"),
            cleared_count.alias("cleared"),
            (F.count_if(is_first_attempt) - cleared_count).alias("outstanding"),
            F.try_divide(failures_before_pass + cleared_count, cleared_count).alias(
                "mean_attempts"
            ),
        )
    )


def monthly_trend(attempts: DataFrame) -> DataFrame:
    """Count opened, cleared and outstanding arrears per cohort and publication month.

    An arrear opens at a subject's first failure, unless a pass was published by then. The
    running total is computed after aggregating to one row per month.
    """
    passed = F.col("pass_flag")
    published_at = F.col("published_at")
    arrears = (
        filter_backlog_attempts(attempts)
        .where(published_at.isNotNull())
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(F.when(~passed, published_at)).alias("opened"),
            F.min(F.when(passed, published_at)).alias("cleared"),
        )
        .where(F.col("cleared").isNull() | (F.col("opened") < F.col("cleared")))
    )
    events = ("opened", "cleared")
    cumulative_window = Window.partitionBy(*COHORT_KEY).orderBy("month_start")
    return (
        arrears.unpivot(COHORT_KEY, events, "event", "moment")
        .where(F.col("moment").isNotNull())
        .groupBy(*COHORT_KEY, utc_month("moment").alias("month_start"))
        .agg(*(F.count_if(F.col("event") == event).alias(event) for event in events))
        .withColumn(
            "outstanding",
            F.sum(F.col("opened") - F.col("cleared")).over(cumulative_window),
        )
    )


def subject_combinations(student_subjects: DataFrame) -> DataFrame:
    """Count the ``students`` that have each distinct sorted set of ``subjects``."""
    return (
        student_subjects.groupBy(*STUDENT_KEY)
        .agg(F.sort_array(F.collect_set("subject_code")).alias("subjects"))
        .groupBy("subjects")
        .agg(F.count("*").alias("students"))
    )


def count_students_per_subject(combinations: DataFrame) -> DataFrame:
    """Count the ``students`` whose subject set contains each subject."""
    subjects = combinations.select(
        F.explode("subjects").alias("subject_code"), "students"
    )
    return subjects.groupBy("subject_code").agg(F.sum("students").alias("students"))


def count_students_per_pair(combinations: DataFrame) -> DataFrame:
    """Count the ``students`` whose set contains each pair, where ``subject_a < subject_b``.

    There is no self-join between students, so a subject that everyone fails costs no more than
    any other. Each distinct set is exploded once, however many students share it, and every
    generated pair appears in the result.
    """
    subsequent_subjects = F.slice("subjects", F.col("offset") + 2, F.size("subjects"))
    return (
        combinations.select("*", F.posexplode("subjects").alias("offset", "subject_a"))
        .select(
            "subject_a", F.explode(subsequent_subjects).alias("subject_b"), "students"
        )
        .groupBy("subject_a", "subject_b")
        .agg(F.sum("students").alias("students"))
    )


def co_failed_pairs(attempts: DataFrame) -> DataFrame:
    """Return pairs of subjects failed by the same students, with their Jaccard similarity."""
    combinations = subject_combinations(
        drop_placeholders(attempts).where(~F.col("pass_flag"))
    )
    subject_counts = count_students_per_subject(combinations)
    pair_counts = count_students_per_pair(combinations).withColumnRenamed(
        "students", "failed_both"
    )
    for side in ("a", "b"):
        join_key = f"subject_{side}"
        pair_counts = lookup(
            pair_counts, subject_counts.toDF(join_key, f"failed_{side}"), [join_key]
        )
    union_size = F.col("failed_a") + F.col("failed_b") - F.col("failed_both")
    return pair_counts.withColumn("overlap", F.col("failed_both") / union_size)
