"""Streaming views of the marks feed, computed from a stream of attempts.

Grades can arrive months late and must still be counted, so these views use no watermark. Their
state grows with the number of students rather than with time; on a cluster, use the RocksDB
state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.dates import hours_between, utc_date
from markledger.functions.numbers import percentage
from markledger.functions.text import empty_to_null, normalize_token
from markledger.keys import COHORT_KEY, ENROLMENT_KEY, SITTING_KEY, STUDENT_KEY
from markledger.operators.backlog import collect_never_passed, filter_backlog_attempts
from markledger.operators.cohorts import with_cohort_label
from markledger.operators.feed import drop_placeholders
from markledger.streaming.live import (
    LiveTable,
    create_append_table,
    create_upsert_table,
)
from markledger.streaming.thinning import deduplicate_stream, compute_partial_sums

LATE_AFTER_HOURS = 72


def live_subject_outcomes(attempts: DataFrame, path: str) -> LiveTable:
    """Compute the student count, pass count and pass percentage per cohort, semester and subject.

    Streaming aggregations do not support distinct counts. Instead, a student's first entry for a
    subject increments ``total``, and every pass increments ``passed``.
    """
    subject_key = (*COHORT_KEY, "semester", "subject_code")
    enrolments = deduplicate_stream(attempts.select(*ENROLMENT_KEY))
    events = enrolments.select(*subject_key, F.lit(False).alias("is_pass")).unionByName(
        attempts.where("pass_flag").select(*subject_key, F.lit(True).alias("is_pass"))
    )
    outcomes = (
        events.groupBy(*subject_key)
        .agg(
            F.count_if(~F.col("is_pass")).alias("total"),
            F.count_if("is_pass").alias("passed"),
        )
        .withColumn("pass_pct", percentage("passed", "total"))
    )
    return create_upsert_table(outcomes, path, subject_key)


def live_backlogs(attempts: DataFrame, path: str) -> LiveTable:
    """Track students with outstanding subjects, deleting each row once all of them are passed.

    State holds passes as well as failures, because a pass may arrive before the failure it clears.
    """
    outstanding = collect_never_passed(F.struct("semester", "subject_code")).alias(
        "owed"
    )
    ever_failed = F.bool_or(~F.col("pass_flag")).alias("ever_failed")
    students = (
        filter_backlog_attempts(attempts)
        .groupBy(*STUDENT_KEY)
        .agg(outstanding, ever_failed)
    )
    backlogs = students.where("ever_failed").select(
        *STUDENT_KEY,
        F.size("owed").cast("bigint").alias("backlog"),
        F.array_min("owed.semester").alias("oldest_semester"),
    )
    return create_upsert_table(
        backlogs, path, STUDENT_KEY, deleted=F.col("backlog") == 0
    )


def live_publications(attempts: DataFrame, cohorts: DataFrame, path: str) -> LiveTable:
    """Count entries, passes and late arrivals per college and publication date."""
    flags = {
        "entries": F.lit(True),
        "passes": F.col("pass_flag"),
        "late_entries": hours_between("published_at", "received_at") > LATE_AFTER_HOURS,
    }
    counts = attempts.where(F.col("published_at").isNotNull()).select(
        *COHORT_KEY,
        utc_date("published_at").alias("published_on"),
        *(flag.cast("bigint").alias(name) for name, flag in flags.items()),
    )
    # Streams get no adaptive skew handling, so pre-aggregate large cohorts before the join.
    cohort_counts = compute_partial_sums(counts, [*COHORT_KEY, "published_on"])
    daily_counts = (
        with_cohort_label(cohort_counts, cohorts, "college_code")
        .groupBy("college_code", "published_on")
        .agg(*(F.sum(name).alias(name) for name in flags))
    )
    return create_upsert_table(daily_counts, path, ["college_code", "published_on"])


def live_distinct_entries(entries: DataFrame, path: str) -> LiveTable:
    """Deduplicate by sitting and grade. Resent entries are dropped; revaluations add a new row."""
    grade = empty_to_null(normalize_token("grade")).alias("grade")
    return create_append_table(
        deduplicate_stream(drop_placeholders(entries).select(*SITTING_KEY, grade)), path
    )
