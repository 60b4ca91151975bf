"""Cohort retention by semester: joiners, leavers and the standing of the remaining students."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markledger.keys import COHORT_KEY, STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.backlog import collect_never_passed
from markledger.operators.feed import drop_placeholders


def _semester_histories(attempts: DataFrame) -> DataFrame:
    """Return each student's semesters with cumulative ``failed`` and ``owe`` (backlog) flags."""
    semesters = (
        drop_placeholders(attempts)
        .where(F.col("semester") >= 1)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            F.bool_or(~F.col("pass_flag")).alias("failed"),
            (F.size(collect_never_passed(F.col("subject_code"))) > 0).alias("owe"),
        )
    )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("semester")
    return semesters.select(
        *STUDENT_SEMESTER_KEY,
        F.lag("semester").over(student_window).isNull().alias("joins"),
        F.lead("semester").over(student_window).isNull().alias("leaves"),
        *(
            F.bool_or(name).over(student_window).alias(name)
            for name in ("failed", "owe")
        ),
    )


def cohort_retention(attempts: DataFrame) -> DataFrame:
    """Count students, joiners, leavers and students by standing, per cohort and semester.

    ``leavers`` is null for the cohort's latest semester. ``success_rate`` is the share of all
    students admitted to date who are still enrolled and have no backlog, so leavers lower it.
    """
    failed = F.col("failed")
    has_backlog = F.col("owe")
    segments = {
        "never_failed": ~failed,
        "recovered": failed & ~has_backlog,
        "in_arrears": has_backlog,
    }
    counts = (
        _semester_histories(attempts)
        .groupBy(*COHORT_KEY, "semester")
        .agg(
            F.count("*").alias("students"),
            F.count_if("joins").alias("joiners"),
            F.count_if("leaves").alias("leavers"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in segments.items()
            ),
        )
    )
    cohort_window = Window.partitionBy(*COHORT_KEY).orderBy("semester")
    has_next = F.lead("semester").over(cohort_window).isNotNull()
    return counts.select(
        *COHORT_KEY,
        "semester",
        "students",
        "joiners",
        F.when(has_next, F.col("leavers")).alias("leavers"),
        F.sum("joiners").over(cohort_window).alias("admitted"),
        *segments,
    ).withColumn(
        "success_rate", (F.col("students") - F.col("in_arrears")) / F.col("admitted")
    )
