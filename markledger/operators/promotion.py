"""Eligibility for promotion to the next semester, based on earned credits and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.functions.numbers import percentage
from markledger.keys import ENROLMENT_KEY, STUDENT_KEY
from markledger.operators.averages import has_credit
from markledger.operators.backlog import filter_backlog_attempts
from markledger.operators.catalog import with_catalog
from markledger.settings import DEFAULTS, Settings


def promotion_standings(
    attempts: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each student's credits, backlog, ``eligible`` flag and any ineligibility reasons.

    A subject counts once per semester regardless of the number of sittings, and any passing grade
    earns its catalog credit. Subjects without a credit still count toward the backlog. Thresholds
    are inclusive, and a student with no attempted credits is evaluated on the backlog alone.
    """
    passed = F.col("passed")
    credit = F.when(has_credit(), F.col("credit")).otherwise(0.0)
    enrolments = (
        filter_backlog_attempts(attempts)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.max("pass_flag").alias("passed"))
    )
    students = (
        with_catalog(enrolments, catalog)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.sum(credit).alias("credits_attempted"),
            F.sum(F.when(passed, credit).otherwise(0.0)).alias("credits_earned"),
            F.count_if(~passed).alias("backlog"),
        )
    )
    earned_pct = percentage("credits_earned", "credits_attempted")
    barred_by = F.concat_ws(
        ", ",
        F.when(F.col("backlog") > settings.promotion_max_backlog, "backlog"),
        F.when(earned_pct < settings.promotion_credit_percent, "credits"),
    )
    return students.withColumns(
        {"earned_pct": earned_pct, "eligible": barred_by == "", "barred_by": barred_by}
    )
