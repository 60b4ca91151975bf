"""Track each student's all-clear flag and backlog over time (SCD Type 2).

Both derive from two *milestones* per subject: the first publication dates of a failure and of a
pass. These are minimums, so out-of-order and duplicate marks do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.dates import utc_date
from markledger.keys import ENROLMENT_KEY, STUDENT_KEY
from markledger.operators.feed import drop_placeholders
from markledger.relational import with_computed_columns

MILESTONES = ("failed_on", "passed_on")
HISTORY_SCHEMA = """
    cohort_id bigint, register_no string,
    subjects array<struct<semester int, subject_code string, failed_on date, passed_on date>>,
    runs array<struct<valid_from date, valid_to date, all_clear int, backlog bigint>>"""


def milestones(attempts: DataFrame) -> DataFrame:
    """Compute the ``MILESTONES`` of each enrolment as UTC dates, ignoring undated attempts."""
    published_date = utc_date("published_at")
    passed = F.col("pass_flag")
    return (
        drop_placeholders(attempts)
        .where(F.col("published_at").isNotNull())
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(F.when(~passed, published_date)).alias("failed_on"),
            F.min(F.when(passed, published_date)).alias("passed_on"),
        )
    )


def _milestone_dates(subjects_col: str) -> Column:
    return F.concat(*(F.col(subjects_col)[name] for name in MILESTONES))


def _standing_on(day: Column) -> Column:
    def is_in_backlog(subject: Column) -> Column:
        is_outstanding = (subject["failed_on"] <= day) & ~(
            subject["passed_on"] <= day
        ).eqNullSafe(True)
        return is_outstanding & subject["semester"].isNotNull()

    all_clear = ~F.exists("failures", lambda subject: subject["failed_on"] <= day)
    backlog = F.size(F.filter("failures", is_in_backlog)).cast("bigint")
    standing = F.struct(
        all_clear.cast("int").alias("all_clear"), backlog.alias("backlog")
    )
    return F.struct(day.alias("day"), standing.alias("standing"))


def _with_runs(students: DataFrame) -> DataFrame:
    """Add ``runs``, the validity intervals of each student's all-clear flag and backlog.

    After the first date, only the milestones of failed subjects can change either value.
    """

    def has_changed(state: Column, index: Column) -> Column:
        return ~state["standing"].eqNullSafe(F.get("states", index - 1)["standing"])

    def build_interval(change: Column, index: Column) -> Column:
        return F.struct(
            change["day"].alias("valid_from"),
            F.get("changes", index + 1)["day"].alias("valid_to"),
            *(
                change["standing"][name].alias(name)
                for name in ("all_clear", "backlog")
            ),
        )

    first_date = F.array_min(_milestone_dates("subjects"))
    dates = F.array_compact(
        F.array_union(F.array(first_date), _milestone_dates("failures"))
    )
    temp_cols = {
        "failures": F.filter(
            "subjects", lambda subject: subject["failed_on"].isNotNull()
        ),
        "states": F.transform(F.sort_array(dates), _standing_on),
        "changes": F.filter("states", has_changed),
    }
    for name, expr in temp_cols.items():
        students = with_computed_columns(students, {name: expr})
    return students.withColumn("runs", F.transform("changes", build_interval)).drop(
        *temp_cols
    )


def merge_histories(histories: DataFrame, new_milestones: DataFrame) -> DataFrame:
    """Merge ``new_milestones`` into ``histories`` and return only the new or changed students.

    The result follows ``HISTORY_SCHEMA``. Milestones are deduplicated first, so each student's row
    is bounded by the curriculum size. Repartitioning by student lets both aggregations share one
    shuffle.
    """
    subject = F.struct("semester", "subject_code", *MILESTONES)
    existing = histories.select(*STUDENT_KEY, "subjects", F.lit(True).alias("known"))
    incoming = new_milestones.select(*STUDENT_KEY, F.array(subject).alias("subjects"))
    previous_cols = {
        f"was_{name}": F.when(F.col("known"), F.col(name)) for name in MILESTONES
    }
    has_changed = ~F.array(*MILESTONES).eqNullSafe(F.array(*previous_cols))
    students = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .repartition(*STUDENT_KEY)
        .select(*STUDENT_KEY, "known", F.inline("subjects"))
        .withColumns(previous_cols)
        .groupBy(*ENROLMENT_KEY)
        .agg(*(F.min(name).alias(name) for name in (*MILESTONES, *previous_cols)))
        .groupBy(*STUDENT_KEY)
        .agg(
            F.sort_array(F.collect_list(subject)).alias("subjects"),
            F.bool_or(has_changed).alias("news"),
        )
    )
    return _with_runs(students.where("news").drop("news"))
