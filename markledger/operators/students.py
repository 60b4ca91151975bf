"""Per-student summaries of attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.aggregates import first_non_blank, last_non_blank
from markledger.functions.headers import UNKNOWN_SEMESTER
from markledger.functions.text import to_yes_no_flag
from markledger.keys import COHORT_KEY, STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.biodata import with_demographics
from markledger.operators.cohorts import is_current_sitting, with_current_semester
from markledger.ordering import number_rows
from markledger.settings import DEFAULTS, Settings

OVERALL_COLUMNS = (
    *STUDENT_KEY,
    "total_subjects_attempted",
    "total_subjects_passed",
    "arrear_subjects_attempted",
    "current_semester_attempts",
    "gender",
    "community",
    "gpa",
    "cgpa",
    "all_clear",
)


def _sortable_semester() -> Column:
    return F.coalesce("semester", F.lit(UNKNOWN_SEMESTER))


def with_all_clear(students: DataFrame) -> DataFrame:
    """Flag students with at least one attempt and no failures, even ones they later passed."""
    attempted = F.col("total_subjects_attempted")
    all_clear = (attempted > 0) & (attempted == F.col("total_subjects_passed"))
    return students.withColumn("all_clear", all_clear.cast("int"))


def _aggregate_mark_statements(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate entries by student, semester, arrear flag and reported GPA and CGPA.

    The averages repeat on every entry of a mark statement. Grouping by them keeps the full scan
    a hash aggregation, so the string aggregates that follow run on far fewer rows.
    """
    return attempts.groupBy(*STUDENT_SEMESTER_KEY, "is_arrear", "gpa", "cgpa").agg(
        F.count("*").alias("entries"),
        F.count("subject_code").alias("attempted"),
        F.count_if("pass_flag").alias("passed"),
        F.min("entry_order").alias("first_entry"),
        F.max("entry_order").alias("last_entry"),
    )


def _aggregate_per_student(statements: DataFrame, *extra_aggs: Column) -> DataFrame:
    recency = F.struct(_sortable_semester(), "last_entry")
    is_regular = F.col("is_arrear") == "N"
    return with_all_clear(
        statements.groupBy(*STUDENT_KEY).agg(
            F.sum("attempted").alias("total_subjects_attempted"),
            F.sum("passed").alias("total_subjects_passed"),
            F.min("first_entry").alias("first_entry"),
            last_non_blank("gpa", recency, preferred=is_regular).alias("gpa"),
            last_non_blank("cgpa", recency, preferred=is_regular).alias("cgpa"),
            *extra_aggs,
        )
    )


def student_totals(attempts: DataFrame) -> DataFrame:
    """Return each student's attempt and pass counts, ``first_entry`` and ``all_clear`` flag."""
    return with_all_clear(
        attempts.groupBy(*STUDENT_KEY).agg(
            F.count("subject_code").alias("total_subjects_attempted"),
            F.count_if("pass_flag").alias("total_subjects_passed"),
            F.min("entry_order").alias("first_entry"),
        )
    )


def student_records(attempts: DataFrame) -> DataFrame:
    """Return each student's totals with the latest reported ``gpa`` and ``cgpa`` as strings.

    Each average is the last non-blank value by semester and then input order, so the two may come
    from different semesters. Arrear attempts are used only for students who have no other rows.
    """
    return _aggregate_per_student(_aggregate_mark_statements(attempts))


def student_overall(
    attempts: DataFrame,
    biodata: DataFrame,
    cohorts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each student's cumulative record: ``OVERALL_COLUMNS`` and ``first_entry``.

    The counts of arrear and current-semester rows include placeholders.
    """

    def count_entries_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("entries")).otherwise(0))

    students = _aggregate_per_student(
        with_current_semester(_aggregate_mark_statements(attempts), cohorts, settings),
        count_entries_if(F.col("is_arrear") == "Y").alias("arrear_subjects_attempted"),
        count_entries_if(is_current_sitting()).alias("current_semester_attempts"),
    )
    return with_demographics(students, biodata).select(*OVERALL_COLUMNS, "first_entry")


def semester_summary(attempts: DataFrame) -> DataFrame:
    """Return attempt and pass counts and the first reported averages per student and semester."""
    return (
        _aggregate_mark_statements(attempts)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            F.sum("attempted").alias("subjects_attempted"),
            F.sum("passed").alias("subjects_passed"),
            to_yes_no_flag(F.bool_or(F.col("is_arrear") == "Y")).alias(
                "is_arrear_semester"
            ),
            first_non_blank("gpa", F.col("first_entry")).alias("gpa"),
            first_non_blank("cgpa", F.col("first_entry")).alias("cgpa"),
        )
    )


def all_clear_registers(students: DataFrame) -> DataFrame:
    """Return the all-clear students, numbered within their cohort in order of first appearance."""
    all_clear_df = students.where(F.col("all_clear") == 1).select(
        *STUDENT_KEY, "first_entry"
    )
    return number_rows(all_clear_df, COHORT_KEY, ["first_entry"]).drop("first_entry")


def with_ledger_order(
    attempts: DataFrame, entry_order: str = "entry_order"
) -> DataFrame:
    """Number each cohort's rows by student, then semester, with arrears before regular rows."""
    order_cols = ["register_no", _sortable_semester(), F.desc("is_arrear"), entry_order]
    return number_rows(attempts, COHORT_KEY, order_cols)
