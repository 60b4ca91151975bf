"""Pass rates and grade distributions by subject, semester, college and demographic group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.functions.numbers import percentage
from markledger.keys import COHORT_KEY, SITTING_KEY, STUDENT_KEY
from markledger.operators.biodata import DEMOGRAPHICS, with_demographics
from markledger.operators.cohorts import with_cohort_label
from markledger.operators.feed import (
    PUBLICATION_ORDER,
    filter_regular_sittings,
    drop_placeholders,
)
from markledger.ordering import number_rows
from markledger.settings import DEFAULTS, Settings

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _attempt_and_pass_counts() -> tuple[Column, Column]:
    return F.count("*").alias("attempts"), F.count_if("pass_flag").alias("passes")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def subject_outcomes(attempts: DataFrame) -> DataFrame:
    """Count distinct students and passing attempts per cohort, semester and subject.

    Passes are not deduplicated, so the percentage can exceed 100. Placeholders form a row with a
    null subject. ``position`` numbers a cohort's rows by semester and subject, nulls last.
    """
    outcomes = (
        attempts.groupBy(*COHORT_KEY, "semester", "subject_code")
        .agg(
            F.count_distinct("register_no").alias("total"),
            F.count_if("pass_flag").alias("passed"),
        )
        .withColumn("pass_pct", percentage("passed", "total"))
    )
    order = [F.asc_nulls_last("semester"), F.asc_nulls_last("subject_code")]
    return number_rows(outcomes, COHORT_KEY, order)


def semester_overview(attempts: DataFrame) -> DataFrame:
    """Summarize students, attempts and pass rate per cohort and non-null semester."""
    return (
        attempts.where(F.col("semester").isNotNull())
        .groupBy(*COHORT_KEY, "semester")
        .agg(
            F.count_distinct("register_no").alias("unique_students"),
            F.count("subject_code").alias("subjects_attempted"),
            F.count_if("pass_flag").alias("subjects_passed"),
        )
        .withColumn("pass_pct", percentage("subjects_passed", "subjects_attempted"))
    )


def grade_distribution(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute grade counts and the mean and median grade points per subject and session.

    The median is derived from cumulative counts, so it is exact without collecting the grades.
    """
    column_by_points = {
        points: "grade_" + grade.lower().replace("+", "_plus")
        for grade, points in settings.grade_points.items()
    } | {0: "grade_other"}
    counts = {
        points: F.count_if(F.col("grade_point") == points).alias(name)
        for points, name in column_by_points.items()
    }

    def get_points_at_rank(rank: Column) -> Column:
        """Return the grade points of the attempt at a 1-based rank, in ascending order."""
        cumulative_count, cases = F.lit(0), []
        for points in sorted(column_by_points):
            cumulative_count = cumulative_count + F.col(column_by_points[points])
            cases.append(F.when(cumulative_count >= rank, points))
        return F.coalesce(*cases)

    median_rank = (F.col("attempts") + 1) / 2
    return (
        drop_placeholders(attempts)
        .groupBy("subject_code", "exam_session")
        .agg(
            F.count("*").alias("attempts"),
            *counts.values(),
            F.avg("grade_point").alias("mean_points"),
        )
        .withColumn(
            "median_points",
            (
                get_points_at_rank(F.floor(median_rank))
                + get_points_at_rank(F.ceil(median_rank))
            )
            / 2,
        )
    )


def hardest_subjects(
    attempts: DataFrame, cohorts: DataFrame, top_n: int = 5, min_attempts: int = 20
) -> DataFrame:
    """Return each college's ``top_n`` subjects with the lowest pass rate in regular sittings.

    Subjects with fewer than ``min_attempts`` at a college are not ranked there, but still count
    toward the university's rate.
    """
    per_cohort = filter_regular_sittings(attempts).groupBy(*COHORT_KEY, "subject_code")
    per_college = (
        with_cohort_label(
            per_cohort.agg(*_attempt_and_pass_counts()), cohorts, "college_code"
        )
        .groupBy("college_code", "subject_code")
        .agg(*_sum_columns("attempts", "passes"))
    )
    subject_window = Window.partitionBy("subject_code")
    rates = {
        "pass_rate": F.col("passes") / F.col("attempts"),
        "university_pass_rate": F.sum("passes").over(subject_window)
        / F.sum("attempts").over(subject_window),
    }
    rank_window = Window.partitionBy("college_code").orderBy(
        "pass_rate", F.desc("attempts"), "subject_code"
    )
    return (
        per_college.withColumns(rates)
        .where(F.col("attempts") >= min_attempts)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("college_code", "place", "subject_code", "attempts", *rates)
    )


def college_rollup(students: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Roll up student counts and pass rate by college, programme and intake, with subtotals.

    ``level`` is the number of those three columns that a row is grouped by, which distinguishes a
    subtotal from a group whose value is null.
    """
    hierarchy = ("college_code", "programme", "intake_year")
    per_cohort = students.groupBy(*COHORT_KEY).agg(
        F.count("*").alias("students"),
        F.sum("all_clear").alias("all_clear_students"),
        F.sum("total_subjects_attempted").alias("attempts"),
        F.sum("total_subjects_passed").alias("passes"),
    )
    measures = ("students", "all_clear_students", "attempts", "passes")
    level = (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level")
    return (
        per_cohort.join(cohorts, list(COHORT_KEY), "left")
        .rollup(*hierarchy)
        .agg(level, *_sum_columns(*measures))
        .select(
            "level",
            *hierarchy,
            *measures,
            percentage("passes", "attempts").alias("pass_pct"),
        )
    )


def equity_gaps(attempts: DataFrame, biodata: DataFrame) -> DataFrame:
    """Compare each gender's and community's regular pass rate with all others', per subject."""
    group_counts = (
        with_demographics(filter_regular_sittings(attempts), biodata)
        .groupBy("subject_code", *DEMOGRAPHICS)
        .agg(*_attempt_and_pass_counts())
        .unpivot(
            ["subject_code", "attempts", "passes"],
            DEMOGRAPHICS,
            "dimension",
            "group_name",
        )
        .groupBy("subject_code", "dimension", "group_name")
        .agg(*_sum_columns("attempts", "passes"))
    )
    dimension_window = Window.partitionBy("subject_code", "dimension")

    def sum_other_groups(name: str) -> Column:
        return F.sum(name).over(dimension_window) - F.col(name)

    return group_counts.select(
        "subject_code",
        "dimension",
        "group_name",
        "attempts",
        (F.col("passes") / F.col("attempts")).alias("pass_rate"),
        F.try_divide(sum_other_groups("passes"), sum_other_groups("attempts")).alias(
            "rest_pass_rate"
        ),
    )


def estimate_distinct_candidates(attempts: DataFrame) -> DataFrame:
    """Estimate distinct student counts by subject, by session, by both and overall.

    One HyperLogLog sketch is built per subject and session, and the coarser levels merge those,
    so the entries are scanned once and no student id is shuffled.
    """
    subject = F.col("subject_code")
    session = F.col("exam_session")
    sketch = F.hll_sketch_agg(F.xxhash64(*STUDENT_KEY), _SKETCH_PRECISION)
    levels = F.lit(["subject_session", "subject", "session", "all"])
    return (
        drop_placeholders(attempts)
        .groupBy(subject, session)
        .agg(F.count("*").alias("attempts"), sketch.alias("sketch"))
        .cube(subject, session)
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            *_sum_columns("attempts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_students"),
        )
        .select("level", subject, session, "attempts", "approx_students")
    )


def revaluations(attempts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Count the sittings whose grade was raised or lowered, per college and subject.

    Results are ordered by pass flag, then by grade points. Only a sitting's first and last
    publications are compared, so resent rows and reverted changes do not count as revaluations.
    """
    result = F.struct("pass_flag", "grade_point")
    order = F.struct(*PUBLICATION_ORDER)
    sittings = (
        drop_placeholders(attempts)
        .groupBy(*SITTING_KEY)
        .agg(
            F.min_by(result, order).alias("first"),
            F.max_by(result, order).alias("last"),
        )
    )
    first, last = F.col("first"), F.col("last")
    return (
        with_cohort_label(sittings, cohorts, "college_code")
        .groupBy("college_code", "subject_code")
        .agg(
            F.count("*").alias("sittings"),
            F.count_if(last > first).alias("raised"),
            F.count_if(last < first).alias("lowered"),
            F.count_if(last["pass_flag"] & ~first["pass_flag"]).alias("fail_to_pass"),
            F.count_if(first["pass_flag"] & ~last["pass_flag"]).alias("pass_to_fail"),
        )
        .withColumn(
            "changed_pct", percentage(F.col("raised") + F.col("lowered"), "sittings")
        )
    )
