"""Compute grade point averages and validate the printed values against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.functions.aggregates import first_non_blank
from markledger.functions.numbers import (
    AVERAGE_RANGE,
    is_finite,
    round_two_places,
    to_average,
    to_number,
)
from markledger.functions.text import normalize_token, strip_to_null, translate
from markledger.keys import ENROLMENT_KEY, STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.catalog import with_catalog
from markledger.operators.layouts import WIDE
from markledger.relational import with_computed_columns
from markledger.settings import DEFAULTS, Settings

# Both fall between multiples of 0.01, so two-decimal values never land exactly on the threshold.
PRINTED_GPA_TOLERANCE = 0.015
GPA_DROP_THRESHOLD = 1.005

MOVING_AVERAGE_SEMESTERS = 3


def has_credit() -> Column:
    """Return whether ``credit`` is finite and positive."""
    return (F.col("credit") > 0) & is_finite("credit")


def counts_toward_gpa(settings: Settings = DEFAULTS) -> Column:
    """Return whether an attempt counts toward the GPA. Failures are excluded from both sums."""
    return has_credit() & (F.col("grade_point") >= settings.pass_points)


def gpa_sums(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """Return the ``weighted_points`` and ``credits`` aggregates, whose ratio is the GPA."""
    credit = F.when(counts_toward_gpa(settings), F.col("credit"))
    weighted_points = F.sum(credit * F.col("grade_point"))
    return weighted_points.alias("weighted_points"), F.sum(credit).alias("credits")


def _filter_regular_semesters(attempts: DataFrame) -> DataFrame:
    return attempts.where((F.col("is_arrear") == "N") & (F.col("semester") >= 1))


def compute_gpa_and_cgpa(
    attempts: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each semester's GPA and the running CGPA from grades and catalog credits.

    Each subject counts once per semester, using the student's highest grade point for it.
    """
    best_grades = (
        attempts.where(F.col("semester") >= 1)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.max("grade_point").alias("grade_point"))
    )
    # Deduplication leaves few rows per student, so partitioning by student lets the aggregation
    # and the window share one shuffle.
    semester_totals = (
        with_catalog(best_grades, catalog)
        .where(counts_toward_gpa(settings))
        .repartition(*STUDENT_KEY)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(*gpa_sums(settings))
    )
    cumulative_window = Window.partitionBy(*STUDENT_KEY).orderBy("semester")
    cumulative_credits = F.sum("credits").over(cumulative_window)
    return semester_totals.select(
        *STUDENT_SEMESTER_KEY,
        "credits",
        round_two_places(F.col("weighted_points") / F.col("credits")).alias("gpa"),
        cumulative_credits.alias("cumulative_credits"),
        round_two_places(
            F.sum("weighted_points").over(cumulative_window) / cumulative_credits
        ).alias("cgpa"),
    )


def _classify_printed_gpa() -> Column:
    """Classify the ``printed`` GPA string by comparing it with the numeric ``computed`` GPA."""
    printed = to_number("printed")
    return (
        F.when(F.col("printed").isNull(), "not_printed")
        .when(printed.isNull(), "not_a_number")
        .when(~printed.between(*AVERAGE_RANGE), "out_of_range")
        .when(F.col("computed").isNull(), "not_computable")
        .when(F.abs(printed - F.col("computed")) > PRINTED_GPA_TOLERANCE, "differs")
        .otherwise("agrees")
    )


def audit_printed_gpa(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find regular semesters whose printed GPA is non-numeric, out of range or miscalculated."""
    totals_by_printed_gpa = (
        _filter_regular_semesters(attempts)
        .groupBy(*STUDENT_SEMESTER_KEY, "gpa")
        .agg(*gpa_sums(settings), F.min("entry_order").alias("first_entry"))
    )
    return (
        totals_by_printed_gpa.groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            first_non_blank("gpa", F.col("first_entry")).alias("printed"),
            round_two_places(F.sum("weighted_points") / F.sum("credits")).alias(
                "computed"
            ),
        )
        .withColumn("finding", _classify_printed_gpa())
        .where(F.col("finding").isin("not_a_number", "out_of_range", "differs"))
    )


def audit_wide_gpa(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the printed and computed GPA for each student row of the wide sheets.

    Each row contains all its inputs, so the sums run left to right within the row, with no shuffle.
    """
    points_by_grade = {
        name.upper(): points for name, points in settings.grade_points.items()
    }

    def with_grade_points(subject: Column) -> Column:
        grade = normalize_token(F.try_element_at("cells", subject["col_idx"]))
        return subject.withField("points", translate(grade, points_by_grade))

    def earns_credit(subject: Column) -> Column:
        credit = subject["credit"]
        return (
            (credit > 0)
            & is_finite(credit)
            & (subject["points"] >= settings.pass_points)
        )

    passed_subjects = F.filter(F.transform("subjects", with_grade_points), earns_credit)
    credits = F.aggregate("earned", F.lit(0.0), lambda acc, x: acc + x["credit"])
    weighted_points = F.aggregate(
        "earned", F.lit(0.0), lambda acc, x: acc + x["credit"] * x["points"]
    )
    gpa_columns = {
        "printed": strip_to_null("gpa"),
        "credits": credits,
        "computed": round_two_places(F.try_divide(weighted_points, credits)),
    }
    wide_rows = with_computed_columns(
        rows.where(F.col("layout") == WIDE), {"earned": passed_subjects}
    )
    return with_computed_columns(wide_rows, gpa_columns).select(
        "sheet_id",
        "row_idx",
        *STUDENT_SEMESTER_KEY,
        *gpa_columns,
        _classify_printed_gpa().alias("finding"),
    )


def gpa_progression(attempts: DataFrame) -> DataFrame:
    """Return each student's printed GPA by semester, with the previous GPA and a moving average."""
    gpa = to_average("gpa")
    semester_gpas = (
        _filter_regular_semesters(attempts)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(F.min_by(gpa, F.when(gpa.isNotNull(), F.col("entry_order"))).alias("gpa"))
        .dropna(subset=["gpa"])
    )
    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("semester")
    moving_window = student_window.rowsBetween(
        1 - MOVING_AVERAGE_SEMESTERS, Window.currentRow
    )
    is_sharp_drop = F.coalesce(
        F.col("previous_gpa") - F.col("gpa") > GPA_DROP_THRESHOLD, F.lit(False)
    )
    return semester_gpas.withColumns(
        {
            "previous_gpa": F.lag("gpa").over(student_window),
            "moving_mean": F.avg("gpa").over(moving_window),
        }
    ).withColumn("sharp_fall", is_sharp_drop)
