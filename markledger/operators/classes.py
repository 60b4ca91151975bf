"""Build degree class and merit reports from one record per student."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.demographics import FEMALE, MALE, normalize_gender
from markledger.functions.numbers import percentage, to_average, to_number
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.biodata import DEMOGRAPHICS
from markledger.operators.cohorts import with_cohort_label
from markledger.ordering import rank_descending
from markledger.settings import DEFAULTS, Settings
from markledger.storage import checkpoint_reliably

# Categories of the class performance report, in display order.
CATEGORIES = (
    "Appeared",
    "Passed with First Class",
    "Passed with Second Class",
    "Total Passed",
    "Yet to Pass",
)

CUT_OFF_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The relative rank error of an approximate cut-off is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _category_conditions(settings: Settings) -> dict[str, Column]:
    """Map each class performance category to its membership condition. Categories overlap."""
    is_clear = F.col("all_clear").eqNullSafe(1)
    is_first_class = F.col("cgpa") >= settings.first_class_cgpa
    conditions = (
        F.lit(True),
        is_clear & is_first_class,
        is_clear & ~is_first_class,
        is_clear,
        ~is_clear,
    )
    return dict(zip(CATEGORIES, conditions, strict=True))


def category_position(category_col: str) -> Column:
    """Return the 1-based report position of the category in ``category_col``."""
    return F.array_position(F.lit(list(CATEGORIES)), F.col(category_col))


def degree_classes(students: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign each student the most specific class performance category that they match."""
    _, *conditions = _category_conditions(settings).items()
    category = F.coalesce(*(F.when(condition, name) for name, condition in conditions))
    typed_students = students.withColumn("cgpa", to_number("cgpa"))
    return typed_students.select(
        *STUDENT_KEY, "all_clear", "cgpa", category.alias("category")
    )


def class_performance(
    students: DataFrame,
    group_cols: Sequence[str] = COHORT_KEY,
    settings: Settings = DEFAULTS,
    deduplicate_ids: bool = False,
) -> DataFrame:
    """Count boys, girls and all students in each of the five categories, per group.

    An all-clear student without a numeric CGPA counts as passed but gets no degree class.
    Students of unknown gender are counted only in the total.

    Args:
        students: rows with ``register_no``, ``gender``, ``cgpa`` and ``all_clear``.
        group_cols: the columns that identify a class.
        deduplicate_ids: set when a student may have several rows. Each student is then counted
            once in every category that any of their rows matches.
    """
    category_structs = F.array(
        *(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(category).alias("category"),
                condition.alias("total"),
            )
            for position, (category, condition) in enumerate(
                _category_conditions(settings).items(), start=1
            )
        )
    )
    normalized_columns = {
        "gender": normalize_gender("gender"),
        "cgpa": to_number(F.col("cgpa").cast("string")),
    }
    gender_flags = {
        "boys": F.col("total") & (F.col("gender") == MALE),
        "girls": F.col("total") & (F.col("gender") == FEMALE),
    }
    memberships = (
        students.withColumns(normalized_columns)
        .select(*group_cols, "register_no", "gender", F.inline(category_structs))
        .withColumns(gender_flags)
    )
    report_key = [*group_cols, "position", "category"]
    count_cols = ("boys", "girls", "total")
    if deduplicate_ids:
        memberships = memberships.groupBy(*report_key, "register_no").agg(
            *(F.bool_or(name).alias(name) for name in count_cols)
        )
    return memberships.groupBy(*report_key).agg(
        *(F.count_if(name).alias(name) for name in count_cols)
    )


def gender_community(students: DataFrame) -> DataFrame:
    """Build the equity report: all-clear students by cohort, gender and community."""
    return (
        students.groupBy(*COHORT_KEY, *DEMOGRAPHICS)
        .agg(
            F.count("*").alias("total_students"),
            F.sum("all_clear").alias("all_clear_students"),
        )
        .withColumn("all_clear_pct", percentage("all_clear_students", "total_students"))
    )


def _with_numeric_cgpa(students: DataFrame) -> DataFrame:
    return students.select(*STUDENT_KEY, to_average("cgpa").alias("cgpa")).dropna(
        subset=["cgpa"]
    )


def _cgpa_bucket(cgpa: Column) -> Column:
    return F.floor(cgpa * 100)


def merit_list(students: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank the all-clear students by CGPA, in their cohort and overall. Ties share a rank."""
    is_first_class = F.col("cgpa") >= settings.first_class_cgpa
    degree_class = F.when(is_first_class, "First Class").otherwise("Second Class")
    eligible_students = checkpoint_reliably(
        _with_numeric_cgpa(students.where(F.col("all_clear") == 1))
    )
    ranked = eligible_students.withColumn("degree_class", degree_class)
    for partition_cols, rank_col in ((COHORT_KEY, "cohort_rank"), ((), "overall_rank")):
        ranked = rank_descending(ranked, partition_cols, "cgpa", _cgpa_bucket, rank_col)
    return ranked


def cgpa_cut_offs(students: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Approximate each programme's CGPA quantiles using mergeable sketches, avoiding a sort."""
    quantiles = F.percentile_approx(
        "cgpa", list(CUT_OFF_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_cohort_label(_with_numeric_cgpa(students), cohorts, "programme")
        .groupBy("programme")
        .agg(
            F.count("*").alias("students"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CUT_OFF_QUANTILES)
            ),
        )
    )
