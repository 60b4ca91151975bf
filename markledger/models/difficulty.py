"""Estimate subject difficulty, adjusted for the ability of the students who took each subject.

Points are modelled as the overall mean plus a student effect plus a subject effect, with a ridge
penalty on both kinds of effect. Given the subject effects, each student's effect has a closed
form. Substituting it leaves a linear system over the subjects alone (the Schur complement), which
is solved by preconditioned conjugate gradients. The solver is matrix-free: each matrix-vector
product is one pass over the enrolments, and every vector is a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.keys import STUDENT_KEY
from markledger.operators.averages import has_credit
from markledger.operators.feed import filter_regular_sittings
from markledger.relational import lookup
from markledger.storage import land

_MAX_ITERATIONS = 200

# Ratings below this use an absolute tolerance, since relative error is meaningless near zero.
_MIN_RATING = 1e-3


def _student_total(value: Column) -> Column:
    """Sum ``value`` over each student's enrolments, which have one row per distinct subject."""
    return F.sum(value).over(Window.partitionBy(*STUDENT_KEY))


def _student_residual(value: Column) -> Column:
    """Subtract the student effect's contribution from an enrolment's total."""
    return value - F.col("share") * _student_total(value)


def _initial_state(enrolments: DataFrame, penalty: float) -> DataFrame:
    """Initialize each subject's rating to the overall mean and compute its residual."""
    attempts = F.col("attempts")
    residual_cols = {
        "free_points": _student_residual(F.col("points")),
        "free_attempts": _student_residual(attempts),
    }
    subjects = land(
        enrolments.withColumns(residual_cols)
        .groupBy("subject_code")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "points", *residual_cols)
            ),
            (F.sum(attempts * (1 - F.col("share"))) + penalty).alias("diagonal"),
        ),
        "ratings",
    )
    mean = subjects.agg(F.sum("points") / F.sum("attempts")).first()[0] or 0.0
    return subjects.select(
        "subject_code",
        "attempts",
        "points",
        "diagonal",
        (F.col("free_attempts") + penalty).alias("row_sum"),
        F.lit(mean).alias("rating"),
        (F.col("free_points") - mean * F.col("free_attempts")).alias("residual"),
        F.lit(0.0).alias("direction"),
    )


def _with_matvec_product(
    state: DataFrame, enrolments: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector."""
    products = (
        lookup(enrolments, state.select("subject_code", "direction"), ["subject_code"])
        .withColumn(
            "product", _student_residual(F.col("attempts") * F.col("direction"))
        )
        .groupBy("subject_code")
        .agg(F.sum("product").alias("product"))
    )
    matvec = F.col("product") + penalty * F.col("direction")
    updated_state = (
        state.join(products, "subject_code").withColumn("image", matvec).drop("product")
    )
    return land(updated_state, "ratings")


def _solve_ratings(
    enrolments: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned_residual = residual / F.col("diagonal")
    state = _initial_state(enrolments, penalty)
    previous_norm_sq = 1.0
    for _ in range(_MAX_ITERATIONS):
        # The matrix has positive row sums and no positive off-diagonal entries, so each rating's
        # error is bounded by max(|residual| / row_sum).
        norm_sq, error_bound, min_abs_rating = state.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(residual) / F.col("row_sum")),
            F.greatest(F.min(F.abs("rating")), F.lit(_MIN_RATING)),
        ).first()
        if not norm_sq or error_bound <= tolerance * (min_abs_rating - error_bound):
            return state
        next_direction = (
            preconditioned_residual + norm_sq / previous_norm_sq * direction
        )
        state = _with_matvec_product(
            state.withColumn("direction", next_direction), enrolments, penalty
        )
        step_size = norm_sq / state.agg(F.sum(direction * F.col("image"))).first()[0]
        state = state.withColumns(
            {
                "rating": F.col("rating") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        )
        previous_norm_sq = norm_sq
    raise RuntimeError(f"subject ratings did not converge in {_MAX_ITERATIONS} steps")


def rate_subjects(
    attempts: DataFrame, penalty: float = 10.0, tolerance: float = 0.002
) -> DataFrame:
    """Return each subject's unadjusted mean points and the expected points for an average student.

    Only regular sittings that carry credit are used. Lower ``adjusted_points`` means harder.

    Args:
        penalty: ridge penalty that shrinks effects toward 0, measured in attempts.
        tolerance: maximum relative error of any rating.
    """
    enrolments = (
        filter_regular_sittings(attempts)
        .where(has_credit())
        .groupBy(*STUDENT_KEY, "subject_code")
        .agg(F.count("*").alias("attempts"), F.sum("grade_point").alias("points"))
        .withColumn(
            "share", F.col("attempts") / (_student_total(F.col("attempts")) + penalty)
        )
        .persist()
    )
    try:
        ratings = _solve_ratings(enrolments, penalty, tolerance)
    finally:
        enrolments.unpersist()
    return ratings.select(
        "subject_code",
        "attempts",
        (F.col("points") / F.col("attempts")).alias("mean_points"),
        F.col("rating").alias("adjusted_points"),
    )
