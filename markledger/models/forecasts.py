"""Forecast a student's semester results from their earlier semesters.

Each student's latest semester is held out for prediction and excluded from training. Features use
only the semesters before the target semester, and never include gender or community.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markledger.keys import STUDENT_KEY, STUDENT_SEMESTER_KEY
from markledger.operators.averages import gpa_sums
from markledger.operators.feed import filter_regular_sittings
from markledger.settings import DEFAULTS, Settings
from markledger.storage import checkpoint_reliably

_RIDGE_PENALTY = 1e-3


def _build_semester_features(attempts: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per student and regular semester, keeping window partitions small.

    ``level`` is the mean grade with failures scored one point below the pass mark, which tracks
    ability better than scoring them as 0. Passes without points are uninformative and excluded.
    """
    level = F.when(~F.col("pass_flag"), settings.pass_points - 1).when(
        F.col("grade_point") > 0, F.col("grade_point")
    )
    return (
        filter_regular_sittings(attempts)
        .where(F.col("semester") >= 1)
        .groupBy(*STUDENT_SEMESTER_KEY)
        .agg(
            F.count("*").alias("load"),
            F.avg((~F.col("pass_flag")).cast("int")).alias("failure_share"),
            F.coalesce(F.avg(level), F.lit(settings.pass_points)).alias("level"),
            *gpa_sums(settings),
        )
        .withColumn("gpa", F.col("weighted_points") / F.col("credits"))
    )


def _history_window() -> WindowSpec:
    return Window.partitionBy(*STUDENT_KEY).orderBy("semester")


def _previous_value(col_name: str) -> Column:
    return F.lag(col_name).over(_history_window())


def _prior_mean(col_name: str) -> Column:
    return F.avg(col_name).over(
        _history_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_train_predict(
    semesters: DataFrame, features: list[Column], *output_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Split semesters with prior history into a training set and a holdout of the latest ones."""
    examples = checkpoint_reliably(
        semesters.select(
            *STUDENT_SEMESTER_KEY,
            *output_cols,
            F.array(*features).alias("features"),
            _previous_value("semester").isNotNull().alias("has_history"),
            F.lead("semester").over(_history_window()).isNull().alias("is_latest"),
        ).where("has_history")
    ).withColumn("features", array_to_vector(F.col("features")))
    return examples.where("NOT is_latest"), examples.where("is_latest")


def failure_risk(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each student's probability of a failure in their latest semester, and the outcome.

    Fits a logistic regression on earlier grades and the number of subjects taken. If no student
    has three semesters there is no training data, and the prediction falls back to the fraction
    of first semesters with a failure.
    """
    features = [
        _prior_mean("level"),
        _previous_value("level"),
        _prior_mean("failure_share"),
        _previous_value("failure_share"),
        F.log("load"),
    ]
    train_df, holdout_df = _split_train_predict(
        _build_semester_features(attempts, settings),
        features,
        (F.col("failure_share") > 0).cast("int").alias("failed"),
        (_previous_value("failure_share") > 0).cast("int").alias("failed_before"),
    )
    if train_df.isEmpty():
        risk = F.lit(holdout_df.agg(F.avg("failed_before")).first()[0]).cast("double")
    else:
        estimator = LogisticRegression(
            labelCol="failed", family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        holdout_df = estimator.fit(train_df).transform(holdout_df)
        risk = vector_to_array(F.col("probability"))[1]
    return holdout_df.select(*STUDENT_SEMESTER_KEY, "failed", risk.alias("risk"))


def next_gpa(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each student's predicted, actual and previous GPA for their latest semester.

    Fits a ridge regression on earlier grades and clips predictions to the valid GPA range. If no
    student has three GPAs there is no training data, and the previous GPA is carried forward.
    """
    features = [
        _previous_value("gpa"),
        _prior_mean("gpa"),
        _prior_mean("level"),
        _prior_mean("failure_share"),
    ]
    train_df, holdout_df = _split_train_predict(
        _build_semester_features(attempts, settings).dropna(subset=["gpa"]),
        features,
        F.col("gpa").alias("actual_gpa"),
        _previous_value("gpa").alias("previous_gpa"),
    )
    forecast = F.col("previous_gpa")
    if not train_df.isEmpty():
        estimator = LinearRegression(
            labelCol="actual_gpa", solver="normal", regParam=_RIDGE_PENALTY
        )
        holdout_df = estimator.fit(train_df).transform(holdout_df)
        forecast = F.col("prediction")
    min_gpa = F.lit(settings.pass_points)
    max_gpa = F.lit(max(settings.grade_points.values()))
    predicted_gpa = F.greatest(min_gpa, F.least(max_gpa, forecast)).alias(
        "predicted_gpa"
    )
    return holdout_df.select(
        *STUDENT_SEMESTER_KEY, "actual_gpa", "previous_gpa", predicted_gpa
    )
