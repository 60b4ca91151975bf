"""Cluster students into mentoring profiles by the mean and variability of their grades."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.keys import STUDENT_KEY
from markledger.operators.averages import has_credit
from markledger.operators.feed import filter_regular_sittings
from markledger.storage import checkpoint_reliably

_FEATURE_COLUMNS = ("mean_points", "sd_points")
_GRID_CELLS_PER_POINT = 100


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))


def cluster_students(
    attempts: DataFrame, num_profiles: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster students by k-means on the mean and the standard deviation of their points.

    Profiles are numbered from 1 in ascending order of mean points. The model is fitted on the
    weighted centroids of a fine grid whose size is bounded by the ten-point scale, so iteration
    cost is independent of the number of students. Each student is assigned to the nearest centre.
    """
    students = checkpoint_reliably(
        filter_regular_sittings(attempts)
        .where(has_credit())
        .groupBy(*STUDENT_KEY)
        .agg(
            F.avg("grade_point").alias("mean_points"),
            F.stddev_pop("grade_point").alias("sd_points"),
        )
    )
    if students.isEmpty():
        return students.withColumn("profile", F.lit(1))
    grid = students.groupBy(
        *(
            F.floor(F.col(feature) * _GRID_CELLS_PER_POINT)
            for feature in _FEATURE_COLUMNS
        )
    ).agg(
        F.count("*").alias("weight"),
        *(F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS),
    )
    kmeans = KMeans(
        k=num_profiles, weightCol="weight", seed=seed, maxIter=200, tol=1e-3
    )
    clustered = kmeans.fit(_with_features(checkpoint_reliably(grid))).transform(
        _with_features(students)
    )

    cluster_means = clustered.groupBy("prediction").agg(
        F.avg("mean_points").alias("level")
    )
    sorted_cluster_ids = F.sort_array(F.collect_list(F.struct("level", "prediction")))[
        "prediction"
    ]
    profile = F.array_position(
        F.lit(cluster_means.agg(sorted_cluster_ids).first()[0]), F.col("prediction")
    )
    return clustered.select(*students.columns, profile.cast("int").alias("profile"))
