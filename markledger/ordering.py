"""Skew-resistant row numbering and ranking within groups of any size.

A window partitioned by cohort would process the largest cohort in a single task. These operators
split each group into ordered ranges, count the rows in each, and run the window over the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName
from markledger.relational import lookup
from markledger.storage import fits_broadcast, land, checkpoint_reliably


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window) - F.col("_rows")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, ordered by ``order_cols``.

    The rows are globally sorted and eagerly checkpointed, so that recomputation after an executor
    loss cannot move a row to another partition once the partitions have been counted. The result
    keeps that order, so writers do not need another global sort.
    """
    sorted_df = checkpoint_reliably(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_key = [*group_cols, "_piece"]
    if sorted_df.rdd.getNumPartitions() <= 1:
        # The input was small enough for Spark to use a single partition, so no offsets are needed.
        row_number = F.row_number().over(
            Window.partitionBy(*partition_key).orderBy("_serial")
        )
        return sorted_df.coalesce(1).select(
            *df.columns, row_number.cast("bigint").alias(output_col)
        )
    preceding_count = _count_preceding_rows(
        Window.partitionBy(*group_cols).orderBy("_piece")
    )
    offsets = (
        sorted_df.groupBy(*partition_key)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(
            *partition_key,
            (preceding_count + 1 - F.col("_first_serial")).alias("_shift"),
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias(output_col)
    offsets = land(offsets, "shifts")
    if fits_broadcast(offsets):
        joined_df = sorted_df.join(F.broadcast(offsets), partition_key, "left")
    else:
        joined_df = sorted_df.join(offsets, partition_key, "left").orderBy("_serial")
    return joined_df.select(*df.columns, position)


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    bucket_fn: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add a rank column: 1 plus the number of rows in the group with a greater ``score_col``.

    ``bucket_fn`` must map scores to a bounded number of buckets and preserve their order. One
    window then runs over a group's buckets and another over a bucket's distinct scores, so neither
    grows with the row count, regardless of ties.
    """
    score_counts = (
        df.groupBy(*group_cols, score_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", bucket_fn(F.col(score_col)))
    )
    bucket_offset = _count_preceding_rows(
        Window.partitionBy(*group_cols).orderBy(F.desc("_band"))
    )
    buckets = (
        score_counts.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*group_cols, "_band", bucket_offset.alias("_above"))
    )
    offset_in_bucket = _count_preceding_rows(
        Window.partitionBy(*group_cols, "_band").orderBy(F.desc(score_col))
    )
    ranks = score_counts.join(buckets, [*group_cols, "_band"]).select(
        *group_cols,
        score_col,
        (F.col("_above") + offset_in_bucket + 1).alias(output_col),
    )
    return lookup(df, ranks, [*group_cols, score_col])
