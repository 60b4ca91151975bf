"""Consecutive row numbers within groups of any size, in a deterministic pseudorandom order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from markledger.llm.staging import stage

# A block is up to 2 ** 20 consecutive rows of a single partition.
_BLOCK_BITS = 20


def stage_in_blocks(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` for ``add_shuffled_row_number``, adding a ``_block`` id stable under retries."""
    block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    return stage(df.withColumn("_block", block_id), label)


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")


def add_shuffled_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by the hash of ``key_cols``.

    ``df`` must come from ``stage_in_blocks``, and ``group_col`` must not contain nulls. Rows with
    the same group, key and block form a *bucket*. Cumulative counts over each group's hash ranges,
    and over the buckets in each range, give every bucket's starting offset. The full rows are then
    shuffled by bucket, which avoids skew from large groups or heavily duplicated rows.

    Duplicates get consecutive numbers, independent of the number of ranges or blocks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Wrap the key columns in a struct to make the join null-safe.
    keyed = df.withColumn("_identity", F.struct(*key_cols))
    key_hash = F.xxhash64("_identity")
    bucket_cols = [group_col, "_identity", "_block"]
    hash_range = F.shiftright(key_hash, 62 - n_partitions.bit_length()).alias("_range")

    group_window = Window.partitionBy(group_col).orderBy("_range")
    range_counts = keyed.groupBy(group_col, hash_range).count()
    range_offsets = range_counts.select(
        group_col, "_range", _count_preceding_rows(group_window).alias("_start")
    )

    range_window = Window.partitionBy(group_col, "_range").orderBy(
        key_hash, "_identity", "_block"
    )
    bucket_counts = (
        keyed.groupBy(bucket_cols)
        .count()
        .select("*", hash_range)
        .join(range_offsets, [group_col, "_range"])
    )
    bucket_offsets = bucket_counts.select(
        *bucket_cols,
        (F.col("_start") + _count_preceding_rows(range_window)).alias("_first"),
    )

    duplicate_index = (
        F.row_number().over(Window.partitionBy(bucket_cols).orderBy("_block")) - 1
    )
    # A sort-merge join reuses the window's partitioning and sort order, avoiding another shuffle.
    numbered = keyed.withColumn("_copy", duplicate_index).join(
        bucket_offsets.hint("merge"), bucket_cols
    )
    row_number = (F.col("_first") + F.col("_copy")).alias(output_col)
    return numbered.select(*df.drop("_block").columns, row_number)
