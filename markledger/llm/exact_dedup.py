"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Each input partition starts as one sorted run of distinct digests, each with its preferred id and
row count. Every round merges runs whose ids differ only in their low bits, as in a binomial tree.
To avoid a single-task bottleneck at the root, runs are split into buckets (``lane``) by digest
prefix, and each round multiplies the bucket count by the factor that it divides the run count by.
A digest enters a merge at most once per run, so there is no task skew even if a third of the
corpus is duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.documents import (
    ascii_lower,
    select_kept_rows,
    attach_text,
    row_key,
    sanitize_text,
)
from markledger.llm.staging import stage
from markledger.relational import lookup

TextFunction = Callable[[Column], Column]

# Entries with the same digest are merged only if their secondary hash (witness) also matches.
_ENTRY_KEY = ("digest", "witness")
_INITIAL_BUCKET_BITS = 8
_LEADING_BITS = 56
# Duplicates are compared in subgroups of about 2 ** 5 texts.
_SUBGROUP_BITS = 5


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest."""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _entries(
    docs: DataFrame, normalize: TextFunction, digest: TextFunction, keep_largest: bool
) -> DataFrame:
    """Materialize one digest entry per row. Each group keeps the row with the lowest ``claim``."""
    text, key = F.col("text"), F.col("row_key")
    rank = F.bitwise_not(key["doc_id"]) if keep_largest else key["doc_id"]
    priority = F.struct(
        key["unnamed"].alias("unnamed"),
        rank.alias("rank"),
        key,
        F.monotonically_increasing_id().alias("serial"),
    )
    entries = docs.select(row_key(), normalize(sanitize_text()).alias("text")).select(
        F.spark_partition_id().alias("run"),
        digest(text).alias("digest"),
        F.xxhash64(F.octet_length(text), text).alias("witness"),
        priority.alias("claim"),
        F.lit(1).alias("copies"),
    )
    return stage(entries, "digests")


def _merge_equal_entries(entries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate entries with equal keys. Taking ``min`` of a struct forces a sort aggregate."""
    min_priority = F.min("claim").alias("claim")
    total_copies = F.sum("copies").alias("copies")
    return entries.groupBy(*group_cols, *_ENTRY_KEY).agg(min_priority, total_copies)


def _digest_bucket(num_bits: int) -> Column:
    prefix = F.conv(F.hex(F.substring("digest", 1, _LEADING_BITS // 8)), 16, 10).cast(
        "long"
    )
    return F.shiftright(prefix, _LEADING_BITS - num_bits)


def merge_runs(entries: DataFrame, levels_per_round: int) -> DataFrame:
    """Tree-merge all runs into one row per entry key, with its minimum ``claim`` and row count."""
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    parent_run = F.shiftright("run", levels_per_round).alias("run")
    # In the first round, each partition sorts and pre-aggregates its entries before the shuffle.
    runs = _merge_equal_entries(entries, parent_run)
    for level in range(levels_per_round, max_run_id.bit_length(), levels_per_round):
        bucketed = runs.withColumns(
            {"run": parent_run, "lane": _digest_bucket(_INITIAL_BUCKET_BITS + level)}
        )
        sorted_runs = bucketed.repartition("run", "lane").sortWithinPartitions(
            "run", "lane", *_ENTRY_KEY
        )
        runs = _merge_equal_entries(sorted_runs, "run", "lane")
    return runs.select(
        *_ENTRY_KEY, F.col("claim").alias("best"), F.col("copies").alias("group_size")
    )


def verify_duplicate_groups(
    docs: DataFrame, report: DataFrame, normalize: TextFunction
) -> None:
    """Compare the normalized texts in each duplicate group byte for byte, and raise on a mismatch.

    Each group is salted into subgroups of a few dozen texts. Each subgroup is checked and passes
    one representative text to the next level, so large groups do not cause task skew.
    """
    members = (
        report.filter("group_size > 1")
        .select("row_key", "group_id", "group_size")
        .distinct()
    )
    max_group_size = members.agg(F.max("group_size")).first()[0] or 1
    texts = attach_text(docs, members).select(
        "group_id",
        F.pmod(F.xxhash64("row_key"), "group_size").alias("lot"),
        (F.col("group_size") - 1).alias("last_lot"),
        normalize(F.col("text")).alias("text"),
        F.lit(False).alias("mixed"),
    )
    parent_subgroup_cols = [
        F.shiftright(name, _SUBGROUP_BITS).alias(name) for name in ("lot", "last_lot")
    ]
    has_mismatch = (F.bool_or("mixed") | (F.min("text") != F.max("text"))).alias(
        "mixed"
    )
    for _ in range(0, (max_group_size - 1).bit_length(), _SUBGROUP_BITS):
        subgroups = texts.groupBy("group_id", *parent_subgroup_cols).agg(
            F.min("text").alias("text"), has_mismatch
        )
        texts = subgroups.filter("mixed OR last_lot > 0")
    if collision_count := texts.filter("mixed").count():
        raise DigestCollisionError(
            f"{collision_count} groups hold different texts; did the input change?"
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    normalize: TextFunction = ascii_lower,
    digest: TextFunction = sha256,
    levels_per_round: int = 3,
    confirm: bool = True,
) -> DataFrame:
    """Group documents by normalized text and select one row to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``group_id`` and
    ``row_key`` for every row. The smallest id is kept, or the largest with ``keep_largest``; a null
    id is kept only if the group has no non-null id. Repeated rows all count toward the group size,
    and exactly one row per group is ``kept``. Null and empty texts form one group, and long texts
    are compared in full. Extra columns are ignored, and empty input produces no rows.

    Each round merges ``2 ** levels_per_round`` runs and checks matching digests against an
    independent hash of the length and text. With ``confirm``, the texts of all duplicates are then
    re-read and compared, so no document is dropped based on hashes alone.
    """
    if levels_per_round < 1:
        raise ValueError("levels_per_round must be at least 1")
    entries = _entries(docs, normalize, digest, keep_largest)
    report = lookup(entries, merge_runs(entries, levels_per_round), _ENTRY_KEY).select(
        F.col("claim.row_key.doc_id"),
        F.col("best.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.serial") == F.col("best.serial")).alias("kept"),
        "digest",
        F.col("best.serial").alias("group_id"),
        F.col("claim.row_key"),
    )
    if confirm:
        report = stage(report, "duplicates")
        verify_duplicate_groups(docs, report, normalize)
    return report


def drop_exact_duplicates(
    docs: DataFrame, keep_largest: bool = False, normalize: TextFunction = ascii_lower
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, keep_largest, normalize))
