"""Bloom filters and pushdown predicates that prune rows by key at scan time, before any shuffle.

Both filters are built from a materialized table of keys, have no false negatives, and are bounded
in size. The false positive rate grows with the number of keys.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from markledger.concurrency import run_concurrently

# Size of the ``split_by_bloom_filter`` bit set in 64-bit words: 8 MB, regardless of key count.
SIEVE_WORDS = 1 << 20
_BITS_PER_KEY = 4
# A column with more distinct values than this only gets a min/max range predicate.
LISTED_VALUES = 64


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``keys`` on columns ``names``.

    Each key sets a few bits in one word of a blocked Bloom filter. The false positive rate is about
    1 in 5,000 with a million keys and 1 in 20 with ten million. The key columns must have the same
    types in both DataFrames.
    """
    key_hash = F.xxhash64(*names)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(SIEVE_WORDS))
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _range_predicate(keys: DataFrame, names: Sequence[str]) -> Column:
    column_stats = keys.agg(
        *(F.struct(F.min(n), F.max(n), F.bool_or(F.isnull(n))) for n in names)
    )
    predicates = []
    for name, (min_value, max_value, has_null) in zip(
        names, column_stats.first(), strict=True
    ):
        in_range = (
            F.lit(False)
            if min_value is None
            else F.col(name).between(min_value, max_value)
        )
        predicates.append(in_range | F.isnull(name) if has_null else in_range)
    return reduce(operator.and_, predicates)


def _equals_any(name: str, values: Sequence) -> Column:
    """Build an OR tree of equalities. Unlike a long IN list, it lets Parquet skip pages between values."""
    if len(values) == 1:
        return F.col(name).eqNullSafe(values[0])
    mid = len(values) // 2
    return _equals_any(name, values[:mid]) | _equals_any(name, values[mid:])


def _in_list_predicate(keys: DataFrame, name: str) -> Column:
    values = [row[0] for row in keys.select(name).distinct().take(LISTED_VALUES + 1)]
    return (
        _equals_any(name, values) if 0 < len(values) <= LISTED_VALUES else F.lit(True)
    )


def build_pushdown_filter(keys: DataFrame, clustered: Sequence[str] = ()) -> Column:
    """Build a predicate that matches all ``keys`` and lets Parquet skip row groups and pages.

    Every string and integer column gets a min/max range. The ``clustered`` columns, by which the
    files are sorted or partitioned, are also matched by value when their cardinality is low.
    """
    names = [
        f.name for f in keys.schema if isinstance(f.dataType, IntegralType | StringType)
    ]
    if not names:
        return F.lit(True)
    in_list_jobs = (
        partial(_in_list_predicate, keys, name) for name in names if name in clustered
    )
    predicates = run_concurrently(
        keys.sparkSession, [partial(_range_predicate, keys, names), *in_list_jobs]
    )
    return reduce(operator.and_, predicates)
