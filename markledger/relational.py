"""Generic DataFrame operations designed to stay efficient under data skew."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    Spark pushes a filter below ``withColumns`` by inlining a column's expression at every
    reference, which duplicates regex evaluation. It does not push such filters through a generator.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    No broadcast hint is applied. Spark broadcasts the lookup table if it is small enough;
    otherwise it shuffles both sides and adaptive query execution (AQE) splits skewed partitions.

    AQE only applies this skew join optimisation when both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. A lookup table just aggregated by the
    same keys, or a ``groupBy`` on cohort and student after a join on cohort, would silently disable
    it. Adding the hash of the keys to the join condition gives the join a distinct partitioning,
    which keeps it eligible.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    equals = F.equal_null if null_safe else operator.eq
    conditions = [
        equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def keep_last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire last row by ``order_by`` (nulls sort first).

    Uses an aggregation, so rows with a hot key are partially aggregated before the shuffle.
    ``extra_aggs`` are additional aggregates computed over all rows of each key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(last_row, *extra_aggs)
        .select("*", "_last.*")
        .drop("_last")
    )
