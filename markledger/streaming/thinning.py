"""Map-side pre-aggregation to reduce a stream before it is shuffled.

Streaming aggregations combine rows on the map side, but streaming deduplication and joins do
not: a million copies of a row would all be shuffled to one task. These helpers pre-aggregate
each Arrow batch locally. The pre-aggregation is stateless and does not change any result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _aggregate_per_batch(
    df: DataFrame, keys: Sequence[str], aggregates: list[tuple[str, str]]
) -> DataFrame:
    """Aggregate each Arrow batch separately. An aggregate ``(col, func)`` yields ``col_func``."""
    agg_fields = [
        StructField(f"{name}_{func}", df.schema[name].dataType)
        for name, func in aggregates
    ]
    schema = StructType([*(df.schema[key] for key in keys), *agg_fields])

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            yield from groups.aggregate(aggregates).select(schema.names).to_batches()

    return df.mapInArrow(aggregate_batches, schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it is first seen."""
    return _aggregate_per_batch(df, df.columns, []).dropDuplicates()


def compute_partial_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial sums per key. All non-key columns must be of type ``bigint``."""
    measures = df.drop(*keys).columns
    return _aggregate_per_batch(df, keys, [(name, "sum") for name in measures]).toDF(
        *keys, *measures
    )


def keep_min_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Keep each batch's minimum and maximum among rows that differ only in ``value_col``."""
    keys = df.drop(value_col).columns
    min_max = F.array_distinct(F.array(f"{value_col}_min", f"{value_col}_max"))
    aggregated = _aggregate_per_batch(
        df, keys, [(value_col, "min"), (value_col, "max")]
    )
    return aggregated.select(*keys, F.explode(min_max).alias(value_col))
