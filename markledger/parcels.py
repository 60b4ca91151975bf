"""Shuffle sheet data as *parcels*: compressed batches of rows from one block of a sheet.

Cells and attempts are small and similar to their neighbours, so shuffling them individually takes
several times as many bytes as shuffling them in batches. Each parcel is built from rows that a
task reads close together. Input order is arbitrary; poor locality only produces more parcels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markledger import parcel_codec
from markledger.sources.xlsx import BLOCK_ROWS
from markledger.storage import land

# Pickle the codec by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(parcel_codec)

# Sorting this many master rows takes about 100 MB of memory per task.
ROWS_PER_TASK = 250_000
# Minimum number of rows that justifies a separate task, even if cores are idle.
_MIN_ROWS = 20_000
_ROWS_PER_TICKET = 16

_ROWS_DDL = "rows array<struct<row_idx int, cells array<struct<col_idx int, cell_text string>>>>"


def block_no() -> Column:
    """Return the number of the block that contains sheet row ``row_idx``."""
    return F.expr(f"row_idx div {BLOCK_ROWS}")


def _extend_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns_ddl)]).toNullable()


def pack(rows: DataFrame, sheet: Sequence[str], along: Sequence[str] = ()) -> DataFrame:
    """Pack rows into the ``sheet`` columns, ``block_no``, ``size`` (row count) and ``parcel``.

    ``rows`` must have ``row_idx`` and only string, numeric and boolean columns. Rows within a
    parcel are sorted by the ``along`` columns, which should cluster similar values.
    """
    keys = [*sheet, "block_no"]
    keyed_df = rows.withColumn("block_no", block_no())
    schema = _extend_schema(keyed_df.select(*keys), "size bigint, parcel binary")
    return keyed_df.mapInArrow(
        partial(parcel_codec.pack_batches, keys=keys, along=along), schema
    )


def assemble_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet row, with ``row_idx``, the ``cells`` map and its block's columns.

    ``blocks`` must have a ``parcels`` array containing all of the block's cell parcels.
    """
    headers = blocks.drop("parcels")
    return (
        blocks.select(*headers.columns, "parcels")
        .mapInArrow(parcel_codec.assemble_batches, _extend_schema(headers, _ROWS_DDL))
        .select(*headers.columns, F.inline("rows"))
        .withColumn("cells", F.map_from_entries("cells"))
    )


def spread_by_sheet(rows: DataFrame, sheet: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``sheet`` and block, into partitions that can be sorted in memory."""
    keys = [*sheet, "block_no"]
    parcels = land(pack(rows, sheet), "parcels")
    total_rows = parcels.agg(F.sum("size")).first()[0] or 1
    min_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, total_rows // _MIN_ROWS
    )
    # Spark balances partitions by record count, not size, so weight large parcels with null rows.
    padding_ids = F.sequence(F.lit(1), F.ceil(F.col("size") / _ROWS_PER_TICKET))
    payload_df = rows.drop(*sheet)
    unpack = partial(
        parcel_codec.unpack_batches, schema=to_arrow_schema(payload_df.schema)
    )
    return (
        parcels.withColumn("ticket", F.explode(padding_ids))
        .select(*keys, F.when(F.col("ticket") == 1, F.col("parcel")).alias("parcel"))
        .repartitionByRange(
            max(min_partitions, math.ceil(total_rows / ROWS_PER_TASK)), *keys
        )
        .select(*sheet, "parcel")
        .mapInArrow(
            unpack, rows.select(*sheet, *payload_df.columns).schema.toNullable()
        )
        .select(*rows.columns)
    )
