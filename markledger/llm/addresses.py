"""Look up per-row verdicts by row address to avoid shuffling document text.

Operators compute their results (verdicts) on narrow projections. Once the verdicts are too large
to broadcast, joining them back would shuffle all document text. Instead, each row is addressed by
its file path and row index, verdicts are stored by address, and each scan task reads the verdicts
for its own row range. This works the same way at any data size, and a retried task reads the
same verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from markledger.llm.files import resolve_uri
from markledger.llm.staging import freeing_shuffles, stage
from markledger.llm.workers import prepare_workers
from markledger.storage import qualified_uri, scratch_path

# "block" identifies a range of 2 ** 14 rows in one file; "place" is the row offset within it.
ADDRESS_COLUMNS = ("block", "place")
_ROW_OFFSET_BITS = 14

# Small row groups let a task read one block's verdicts from a file containing many blocks.
_ROW_GROUP_BYTES = 1 << 20
_ROW_WISE_OPERATORS = ("Project", "Filter")


def _is_file_scan(rows: DataFrame) -> bool:
    """Check whether the plan is a Parquet scan with only deterministic projections and filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.deterministic() and plan.nodeName() in _ROW_WISE_OPERATORS:
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return False
    try:
        rows.select(rows.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


@dataclass(frozen=True)
class AddressedTable:
    """A table in which every row, including duplicates, has a unique address."""

    rows: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> AddressedTable:
        """Wrap ``rows``, staging them first unless they come from a simple Parquet scan."""
        return cls(rows if _is_file_scan(rows) else stage(rows, "addressed"))

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the ``block`` and ``place`` address columns, followed by ``columns``."""
        return self.rows.select(*self._address(), *columns)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return full rows whose address is not in ``excluded_df``. Text never leaves the JVM."""
        verdicts = VerdictStore.post(excluded_df, F.lit(True))
        prepare_workers(self.rows.sparkSession)
        return self.rows.filter(verdicts.at(*self._address()).isNull())

    def file_bytes(self) -> int:
        scan = self.rows._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        return int(str(scan.stats().sizeInBytes()))

    def _address(self) -> tuple[Column, Column]:
        metadata = self.rows.metadataColumn("_metadata")
        block = F.xxhash64(
            metadata["file_path"], F.shiftright(metadata["row_index"], _ROW_OFFSET_BITS)
        )
        row_offset = metadata["row_index"] % (1 << _ROW_OFFSET_BITS)
        return block.alias("block"), row_offset.cast("int").alias("place")


@dataclass(frozen=True)
class VerdictStore:
    """Verdicts keyed by row address, stored in a shared directory partitioned by block bucket."""

    uri: str
    buckets: int
    kind: DataType

    @classmethod
    def post(cls, rows: DataFrame, verdict: Column) -> VerdictStore:
        """Write each row's ``verdict`` to a new store. Addresses in ``rows`` must be unique."""
        spark = rows.sparkSession
        path = scratch_path(spark, "verdicts")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod("block", F.lit(num_buckets)).alias("bucket")
        verdicts_df = rows.select(bucket, *ADDRESS_COLUMNS, verdict.alias("verdict"))
        with freeing_shuffles(spark):
            (
                verdicts_df.hint("rebalance", "bucket")
                .sortWithinPartitions("bucket", *ADDRESS_COLUMNS)
                .write.option("parquet.block.size", _ROW_GROUP_BYTES)
                .parquet(path, partitionBy="bucket", compression="snappy")
            )
        verdict_type = verdicts_df.schema.toNullable()["verdict"].dataType
        return cls(qualified_uri(spark, path), num_buckets, verdict_type)

    def at(self, block: Column, place: Column) -> Column:
        """Return a column with the verdict for each address, or null if there is none."""

        def fetch(block_ids: pa.Array, row_offsets: pa.Array) -> pa.Array:
            return self.fetch(block_ids, row_offsets)

        return F.arrow_udf(fetch, self.kind)(block, place)

    def fetch(self, block_ids: pa.Array, row_offsets: pa.Array) -> pa.Array:
        """Look up verdicts within a task for addresses in scan order, returning null if absent."""
        block_ids_np = block_ids.to_numpy()
        run_starts = [
            0,
            *(np.flatnonzero(block_ids_np[1:] != block_ids_np[:-1]) + 1).tolist(),
        ]
        chunks = []
        for start, end in zip(
            run_starts, [*run_starts[1:], len(block_ids_np)], strict=True
        ):
            stored_offsets, verdicts = _read_block_verdicts(
                self, int(block_ids_np[start])
            )
            chunks.append(
                verdicts.take(pc.index_in(row_offsets[start:end], stored_offsets))
            )
        return pa.concat_arrays(chunks)


def _read_block(file: pa.NativeFile, block: int) -> pa.Table:
    parquet_file = pq.ParquetFile(file)
    row_groups = map(
        parquet_file.metadata.row_group, range(parquet_file.num_row_groups)
    )
    block_stats = (group.column(0).statistics for group in row_groups)
    group_indices = [
        i for i, stats in enumerate(block_stats) if stats.min <= block <= stats.max
    ]
    table = parquet_file.read_row_groups(group_indices, use_threads=False)
    return table.filter(pc.equal(table["block"], block))


@lru_cache(maxsize=1)
def _read_block_verdicts(
    verdicts: VerdictStore, block: int
) -> tuple[pa.Array, pa.Array]:
    """Return the row offsets and corresponding verdicts stored for one block."""
    filesystem, store_path = resolve_uri(verdicts.uri)
    # An empty bucket has no directory, but an unreachable store must not be treated as empty.
    if filesystem.get_file_info(store_path).type == fs.FileType.NotFound:
        raise FileNotFoundError(verdicts.uri)
    selector = fs.FileSelector(
        f"{store_path}/bucket={block % verdicts.buckets}", allow_not_found=True
    )
    schema = pa.schema({"place": pa.int32(), "verdict": to_arrow_type(verdicts.kind)})
    tables = [schema.empty_table()]
    for file_info in filesystem.get_file_info(selector):
        if file_info.extension == "parquet":
            with filesystem.open_input_file(file_info.path) as file:
                tables.append(
                    _read_block(file, block).select(schema.names).cast(schema)
                )
    row_offsets, values = pa.concat_tables(tables).columns
    return row_offsets.combine_chunks(), values.combine_chunks()
