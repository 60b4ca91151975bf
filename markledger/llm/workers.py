"""Run this package's Python code on executors over size-limited Arrow chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markledger.storage import qualified_uri, read_bytes, scratch_path, write_bytes

# Vectorized code needs tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 6_000_000
# A tokenizer with a 250,000-entry vocabulary takes about half of this limit.
MAX_BROADCAST_FILE_BYTES = 64 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-workers.zip"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per application."""
    context = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(qualified_uri(spark, path))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already configured.

    The executor and its Python worker each hold a few off-heap copies of a batch.
    """
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a small file, such as a vocabulary, to all executors."""
    content = read_bytes(spark, path)
    if len(content) > MAX_BROADCAST_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return spark.sparkContext.broadcast(content)


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive strings or lists totalling at most ``limit`` bytes or items.

    A value larger than ``limit`` gets its own slice.
    """
    is_list = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + limit, side="right")),
        )
        yield slice(start, stop)
        start = stop


def map_partition(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition's chunks. It must yield columns matching ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch[sized_by])
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return the ``schema`` columns by name."""
    return map_partition(df, partial(map, func), schema, sized_by)
