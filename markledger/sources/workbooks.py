"""Parallel ingestion of uploaded xlsx workbooks.

Files are decoded into *blocks*: up to a few thousand rows of one sheet, together with the
sheet's first two rows. Each block carries its own headers, so downstream steps can parse rows
without a join or a shuffle. An unreadable file or sheet produces one empty block with a
``read_error`` (``sheet_idx`` 0 for a file) instead of failing the batch.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from markledger.sources import xlsx
from markledger.storage import get_conf_bytes, estimate_size_bytes, land

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

RESULTS = "results"
CATALOG = "catalog"
BIODATA = "biodata"
UPLOAD_KINDS = (RESULTS, CATALOG, BIODATA)

UPLOAD_COLUMNS = ("file_id", "cohort_id", "kind", "file_path")


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching uploads or blocks of the given kinds."""
    return F.col("kind").isin(*kinds)


def _has_few_splits(uploads: DataFrame) -> bool:
    """Return whether the uploads have too few input splits to use every core."""
    spark = uploads.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    threshold_bytes = num_cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return (
        estimate_size_bytes(uploads) < threshold_bytes
        and len(uploads.inputFiles()) < num_cores
    )


def decode_workbooks(
    uploads: DataFrame,
    only: DataFrame | None = None,
    exclude: DataFrame | None = None,
    all_sheets: bool = False,
) -> DataFrame:
    """Decode uploads into blocks within the scan tasks.

    Decoding costs far more per byte than scanning, so an input with fewer splits than cores is
    repartitioned first. Larger inputs are not.

    Args:
        uploads: rows of the ``workbook_files`` table.
        only, exclude: the ``file_id`` values to decode or to skip. Pass the shorter list. It is
            materialized so that Spark can tell when to broadcast it instead of shuffling the files.
        all_sheets: also read sheets after the first in catalog and biodata files, which no
            analysis uses.
    """
    needs_repartition = _has_few_splits(uploads)
    for file_ids, join_type in ((only, "left_semi"), (exclude, "left_anti")):
        if file_ids is not None:
            uploads = uploads.join(
                land(file_ids.select("file_id"), "files"), "file_id", join_type
            )
    sheet_limit = F.when(F.lit(not all_sheets) & ~is_kind(RESULTS), 1).alias(
        "sheet_limit"
    )
    uploads = uploads.select(*UPLOAD_COLUMNS, "file_bytes", sheet_limit)
    if needs_repartition:
        uploads = uploads.repartition(
            uploads.sparkSession.sparkContext.defaultParallelism
        )
    return uploads.mapInArrow(xlsx.decode_batches, from_arrow_schema(xlsx.BLOCK_SCHEMA))


def block_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into sheet rows with ``row_idx``, the ``cells`` map and the block columns."""
    return blocks.select("*", F.inline("rows")).drop("rows")


def explode_block_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into cells with ``row_idx``, ``col_idx``, ``cell_text`` and block columns."""
    cell = F.explode("cells").alias("col_idx", "cell_text")
    return block_rows(blocks).select("*", cell).drop("cells")


def extract_workbook_cells(blocks: DataFrame) -> DataFrame:
    """Return the text of every non-empty cell with its file, sheet, row and column."""
    return explode_block_cells(blocks).select(
        "file_id", "sheet_idx", "sheet_name", "row_idx", "col_idx", "cell_text"
    )


def build_sheet_inventory(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet or unreadable file, with its status, size and read error."""
    sheets = (
        blocks.select("*", F.inline_outer("rows"))
        .groupBy(*UPLOAD_COLUMNS, "sheet_idx", "sheet_name", "read_error")
        .agg(
            F.coalesce(F.sum(F.array_size(F.map_keys("cells"))), F.lit(0)).alias(
                "cell_count"
            ),
            F.max("row_idx").alias("last_row"),
            F.max(F.array_max(F.map_keys("cells"))).alias("last_col"),
        )
    )
    status = (
        F.when(F.col("sheet_idx") == 0, "unreadable_file")
        .when(F.col("read_error").isNotNull(), "unreadable_sheet")
        .when(F.col("cell_count") == 0, "blank")
        .otherwise("ok")
    )
    return sheets.withColumn("status", status)


def find_read_errors(blocks: DataFrame) -> DataFrame:
    """Return unreadable files and sheets with their errors. Also accepts a sheet inventory."""
    return blocks.where(F.col("read_error").isNotNull()).select(
        *UPLOAD_COLUMNS, "sheet_idx", "sheet_name", "read_error"
    )
