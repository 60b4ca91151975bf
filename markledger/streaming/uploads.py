"""Streaming ingestion of uploaded results workbooks into a cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.sinks.merged import MergedTable
from markledger.sources.workbooks import (
    RESULTS,
    explode_block_cells,
    decode_workbooks,
    is_kind,
)
from markledger.storage import checkpoint_reliably
from markledger.streaming.live import LiveTable

_UPLOAD_COLUMNS = ("file_path", "file_id", "cohort_id")
_UPLOADS_SCHEMA = (
    "file_path string, file_id bigint, cohort_id bigint, read_error string"
)
_CELLS_SCHEMA = """
    file_path string, file_id bigint, cohort_id bigint, sheet_idx int, sheet_name string,
    row_idx int, col_idx int, cell_text string"""


class CellStore:
    """Stores the cells and metadata of the latest upload for each file path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._uploads = MergedTable(
            spark, f"{path}/uploads", _UPLOADS_SCHEMA, ["file_path"]
        )
        self._cells = MergedTable(spark, f"{path}/cells", _CELLS_SCHEMA, ["file_path"])

    def ingest(self, uploads: DataFrame) -> None:
        """Overwrite the cells for each upload's path, unless a newer upload is already stored.

        An unreadable upload clears the cells for its path. Upload metadata is committed after
        the cells, so an interrupted upload is ingested again on retry.
        """
        newer_uploads = self._uploads.superseding(
            uploads.select(*_UPLOAD_COLUMNS), precedence=["file_id"]
        )
        blocks = checkpoint_reliably(decode_workbooks(uploads, only=newer_uploads))
        file_error = F.when(F.col("sheet_idx") == 0, F.col("read_error")).alias(
            "read_error"
        )
        files = blocks.where("sheet_idx <= 1 AND block_no = 0").select(
            *_UPLOAD_COLUMNS, file_error
        )
        self._cells.replace(files, explode_block_cells(blocks))
        self._uploads.upsert(files)

    def cells(self) -> DataFrame:
        """Return the stored cells."""
        return self._cells.read()

    def unreadable_files(self) -> DataFrame:
        """Return the latest uploads that could not be opened, with their errors."""
        return self._uploads.read().where(F.col("read_error").isNotNull())

    def inventory(self) -> DataFrame:
        """Return each path's latest upload with a readable flag and its sheet and cell counts."""
        counts = (
            self.cells()
            .groupBy("file_path")
            .agg(
                F.count_distinct("sheet_idx").alias("sheets"),
                F.count("*").alias("cells"),
            )
        )
        readable = F.col("read_error").isNull().alias("readable")
        files = self._uploads.read().select(*_UPLOAD_COLUMNS, readable)
        return files.join(counts, "file_path", "left").fillna(0, ["sheets", "cells"])


def live_cells(uploads: DataFrame, path: str) -> LiveTable:
    """Stream uploads into the :class:`CellStore` at ``path``. ``read`` returns its inventory."""
    store = CellStore(uploads.sparkSession, path)
    result_uploads = uploads.where(is_kind(RESULTS))
    writer = result_uploads.writeStream.foreachBatch(
        lambda batch, _: store.ingest(batch)
    )
    return LiveTable(path, writer, store.inventory)
