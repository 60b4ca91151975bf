"""Result sheets, either read from a landed cell table or decoded directly from workbooks.

Both representations expose the same three views, so layout operators work with either:

* ``heads``: sheet metadata, one row per sheet, with ``sheet_id``, ``cohort_id``, ``sheet_name``,
  ``read_error``, the header row ``headers`` and the ``second_row`` map;
* ``cells``: one row per non-empty cell;
* ``rows()``: one row per sheet row after the header, with the ``cells`` map and the sheet metadata.

``transform`` adds columns to the sheet metadata or filters it. Those columns are computed once per
sheet and attached to each of its rows. The SQL predicate ``is_whole_file`` matches placeholder
metadata rows for files that cannot be opened.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.functions.headers import build_header_row
from markledger.functions.text import string_array_literal
from markledger.parcels import assemble_rows, block_no, pack
from markledger.sources.workbooks import explode_block_cells, block_rows
from markledger.sources.xlsx import BLOCK_ROWS
from markledger.storage import land

HeaderTransform = Callable[[DataFrame], DataFrame]


def _cell_struct() -> Column:
    return F.struct("col_idx", "cell_text")


def aggregate_sheet_headers(cells: DataFrame) -> DataFrame:
    """Return each sheet's ``headers``, ``second_row`` and last block number.

    All three come from a single aggregate, so plan branches that need different ones still share a
    scan. The aggregation buffer holds the cells of the first two rows (the xlsx format allows at
    most 16,384 per row) and one placeholder entry for each later block.
    """
    row_idx = F.col("row_idx")
    is_top_row = F.col("row_idx") <= 2
    entry_fields = (
        F.when(is_top_row, row_idx).alias("row_idx"),
        F.when(is_top_row, _cell_struct()).alias("cell"),
    )
    entries = F.collect_set(F.struct(*entry_fields, block_no().alias("block_no")))

    def build_row_map(row_number: int) -> Column:
        return F.map_from_entries(
            F.filter(entries, lambda entry: entry["row_idx"] == row_number)["cell"]
        )

    return (
        cells.where("sheet_id IS NOT NULL AND cell_text IS NOT NULL")
        .where(is_top_row | (row_idx >= BLOCK_ROWS))
        .groupBy("sheet_id")
        .agg(
            build_header_row(build_row_map(1)).alias("headers"),
            build_row_map(2).alias("second_row"),
            F.array_max(entries["block_no"]).alias("last_block"),
        )
    )


@dataclass(frozen=True)
class LandedSheets:
    """Sheets backed by the ``result_sheets`` and ``sheet_cells`` tables."""

    heads: DataFrame
    cells: DataFrame

    key: ClassVar[tuple[str, ...]] = ("sheet_id",)
    is_whole_file: ClassVar[str] = "false"

    @classmethod
    def from_tables(
        cls, result_sheets: DataFrame, sheet_cells: DataFrame
    ) -> LandedSheets:
        """Build from the landed tables, ignoring orphaned cells and keeping empty sheets."""
        sheet_list = result_sheets.select(
            "sheet_id", "cohort_id", "sheet_name", "read_error"
        )
        cells = sheet_cells.select("sheet_id", "row_idx", "col_idx", "cell_text")
        # Cells compress so well that Spark could underestimate the header aggregate and broadcast it.
        sheet_metadata = sheet_list.join(
            aggregate_sheet_headers(cells).hint("merge"), "sheet_id", "left"
        )
        return cls(sheet_metadata, cells.where(F.col("cell_text").isNotNull()))

    @classmethod
    def from_frame(
        cls, wide_df: DataFrame, cohort_id: int, sheet_name: str
    ) -> LandedSheets:
        """Convert a DataFrame of any length to one sheet, using its column names as headers.

        Its ``row_idx`` column must start at 2, since row 1 is the header.
        """
        column_names = [name for name in wide_df.columns if name != "row_idx"]
        string_cols = (
            F.col("`{}`".format(name.replace("`", "``"))).cast("string")
            for name in column_names
        )
        single_row_df = wide_df.sparkSession.range(1)
        cells = (
            wide_df.select(
                F.col("row_idx").cast("int"), F.array(*string_cols).alias("texts")
            )
            .union(single_row_df.select(F.lit(1), string_array_literal(column_names)))
            .select("row_idx", F.posexplode("texts").alias("offset", "cell_text"))
            .withColumns(
                {"sheet_id": F.lit(1).cast("bigint"), "col_idx": F.col("offset") + 1}
            )
        )
        sheet_list = wide_df.sparkSession.createDataFrame(
            [(1, cohort_id, sheet_name, None)],
            "sheet_id bigint, cohort_id bigint, sheet_name string, read_error string",
        )
        return cls.from_tables(sheet_list, cells)

    def with_stored_heads(self) -> LandedSheets:
        """Materialize the sheet metadata, saving a scan of the cells in each downstream job."""
        return LandedSheets(land(self.heads, "heads"), self.cells)

    def packed(self) -> PackedSheets:
        """Materialize the metadata and compressed cells, for jobs that read the rows repeatedly."""
        cells = self.cells.select("sheet_id", "row_idx", "col_idx", "cell_text")
        chunks = pack(cells.where(F.col("row_idx") > 1), self.key, along=["col_idx"])
        jobs = [self.with_stored_heads, lambda: land(chunks, "cells")]
        sheets, materialized_chunks = run_concurrently(cells.sparkSession, jobs)
        return PackedSheets(sheets.heads, self.cells, materialized_chunks)

    def transform(self, func: HeaderTransform) -> LandedSheets:
        """Apply a function that adds columns to the sheet metadata or filters it."""
        return replace(self, heads=func(self.heads))

    def up_to_column(self, last_col: int) -> LandedSheets:
        """Prune cells beyond column ``last_col``, leaving the sheet metadata unchanged."""
        return LandedSheets(self.heads, self.cells.where(F.col("col_idx") <= last_col))

    def rows(self) -> DataFrame:
        """Return the rows after the header.

        Co-located cells are partially aggregated into rows before the shuffle. Rows are then joined
        to the sheet metadata on sheet and block, so a very long sheet does not skew the join.
        """
        rows = (
            self.cells.where(F.col("row_idx") > 1)
            .groupBy("sheet_id", "row_idx")
            .agg(F.map_from_entries(F.collect_list(_cell_struct())).alias("cells"))
            .withColumn("block_no", block_no())
        )
        return self._with_head(rows)

    def _with_head(self, rows: DataFrame) -> DataFrame:
        block_numbers = F.sequence(F.lit(0), F.coalesce("last_block", F.lit(0)))
        metadata_per_block = self.heads.withColumn("block_no", F.explode(block_numbers))
        return rows.join(metadata_per_block.hint("merge"), ["sheet_id", "block_no"])


@dataclass(frozen=True)
class PackedSheets(LandedSheets):
    """Landed sheets whose non-header cells are also stored as compressed chunks in ``parcels``."""

    parcels: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows after the header, without the ``headers`` and ``second_row`` columns.

        Compressed cells are joined to the sheet metadata in one shuffle, then unpacked into rows.
        """
        chunks = F.collect_list("parcel").alias("parcels")
        blocks = self.parcels.groupBy("sheet_id", "block_no").agg(chunks)
        return assemble_rows(self._with_head(blocks).drop("headers", "second_row"))


@dataclass(frozen=True)
class DecodedSheets:
    """Sheets backed by decoded blocks. ``sheet_id`` is a struct of file id and sheet index."""

    blocks: DataFrame

    key: ClassVar[tuple[str, ...]] = ("sheet_id.file_id", "sheet_id.sheet_idx")
    is_whole_file: ClassVar[str] = "sheet_id.sheet_idx = 0"

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> DecodedSheets:
        """Build from blocks. An unreadable file becomes one unreadable sheet named by its path."""
        metadata_cols = {
            "sheet_id": F.struct("file_id", "sheet_idx"),
            "sheet_name": F.coalesce("sheet_name", "file_path"),
            "headers": build_header_row("first_row"),
        }
        return cls(blocks.withColumns(metadata_cols))

    @property
    def heads(self) -> DataFrame:
        """Sheet metadata, one row per sheet."""
        return self.blocks.where(F.col("block_no") == 0).drop("rows")

    @property
    def cells(self) -> DataFrame:
        """One row per cell."""
        return explode_block_cells(self.blocks.select("sheet_id", "rows"))

    def transform(self, func: HeaderTransform) -> DecodedSheets:
        """Apply a function that adds columns to the sheet metadata or filters it."""
        return DecodedSheets(func(self.blocks))

    def up_to_column(self, last_col: int) -> DecodedSheets:
        """Return the sheets unchanged. Rows are stored whole, so column pruning saves nothing."""
        return self

    def rows(self) -> DataFrame:
        """Return the rows after the header."""
        return block_rows(self.blocks).where(F.col("row_idx") > 1)


Sheets = LandedSheets | DecodedSheets
