"""Landing job: ingest results workbooks into sheet and cell tables so they are decoded only once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.operators.uploads import decode_latest
from markledger.ordering import number_rows
from markledger.relational import lookup
from markledger.sources.tables import LANDED_TABLES, LANDINGS_DIR, write_table
from markledger.sources.workbooks import RESULTS, explode_block_cells
from markledger.storage import ManifestLog, exists, land

_SHEET_KEY = ("file_id", "sheet_idx")


def land_sheets(uploads: DataFrame, data_dir: str) -> None:
    """Load the latest results uploads into the ``result_sheets`` and ``sheet_cells`` tables.

    Sheets are numbered from 1 in file and tab order. A file that cannot be opened is recorded as
    one unreadable sheet named after its path. Both tables are written to a new directory and then
    committed atomically, so the job is safe to interrupt and rerun.

    Raises:
        FileExistsError: if either table exists in ``data_dir`` and was not written by this job.
    """
    spark = uploads.sparkSession
    for unmanaged_path in (f"{data_dir}/{table}.parquet" for table in LANDED_TABLES):
        if exists(spark, unmanaged_path):
            raise FileExistsError(
                f"{unmanaged_path} exists and was not written by this job"
            )
    manifest_log = ManifestLog(spark, f"{data_dir}/{LANDINGS_DIR}")
    version, _ = manifest_log.latest()
    version_dir = f"{version:010d}-{uuid.uuid4().hex}"

    blocks = land(decode_latest(uploads, RESULTS), "blocks")
    is_first_block = F.col("block_no") == 0
    sheet_ids = land(
        number_rows(
            blocks.where(is_first_block).select(*_SHEET_KEY), (), _SHEET_KEY, "sheet_id"
        ),
        "ids",
    )
    blocks = lookup(blocks, sheet_ids, _SHEET_KEY).withColumns(
        {
            "sheet_name": F.coalesce("sheet_name", "file_path"),
            "landed_at": F.current_timestamp(),
        }
    )
    write_table(
        explode_block_cells(blocks), f"{manifest_log.path}/{version_dir}", "sheet_cells"
    )
    write_table(
        blocks.where(is_first_block),
        f"{manifest_log.path}/{version_dir}",
        "result_sheets",
    )
    manifest_log.publish(version, {"folder": version_dir})
