"""Test that reports shuffled in batches are written in source cell order. All data is synthetic."""

from __future__ import annotations

import csv

from markledger import parcels
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from tests.support.compare import assert_rows

CELL_KEY_COLUMNS = ["sheet_id", "row_idx", "col_idx"]


def test_batched_shuffle_preserves_values_and_splits_long_sheet_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "ROWS_PER_TASK", 4000)
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "1L cohort_id",
        "if(id % 9 = 0, -3L, 5L) sheet_id",
        "int(20000 - id) row_idx",
        "2 col_idx",
        "array('', ' 007', 'a,\"é', null)[id % 4] note",
        "nullif(id, 3) / 7e9 credit",
        "nullif(id % 3, 2) = 0 passed",
    )
    report_store = ReportStore(spark, str(tmp_path))
    report_store.write(
        Report("marks", df, CELL_KEY_COLUMNS, spread=WriteDistribution.BY_SHEET)
    )
    assert report_store.read("marks").exceptAll(df).isEmpty()
    part_files = sorted(tmp_path.glob("marks/*/*.csv"))
    records = (
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    )
    written_keys = [
        tuple(int(record[name]) for name in CELL_KEY_COLUMNS) for record in records
    ]
    assert len(part_files) > 2 and written_keys == sorted(written_keys)
    assert_rows(written_keys, df.select(*CELL_KEY_COLUMNS))
