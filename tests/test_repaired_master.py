"""Tests for writing the repaired master table. All students and marks are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

from markledger.queries.jobs import recover_rejected_rows
from markledger.sinks import reports
from tests.support.builders import grid, make_sheet_tables, store


def test_recovered_row_is_written_in_source_order_using_sheet_partitioning(
    spark, tmp_path, monkeypatch
):
    spread_spy = Mock(wraps=reports.spread_by_sheet)
    monkeypatch.setattr(reports, "spread_by_sheet", spread_spy)
    sheet = {
        "sheet_name": "Sem 1",
        "grid": grid("Reg No,CS101 (4)\n100001,A\n10-0001,U\n100002,B"),
    }
    report_store = reports.ReportStore(spark, str(tmp_path / "out"))
    recover_rejected_rows(
        spark, store(tmp_path / "data", **make_sheet_tables([sheet])), report_store.path
    )
    assert [
        row.grade for row in report_store.read("master_results_repaired").collect()
    ] == list("AUB")
    spread_spy.assert_called_once()
