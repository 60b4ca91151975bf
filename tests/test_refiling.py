"""Test which rows skip the semester reassignment joins. All students and marks are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

from markledger.operators import filing
from markledger.queries.jobs import refile_sheet_semesters
from markledger.sinks.reports import ReportStore
from tests.support.builders import grid, make_sheet_tables, store
from tests.support.compare import assert_rows


def test_rows_with_semester_in_sheet_name_are_written_without_join(
    spark, tmp_path, monkeypatch
):
    refile_spy = Mock(wraps=filing.refile)
    monkeypatch.setattr(filing, "refile", refile_spy)
    sheet_rows = {"Sem 1": "100001,U\n100002,A", "Arrears": "100001,B"}
    sheets = [
        {"sheet_name": name, "grid": grid(f"Reg No,CS101 (4)\n{sheet_rows[name]}")}
        for name in sheet_rows
    ]
    catalog = [{"subject_code": "CS101", "credit": "4", "semester": "1"}]
    data_dir = store(
        tmp_path / "data", subject_catalog=catalog, **make_sheet_tables(sheets)
    )
    report_store = ReportStore(spark, str(tmp_path / "out"))

    assert_rows(
        refile_sheet_semesters(spark, data_dir, report_store.path),
        [(1, "100001", 1, 1, 0)],
    )
    written_df = report_store.read("master_results_refiled").select("semester", "grade")
    assert_rows(written_df, [(1, "U"), (1, "A"), (1, "B")])
    assert_rows(refile_spy.call_args.args[0].select("source_sheet"), [("Arrears",)])
