"""Tests for the jobs that export files, recover rows, join all sources and maintain dated history.

All students, names and marks are synthetic test data.
"""

from __future__ import annotations

import csv
from datetime import date

import pytest
from markledger.plans.deliveries import StandingHistory
from markledger.queries.jobs import recover_rejected_rows
from markledger.sinks.reports import ReportStore
from markledger.storage import ManifestLog
from tests.support.builders import (
    attempts,
    grid,
    mark,
    make_sheet_tables,
    store,
    make_upload,
    utc,
    workbook,
)
from tests.support.compare import assert_rows
from tests.support.database import Database
from tests.support.faults import stopped_at

BIODATA_WITHOUT_GENDER = workbook({"Students": grid("Reg No,Caste\n100001,BC")})
CLASS_HEADER = ["Category", "Boys", "Girls", "Total"]


@pytest.fixture
def folder(spark, tmp_path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "out"))


def records(path) -> list[list[str]]:
    with path.open(newline="") as file:
        return list(csv.reader(file))


def results(cohort_id: int, sheet_name: str, *rows: list[str]) -> dict:
    return make_upload(
        "results",
        workbook({sheet_name: [["Reg No", "CS101 (4)", "GPA"], *rows]}),
        cohort_id,
    )


def test_rejected_row_is_recovered_by_first_rule_with_unique_match(
    spark, tmp_path, folder
):
    def make_tables(*ids: str) -> dict:
        other_cells = [
            "x,U,A",
            "ASHA  rao,A,-",
            "Twin,U,U",
            "Twin,A,A",
            "Twin,A,A",
            ",A,A",
            ",A,A",
        ]
        rows = "\n".join(map(",".join, zip(ids, other_cells, strict=True)))
        sheet_texts = (
            "Reg No,CS100 (4)\n100001,A\n307777,U",
            f"Reg No,Student,CS101 (4),CS102 (4)\n{rows}",
        )
        names = {
            "100002": "Asha Rao ",
            " 100002": "A. Rao",
            "105555": "Twin",
            "205555": "twin",
        }
        return make_sheet_tables(
            {"sheet_name": "Sem 1", "grid": grid(text)} for text in sheet_texts
        ) | {
            "biodata": [
                {"register_no": id_, "student_name": names[id_], "gender": "F"}
                for id_ in names
            ]
        }

    raw_tables = make_tables(
        "10-0001.0", "", "07777", "5555", "205555.0", "777", "Semester 4"
    )
    assert_rows(
        recover_rejected_rows(
            spark, store(tmp_path / "typed", **raw_tables), folder.path
        ),
        [
            (2, 2, 1, "100001", "digits", 2, 1, True),
            (2, 3, 1, "100002", "name", 1, 0, False),
            (2, 4, 1, "307777", "suffix", 2, 2, False),
            (2, 5, 1, None, None, 0, 0, False),
            (2, 6, 1, "205555", "digits", 2, 0, False),
            (2, 7, 1, None, None, 0, 0, False),
        ],
    )
    assert_rows(folder.read("unmatched_rows").select("raw_id"), [("5555",), ("777",)])
    corrected_tables = make_tables(
        "100001", "100002", "307777", "5555", "205555", "777", "Semester 4"
    )
    reference_db = Database(store(tmp_path / "meant", **corrected_tables))
    repaired_df = folder.read("master_results_repaired")
    assert reference_db.assert_matches(repaired_df, "build_master_attempts") == 9


def test_history_merge_of_late_arriving_marks_is_atomic_and_idempotent(spark, tmp_path):
    def make_attempts(*marks: tuple):
        entries = (
            mark("1", *entry, published_at=utc(2024, month, 1))
            for month, *entry in marks
        )
        return attempts(spark, entries)

    def read_intervals():
        month_exprs = ("month(valid_from)", "month(valid_to)")
        return history.read().selectExpr(*month_exprs, "all_clear", "backlog")

    history = StandingHistory(spark, str(tmp_path))
    history.merge(
        make_attempts(
            (1, 1, "A", "O"), (3, 1, "B", "U"), (4, 1, "A", "U"), (9, 1, "B", "C")
        )
    )
    late_df = make_attempts((2, None, "C", "U"), (5, 1, "B", "B"))
    with stopped_at(ManifestLog, "publish"):
        history.merge(late_df)
    assert_rows(read_intervals(), [(1, 3, 1, 0), (3, 9, 0, 1), (9, None, 0, 0)])

    history.merge(late_df)
    files_before_replay = set(history.read().inputFiles())
    history.merge(late_df)
    assert set(history.read().inputFiles()) == files_before_replay
    assert_rows(
        read_intervals(), [(1, 2, 1, 0), (2, 3, 0, 0), (3, 5, 0, 1), (5, None, 0, 0)]
    )
    assert_rows(history.on(date(2024, 3, 1)).select("backlog"), [(1,)])
