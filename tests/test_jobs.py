"""Tests for job side outputs, failure handling, reruns and recovery."""

from __future__ import annotations

import json

import pytest
from markledger.plans import landing
from markledger.plans.consolidation import consolidate, publish_backlogs
from markledger.plans.corrections import StoredResults, standing_changes
from markledger.plans.deliveries import LatestGrades, StoredBiodata, split_by_year
from markledger.plans.status_report import write_status_report
from markledger.plans.workflow import run_workflow
from markledger.queries.jobs import publish_report_tables, refile_sheet_semesters
from markledger.sinks.merged import MergedTable
from markledger.sinks.reports import ReportStore
from markledger.sources.tables import read_table
from tests.support.builders import (
    make_df,
    grid,
    mark,
    make_sheet_tables,
    store,
    make_upload,
    utc,
    workbook,
)
from tests.support.compare import assert_rows, read_sheet_values
from tests.support.example import example_uploads
from tests.support.faults import stopped_at

BIODATA_WITHOUT_GENDER = workbook({"Students": grid("Reg No,Caste\n100001,BC")})


@pytest.fixture
def folder(spark, tmp_path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "reports"))


@pytest.fixture
def cohorts(spark):
    return make_df(spark, "cohorts")


def make_results_upload(cohort_id: int, *lines: str) -> dict:
    sheet = grid("\n".join(["Reg No,CS101 (4)", *lines]))
    return make_upload("results", workbook({"Sem 1": sheet}), cohort_id)


def test_rerun_without_snapshot_or_workbooks_clears_stale_rows(
    spark, tmp_path, cohorts, folder
):
    uploads_df = make_df(
        spark, "workbook_files", [*example_uploads(1), *example_uploads(2)]
    )
    run_workflow(uploads_df, cohorts, folder, workbooks=True)
    workbook_paths = sorted(tmp_path.glob("reports/workbooks/*"))
    assert [len(read_sheet_values(path)) for path in workbook_paths] == [9, 9]

    single_cohort_df = uploads_df.where("cohort_id = 1")
    assert (
        run_workflow(single_cohort_df, cohorts, folder, skip_snapshot=True).snapshot
        is None
    )
    assert folder.status() == "analysis: complete"
    assert [read_sheet_values(path) for path in workbook_paths] == [[[]], [[]]]
    assert (
        folder.read("class_snapshot").isEmpty()
        and folder.read("workbooks_index").isEmpty()
    )
    lines = [
        line
        for path in tmp_path.rglob("*.csv")
        for line in path.read_text().splitlines()
    ]
    assert not any(line.startswith("2,") for line in lines)


def test_backlog_semester_axis_is_independent_of_other_cohorts(spark, folder):
    def make_failing_grade_upload(cohort_id: int, sheet_name: str) -> dict:
        return make_upload(
            "results",
            workbook({sheet_name: grid("Reg No,CS101 (4)\n100001,U")}),
            cohort_id,
        )

    cohort_rows = [
        {"semester_numbers": [21, 22]},
        {"semester_numbers": [-1, 2]},
        {"total_semesters": 24},
    ]
    cohort_sheets = enumerate(["Sem 21", "Arrears", "Sem 24", "Even Sem 2025"], start=1)
    uploads_df = make_df(
        spark,
        "workbook_files",
        (make_failing_grade_upload(*args) for args in cohort_sheets),
    )
    cohorts_df = make_df(spark, "cohorts", cohort_rows)
    semesters_by_cohort = {
        1: [21, 22],
        2: [-1, 2],
        3: range(1, 25),
        4: [*range(1, 9), 2025],
    }
    failures = {(1, 21), (2, -1), (3, 24), (4, 2025)}
    expected = [
        (cohort, "100001", semester, int((cohort, semester) in failures), 1)
        for cohort, semesters in semesters_by_cohort.items()
        for semester in semesters
    ]

    consolidate(uploads_df, cohorts_df, folder)
    assert_rows(folder.read("backlog_sheets"), expected)
    wide_df = folder.read("analytics_student_arrear_counts")
    assert wide_df.columns[2:-1] == [f"arrear_sem_{n}" for n in range(1, 9)]
    publish_backlogs(uploads_df.where("cohort_id = 1"), cohorts_df, folder)
    assert_rows(folder.read("backlog_sheets"), expected[:2])


def test_landing_handles_failure_rerun_and_large_file_ids(spark, tmp_path):
    def make_uploads_df(text: str):
        content = workbook({"A": grid(text), "B": grid("b")})
        return make_df(
            spark,
            "workbook_files",
            [{**make_upload("results", content), "file_id": 10**13}],
        )

    def read_cells():
        return read_table(spark, str(tmp_path), "sheet_cells").select(
            "sheet_id", "cell_text"
        )

    landing.land_sheets(make_uploads_df("old"), str(tmp_path))
    with stopped_at(landing, "write_table", after=True):
        landing.land_sheets(make_uploads_df("new"), str(tmp_path))
    assert_rows(read_cells(), [(1, "old"), (2, "b")])
    landing.land_sheets(make_uploads_df("new"), str(tmp_path))
    assert_rows(read_cells(), [(1, "new"), (2, "b")])
    with pytest.raises(FileExistsError):
        landing.land_sheets(make_uploads_df("new"), store(tmp_path / "foreign"))


def test_standing_changes_lists_students_affected_by_corrections(spark, cohorts):
    def make_cgpa_upload(cohort_id: int, *lines: str) -> dict:
        rows = grid("\n".join(["Reg No,CS101 (4),CS102 (4),CGPA", *lines]))
        return make_upload("results", workbook({"Sem 1": rows}), cohort_id)

    uploads = [
        make_cgpa_upload(
            1,
            "100001,U,A,7",
            "100002,A,A,6.99",
            "100003,U,A,",
            "100004,A,A,8",
            "100005,A,A,x",
        ),
        make_cgpa_upload(1, "100009,U,U,"),
        make_cgpa_upload(
            1,
            "100001,B,A,7",
            "100002,A,A,7.00",
            "100003,A,U,",
            "100004,O,O,9",
            "100006,U,U,",
        ),
        make_cgpa_upload(2, "100001,U,U,"),
        make_cgpa_upload(3, "100001,A,A,"),
        make_upload("results", b"junk", 3),
    ]
    first_class = "Passed with First Class"
    second_class = "Passed with Second Class"
    assert_rows(
        standing_changes(make_df(spark, "workbook_files", uploads), cohorts),
        [
            (1, "100001", "changed", 0, 1, "Yet to Pass", first_class, 1, 0),
            (1, "100002", "changed", 1, 1, second_class, first_class, 0, 0),
            (1, "100003", "changed", 0, 0, "Yet to Pass", "Yet to Pass", 1, 1),
            (1, "100005", "removed", 1, None, "Passed", None, 0, None),
            (1, "100006", "added", None, 0, None, "Yet to Pass", None, 2),
            (3, "100001", "removed", 1, None, "Passed", None, 0, None),
        ],
    )


def test_ambiguous_sheet_semester_is_reassigned_only_by_subject_majority(
    spark, tmp_path, folder
):
    sheets = {
        "Sem 2": "Reg No,CS201 (4),CS101 (4)\n100001,U,A",
        "Even Sem 2025": "Reg No,CS201 (4),CS202 (4),CS101 (4),XX999 (1)\n100001,A,U,A,A",
        "Arrears": "Reg No,CS201 (4),CS101 (4)\n100002,U,U",
    }
    semester_by_code = {"CS101": "1", "CS201": "2", "CS202": "2"}
    data_dir = store(
        tmp_path / "data",
        **make_sheet_tables(
            {"sheet_name": name, "grid": grid(text)} for name, text in sheets.items()
        ),
        subject_catalog=(
            {"subject_code": code, "semester": n}
            for code, n in semester_by_code.items()
        ),
        cohorts=[{"current_semester": 2}],
    )
    assert_rows(
        refile_sheet_semesters(spark, data_dir, folder.path), [(1, "100001", 4, 2, 1)]
    )
    ambiguous_df = folder.read("doubtful_sheets").select(
        "sheet_name", "old_semester", "new_semester"
    )
    assert_rows(ambiguous_df, [("Even Sem 2025", 2025, 2), ("Arrears", -1, -1)])
    grouped_results = folder.read("master_results_refiled").groupBy(
        "semester", "is_current_semester"
    )
    assert_rows(grouped_results.count(), [(2, "Y", 6), (-1, "N", 2)])


def test_status_report_records_cohort_skip_reasons(spark, folder):
    uploads = [
        *example_uploads(1),
        *example_uploads(2)[:2],
        *example_uploads(3, results=b""),
        *example_uploads(
            4, results=workbook({"Sem 1": grid("Register Number,Result\nx,PASS")})
        ),
        *example_uploads(5, biodata=None),
        *example_uploads(6)[1:2],
    ]
    write_status_report(make_df(spark, "workbook_files", uploads), folder)
    assert dict(folder.read("skipped_cohorts").collect()) == {
        2: "missing biodata file",
        3: "unreadable results file",
        4: "no valid register number",
        5: "unreadable biodata file",
        6: "missing results file",
    }
    summary = folder.read("biodata_pass_fail_summary").collect()
    assert {row.cohort_id for row in summary} == {1}
    assert (summary[0].view, summary[-1].view) == (
        "Status totals",
        "Status by gender & community",
    )


def test_refresh_replaces_only_changed_cohorts_after_failure(spark, tmp_path, cohorts):
    results_store = StoredResults(spark, str(tmp_path))
    initial_uploads = [
        make_results_upload(1, "100001,U", "100002,A"),
        make_results_upload(2, "100001,A"),
        make_results_upload(3, "100001,A"),
    ]
    results_store.refresh(make_df(spark, "workbook_files", initial_uploads), cohorts)

    new_uploads = [
        make_results_upload(1, "100001,B"),
        make_upload("biodata", BIODATA_WITHOUT_GENDER, 3),
    ]
    uploads_df = make_df(spark, "workbook_files", [*initial_uploads, *new_uploads])
    with stopped_at(MergedTable, "upsert"):
        results_store.refresh(uploads_df, cohorts)
    assert_rows(results_store.refresh(uploads_df, cohorts), [(1,), (3,)])
    assert results_store.refresh(uploads_df, cohorts).isEmpty()
    assert_rows(results_store.read(), [(1, "100001", 1, 1, 1), (2, "100001", 1, 1, 1)])


def test_late_arriving_stale_row_does_not_overwrite_correction(spark, tmp_path):
    rows = [
        {"bio_id": 1, "gender": "M", "received_at": utc(2024, 1, 1)},
        {"bio_id": 2, "gender": "F", "received_at": utc(2023, 12, 31, 23, 59)},
    ]
    batches = list(split_by_year(make_df(spark, "biodata", rows)))
    assert [[row.bio_id for row in batch_df.collect()] for batch_df in batches] == [
        [2],
        [1],
    ]
    biodata_store = StoredBiodata(spark, str(tmp_path))
    for batch_df in batches * 2:
        biodata_store.merge(batch_df)
    assert_rows(biodata_store.read(), [(1, "100001", 2, "Female", "Unknown")])


def test_revalued_grade_is_kept_regardless_of_arrival_order(spark, tmp_path):
    original = mark("1", None, "A", "U", entry_id=9, published_at=utc(2024, 1, 1))
    revalued = mark("1", None, "A", "C", entry_id=2, published_at=utc(2024, 2, 1))
    grades_store = LatestGrades(spark, str(tmp_path))
    grades_store.merge(make_df(spark, "mark_entries", [original]))
    with stopped_at(MergedTable, "merge", after=True):
        grades_store.merge(make_df(spark, "mark_entries", [revalued]))
    for entry in (revalued, original):
        grades_store.merge(make_df(spark, "mark_entries", [entry]))
    assert_rows(grades_store.read().select("entry_id", "grade"), [(2, "C")])
