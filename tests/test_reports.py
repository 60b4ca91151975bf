"""Edge-case tests for report business rules, using small inputs."""

from __future__ import annotations

import pytest

from markledger.operators import backlog, feed, status, students
from markledger.operators.biodata import clean_biodata
from markledger.operators.catalog import clean_catalog
from markledger.operators.cohorts import displayed_semesters
from markledger.settings import DEFAULTS, Settings
from tests.support.builders import attempts, make_df, mark, utc
from tests.support.compare import assert_rows


def test_reconciles_declared_status_with_failure_history_and_backlog(spark):
    entries = [
        mark("1", 1, "A", "U"),
        mark("1", 1, "A", "B", is_arrear="Y"),
        mark("2", 1, "A", "U"),
        mark("3", 1, "A", "O"),
        mark("4", 1, None, None),
    ]
    raw_results = [
        ("1", "Reappear"),
        ("1", "PASS"),
        ("2", "PASS"),
        ("2", "FAIL"),
        ("3.0", "absent"),
    ]
    raw_results.append(("5", "FAIL"))
    declared_rows = (
        {"register_no": id_, "raw_result": result} for id_, result in raw_results
    )
    statuses_df = status.student_statuses(
        make_df(spark, "declared_results", declared_rows)
    )
    assert_rows(
        status.reconcile_statuses(attempts(spark, entries), statuses_df).drop(
            "cohort_id"
        ),
        [
            ("1", 0, 0, "Reappear", "cleared_since"),
            ("2", 0, 1, "All Clear", "declared_clear_with_backlog"),
            ("3", 1, 0, "Reappear", "declared_reappear_never_failed"),
            ("4", 0, 0, None, "undeclared"),
            ("5", None, None, "Unknown", "no_marks"),
        ],
    )


def test_pass_in_unknown_semester_does_not_clear_backlog(spark):
    entries = [
        mark("2", 1, None, None),
        mark("1", 2, "A", "U"),
        mark("1", -1, "A", "O"),
    ]
    standings_df = backlog.student_standings(attempts(spark, entries * 2))
    assert_rows(
        backlog.pivot_arrears(standings_df, Settings(semester_numbers=[2, 1, 2])),
        [(1, "2", 0, 0, 1), (1, "1", 0, 1, 2)],
    )


def test_latest_gpa_and_cgpa_are_selected_independently_with_resit_fallback(spark):
    entries = [
        mark("apart", 2, "A", "B", gpa=" 8.0 ", cgpa=" "),
        mark("apart", 1, "A", "B", gpa="6.0", cgpa="6.1"),
        mark("blank", 1, None, None),
        mark("blank", 2, "A", "B", gpa="9.0", cgpa="9.1", is_arrear="Y"),
        mark("resits", None, "A", "B", gpa="junk", is_arrear="Y"),
        mark("resits", -1, "A", "B", gpa="5.0", is_arrear="Y"),
        mark("resits", None, "A", "B", gpa="junk", is_arrear="Y"),
    ]
    assert_rows(
        students.student_records(attempts(spark, entries)).select(
            "register_no", "gpa", "cgpa"
        ),
        [("apart", "8.0", "6.1"), ("blank", None, None), ("resits", "junk", None)],
    )


def test_placeholders_count_as_arrear_and_current_rows_but_not_as_attempts(spark):
    attempts_df = attempts(
        spark, [mark("1", 8, None, "O"), mark("1", 8, None, None, is_arrear="Y")]
    )
    biodata_df = clean_biodata(make_df(spark, "biodata"))
    overall_df = students.student_overall(
        attempts_df, biodata_df, make_df(spark, "cohorts")
    )
    assert_rows(
        overall_df.select(*students.OVERALL_COLUMNS),
        [(1, "1", 0, 0, 1, 1, "Unknown", "Unknown", None, None, 0)],
    )


def test_unmatched_student_gender_is_null_unless_cohort_has_no_biodata(spark):
    entries = [
        mark("1", 1, "A", "O"),
        mark("2", 1, "A", "O"),
        mark("1", 1, "A", "O", cohort_id=2),
    ]
    biodata_rows = [
        {"register_no": "1", "gender": "F"},
        {"cohort_id": 2, "register_no": " "},
    ]
    enriched_df = feed.enrich(
        attempts(spark, entries),
        clean_catalog(make_df(spark, "subject_catalog")),
        clean_biodata(make_df(spark, "biodata", biodata_rows)),
        make_df(spark, "cohorts"),
    )
    assert_rows(
        enriched_df.select("entry_id", "gender"),
        [(1, "Female"), (2, None), (3, "Unknown")],
    )


def test_clearance_and_trend_use_publication_time_not_arrival_order(spark):
    january = utc(2024, 1, 31, 23)
    march = utc(2024, 3, 1)
    history = [
        ("late pass", "B", march),
        ("late pass", "U", january),
        ("late pass", "U", january),
        ("passed first", "U", march),
        ("passed first", "B", january),
        ("owing", "U", march),
        ("undated", "B", None),
        ("undated", "U", january),
    ]
    marks = (
        mark(id_, 1, "A", grade, published_at=timestamp)
        for id_, grade, timestamp in history
    )
    attempts_df = attempts(spark, marks)
    assert_rows(backlog.clearance_by_subject(attempts_df), [("A", 3, 2, 1, 2.5)])
    assert_rows(
        backlog.monthly_trend(attempts_df),
        [(1, utc(2024, 1, 1).date(), 2, 0, 2), (1, march.date(), 1, 1, 2)],
    )


@pytest.mark.parametrize(
    ("settings", "cohort", "seen", "expected"),
    [
        (DEFAULTS, {}, [3], range(1, 9)),
        (DEFAULTS, {"current_semester": 2}, [-1, None], [1, 2]),
        (DEFAULTS, {"current_semester": 2}, [4], range(1, 5)),
        (DEFAULTS, {"current_semester": 2}, [4, 2025], [*range(1, 9), 2025]),
        (DEFAULTS, {"total_semesters": 24}, [23, 26], [*range(1, 25), 26]),
        (DEFAULTS, {"semester_numbers": [21, 22]}, [21], [21, 22]),
        (DEFAULTS, {"semester_numbers": [2, None, -1]}, [-1], [-1, 2]),
        (DEFAULTS, {"current_semester": -3}, [-1], range(1, 9)),
        (DEFAULTS, {"semester_numbers": [4, 2, 2]}, [9], [2, 4]),
        (Settings(total_semesters=6, current_semester=2), {}, [1], range(1, 7)),
        (Settings(semester_numbers=[7, 5, 7]), {"total_semesters": 3}, [1], [5, 7]),
    ],
)
def test_resolves_displayed_semesters_for_backlog_sheet(
    spark, settings, cohort, seen, expected
):
    attempts_df = attempts(spark, (mark("1", semester, "A", "U") for semester in seen))
    semesters_df = displayed_semesters(
        attempts_df, make_df(spark, "cohorts", [cohort]), settings
    )
    assert semesters_df.first().semesters == list(expected)
