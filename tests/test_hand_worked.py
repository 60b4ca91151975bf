"""Edge-case query tests using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from functools import partial

import pytest

from markledger.queries import backlogs, jobs, lookups, outcomes, students
from markledger.settings import Settings
from tests.support.builders import grid, mark, make_sheet_tables, store, utc
from tests.support.compare import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against a data directory containing only the given rows."""
    return lambda query, **tables: query(spark, store(tmp_path, **tables))


def sheets(
    *csv_texts: str, cohorts: tuple[int, ...] = (), names: tuple[str, ...] = ()
) -> dict:
    cohorts, names = cohorts or (1,) * len(csv_texts), names or ("Sem 1",) * len(
        csv_texts
    )
    return make_sheet_tables(
        {"sheet_name": name, "grid": grid(text), "cohort_id": cohort_id}
        for text, cohort_id, name in zip(csv_texts, cohorts, names, strict=True)
    )


def credits(**credits_by_code: str | None) -> list[dict]:
    return [
        {"subject_code": code, "credit": credit}
        for code, credit in credits_by_code.items()
    ]


def test_computed_gpa_counts_best_grade_once_per_subject(run):
    attempts = [
        (1, "A", "U"),
        (1, "A", "B"),
        (1, "A", "a +"),
        (1, "B", "C"),
        (1, "B", "C"),
        (1, "FREE", "O"),
        (2, "B", "S"),
        (3, "B", "O"),
        (3, "UNLISTED", "O"),
        (0, "A", "O"),
    ]
    assert_rows(
        run(
            students.computed_gpa_cgpa,
            mark_entries=[mark("1", *attempt) for attempt in attempts],
            subject_catalog=credits(A="4", B="2", FREE="0"),
        ),
        [(1, "1", 1, 6.0, 7.67, 6.0, 7.67), (1, "1", 3, 2.0, 10.0, 8.0, 8.25)],
    )


def test_gpa_progression_flags_drops_greater_than_one_point(run):
    reported_gpas = [
        (1, "9"),
        (2, "7f"),
        (2, " 8.00"),
        (2, "1"),
        (4, "6.99"),
        (5, "10.1"),
        (6, "6.01"),
    ]
    entries = [
        mark("1", semester, "A", "B", gpa=gpa) for semester, gpa in reported_gpas
    ]
    assert_rows(
        run(students.gpa_progression, mark_entries=entries).drop(
            "cohort_id", "register_no"
        ),
        [
            (1, 9.0, None, 9.0, False),
            (2, 8.0, 9.0, 8.5, False),
            (4, 6.99, 8.0, 23.99 / 3, True),
            (6, 6.01, 6.99, 7.0, False),
        ],
    )


def test_transcript_lists_latest_grades_in_numeric_semester_order(run):
    entries = [
        mark("1", 10, "A", "a +"),
        mark("1", 2, "a", "B", published_at=utc(2024, 1, 1)),
        mark("1", 2, "a", "U"),
        mark("1", 2, "B", "O"),
        mark("1", 2, "B", " "),
        mark("2", -1, "A", "O"),
    ]
    result_df = run(students.student_transcripts, mark_entries=entries)
    assert_rows(result_df, [(1, "1", 3, "2:B:?; 2:a:B; 10:A:A+")])


def test_median_interpolates_for_even_counts(run):
    entries = [mark("1", 1, "A", grade) for grade in ("O", "a +", "B", "S")]
    entries += [
        mark("1", 1, "A", grade, exam_session="May") for grade in ("C", None, "B+")
    ]
    assert_rows(
        run(outcomes.grade_distribution, mark_entries=entries),
        [
            ("A", None, 4, 1, 1, 0, 0, 1, 0, 1, 6.25, 7.5),
            ("A", "May", 3, 0, 0, 0, 1, 0, 1, 1, 4.0, 5.0),
        ],
    )


def test_hardest_subjects_require_twenty_attempts_and_break_ties_by_count_then_code(
    run,
):
    pass_fail_counts = {
        "RARE": (0, 19),
        "B": (5, 15),
        "A": (5, 15),
        "BIG": (10, 30),
        "C": (6, 14),
    }
    pass_fail_counts |= {"D": (7, 13), "SIXTH": (8, 12)}
    entries = [
        mark("1", 1, code, grade)
        for code, (passes, failures) in pass_fail_counts.items()
        for grade in "P" * passes + "U" * failures
    ]
    entries.append(mark("1", 1, "RARE", "U", is_arrear="Y"))
    entries += [mark("1", 1, "A", "P", cohort_id=2)] * 5
    assert_rows(
        run(
            outcomes.hardest_subjects,
            mark_entries=entries,
            cohorts=[{"college_code": "X"}],
        ),
        [
            ("X", 1, "BIG", 40, 0.25, 0.25),
            ("X", 2, "A", 20, 0.25, 0.4),
            ("X", 3, "B", 20, 0.25, 0.25),
            ("X", 4, "C", 20, 0.3, 0.3),
            ("X", 5, "D", 20, 0.35, 0.35),
        ],
    )


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    entries = [mark("1", 1, "A", "O"), mark("2", 1, "A", "U"), mark("2", 1, "A", "C")]
    entries.append(mark("1", 1, None, None, cohort_id=2))
    cohort_rows = [{"college_code": "X", "intake_year": 2020}]
    college_metrics = (2, 1, 3, 2, 66.67)
    unknown_metrics = (1, 0, 0, 0, None)
    assert_rows(
        run(outcomes.college_pass_rollup, mark_entries=entries, cohorts=cohort_rows),
        [
            (0, None, None, None, 3, 1, 3, 2, 66.67),
            (1, "X", None, None, *college_metrics),
            (2, "X", None, None, *college_metrics),
            (3, "X", None, 2020, *college_metrics),
            *((level, None, None, None, *unknown_metrics) for level in (1, 2, 3)),
        ],
    )


def test_equity_gaps_compare_group_with_remaining_students_if_any(run):
    entries = [mark("1", 1, "A", "O"), mark("1", 1, "A", "U"), mark("2", 1, "A", "O")]
    entries.append(mark("2", 1, "A", "U", is_arrear="Y"))
    biodata_rows = [{"register_no": "1", "gender": "F"}]
    assert_rows(
        run(outcomes.subject_equity_gaps, mark_entries=entries, biodata=biodata_rows),
        [
            ("A", "gender", "Female", 2, 0.5, 1.0),
            ("A", "gender", "Unknown", 1, 1.0, 0.5),
            ("A", "community", "Unknown", 3, 2 / 3, None),
        ],
    )


def test_co_failed_pairs_include_students_who_passed_later(run):
    attempts = ["1AU", "1AU", "1BU", "1BO", "2AU", "2BO", "3BU", "3CU"]
    entries = [mark(student, 1, code, grade) for student, code, grade in attempts]
    entries.append(mark("1", 1, "C", "U", cohort_id=2))
    assert_rows(
        run(backlogs.co_failed_subject_pairs, mark_entries=entries),
        [("A", "B", 1, 2, 2, 1 / 3), ("B", "C", 1, 2, 2, 1 / 3)],
    )


def test_semester_axis_uses_configured_list_or_extends_to_max_semester(run):
    cohort_rows = [
        {"semester_numbers": [21, None, 3, 3]},
        {"semester_numbers": [None], "total_semesters": 4, "current_semester": 2},
        {"current_semester": -2},
    ]
    cohort_semesters = [(1, 3), (1, 4), (1, None), (2, 1), (2, -1), (3, None), (4, 11)]
    entries = [
        mark("1", semester, "A", "O", cohort_id=cohort)
        for cohort, semester in cohort_semesters
    ]
    assert_rows(
        run(backlogs.semester_axis, mark_entries=entries, cohorts=cohort_rows),
        [
            (1, True, 3, 21, 2, 2),
            (2, False, 1, 4, 4, 1),
            (3, False, 1, 8, 8, 1),
            (4, False, 1, 11, 11, 0),
        ],
    )


def test_biodata_ids_are_trimmed_but_keep_decimal_suffix(run):
    biodata_rows = [
        {"register_no": text} for text in (" 1", "2", "2\xa0", "3.0", " ", None)
    ]
    assert_rows(
        run(
            lookups.biodata_mismatches,
            mark_entries=[mark(student, 1, None, None) for student in "1233"],
            biodata=[*biodata_rows, {"cohort_id": 2}],
        ),
        [
            (1, "2", "repeated", 1, 2),
            (1, "3", "no_biodata", 2, 0),
            (1, "3.0", "no_marks", 0, 1),
        ],
    )


def test_header_and_catalog_credits_conflict_unless_non_null_and_equal(run):
    sheet_tables = sheets(
        "CS101 (4.0),CS102 (3),CS103 (1.2.3)", "CS101 (4),CS102 (4),XX999 (2)"
    )
    catalog = credits(CS101="4", CS102="3", CS103="1")
    assert_rows(
        run(lookups.header_credit_conflicts, **sheet_tables, subject_catalog=catalog),
        [
            ("CS102", True, 3.0, 2, 1, 3.0, 4.0),
            ("CS103", True, 1.0, 1, 1, None, None),
            ("XX999", False, None, 1, 1, 2.0, 2.0),
        ],
    )


def test_tied_cgpas_share_rank_and_skip_next_rank(run):
    entries = [
        mark(cgpa, 1, "A", "O", cgpa=cgpa)
        for cgpa in ("7.5", "7.50", "7", "6.99", "10.01")
    ]
    entries.append(mark("failed", 1, "A", "U", cgpa="9"))
    entries.append(mark("8", 1, "A", "O", cgpa="8", cohort_id=2))
    assert_rows(
        run(students.cohort_rank_list, mark_entries=entries),
        [
            (2, "8", 8.0, "First Class", 1, 1),
            (1, "7.5", 7.5, "First Class", 1, 2),
            (1, "7.50", 7.5, "First Class", 1, 2),
            (1, "7", 7.0, "First Class", 3, 4),
            (1, "6.99", 6.99, "Second Class", 4, 5),
        ],
    )


def test_assigns_one_degree_class_per_student(run):
    entries = [mark(cgpa, 1, "A", "O", cgpa=cgpa) for cgpa in ("7", "6.99", "NaN")]
    entries += [mark("failed", 1, "A", "U", cgpa="9"), mark("listed", 1, None, None)]
    assert_rows(
        run(students.classify_degree, mark_entries=entries).drop("cohort_id"),
        [
            ("7", 1, 7.0, "Passed with First Class"),
            ("6.99", 1, 6.99, "Passed with Second Class"),
            ("NaN", 1, None, "Total Passed"),
            ("failed", 0, 9.0, "Yet to Pass"),
            ("listed", 0, None, "Yet to Pass"),
        ],
    )


def test_fuzzy_and_strict_community_rules_differ_on_compound_and_general_names(run):
    spellings = ("MBC/DNC", "MBC/DNC", "General", "M.B.C", "others", "")
    biodata_rows = [{"community": text} for text in spellings]
    biodata_rows.append({"community": "MBC/DNC", "cohort_id": 2, "register_no": None})
    assert_rows(
        run(lookups.community_rule_differences, biodata=biodata_rows),
        [("MBC/DNC", "BC", "MBC/DNC", 3, 2), ("General", "GENERAL", "OC", 1, 1)],
    )


def test_catalog_gaps_report_missing_subjects_and_credits_but_allow_zero_credit(run):
    sheet = "100001\nStudent A\n1,new,A\n1,NEW,U\n1,BARE,A\n1,FREE,A\n1,UNGRADED,"
    sheet_tables = sheets(sheet, "100001\nStudent B\n1,NEW,A", cohorts=(1, 2))
    assert_rows(
        run(
            lookups.catalog_gaps,
            **sheet_tables,
            subject_catalog=credits(BARE=None, FREE="0"),
        ),
        [("NEW", "missing_subject", 3, 2, 2), ("BARE", "missing_credit", 1, 1, 1)],
    )


def test_revaluation_compares_first_and_last_grade_per_exam_session(run):
    histories = ["U B", "B A", "A C", "C RA", "U S", "A a", "B O B", "U AB"]
    entries = [
        mark(history, 1, "A", grade, published_at=utc(2024, 1, day) if day else None)
        for history in histories
        for day, grade in enumerate(history.split())
    ]
    resit_entries = [
        mark("1", 1, "A", grade, exam_session=grade, cohort_id=2) for grade in "UB"
    ]
    assert_rows(
        run(
            outcomes.revaluation_outcomes,
            mark_entries=[*reversed(entries), *resit_entries, mark("1", 1, None, None)],
            cohorts=[{"college_code": "C1"}],
        ),
        [("C1", "A", 8, 3, 2, 2, 1, 62.5), ("Unknown", "A", 2, 0, 0, 0, 0, 0.0)],
    )


def test_promotion_thresholds_are_inclusive(run):
    histories = {
        "at both": "A:U A:S B:U B:U",
        "short": "A:U C:O",
        "owing": "A:O FREE:U UNLISTED:U",
        "neither": "A:U B:AB",
        "no credits": "FREE:U",
    }
    entries = [
        mark(student, 1, *attempt.split(":"))
        for student, history in histories.items()
        for attempt in history.split()
    ]
    strict_query = partial(
        students.promotion_eligibility, settings=Settings(promotion_max_backlog=1)
    )
    catalog = credits(A="4", B="4", C="3.5", FREE="0")
    assert_rows(
        run(strict_query, mark_entries=entries, subject_catalog=catalog).drop(
            "cohort_id"
        ),
        [
            ("at both", 8.0, 4.0, 1, 50.0, True, ""),
            ("short", 7.5, 3.5, 1, 46.67, False, "credits"),
            ("owing", 4.0, 4.0, 2, 100.0, False, "backlog"),
            ("neither", 8.0, 0.0, 2, 0.0, False, "backlog, credits"),
            ("no credits", 0.0, 0.0, 1, None, True, ""),
        ],
    )


def test_history_is_ordered_by_student_and_semester_with_arrears_first(run):
    entries = [
        mark("9", 1, "A", "O"),
        mark("10", 2, "A", "O"),
        mark("10", 2, "B", "O", is_arrear="Y"),
        mark("10", 10, "C", "O"),
        mark("10", -1, "D", "O"),
        mark("10", None, None, None),
        mark("10", 2, "A", "O"),
        mark("9", 1, "A", "O", cohort_id=2),
    ]
    assert_rows(
        run(students.order_student_history, mark_entries=entries).select(
            "entry_id", "position"
        ),
        [(5, 1), (6, 2), (3, 3), (2, 4), (7, 5), (4, 6), (1, 7), (8, 1)],
    )


def test_student_rows_include_their_cohort_issue_count(run):
    valid_sheet = "Roll No,CS101 [4]\n21CS001,A"
    sheet_tables = sheets(
        valid_sheet,
        "Roll No,CS101 [4]\n-,A",
        "Roll No",
        valid_sheet,
        cohorts=(1, 1, 1, 2),
    )
    result_df = run(jobs.run_configured_analysis, **sheet_tables)
    assert_rows(
        result_df.select("cohort_id", "register_no", "cohort_issues"),
        [(1, "21CS001", 2), (2, "21CS001", 0)],
    )


def test_dropouts_lower_success_rate_and_invalid_semester_pass_keeps_backlog(run):
    histories = {
        "steady": "1:A:O 2:B:O 4:C:O",
        "recovers": "1:A:U 1:A:C 2:B:O 4:C:U",
        "misfiled": "1:A:U -1:A:O 2:B:O",
        "leaves": "1:A:O 1:A:O",
        "joins": "2:B:O 4:C:O",
    }
    entries = [
        mark(student, int(semester), code, grade)
        for student, history in histories.items()
        for semester, code, grade in (attempt.split(":") for attempt in history.split())
    ]
    entries.append(mark("listed only", 5, None, None))
    assert_rows(
        run(outcomes.cohort_retention, mark_entries=entries).drop("cohort_id"),
        [
            (1, 4, 4, 1, 4, 2, 1, 1, 0.75),
            (2, 4, 1, 1, 5, 2, 1, 1, 0.6),
            (4, 3, 0, None, 5, 2, 0, 1, 0.4),
        ],
    )
