"""Test estimates and model outputs against brute-force results and held-out data."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from markledger.models import timetable
from markledger.models.difficulty import rate_subjects
from markledger.models.forecasts import failure_risk, next_gpa
from markledger.models.profiles import cluster_students
from markledger.models.timetable import schedule_resits
from markledger.operators.feed import entries_to_attempts
from markledger.queries import models, outcomes
from markledger.queries.inputs import read_attempts
from markledger.queries.sql import build_statement
from markledger.sources.tables import read_table
from tests.support.builders import attempts, mark
from tests.support.compare import assert_rows
from tests.support.database import Database
from tests.support.untidy import DirtyDataGenerator

ENTRIES_SUBQUERY = f"({build_statement('entries')})"
CREDITED_FILTER = (
    "is_arrear = 'N' AND subject_code IS NOT NULL AND isfinite(credit) AND credit > 0"
)
GRADE_POINTS = {"O": 10, "A": 8, "B": 6, "C": 5, "U": 0}


@pytest.fixture(scope="module")
def sample(data_root) -> Database:
    return Database(data_root / "sf0.01")


@pytest.fixture(scope="module")
def untidy(spark, tmp_path_factory) -> Database:
    return Database(DirtyDataGenerator(5).store(tmp_path_factory.mktemp("untidy")))


@pytest.fixture(params=["sample", "untidy"])
def database(request) -> Database:
    return request.getfixturevalue(request.param)


def solve_exact_ratings(entries: list[tuple]) -> dict[str, float]:
    """Compute subject ratings from (student, code, points) rows via the normal equations."""
    effects = {("student", entry[0]) for entry in entries} | {
        ("code", e[1]) for e in entries
    }
    effect_index = {effect: i for i, effect in enumerate(effects)}
    mean = np.mean([points for *_, points in entries])
    matrix = 10 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for student, code, points in entries:
        indices = [effect_index["student", student], effect_index["code", code]]
        matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += points - mean
    solution = np.linalg.solve(matrix, rhs)
    return {
        name: mean + solution[i]
        for (kind, name), i in effect_index.items()
        if kind == "code"
    }


def test_subject_ratings_match_exact_solution(spark, database):
    from_clause = f"FROM {ENTRIES_SUBQUERY} WHERE {CREDITED_FILTER}"
    entries = database.rows(
        f"SELECT (cohort_id, register_no), subject_code, points {from_clause}"
    )
    ratings = models.subject_difficulty(spark, database.data_dir).collect()
    expected = database.rows(
        f"SELECT subject_code, count(*), avg(points) {from_clause} GROUP BY ALL"
    )
    assert_rows((row[:3] for row in ratings), expected)
    assert {row[0]: row[3] for row in ratings} == pytest.approx(
        solve_exact_ratings(entries), rel=0.002
    )


def test_ratings_converge_when_entries_are_skewed_to_one_student(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["busy", str(n % 40)]),
            f"S{rng.randrange(12)}",
            rng.choice(list(GRADE_POINTS)),
        )
        for n in range(3000)
    ]
    ratings_df = rate_subjects(
        attempts(spark, (mark(id_, 1, code, grade) for id_, code, grade in rows))
    )
    expected = solve_exact_ratings(
        [(id_, code, GRADE_POINTS[grade]) for id_, code, grade in rows]
    )
    assert {row[0]: row[3] for row in ratings_df.collect()} == pytest.approx(
        expected, rel=0.002
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_timetable_assigns_earliest_conflict_free_slot(spark, database, waves):
    backlogs = database.rows(
        f"SELECT list(DISTINCT subject_code) FROM ({build_statement('enrolments')}) WHERE NOT passed "
        "GROUP BY cohort_id, register_no"
    )
    candidate_counts = Counter()
    conflicts = defaultdict(set)
    for (codes,) in backlogs:
        candidate_counts.update(codes)
        for code in codes:
            conflicts[code] |= set(codes) - {code}

    attempts_df = read_attempts(spark, database.data_dir)
    schedule = schedule_resits(
        attempts_df, wave_subjects=len(candidate_counts) // waves + 1
    ).collect()
    expected_counts = (
        (code, n, len(conflicts[code])) for code, n in candidate_counts.items()
    )
    assert_rows((row[:3] for row in schedule), expected_counts)
    slots = {row.subject_code: row.slot for row in schedule}
    for code, slot in slots.items():
        blocked_slots = {slots[neighbour] for neighbour in conflicts[code]}
        assert (
            slot >= 1
            and slot not in blocked_slots
            and blocked_slots >= set(range(1, slot))
        )


def test_groups_linked_only_by_shared_subject_are_scheduled_separately(
    spark, monkeypatch
):
    component_sizes = []
    original_settle_wave = timetable._settle_wave

    def settle_wave_spy(wave_df, *args):
        component_sizes.append(
            sorted(row["count"] for row in wave_df.groupBy("part").count().collect())
        )
        return original_settle_wave(wave_df, *args)

    monkeypatch.setattr(timetable, "_settle_wave", settle_wave_spy)
    failures = [
        (course, code) for course in "ABCD" for code in ("MATHS", course, course * 2)
    ]
    attempts_df = attempts(
        spark, (mark(id_, 1, code, "U") for id_, code in [*failures, ("E", "ALONE")])
    )
    slots = {
        row.subject_code: row.slot for row in schedule_resits(attempts_df).collect()
    }
    assert component_sizes == [[1], [2, 2, 2, 2]]
    assert slots == {code: len(code) + 1 for _, code in failures} | {
        "MATHS": 1,
        "ALONE": 1,
    }


def test_failure_risk_scores_latest_semester_per_student(spark, database):
    predictions = models.predict_failure_risk(spark, database.data_dir).collect()
    expected = database.rows(
        f"""SELECT cohort_id, register_no, semester, bool_or(NOT pass_flag)::INT FROM {ENTRIES_SUBQUERY}
        WHERE is_arrear = 'N' AND semester >= 1 AND subject_code IS NOT NULL
        GROUP BY cohort_id, register_no, semester
        WINDOW student AS (PARTITION BY cohort_id, register_no)
        QUALIFY semester = max(semester) OVER student AND count(*) OVER student > 1"""
    )
    assert_rows((row[:4] for row in predictions), expected)
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_gpa_forecasts_cover_latest_gpa_per_student(spark, database):
    predictions = models.predict_next_gpa(spark, database.data_dir).collect()
    expected = database.rows(
        f"""SELECT cohort_id, register_no, semester, earned, lag(earned) OVER history AS previous
        FROM ({build_statement("regular_semesters")}) WHERE earned IS NOT NULL
        WINDOW history AS (PARTITION BY cohort_id, register_no ORDER BY semester)
        QUALIFY previous IS NOT NULL AND lead(semester) OVER history IS NULL"""
    )
    assert_rows((row[:5] for row in predictions), expected)
    assert all(5 <= row.predicted_gpa <= 10 for row in predictions)


def test_forecasts_beat_baselines_on_held_out_semester(spark, sample):
    risk_pdf = models.predict_failure_risk(spark, sample.data_dir).toPandas()
    assert ((risk_pdf.risk - risk_pdf.failed) ** 2).mean() <= 0.8 * risk_pdf.failed.var(
        ddof=0
    )
    gpa_pdf = models.predict_next_gpa(spark, sample.data_dir).toPandas()
    mse = (
        gpa_pdf[["predicted_gpa", "previous_gpa"]]
        .sub(gpa_pdf.actual_gpa, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_gpa < mse.previous_gpa


@pytest.mark.parametrize(("forecast", "grade"), [(failure_risk, "U"), (next_gpa, "O")])
def test_held_out_grades_do_not_leak_into_forecast(spark, sample, forecast, grade):
    entries_df = read_table(spark, sample.data_dir, "mark_entries").where(
        "is_arrear = 'N' AND semester >= 1 AND subject_code IS NOT NULL"
    )
    latest_semester = F.max("semester").over(
        Window.partitionBy("cohort_id", "register_no")
    )
    new_grade = F.when(
        (F.col("semester") == latest_semester) & (F.col("grade") == "B"), grade
    )
    before_pdf, after_pdf = (
        forecast(entries_to_attempts(df)).orderBy("cohort_id", "register_no").toPandas()
        for df in (
            entries_df,
            entries_df.withColumn("grade", F.coalesce(new_grade, "grade")),
        )
    )
    assert not before_pdf.iloc[:, 3].equals(after_pdf.iloc[:, 3])
    assert np.allclose(before_pdf.iloc[:, -1], after_pdf.iloc[:, -1], atol=1e-6)


@pytest.mark.parametrize("semesters", [2, 3])
def test_forecasts_handle_short_or_constant_history(spark, semesters):
    marks = (mark(id_, n + 1, "A", "A") for id_ in "12" for n in range(semesters))
    attempts_df = attempts(spark, marks)
    assert [row.risk for row in failure_risk(attempts_df).collect()] == pytest.approx(
        [0, 0]
    )
    assert [
        row.predicted_gpa for row in next_gpa(attempts_df).collect()
    ] == pytest.approx([8, 8])


def test_profiles_are_ordered_and_students_assigned_to_nearest_centroid(
    spark, database
):
    profiles_df = models.cluster_student_profiles(spark, database.data_dir)
    expected = database.rows(
        f"SELECT cohort_id, register_no, avg(points), stddev_pop(points) FROM {ENTRIES_SUBQUERY} "
        f"WHERE {CREDITED_FILTER} GROUP BY ALL"
    )
    assert_rows(profiles_df.drop("profile"), expected)

    features_pdf = profiles_df.toPandas().set_index("profile")[
        ["mean_points", "sd_points"]
    ]
    centroids = features_pdf.groupby("profile").mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.mean_points.is_monotonic_increasing
    )
    sq_distances = ((features_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) + 1 == features_pdf.index).mean() >= 0.98
    within_cluster_var = sq_distances[
        np.arange(len(features_pdf)), features_pdf.index - 1
    ].mean()
    assert within_cluster_var <= 0.25 * features_pdf.var(ddof=0).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    attempts_df = attempts(
        spark, (mark(str(n), 1, "A", grade) for n, grade in enumerate("OCC", 1))
    )
    profiles_df = cluster_students(attempts_df).select("register_no", "profile")
    assert_rows(profiles_df, [("1", 2), ("2", 1), ("3", 1)])


def test_aliases_are_suggested_only_for_unrecognised_header_variants(spark, sample):
    rows = models.suggest_header_aliases(spark, sample.data_dir).collect()
    proposals = {row.header: row.proposal for row in rows}
    roles = {row.header: row.role for row in rows}
    assert (
        roles.items()
        >= {"roll number": "id", "CODE [N]": "subject", "c.g.p.a": "cgpa"}.items()
    )
    assert roles.keys() <= {"roll number", "roll no", "CODE [N]", "CODE", "c.g.p.a"}
    assert re.match(proposals["CODE [N]"], "MA201 [1.5]", re.I).groups() == (
        "MA201",
        "1.5",
    )
    assert re.match(proposals["roll number"], "Roll  Number", re.I)


def test_approx_student_counts_are_close_to_exact_counts(spark, database):
    exact_counts = database.rows(
        f"""SELECT ['subject_session', 'subject', 'session', 'all'][
                grouping(subject_code, exam_session) + 1
            ], subject_code, exam_session, count(*), count(DISTINCT (cohort_id, register_no))
        FROM {ENTRIES_SUBQUERY} WHERE subject_code IS NOT NULL GROUP BY CUBE (subject_code, exam_session)"""
    )
    approx_counts = outcomes.approx_student_counts(spark, database.data_dir).collect()
    assert len(approx_counts) == len(exact_counts)
    assert {row[:4]: row[4] for row in approx_counts} == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.05, abs=2
    )
