"""Check that three reports reproduce the known totals of a synthetic 47-student cohort."""

from __future__ import annotations

from collections import Counter

import pytest

from markledger.queries.lookups import biodata_summary
from markledger.queries.outcomes import class_performance
from markledger.queries.statuses import status_summary
from tests.support.builders import mark, store
from tests.support.compare import assert_rows

# Student counts by status, gender and community.
HEAD_COUNTS = {
    ("All Clear", "Female"): {"BC": 4, "MBC": 2, "SC": 18, "SCA": 8},
    ("All Clear", "Male"): {"BC": 1, "MBC": 2, "SC": 4, "ST": 2},
    ("Reappear", "Female"): {"SCA": 1, "ST": 1},
    ("Reappear", "Male"): {"MBC": 1, "SC": 1, "SCA": 2},
}
FIRST_CLASS = {"Female": 12, "Male": 2}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    students = []
    for (status, gender), community_counts in HEAD_COUNTS.items():
        grade, raw_result = (
            ("B", "PASS") if status == "All Clear" else ("RA", "REAPPEAR")
        )
        for i, community in enumerate(Counter(community_counts).elements()):
            cgpa = "7.0" if i < FIRST_CLASS[gender] else "6.99"
            entry = mark(str(100_000 + len(students)), 8, "CS801", grade, cgpa=cgpa)
            students.append(
                dict(entry, gender=gender, community=community, raw_result=raw_result)
            )
    cohort_dir = tmp_path_factory.mktemp("cohort")
    return store(
        cohort_dir, mark_entries=students, biodata=students, declared_results=students
    )


def test_status_summary(spark, data_dir):
    summary = status_summary(spark, data_dir).drop("cohort_id").collect()
    assert Counter(row.view for row in summary) == {
        "Status totals": 2,
        "Status by gender": 4,
        "Status by community": 9,
        "Status by gender & community": 13,
    }
    counts = {row[1:4]: row["count"] for row in summary}
    assert (counts["All Clear", "All", "All"], counts["Reappear", "All", "All"]) == (
        41,
        6,
    )
    assert (counts["All Clear", "Female", "All"], counts["All Clear", "All", "SC"]) == (
        32,
        22,
    )
    for (status, gender), community_counts in HEAD_COUNTS.items():
        assert {
            name: counts[status, gender, name] for name in community_counts
        } == community_counts


def test_class_performance(spark, data_dir):
    assert_rows(
        class_performance(spark, data_dir).select("position", "boys", "girls", "total"),
        [(1, 13, 34, 47), (2, 2, 12, 14), (3, 7, 20, 27), (4, 9, 32, 41), (5, 4, 2, 6)],
    )


def test_biodata_summary(spark, data_dir):
    crosstab = {"BC": (4, 1), "MBC": (2, 3), "SC": (18, 5), "SCA": (9, 2), "ST": (1, 2)}
    assert_rows(
        biodata_summary(spark, data_dir).drop("cohort_id"),
        [
            ("Gender Totals", "F", 34, None, None),
            ("Gender Totals", "M", 13, None, None),
            *(
                ("Community Totals", name, f + m, None, None)
                for name, (f, m) in crosstab.items()
            ),
            *(
                ("Community by Gender", name, f + m, f, m)
                for name, (f, m) in crosstab.items()
            ),
        ],
    )
