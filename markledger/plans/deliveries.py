"""Stored tables maintained by incrementally merging batches.

Each row carries its own precedence columns, so merges are idempotent and the result does not
depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.functions.dates import utc_date, utc_year_start
from markledger.keys import COHORT_KEY, SITTING_KEY, STUDENT_KEY
from markledger.operators.biodata import select_rows_with_id, normalized
from markledger.operators.feed import PUBLICATION_ORDER, drop_placeholders
from markledger.operators.history import HISTORY_SCHEMA, milestones, merge_histories
from markledger.sinks.merged import MergedTable
from markledger.storage import land

_BIODATA_SCHEMA = "cohort_id bigint, register_no string, bio_id bigint, gender string, community string"
_GRADES_SCHEMA = """
    cohort_id bigint, register_no string, semester int, subject_code string, exam_session string,
    entry_id bigint, grade string, published_at timestamp"""


def split_by_year(df: DataFrame) -> Iterator[DataFrame]:
    """Split rows by the UTC year of ``received_at``, oldest first."""
    received_at = F.col("received_at")
    (years,) = df.agg(
        F.sort_array(F.collect_set(F.year(utc_date(received_at))))
    ).first()
    for year in years:
        # Unlike a filter on year(), a range predicate is pushed down and skips other years' files.
        yield df.where(
            (received_at >= utc_year_start(year))
            & (received_at < utc_year_start(year + 1))
        )


class StoredBiodata:
    """Biodata table that keeps the row with the highest ``bio_id`` for each student."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, path, _BIODATA_SCHEMA, STUDENT_KEY, locality=COHORT_KEY
        )

    def merge(self, biodata: DataFrame) -> None:
        """Upsert new students and corrections, ignoring late-arriving older rows."""
        self._table.merge(
            normalized(select_rows_with_id(biodata, "bio_id")), ["bio_id"]
        )

    def read(self) -> DataFrame:
        """Return the stored biodata."""
        return self._table.read()


class LatestGrades:
    """Grades table that keeps the most recently published grade for each exam sitting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, path, _GRADES_SCHEMA, SITTING_KEY, locality=["exam_session"]
        )

    def merge(self, entries: DataFrame) -> None:
        """Upsert grades. A late-arriving original grade never overwrites its revaluation."""
        grades = drop_placeholders(entries).select(
            *SITTING_KEY, *PUBLICATION_ORDER, "grade"
        )
        self._table.merge(grades, PUBLICATION_ORDER)

    def read(self) -> DataFrame:
        """Return the latest stored grade for each sitting."""
        return self._table.read()


class StandingHistory:
    """SCD Type 2 history of each student's all-clear flag and backlog since their first published mark.

    A student's validity intervals (``runs``) share one row with the milestones they are derived
    from, so a merge updates both atomically and touches only the students in the batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, path, HISTORY_SCHEMA, STUDENT_KEY, locality=COHORT_KEY
        )

    def merge(self, attempts: DataFrame) -> None:
        """Update the validity intervals. A late mark rewrites them from its publication date."""
        new_milestones = land(milestones(attempts), "milestones")
        self._table.upsert(
            merge_histories(self._table.matching(new_milestones), new_milestones)
        )

    def read(self) -> DataFrame:
        """Return one row per interval of unchanged standing. ``valid_to`` is exclusive."""
        return self._table.read().select(*STUDENT_KEY, F.inline("runs"))

    def on(self, as_of_date: date) -> DataFrame:
        """Return the standings as of the end of a UTC day, for students with a mark by then."""
        is_expired = (F.col("valid_to") <= as_of_date).eqNullSafe(True)
        return self.read().where((F.col("valid_from") <= as_of_date) & ~is_expired)
