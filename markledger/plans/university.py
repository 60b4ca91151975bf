"""Consolidate students from all sources of marks into one university-wide table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.functions.numbers import to_number
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.biodata import normalized
from markledger.operators.students import OVERALL_COLUMNS, student_overall
from markledger.operators.uploads import superseded_uploads
from markledger.plans.analysis import Analysis
from markledger.plans.class_report import unusable_report
from markledger.plans.consolidation import (
    analyse_blocks,
    decode_to_scratch,
    build_error_reports,
)
from markledger.relational import keep_last_per_key, lookup
from markledger.sinks.reports import Report, ReportStore
from markledger.sources.exports import export_records
from markledger.storage import land

UNIVERSITY_STUDENTS = "university_students"

_AVERAGE_COLUMNS = ("gpa", "cgpa")
_COHORT_LABELS = ("college_code", "programme", "intake_year")


def parse_archived_students(exports: DataFrame) -> DataFrame:
    """Return each student's latest record in the CSV exports, normalized to current categories."""
    file_metadata = exports.select("export_id", *COHORT_KEY, "saved_at")
    records = lookup(
        export_records(exports).dropna(subset="register_no"),
        file_metadata,
        ["export_id"],
    )
    latest = keep_last_per_key(
        records, STUDENT_KEY, ["saved_at", "export_id", "record_no"]
    )
    return normalized(latest).withColumn(
        "all_clear", F.col("all_clear").eqNullSafe(1).cast("int")
    )


def _with_numeric_averages(students: DataFrame) -> DataFrame:
    return students.withColumns({name: to_number(name) for name in _AVERAGE_COLUMNS})


def deduplicate_by_source_priority(
    sources: Mapping[str, DataFrame], cohorts: DataFrame
) -> DataFrame:
    """Keep each student's full record from the first ``source`` that has one, and add cohort labels."""
    ranked_sources = (
        students.select(
            *OVERALL_COLUMNS, F.lit(name).alias("source"), F.lit(-index).alias("rank")
        )
        for index, (name, students) in enumerate(sources.items())
    )
    deduplicated = keep_last_per_key(
        reduce(DataFrame.union, ranked_sources), STUDENT_KEY, ["rank"]
    )
    return lookup(
        deduplicated, cohorts.select(*COHORT_KEY, *_COHORT_LABELS), COHORT_KEY
    ).select(
        *STUDENT_KEY, "source", *_COHORT_LABELS, *OVERALL_COLUMNS[len(STUDENT_KEY) :]
    )


def consolidate_students(
    feed: DataFrame,
    uploads: DataFrame,
    landed: Analysis,
    exports: DataFrame,
    store: ReportStore,
) -> None:
    """Overwrite the university-wide student table in ``store``, using one source per student.

    In priority order, the sources are the marks ``feed`` attempts, the ``uploads``, the ``landed``
    sheets and the archived ``exports``. ``landed`` also supplies the shared biodata, cohorts and
    settings. Failed cohorts and unusable files go to separate reports and do not fail the job.
    """
    cohorts = landed.cohorts
    settings = landed.settings

    def materialize(students: DataFrame) -> DataFrame:
        return land(
            _with_numeric_averages(students).select(*OVERALL_COLUMNS), "students"
        )

    def load_workbooks() -> DataFrame:
        blocks = decode_to_scratch(uploads, without=superseded_uploads(uploads))
        analysis = analyse_blocks(blocks, cohorts, settings)
        store.write(*build_error_reports(blocks, analysis))
        return materialize(analysis.students())

    def load_archive() -> DataFrame:
        store.write(unusable_report(exports))
        return land(parse_archived_students(exports), "students")

    readers = {
        "feed": lambda: materialize(
            student_overall(feed, landed.biodata, cohorts, settings)
        ),
        "workbook": load_workbooks,
        "landed": lambda: materialize(landed.students()),
        "archive": load_archive,
    }
    with store.stage("university"):
        tables = run_concurrently(store.spark, list(readers.values()))
        sources = dict(zip(readers, tables, strict=True))
        store.write(
            Report(
                UNIVERSITY_STUDENTS,
                deduplicate_by_source_priority(sources, cohorts),
                ["register_no"],
            )
        )
