"""End-to-end batch jobs. Each writes to ``output_dir``, or to a temporary directory if unset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.keys import COHORT_KEY
from markledger.operators.uploads import first_uploads
from markledger.plans.analysis import (
    BACKLOG_SHEETS,
    MASTER,
    WORKBOOKS,
    count_published_rows,
    students_with_issue_counts,
)
from markledger.plans.class_report import snapshot_exports
from markledger.plans.consolidation import consolidate, publish_backlogs
from markledger.plans.corrections import StoredResults
from markledger.plans.deliveries import (
    LatestGrades,
    StandingHistory,
    StoredBiodata,
    split_by_year,
)
from markledger.plans.handover import audit_delivered_files, deliver_folders
from markledger.plans.landing import land_sheets
from markledger.plans.recovery import recover_rows
from markledger.plans.refiling import refile_sheets
from markledger.plans.status_report import STATUS_SUMMARY, write_status_report
from markledger.plans.university import UNIVERSITY_STUDENTS, consolidate_students
from markledger.plans.workflow import run_workflow
from markledger.queries.inputs import (
    load_example_settings,
    load_landed_analysis,
    resolve_output_folder,
    resolve_output_path,
    read_attempts,
    read_cohorts,
    read_uploads,
    read_student_sources,
)
from markledger.queries.sheets import classify_sheets
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import ReportStore
from markledger.sinks.workbooks import measure_workbooks
from markledger.sources.tables import read_table


def run_workbook_consolidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all report tables from the uploaded workbooks and return the written master table."""
    store = resolve_output_folder(spark, output_dir)
    consolidate(
        read_uploads(spark, data_dir), read_cohorts(spark, data_dir), store, settings
    )
    return store.read(MASTER)


def run_pass_reappear_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return the all-clear and reappear counts declared in the uploaded workbooks."""
    store = resolve_output_folder(spark, output_dir)
    write_status_report(read_uploads(spark, data_dir), store, settings)
    return store.read(STATUS_SUMMARY)


def run_class_performance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return the class performance report for each student-level export file."""
    exports = read_table(spark, data_dir, "overall_exports")
    return snapshot_exports(exports, resolve_output_folder(spark, output_dir), settings)


def run_full_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the inputs, analyse the cohorts that are ready, and return their class snapshot."""
    uploads = read_uploads(spark, data_dir)
    cohorts = read_cohorts(spark, data_dir)
    return run_workflow(
        uploads, cohorts, resolve_output_folder(spark, output_dir), settings
    ).snapshot


def rerun_corrected_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the student table from the initial uploads, apply corrections, and return it."""
    uploads = read_uploads(spark, data_dir)
    cohorts = read_cohorts(spark, data_dir)
    results_table = StoredResults(
        spark, resolve_output_path(spark, output_dir), settings
    )
    results_table.refresh(first_uploads(uploads), cohorts)
    results_table.refresh(uploads, cohorts)
    return results_table.read()


def land_workbook_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the latest results workbooks as sheet and cell tables and return the sheet layouts."""
    landing_dir = resolve_output_path(spark, output_dir)
    land_sheets(read_uploads(spark, data_dir), landing_dir)
    return classify_sheets(spark, landing_dir, settings)


def publish_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the ten CSV tables from landed sheets and return their row counts per cohort."""
    store = resolve_output_folder(spark, output_dir)
    with store.stage("analysis"):
        load_landed_analysis(spark, data_dir, settings).publish(store)
    cohorts = read_table(spark, data_dir, "result_sheets").select(*COHORT_KEY)
    return count_published_rows(store, cohorts)


def run_configured_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the tables from landed sheets with custom settings and return the student records.

    Each record includes the number of issues logged for the student's cohort. ``settings``
    defaults to the example configuration for the roll-number colleges' winter session.
    """
    settings = settings or load_example_settings("roll_number_winter_session.json")
    store = resolve_output_folder(spark, output_dir)
    with store.stage("analysis"):
        load_landed_analysis(spark, data_dir, settings).publish(store)
    return students_with_issue_counts(store)


def publish_backlog_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return the uploads' backlogs in long format, using each cohort's semesters."""
    store = resolve_output_folder(spark, output_dir)
    publish_backlogs(
        read_uploads(spark, data_dir), read_cohorts(spark, data_dir), store, settings
    )
    return store.read(BACKLOG_SHEETS)


def refile_sheet_semesters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reassign ambiguously named sheets to their subjects' semester; return affected students."""
    analysis = load_landed_analysis(spark, data_dir, settings)
    return refile_sheets(analysis, resolve_output_folder(spark, output_dir))


def export_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export each cohort's nine-sheet workbook from landed sheets and return the row counts."""
    store = resolve_output_folder(spark, output_dir)
    with store.stage("export"):
        load_landed_analysis(spark, data_dir, settings).export(store)
    return measure_workbooks(store, WORKBOOKS)


def upsert_biodata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert yearly biodata batches into the student table and return the table."""
    biodata_table = StoredBiodata(spark, resolve_output_path(spark, output_dir))
    for batch in split_by_year(read_table(spark, data_dir, "biodata")):
        biodata_table.merge(batch)
    return biodata_table.read()


def merge_revised_grades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert yearly batches of mark entries into the latest-grades table and return the table."""
    grades_table = LatestGrades(spark, resolve_output_path(spark, output_dir))
    for batch in split_by_year(read_table(spark, data_dir, "mark_entries")):
        grades_table.merge(batch)
    return grades_table.read().drop("published_at")


def student_standing_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge yearly batches of attempts into the academic standing history and return it."""
    history_table = StandingHistory(spark, resolve_output_path(spark, output_dir))
    for batch in split_by_year(read_attempts(spark, data_dir, settings)):
        history_table.merge(batch)
    return history_table.read()


def deliver_cohort_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export named CSV files and workbooks to one folder per cohort and return a file audit."""
    store = resolve_output_folder(spark, output_dir)
    uploads = read_uploads(spark, data_dir)
    cohorts = read_cohorts(spark, data_dir)
    deliver_folders(uploads, cohorts, store, settings=settings)
    return audit_delivered_files(store)


def recover_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recover rows with a mistyped register number and report students wrongly marked all clear."""
    analysis = load_landed_analysis(spark, data_dir, settings)
    biodata = read_table(spark, data_dir, "biodata")
    return recover_rows(analysis, biodata, resolve_output_folder(spark, output_dir))


def consolidate_university_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return one record per student from the feed, uploads, landed sheets and exports."""
    store = ReportStore(
        spark, resolve_output_path(spark, output_dir), file_format="parquet"
    )
    consolidate_students(*read_student_sources(spark, data_dir, settings), store)
    return store.read(UNIVERSITY_STUDENTS)
