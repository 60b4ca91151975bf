"""Handover job: export a folder of CSV and Excel files for each cohort's office."""

from __future__ import annotations

import posixpath
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import COHORT_KEY
from markledger.operators.backlog import ARREAR_COLUMN_PREFIX
from markledger.operators.uploads import superseded_uploads
from markledger.plans.analysis import (
    ARREAR_COUNTS,
    CLASS_SUMMARY,
    MASTER,
    PUBLISHED_TABLES,
    SHEET_NAMES,
    Analysis,
)
from markledger.plans.class_report import HEADINGS, class_table, write_class_files
from markledger.plans.consolidation import (
    analyse_blocks,
    decode_to_scratch,
    build_error_reports,
)
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.named_files import inspect_files, write_csv_files
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.sinks.workbooks import ROWS_PER_SHEET, blank_workbooks, pack_workbooks
from markledger.sources.workbooks import RESULTS, is_kind
from markledger.storage import has_glob_match, relative_path

DELIVERED_FILES = "delivered_files"
UNDELIVERED_COHORTS = "unserved_cohorts"
SNAPSHOT_FILE_NAME = f"{CLASS_SUMMARY}.xlsx"

# Matches the directory layout used when reading standalone workbook files.
_COHORT_FOLDER_TEMPLATE = "cohort_id={owner}"
# The part number in the file name of a workbook that is split across several files.
_PART_SUFFIX_PATTERN = rf"(?<={MASTER})-[0-9]+(?=\.xlsx\z)"


def _build_undelivered_report(blocks: DataFrame, analysis: Analysis) -> Report:
    """Report the cohorts that are listed or have uploads but get no folder, with the reason."""
    is_readable = F.when(is_kind(RESULTS), F.col("sheet_idx") > 0).alias("opens")
    cohort_sources = (
        blocks.select(*COHORT_KEY, is_readable),
        analysis.cohorts.select(*COHORT_KEY),
        analysis.failures.select(*COHORT_KEY, "missing_roles"),
    )
    reason = F.coalesce(
        F.concat(F.lit("biodata file lacks: "), F.min("missing_roles")),
        F.when(F.bool_or("opens"), "no usable row"),
        F.when(F.count("opens") > 0, "unreadable results file"),
        F.lit("missing results file"),
    )
    all_cohorts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), cohort_sources
    )
    reasons = all_cohorts.groupBy(*COHORT_KEY).agg(reason.alias("reason"))
    undelivered = reasons.join(analysis.cohort_sizes, list(COHORT_KEY), "left_anti")
    return Report(UNDELIVERED_COHORTS, undelivered, spread=WriteDistribution.BY_FOLDER)


def _format_reports(analysis: Analysis) -> dict[str, Report]:
    """Format the nine reports for export, with arrear counts over each cohort's own semesters."""
    reports = {report.name: report for report in analysis.reports}
    summary = class_table(reports[CLASS_SUMMARY].rows, "cohort_id")
    return reports | {
        CLASS_SUMMARY: summary,
        ARREAR_COUNTS: analysis.own_arrear_counts(),
    }


def _write_files(
    analysis: Analysis, output_dir: str, snapshot_path: str, rows_per_sheet: int
) -> DataFrame:
    """Write all files and return each one's ``owner`` and ``file_name``, relative to ``output_dir``."""
    delivered_cohorts = analysis.cohort_sizes.select(*COHORT_KEY)
    reports = _format_reports(analysis)
    issues = analysis.issues()
    delivered_issues = replace(
        issues, rows=lookup(issues.rows, delivered_cohorts, COHORT_KEY, "left_semi")
    )
    csv_reports = [
        replace(report, name=f"{_COHORT_FOLDER_TEMPLATE}/{name}.csv")
        for name, report in (reports | {issues.name: delivered_issues}).items()
    ]
    sheets = [
        replace(report, name=SHEET_NAMES[name]) for name, report in reports.items()
    ]
    workbook_path = f"{_COHORT_FOLDER_TEMPLATE}/{MASTER}.xlsx"
    jobs = [
        lambda: write_csv_files(
            output_dir,
            delivered_cohorts,
            [r for r in csv_reports if r.name != snapshot_path],
        ),
        lambda: pack_workbooks(
            output_dir, workbook_path, sheets, rows_per_sheet, analysis.most_rows()
        ),
        lambda: write_class_files(output_dir, snapshot_path, reports[CLASS_SUMMARY]),
    ]
    written_files = run_concurrently(delivered_cohorts.sparkSession, jobs)
    return reduce(
        DataFrame.union, (files.select("owner", "file_name") for files in written_files)
    )


def _resolve_snapshot_path(
    snapshot: str, analysis: Analysis, store: ReportStore
) -> str:
    """Return the snapshot path relative to the output folder."""
    if not posixpath.dirname(snapshot):
        reserved_names = {
            f"{name}.csv" for name in PUBLISHED_TABLES if name != CLASS_SUMMARY
        }
        if snapshot in reserved_names or snapshot.startswith(MASTER):
            raise ValueError(
                f"the snapshot cannot take the name {snapshot} of another file"
            )
        return f"{_COHORT_FOLDER_TEMPLATE}/{snapshot}"
    if analysis.cohort_sizes.count() > 1:
        raise ValueError(
            "with several cohorts, give the snapshot a plain file name and not a path"
        )
    return relative_path(store.spark, snapshot, store.path)


def deliver_folders(
    uploads: DataFrame,
    cohorts: DataFrame,
    store: ReportStore,
    snapshot: str = SNAPSHOT_FILE_NAME,
    settings: Settings = DEFAULTS,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> None:
    """Write ten CSV files, the results workbook and the class snapshot into ``cohort_id=<id>``.

    The extension of ``snapshot`` selects workbook or CSV format. A bare file name is used in every
    cohort's folder. With a single cohort, ``snapshot`` may instead be the exact output path.

    Existing files with these names are overwritten, and nothing is deleted. ``DELIVERED_FILES``
    lists the files written by this run. ``UNDELIVERED_COHORTS`` lists the cohorts with no output,
    whose existing folders are left unchanged. If a workbook now has fewer parts, its stale part
    files are rewritten without rows.
    """
    with store.stage("handover"):
        blocks = decode_to_scratch(uploads, without=superseded_uploads(uploads))
        analysis = analyse_blocks(blocks, cohorts, settings)
        snapshot_path = _resolve_snapshot_path(snapshot, analysis, store)
        files = _write_files(analysis, store.path, snapshot_path, rows_per_sheet).toDF(
            *COHORT_KEY, "file_name"
        )
        _clear_stale_workbook_parts(store, files)
        manifest = Report(
            DELIVERED_FILES, files, ["file_name"], spread=WriteDistribution.BY_FOLDER
        )
        store.write(
            manifest,
            _build_undelivered_report(blocks, analysis),
            *build_error_reports(blocks, analysis),
        )


def _clear_stale_workbook_parts(store: ReportStore, files: DataFrame) -> None:
    parts_glob = (
        f"{store.path}/{_COHORT_FOLDER_TEMPLATE.format(owner='*')}/{MASTER}-*.xlsx"
    )
    if has_glob_match(store.spark, parts_glob):
        existing_parts = store.spark.read.load(
            parts_glob, "binaryFile", recursiveFileLookup=True
        )
        part_names = existing_parts.select(
            F.substring_index("path", "/", -2).alias("file_name")
        )
        first_part = F.regexp_replace("file_name", _PART_SUFFIX_PATTERN, "").alias(
            "first"
        )
        stale_parts = part_names.join(files, "file_name", "left_anti").select(
            "file_name", first_part
        )
        blank_workbooks(
            store.path,
            stale_parts.join(files.toDF("id", "first"), "first", "left_semi"),
        )


def audit_delivered_files(store: ReportStore) -> DataFrame:
    """Read back the delivered files and return one row per CSV file or sheet, combining parts.

    Rows for the class and arrear tables include the ``header``, and those for the arrear table
    also include the total ``arrears``.
    """
    files = store.read(DELIVERED_FILES).toDF("owner", "file_name")
    base_name = F.regexp_replace(
        F.substring_index("file_name", "/", -1), _PART_SUFFIX_PATTERN, ""
    )
    header = F.max("header")
    include_header = (header == ",".join(HEADINGS)) | F.sum("total").isNotNull()
    return (
        inspect_files(store.path, files, ARREAR_COLUMN_PREFIX)
        .groupBy(
            F.col("owner").alias("cohort_id"),
            base_name.alias("file_name"),
            "sheet_name",
        )
        .agg(
            F.sum("data_rows").alias("data_rows"),
            F.when(include_header, header).alias("header"),
            F.sum("total").alias("arrears"),
        )
    )
