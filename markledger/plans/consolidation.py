"""The main job: read results, catalog and biodata workbooks and write all published tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import COHORT_KEY
from markledger.operators.backlog import student_standings
from markledger.operators.biodata import biodata_by_header, validate_headers
from markledger.operators.catalog import catalogs_from_workbooks
from markledger.operators.master import master_attempts
from markledger.operators.uploads import superseded_uploads
from markledger.plans.analysis import Analysis, build_backlog_report
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.sources.sheets import DecodedSheets
from markledger.sources.workbooks import (
    UPLOAD_KINDS,
    RESULTS,
    decode_workbooks,
    is_kind,
    find_read_errors,
)
from markledger.storage import land

FAILED_COHORTS = "failed_cohorts"
MISSING_INPUTS = "missing_inputs"
UNREADABLE_FILES = "unreadable_files"


def decode_to_scratch(
    uploads: DataFrame, only: DataFrame | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Decode uploads to scratch storage, partitioned so each kind can be read separately."""
    return land(
        decode_workbooks(uploads.where(is_kind(*UPLOAD_KINDS)), only, without),
        "blocks",
        "kind",
    )


def build_unreadable_report(blocks: DataFrame) -> Report:
    """Build the report of unreadable files and sheets, with their errors."""
    return Report(UNREADABLE_FILES, find_read_errors(blocks), ["file_id", "sheet_idx"])


def _rejected_biodata(blocks: DataFrame, settings: Settings) -> DataFrame:
    rejected = validate_headers(blocks, settings).where(F.col("status") == "rejected")
    return rejected.select(*COHORT_KEY, "file_id", "missing_roles")


def analyse_blocks(
    blocks: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> Analysis:
    """Build the analysis of decoded workbooks, using each cohort's own catalog and biodata.

    A biodata file with a missing column fails its cohort, whose equity figures would otherwise be
    silently wrong. A missing or unreadable catalog or biodata file is treated as empty. All three
    lookups are materialized, because each is joined in several places.
    """

    def materialize(reader: Callable[[DataFrame, Settings], DataFrame]) -> DataFrame:
        return land(reader(blocks, settings), "lookup")

    readers = (catalogs_from_workbooks, biodata_by_header, _rejected_biodata)
    catalog, biodata, failures = run_concurrently(
        blocks.sparkSession, [partial(materialize, reader) for reader in readers]
    )
    sheets = DecodedSheets.from_blocks(blocks.where(is_kind(RESULTS)))
    return Analysis(sheets, catalog, biodata, cohorts, settings, failures)


def build_error_reports(blocks: DataFrame, analysis: Analysis) -> tuple[Report, Report]:
    """Build the reports of failed cohorts and of unreadable files and sheets."""
    return Report(
        FAILED_COHORTS, analysis.failures, ["file_id"]
    ), build_unreadable_report(blocks)


def consolidate(
    uploads: DataFrame,
    cohorts: DataFrame,
    store: ReportStore,
    settings: Settings = DEFAULTS,
    current_semester: int | None = None,
    workbooks: bool = False,
    incomplete_cohorts: DataFrame | None = None,
) -> None:
    """Analyse the latest upload of every path and overwrite the reports in ``store``.

    Failed cohorts and unreadable files are reported alongside the published tables. Neither
    blocks the other cohorts.

    Args:
        uploads: rows of the ``workbook_files`` table.
        cohorts: rows of the ``cohorts`` table.
        current_semester: overrides both the cohorts' own current semester and the settings.
        workbooks: also write each cohort's reports as an xlsx workbook.
        incomplete_cohorts: cohorts to exclude and report as missing inputs.
    """
    if current_semester:
        cohorts = cohorts.withColumn("current_semester", F.lit(current_semester))
        settings = replace(settings, current_semester=current_semester)
    with store.stage("analysis"):
        skipped_files = superseded_uploads(uploads)
        if incomplete_cohorts is None:
            store.clear(MISSING_INPUTS)
        else:
            store.write(
                Report(
                    MISSING_INPUTS,
                    incomplete_cohorts,
                    spread=WriteDistribution.BY_FOLDER,
                )
            )
            excluded_uploads = lookup(
                uploads, incomplete_cohorts, COHORT_KEY, "left_semi"
            )
            skipped_files = skipped_files.union(excluded_uploads.select("file_id"))
        blocks = decode_to_scratch(uploads, without=skipped_files)
        analysis = analyse_blocks(blocks, cohorts, settings)
        analysis.publish(
            store, *build_error_reports(blocks, analysis), workbooks=workbooks
        )


def publish_backlogs(
    uploads: DataFrame,
    cohorts: DataFrame,
    store: ReportStore,
    settings: Settings = DEFAULTS,
) -> None:
    """Write only the backlog sheets of ``consolidate``, using each cohort's own semester range."""
    with store.stage("backlog sheets"):
        blocks = decode_to_scratch(uploads, without=superseded_uploads(uploads))
        master = analyse_blocks(blocks, cohorts, settings).master()
        store.write(
            build_backlog_report(
                student_standings(master_attempts(master)), cohorts, settings
            )
        )
