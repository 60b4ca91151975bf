"""Streaming queries that process all available input files and return the updated table.

Runs are incremental: rerunning with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markledger.operators.feed import entries_to_attempts
from markledger.queries.inputs import resolve_output_path, read_biodata, read_cohorts
from markledger.settings import DEFAULTS, Settings
from markledger.sources.tables import stream_table
from markledger.streaming import declarations, marks, uploads


def _stream_attempts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return entries_to_attempts(stream_table(spark, data_dir, "mark_entries"), settings)


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the cells of each path's latest results workbook and return cell counts per path."""
    files = stream_table(spark, data_dir, "workbook_files")
    return uploads.live_cells(files, resolve_output_path(spark, output_dir)).catch_up()


def stream_subject_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update subject pass rates from the marks feed."""
    path = resolve_output_path(spark, output_dir)
    return marks.live_subject_outcomes(
        _stream_attempts(spark, data_dir, settings), path
    ).catch_up()


def stream_backlog_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track students with outstanding subjects, removing them once their backlog is cleared."""
    path = resolve_output_path(spark, output_dir)
    return marks.live_backlogs(
        _stream_attempts(spark, data_dir, settings), path
    ).catch_up()


def stream_daily_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate results by college and publication date, with a count of late arrivals."""
    cohorts = read_cohorts(spark, data_dir)
    path = resolve_output_path(spark, output_dir)
    return marks.live_publications(
        _stream_attempts(spark, data_dir, settings), cohorts, path
    ).catch_up()


def stream_dedup_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the marks feed, dropping resent rows but keeping revaluations."""
    entries = stream_table(spark, data_dir, "mark_entries")
    return marks.live_distinct_entries(
        entries, resolve_output_path(spark, output_dir)
    ).catch_up()


def stream_status_by_gender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update all-clear and reappear counts by gender from declared results."""
    declared = stream_table(spark, data_dir, "declared_results")
    biodata = read_biodata(spark, data_dir)
    path = resolve_output_path(spark, output_dir)
    return declarations.live_status_counts(declared, biodata, path, settings).catch_up()


def stream_result_conflicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find failed attempts whose semester the college declared as passed within the same week."""
    declared = stream_table(spark, data_dir, "declared_results")
    attempts = _stream_attempts(spark, data_dir, settings)
    path = resolve_output_path(spark, output_dir)
    return declarations.live_conflicts(attempts, declared, path, settings).catch_up()
