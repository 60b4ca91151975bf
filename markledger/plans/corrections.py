"""Incremental reprocessing of the cohorts affected by corrected uploads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.backlog import collect_never_passed
from markledger.operators.classes import degree_classes
from markledger.operators.master import master_attempts
from markledger.operators.students import student_records, student_totals
from markledger.operators.uploads import latest_uploads, with_path_history
from markledger.plans.consolidation import analyse_blocks, decode_to_scratch
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.merged import MergedTable
from markledger.storage import land, checkpoint_reliably

_STUDENT_SCHEMA = """
    cohort_id bigint, register_no string, total_subjects_attempted bigint,
    total_subjects_passed bigint, all_clear int"""
_APPLIED_UPLOADS_SCHEMA = "file_path string, file_id bigint, cohort_id bigint"


class StoredResults:
    """Per-student totals stored under ``path``, with a table tracking the applied uploads."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._students = MergedTable(
            spark, f"{path}/students", _STUDENT_SCHEMA, COHORT_KEY
        )
        self._applied = MergedTable(
            spark, f"{path}/applied_uploads", _APPLIED_UPLOADS_SCHEMA, ["file_path"]
        )
        self._settings = settings

    def read(self) -> DataFrame:
        """Return the stored per-student totals."""
        return self._students.read()

    def refresh(self, uploads: DataFrame, cohorts: DataFrame) -> DataFrame:
        """Recompute the cohorts that have pending uploads and return their ids.

        ``uploads`` is the full upload history; only the files of affected cohorts are decoded. All
        rows of an affected cohort are overwritten, so students removed by a correction are deleted.
        Uploads are marked as applied last, so the next run completes an interrupted refresh.
        """
        latest = latest_uploads(uploads)
        pending = checkpoint_reliably(
            self._applied.superseding(latest.drop("kind"), precedence=["file_id"])
        )
        superseded = self._applied.read().join(pending, "file_path", "left_semi")
        affected_cohorts = (
            pending.select(*COHORT_KEY).union(superseded.select(*COHORT_KEY)).distinct()
        )
        if pending.isEmpty():
            return affected_cohorts

        blocks = decode_to_scratch(
            uploads, only=lookup(latest, affected_cohorts, COHORT_KEY, "left_semi")
        )
        master = analyse_blocks(blocks, cohorts, self._settings).master()
        self._students.replace(
            affected_cohorts, student_totals(master_attempts(master))
        )
        self._applied.upsert(pending)
        return affected_cohorts


def _certificate_standings(
    blocks: DataFrame, files: DataFrame, cohorts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each student's ``standing`` (all-clear flag, degree class, backlog) from ``files``."""
    selected_blocks = blocks.join(files, "file_id", "left_semi")
    master = master_attempts(
        analyse_blocks(selected_blocks, cohorts, settings).master()
    )
    required_columns = (
        "semester",
        "subject_code",
        "is_arrear",
        "gpa",
        "cgpa",
        "pass_flag",
        "entry_order",
    )
    attempts = land(master.select(*STUDENT_KEY, *required_columns), "attempts")
    subject = F.when(
        F.col("subject_code").isNotNull(), F.struct("semester", "subject_code")
    )
    backlog = attempts.groupBy(*STUDENT_KEY).agg(
        F.sort_array(collect_never_passed(subject)).alias("owed")
    )
    return (
        degree_classes(student_records(attempts), settings)
        .replace("Total Passed", "Passed", ["category"])
        .join(backlog, list(STUDENT_KEY))
        .select(
            *STUDENT_KEY, F.struct("all_clear", "category", "owed").alias("standing")
        )
    )


def standing_changes(
    uploads: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the students whose standing differs between each path's first and latest upload.

    Each student is labelled ``added``, ``removed``, or ``changed`` (a different all-clear flag,
    degree class or set of outstanding subjects). Only cohorts with a corrected file are analysed,
    and each file is decoded at most once.
    """
    files = with_path_history(uploads).where("file_id IN (first_id, latest_id)")
    affected_cohorts = (
        files.where("first_id < latest_id").select(*COHORT_KEY).distinct()
    )
    files = land(lookup(files, affected_cohorts, COHORT_KEY, "left_semi"), "files")
    blocks = decode_to_scratch(uploads, only=files)
    versions = (
        files.where(F.col("file_id") == F.col(id_column))
        for id_column in ("first_id", "latest_id")
    )
    old, new = run_concurrently(
        uploads.sparkSession,
        [
            partial(_certificate_standings, blocks, version, cohorts, settings)
            for version in versions
        ],
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.toDF(*STUDENT_KEY, "old")
        .join(new.toDF(*STUDENT_KEY, "new"), list(STUDENT_KEY), "full")
        .where("old IS DISTINCT FROM new")
        .select(
            *STUDENT_KEY,
            change_type.alias("change"),
            F.col("old.all_clear").alias("old_all_clear"),
            F.col("new.all_clear").alias("new_all_clear"),
            F.col("old.category").alias("old_class"),
            F.col("new.category").alias("new_class"),
            F.array_size("old.owed").cast("bigint").alias("old_backlog"),
            F.array_size("new.owed").cast("bigint").alias("new_backlog"),
        )
    )
