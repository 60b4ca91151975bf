"""End-to-end workflow: validate the inputs, run the analysis and write the class snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.operators.uploads import required_inputs
from markledger.plans.analysis import clear_snapshot
from markledger.plans.class_report import snapshot_analysis
from markledger.plans.consolidation import consolidate
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import ReportStore
from markledger.storage import land


@dataclass(frozen=True)
class WorkflowResult:
    """Each cohort's input readiness, and the class snapshot if one was taken."""

    readiness: DataFrame
    snapshot: DataFrame | None = None


def run_workflow(
    uploads: DataFrame,
    cohorts: DataFrame,
    store: ReportStore,
    settings: Settings = DEFAULTS,
    *,
    current_semester: int | None = None,
    workbooks: bool = False,
    snapshot_folder: ReportStore | None = None,
    skip_snapshot: bool = False,
    dry_run: bool = False,
) -> WorkflowResult:
    """Analyse the cohorts that have all three workbooks, and report those that do not.

    A failing stage marks the store as failed and raises, so later stages do not run. Every stage
    fully overwrites its outputs, so an interrupted workflow can be rerun.

    Args:
        current_semester, workbooks: see ``consolidate``.
        snapshot_folder: destination of the class snapshot. Defaults to ``store``.
        skip_snapshot: stop after the analysis.
        dry_run: validate the inputs without writing anything.
    """
    readiness = required_inputs(uploads)
    if dry_run:
        return WorkflowResult(readiness)
    with store.stage("input check"):
        readiness = land(readiness, "readiness")
    if snapshot_folder not in (None, store):
        clear_snapshot(snapshot_folder)
    not_ready = readiness.where(~F.col("ready"))
    consolidate(
        uploads, cohorts, store, settings, current_semester, workbooks, not_ready
    )
    if skip_snapshot:
        return WorkflowResult(readiness)
    return WorkflowResult(
        readiness, snapshot_analysis(store, snapshot_folder or store, settings)
    )
