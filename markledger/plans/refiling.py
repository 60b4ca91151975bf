"""Refiling job: reassign sheets like "Arrears" or "Even Sem 2025" to their subjects' semester."""

from __future__ import annotations

from pyspark.sql import DataFrame

from markledger.concurrency import run_concurrently
from markledger.keys import STUDENT_KEY
from markledger.operators import filing
from markledger.operators.master import master_key
from markledger.plans.analysis import Analysis
from markledger.pruning import split_by_bloom_filter
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.storage import land

REFILED_MASTER = "master_results_refiled"
SUSPECT_SHEETS = "doubtful_sheets"


def refile_sheets(analysis: Analysis, store: ReportStore) -> DataFrame:
    """Write the corrected master table and a report of all suspect sheets, reassigned or not.

    A pass only clears a failure in the same semester, so a misfiled sheet causes false backlogs.
    Returns the students whose attempts were reassigned, with their backlog before and after.
    """
    with store.stage("refiling"):
        detected_sheets = filing.doubtful_sheets(
            analysis.sheets, analysis.cohorts, analysis.settings
        )
        master, suspect_sheets = run_concurrently(
            store.spark,
            [
                lambda: land(analysis.master(), "master"),
                lambda: land(detected_sheets, "sheets"),
            ],
        )
        # Prefilter so that only rows that may belong to a suspect sheet are joined.
        candidate_rows, unaffected_rows = split_by_bloom_filter(
            master, suspect_sheets, ["sheet_id"]
        )
        inferred_semesters = land(
            filing.with_inferred_semester(
                suspect_sheets, candidate_rows, analysis.catalog
            ),
            "votes",
        )
        reviewed_rows = land(
            filing.refile(candidate_rows, inferred_semesters), "reviewed"
        )
        refiled = reviewed_rows.unionByName(unaffected_rows, allowMissingColumns=True)
        corrected_master = refiled.drop("old_semester")
        store.write(
            Report(
                REFILED_MASTER,
                corrected_master,
                master_key(master),
                spread=WriteDistribution.BY_SHEET,
            ),
            Report(SUSPECT_SHEETS, inferred_semesters, ["sheet_id"]),
        )
        affected_student_rows, _ = split_by_bloom_filter(
            refiled, reviewed_rows.dropna(subset="old_semester"), STUDENT_KEY
        )
        return filing.refiling_impact(affected_student_rows)
