"""Recovery job: match rows with a mistyped register number to the correct student."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import COHORT_KEY
from markledger.operators import recovery
from markledger.operators.master import master_attempts, master_key
from markledger.operators.students import student_totals
from markledger.plans.analysis import Analysis
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.storage import land

REPAIRED_MASTER = "master_results_repaired"
UNMATCHED_ROWS = "unmatched_rows"


def recover_rows(
    analysis: Analysis, biodata: DataFrame, store: ReportStore
) -> DataFrame:
    """Write the master table including recovered rows, and quarantine the unmatched rows.

    ``analysis`` must be built from landed sheets, and ``biodata`` is the raw table with student
    names. Returns each mistyped row with its matched student, attempt and failure counts, and
    ``false_clear``.
    """
    with store.stage("recovery"):
        mistyped = recovery.find_mistyped_rows(analysis.sheets, analysis.settings)
        master, mistyped_rows = run_concurrently(
            store.spark,
            [lambda: land(analysis.master(), "master"), lambda: land(mistyped, "rows")],
        )
        totals = land(
            student_totals(master_attempts(master)).drop("first_entry"), "tallies"
        )
        matches = land(
            recovery.with_student_matches(
                mistyped_rows, totals, biodata, analysis.settings
            ),
            "matches",
        )
        corrected_analysis = replace(
            analysis, sheets=recovery.build_corrected_sheets(analysis.sheets, matches)
        )
        recovered_rows = land(corrected_analysis.master(), "restored")
        unmatched_rows = matches.where(F.col("register_no").isNull()).select(
            "sheet_id",
            "row_idx",
            *COHORT_KEY,
            "raw_id",
            "reason",
            F.to_json("cells").alias("cells"),
        )
        repaired_master = master.union(recovered_rows)
        store.write(
            Report(
                REPAIRED_MASTER,
                repaired_master,
                master_key(master),
                spread=WriteDistribution.BY_SHEET,
            ),
            Report(UNMATCHED_ROWS, unmatched_rows, ["sheet_id", "row_idx"]),
        )
        return recovery.recovery_impact(matches, recovered_rows, totals)
