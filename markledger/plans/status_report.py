"""Status job: compute all-clear and reappear counts from results and biodata workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.keys import COHORT_KEY
from markledger.operators import status
from markledger.operators.biodata import parse_biodata_by_position
from markledger.operators.uploads import superseded_uploads
from markledger.plans.consolidation import decode_to_scratch
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.sources.sheets import DecodedSheets
from markledger.sources.workbooks import BIODATA, RESULTS, is_kind
from markledger.storage import checkpoint_reliably

STATUS_SUMMARY = "biodata_pass_fail_summary"
SKIPPED_COHORTS = "skipped_cohorts"

_REQUIRED_KINDS = (RESULTS, BIODATA)


def _find_file_errors(blocks: DataFrame) -> DataFrame:
    """Return the first file error (``problem``), or null, for each cohort with a decoded file."""
    checks = []
    for kind in _REQUIRED_KINDS:
        max_sheet_idx = F.max(F.when(is_kind(kind), F.col("sheet_idx")))
        checks.append(F.when(max_sheet_idx.isNull(), f"missing {kind} file"))
        checks.append(F.when(max_sheet_idx == 0, f"unreadable {kind} file"))
    return blocks.groupBy(*COHORT_KEY).agg(F.coalesce(*checks).alias("problem"))


def write_status_report(
    uploads: DataFrame, store: ReportStore, settings: Settings = DEFAULTS
) -> None:
    """Write each cohort's status summary and a report of skipped cohorts with the reason.

    A cohort needs readable results and biodata files and at least one valid register number.
    """
    with store.stage("status report"):
        required_uploads = uploads.where(is_kind(*_REQUIRED_KINDS))
        blocks = decode_to_scratch(
            required_uploads, without=superseded_uploads(uploads)
        )
        file_errors = _find_file_errors(blocks)

        sheets = DecodedSheets.from_blocks(blocks.where(is_kind(RESULTS)))
        statuses = status.student_statuses(
            status.extract_declared_results(sheets), settings
        )
        counts = status.status_summary(statuses, parse_biodata_by_position(blocks))
        summary = checkpoint_reliably(
            lookup(counts, file_errors.dropna(), COHORT_KEY, "left_anti")
        )

        default_reason = F.lit(f"missing {RESULTS} file")
        skipped = (
            uploads.select(*COHORT_KEY)
            .subtract(summary.select(*COHORT_KEY))
            .join(
                file_errors.fillna("no valid register number"), list(COHORT_KEY), "left"
            )
            .select(*COHORT_KEY, F.coalesce("problem", default_reason).alias("reason"))
        )
        store.write(
            Report(
                STATUS_SUMMARY,
                summary,
                status.summary_order(),
                spread=WriteDistribution.BY_FOLDER,
            ),
            Report(SKIPPED_COHORTS, skipped, spread=WriteDistribution.BY_FOLDER),
        )
