"""The main analysis: build the master table, eight reports and the issue log from sheets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.concurrency import run_concurrently
from markledger.keys import COHORT_KEY
from markledger.operators import backlog, classes, outcomes, students
from markledger.operators.cohorts import with_paged_demographics
from markledger.operators.master import build_master, master_attempts, master_key
from markledger.operators.quality import issue_log
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import Report, ReportStore, WriteDistribution
from markledger.sinks.workbooks import ROWS_PER_SHEET, clear_workbooks, write_workbooks
from markledger.sources.sheets import LandedSheets, Sheets
from markledger.storage import land, checkpoint_reliably

MASTER = "master_results"
STUDENT_OVERALL = "analytics_student_overall"
CLASS_SUMMARY = "class_performance_summary"
ARREAR_COUNTS = "analytics_student_arrear_counts"
ISSUE_LOG = "data_quality_report"
BACKLOG_SHEETS = "backlog_sheets"
CLASS_SNAPSHOT = "class_snapshot"
WORKBOOKS = "workbooks"

# Maps each published table, in order, to its sheet name in a cohort's workbook.
SHEET_NAMES = {
    MASTER: "master_long",
    "analytics_subject_outcomes": "subject_outcomes",
    "analytics_student_summary": "student_summary",
    STUDENT_OVERALL: "student_overall",
    CLASS_SUMMARY: "class_performance_summary",
    "analytics_gender_community": "gender_community",
    "analytics_semester_overview": "semester_overview",
    ARREAR_COUNTS: "arrear_counts_by_semester",
    "all_clear_registers": "all_clear_registers",
}
PUBLISHED_TABLES = (*SHEET_NAMES, ISSUE_LOG)


def build_backlog_report(
    standings: DataFrame, cohorts: DataFrame, settings: Settings
) -> Report:
    """Build the backlog report, using each cohort's own semester range."""
    rows = backlog.build_long_backlog(standings, cohorts, settings)
    return Report(BACKLOG_SHEETS, rows, ["position", "semester"])


def clear_snapshot(store: ReportStore) -> None:
    """Truncate the previous analysis's class snapshot, whether it is a table or workbooks."""
    if store.has(CLASS_SNAPSHOT):
        store.clear(CLASS_SNAPSHOT)
    else:
        clear_workbooks(store, CLASS_SNAPSHOT)


@dataclass(frozen=True)
class Analysis:
    """The analysis of any number of cohorts, from the inputs of ``build_master``.

    Cohorts listed in ``failures`` are excluded from every output except the issue log.
    """

    sheets: Sheets
    catalog: DataFrame
    biodata: DataFrame
    cohorts: DataFrame
    settings: Settings = DEFAULTS
    failures: DataFrame | None = None

    def master(self) -> DataFrame:
        """Return the master table without materializing it."""
        sheets = self.sheets
        if self.failures is not None:
            failed = self.failures.select(*COHORT_KEY).distinct()
            sheets = sheets.transform(
                lambda df: lookup(df, failed, COHORT_KEY, "left_anti")
            )
        lookups = self.catalog, self.biodata, self.cohorts
        return build_master(sheets, *lookups, self.settings, with_paged_demographics)

    def issues(self) -> Report:
        """Build the issue log, which also covers cohorts with no valid rows."""
        issues_df = issue_log(self.sheets, self.catalog, self.settings)
        return Report(
            ISSUE_LOG, issues_df, issues_df.drop(*COHORT_KEY, "sheet").columns
        )

    def students(self) -> DataFrame:
        """Return only the per-student table, without materializing it."""
        return self._students_of(self.master())

    def _students_of(self, master: DataFrame) -> DataFrame:
        attempts = master_attempts(master)
        return students.student_overall(
            attempts, self.biodata, self.cohorts, self.settings
        )

    @cached_property
    def cohort_sizes(self) -> DataFrame:
        """The row ``count`` of each cohort present in the master table."""
        return land(self._stored_master.groupBy(*COHORT_KEY).count(), "sizes")

    def most_rows(self) -> int:
        """Return an upper bound on any cohort's row count in a single report."""
        # Except for the class report's category rows, every report row aggregates master rows.
        (max_count,) = self.cohort_sizes.agg(F.max("count")).first()
        return max(max_count or 0, len(classes.CATEGORIES))

    def own_arrear_counts(self) -> Report:
        """Build the arrear table for per-cohort files, pivoted on that cohort's semesters."""
        rows = backlog.pivot_arrears_by_cohort(
            self._standings, self.cohorts, self.settings
        )
        return Report(ARREAR_COUNTS, rows, ["position"], hidden=["position"])

    @cached_property
    def _stored_master(self) -> DataFrame:
        return land(self.master(), "master")

    @cached_property
    def _standings(self) -> DataFrame:
        return backlog.student_standings(master_attempts(self._stored_master))

    @cached_property
    def reports(self) -> list[Report]:
        """The reports listed in ``SHEET_NAMES``, in that order.

        Sheets are parsed once: the master table is materialized, and each report reads only the
        columns it needs. The per-student table is checkpointed, as three more reports depend on it.
        """
        master = self._stored_master
        attempts = master_attempts(master)

        def build_student_tables() -> tuple[DataFrame, DataFrame]:
            students_df = checkpoint_reliably(self._students_of(master))
            return students_df, students.all_clear_registers(students_df)

        jobs = [
            build_student_tables,
            lambda: self._standings,
            lambda: outcomes.subject_outcomes(attempts),
        ]
        (overall, all_clear), standings, subjects = run_concurrently(
            master.sparkSession, jobs
        )
        class_summary = classes.class_performance(overall, settings=self.settings)
        report_specs = (
            (master, master_key(master), WriteDistribution.BY_SHEET),
            (subjects, ["position"], WriteDistribution.IN_PLACE),
            (
                students.semester_summary(attempts),
                ["register_no", "semester"],
                WriteDistribution.BY_RANGE,
            ),
            (
                overall.select(*students.OVERALL_COLUMNS),
                ["register_no"],
                WriteDistribution.BY_RANGE,
            ),
            (class_summary, ["position"], WriteDistribution.BY_FOLDER),
            (
                classes.gender_community(overall),
                ["gender", "community"],
                WriteDistribution.BY_FOLDER,
            ),
            (
                outcomes.semester_overview(attempts),
                ["semester"],
                WriteDistribution.BY_FOLDER,
            ),
            (
                backlog.pivot_arrears(standings, self.settings),
                ["position"],
                WriteDistribution.IN_PLACE,
            ),
            (all_clear, ["position"], WriteDistribution.IN_PLACE),
        )
        return [
            Report(name, df, order_cols, spread=distribution)
            for name, (df, order_cols, distribution) in zip(
                SHEET_NAMES, report_specs, strict=True
            )
        ]

    def publish(
        self, store: ReportStore, *extra_reports: Report, workbooks: bool = False
    ) -> None:
        """Overwrite ``PUBLISHED_TABLES``, the backlog sheets and any extra reports.

        Stale outputs derived from a previous analysis are truncated: the class snapshot, and the
        workbooks unless they are being rewritten.
        """

        def write_tables() -> None:
            reports = self.reports
            store.write(
                *reports,
                build_backlog_report(self._standings, self.cohorts, self.settings),
            )

        clear_snapshot(store)
        run_concurrently(
            store.spark,
            [write_tables, lambda: store.write(self.issues(), *extra_reports)],
        )
        if workbooks:
            self.export(store)
        else:
            clear_workbooks(store, WORKBOOKS)

    def export(self, store: ReportStore, rows_per_sheet: int = ROWS_PER_SHEET) -> None:
        """Write each cohort's nine-sheet workbook."""
        sheets = [
            replace(report, name=SHEET_NAMES[report.name]) for report in self.reports
        ]
        write_workbooks(store, WORKBOOKS, sheets, rows_per_sheet, self.most_rows())


def analyse_landed(
    sheets: LandedSheets,
    catalog: DataFrame,
    biodata: DataFrame,
    cohorts: DataFrame,
    settings: Settings = DEFAULTS,
) -> Analysis:
    """Build the analysis of landed sheets, materializing headers, cells and both lookups once."""
    jobs = [sheets.packed, lambda: land(catalog, "codes"), lambda: land(biodata, "bio")]
    return Analysis(*run_concurrently(cohorts.sparkSession, jobs), cohorts, settings)


def students_with_issue_counts(store: ReportStore) -> DataFrame:
    """Return the published per-student table with the issue count of each student's cohort."""
    issue_counts = (
        store.read(ISSUE_LOG)
        .groupBy(*COHORT_KEY)
        .agg(F.count("*").alias("cohort_issues"))
    )
    return lookup(store.read(STUDENT_OVERALL), issue_counts, COHORT_KEY).fillna(
        0, ["cohort_issues"]
    )


def count_published_rows(
    store: ReportStore, cohorts: DataFrame, tables: Sequence[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Count the published rows per cohort and table, reporting 0 for listed cohorts with none."""
    zero_counts = cohorts.select(
        *COHORT_KEY,
        F.explode(F.lit(list(tables))).alias("table_name"),
        F.lit(0).alias("records"),
    )
    table_dfs = (
        store.read(name).select(*COHORT_KEY, F.lit(name), F.lit(1)) for name in tables
    )
    records = reduce(DataFrame.union, table_dfs, zero_counts)
    return records.groupBy(*COHORT_KEY, "table_name").agg(
        F.sum("records").alias("row_count")
    )
