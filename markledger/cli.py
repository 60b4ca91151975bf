"""Command-line interface. Run with ``python -m markledger <job> ...`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from markledger.plans.analysis import STUDENT_OVERALL
from markledger.plans.class_report import (
    snapshot_analysis,
    snapshot_as_file,
    snapshot_exports,
)
from markledger.plans.consolidation import consolidate, publish_backlogs
from markledger.plans.corrections import StoredResults
from markledger.plans.handover import SNAPSHOT_FILE_NAME, deliver_folders
from markledger.plans.landing import land_sheets
from markledger.plans.recovery import recover_rows
from markledger.plans.refiling import refile_sheets
from markledger.plans.status_report import write_status_report
from markledger.plans.university import consolidate_students
from markledger.plans.workflow import run_workflow
from markledger.queries import discover_queries
from markledger.queries.inputs import load_landed_analysis, read_student_sources
from markledger.session import build_session, local_config
from markledger.settings import DEFAULTS, Settings
from markledger.sinks.reports import COHORTS_PER_FOLDER, FILE_FORMATS, ReportStore
from markledger.sources.exports import export_records
from markledger.sources.files import read_export_files, read_upload_files
from markledger.sources.tables import empty_table, read_parquet, read_table
from markledger.sources.workbooks import BIODATA, UPLOAD_KINDS, RESULTS
from markledger.storage import has_glob_match, read_text

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return (
        Settings.from_json(read_text(spark, args.config)) if args.config else DEFAULTS
    )


def _get_report_folder(
    spark: SparkSession, args: argparse.Namespace, path: str | None = None
) -> ReportStore:
    return ReportStore(spark, path or args.output, args.cohorts_per_folder, args.format)


def _load_cohorts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.cohorts:
        return read_parquet(spark, args.cohorts, "cohorts")
    return empty_table(spark, "cohorts")


def _uploads(
    spark: SparkSession, args: argparse.Namespace, required: Sequence[str]
) -> DataFrame:
    """Read the uploads table if given, else workbook files, whose ``required`` kinds must exist."""
    if args.uploads:
        return read_parquet(spark, args.uploads, "workbook_files")
    paths = {kind: vars(args)[kind] for kind in UPLOAD_KINDS if vars(args).get(kind)}
    missing = [
        f"{kind} ({paths.get(kind, 'not given')})"
        for kind in required
        if kind not in paths or not has_glob_match(spark, paths[kind])
    ]
    if missing:
        raise FileNotFoundError(", ".join(missing))
    return read_upload_files(spark, paths)


def _run_consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the master table, eight reports and the issue log from workbooks."""
    consolidate(
        _uploads(spark, args, required=[RESULTS]),
        _load_cohorts(spark, args),
        _get_report_folder(spark, args),
        _settings(spark, args),
        current_semester=args.current_semester,
        workbooks=args.workbooks,
    )


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the master table, eight reports and the issue log from landed sheets."""
    report_store = _get_report_folder(spark, args)
    settings = _settings(spark, args)
    with report_store.stage("analysis"):
        load_landed_analysis(spark, args.data, settings).publish(
            report_store, workbooks=args.workbooks
        )


def _run_backlog_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write only the backlog reports, laid out by each cohort's own semesters."""
    uploads = _uploads(spark, args, required=[RESULTS])
    cohorts = _load_cohorts(spark, args)
    publish_backlogs(
        uploads, cohorts, _get_report_folder(spark, args), _settings(spark, args)
    )


def _run_refile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the master table, reassigning ambiguously named sheets to their subjects' semester."""
    analysis = load_landed_analysis(spark, args.data, _settings(spark, args))
    false_backlogs_df = refile_sheets(analysis, _get_report_folder(spark, args)).where(
        "new_backlog < old_backlog"
    )
    print(f"{false_backlogs_df.count()} students had false backlogs")


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the inputs, consolidate the cohorts that are ready and write the class snapshot."""
    result = run_workflow(
        _uploads(spark, args, required=UPLOAD_KINDS),
        _load_cohorts(spark, args),
        _get_report_folder(spark, args),
        _settings(spark, args),
        current_semester=args.current_semester,
        workbooks=args.workbooks,
        snapshot_folder=_get_report_folder(spark, args, args.snapshot),
        skip_snapshot=args.skip_snapshot,
        dry_run=args.dry_run,
    )
    if args.dry_run:
        result.readiness.groupBy("ready", "missing").count().show(truncate=False)
        result.readiness.where("NOT ready").orderBy("cohort_id").show(
            args.show, truncate=False
        )


def _run_status_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count declared all-clear and reappear students by gender and community."""
    uploads = _uploads(spark, args, required=[RESULTS, BIODATA])
    write_status_report(
        uploads, _get_report_folder(spark, args), _settings(spark, args)
    )


def _run_class_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count degree classes by gender. A single cohort can be written to a *.xlsx or *.csv file."""
    destination = _get_report_folder(spark, args)
    settings = _settings(spark, args)
    if args.analysis:
        analysis_store = ReportStore(spark, args.analysis)
        if not snapshot_as_file(
            analysis_store.read(STUDENT_OVERALL), "cohort_id", args.output, settings
        ):
            snapshot_analysis(analysis_store, destination, settings)
        return
    if args.exports:
        exports = read_parquet(spark, args.exports, "overall_exports")
    else:
        exports = read_export_files(spark, args.overall)
    if not snapshot_as_file(
        export_records(exports), "export_id", args.output, settings
    ):
        snapshot_exports(exports, destination, settings)


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one folder per cohort with ten CSV files, a workbook and the class snapshot."""
    uploads = _uploads(spark, args, required=[RESULTS])
    cohorts = _load_cohorts(spark, args)
    deliver_folders(
        uploads,
        cohorts,
        _get_report_folder(spark, args),
        args.snapshot,
        _settings(spark, args),
    )


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the master table, including rows whose mistyped register number can be corrected."""
    analysis = load_landed_analysis(spark, args.data, _settings(spark, args))
    recovered_df = recover_rows(
        analysis,
        read_table(spark, args.data, "biodata"),
        _get_report_folder(spark, args),
    )
    recovered_df.groupBy("matched_by", "false_clear").count().show()


def _run_university(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed, uploads, landed sheets and saved files into one table of all students."""
    sources = read_student_sources(spark, args.data, _settings(spark, args))
    consolidate_students(*sources, _get_report_folder(spark, args))


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a stored per-student table for cohorts with new uploads."""
    results = StoredResults(spark, args.output, _settings(spark, args))
    affected_cohorts = results.refresh(
        _uploads(spark, args, required=()), _load_cohorts(spark, args)
    )
    print(f"{affected_cohorts.count()} cohorts analysed")


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest results workbooks into the sheet and cell tables that the queries read."""
    land_sheets(_uploads(spark, args, required=[RESULTS]), args.data)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of stored tables."""
    query = discover_queries()[args.name]
    cli_options = {
        "output_dir": args.store,
        "settings": args.config and _settings(spark, args),
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"the query {args.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    result = query(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument("--config", help="JSON file of settings")
    parser.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="of the reports"
    )
    parser.add_argument(
        "--cohorts-per-folder",
        type=int,
        default=COHORTS_PER_FOLDER,
        metavar="N",
        help="cohort ids per subfolder; 1 gives each cohort its own (default: %(default)s)",
    )


def _add_workbook_args(parser: argparse.ArgumentParser, kinds: Sequence[str]) -> None:
    parser.add_argument(
        "--uploads", help="Parquet table of uploads, in place of loose files"
    )
    for kind in kinds:
        parser.add_argument(
            f"--{kind}", help=f"{kind} workbook, or a folder or glob of them"
        )


def _add_cohort_input_args(parser: argparse.ArgumentParser) -> None:
    _add_workbook_args(parser, UPLOAD_KINDS)
    _add_output_args(parser)
    parser.add_argument("--cohorts", help="Parquet table of per-cohort settings")


def _add_export_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workbooks",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="also write each cohort's reports as one xlsx workbook",
    )


def _add_analysis_args(parser: argparse.ArgumentParser) -> None:
    _add_cohort_input_args(parser)
    parser.add_argument(
        "--current-semester", type=int, help="overrides cohorts and configuration"
    )
    _add_export_args(parser)


def _add_landed_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the stored tables")
    _add_output_args(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="markledger", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    _add_analysis_args(add_command("consolidate", _run_consolidate))
    _add_cohort_input_args(add_command("backlog-sheets", _run_backlog_sheets))
    _add_landed_args(add_command("refile", _run_refile))
    _add_landed_args(add_command("recover", _run_recover))
    _add_landed_args(add_command("university", _run_university))

    deliver = add_command("deliver", _run_deliver)
    _add_cohort_input_args(deliver)
    deliver.add_argument(
        "--snapshot",
        default=SNAPSHOT_FILE_NAME,
        metavar="NAME",
        help="*.xlsx or *.csv in each folder, or a path for a single cohort (default: %(default)s)",
    )

    analyse = add_command("analyse", _run_analyse)
    _add_landed_args(analyse)
    _add_export_args(analyse)

    workflow = add_command("workflow", _run_workflow)
    _add_analysis_args(workflow)
    workflow.add_argument("--snapshot", help="other folder for the class snapshot")
    workflow.add_argument(
        "--skip-snapshot", action="store_true", help="stop after the analysis"
    )
    workflow.add_argument(
        "--dry-run", action="store_true", help="check inputs and write nothing"
    )
    workflow.add_argument(
        "--show", type=int, default=1000, help="rows that a dry run prints"
    )

    status_report = add_command("status-report", _run_status_report)
    _add_workbook_args(status_report, [RESULTS, BIODATA])
    _add_output_args(status_report)

    class_report = add_command("class-report", _run_class_report)
    source = class_report.add_mutually_exclusive_group(required=True)
    source.add_argument("--analysis", help="output folder of an earlier consolidation")
    source.add_argument(
        "--overall", help="per-student CSV file, or a folder or glob of them"
    )
    source.add_argument(
        "--exports", help="Parquet table of saved per-student CSV files"
    )
    _add_output_args(class_report)

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument(
        "--uploads", required=True, help="Parquet table of all uploads so far"
    )
    refresh.add_argument("--cohorts", help="Parquet table of per-cohort settings")
    refresh.add_argument("--output", required=True, help="folder of the stored table")
    refresh.add_argument("--config", help="JSON file of settings")

    land = add_command("land", _run_land)
    _add_workbook_args(land, [RESULTS])
    land.add_argument(
        "--data", required=True, help="folder in which to create the two tables"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of the stored tables")
    query.add_argument(
        "--config", help="JSON file of settings, for the queries that take any"
    )
    query.add_argument(
        "--store", help="folder for the tables that the query writes, if any"
    )
    query.add_argument(
        "--output", help="new folder for the result as Parquet, instead of printing"
    )
    query.add_argument("--show", type=int, default=20, help="rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    spark = build_session(local_config(args.local) if args.local else None)
    try:
        args.job(spark, args)
    except FileNotFoundError as error:
        log.error("Not found: %s", error)
        return 1
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
