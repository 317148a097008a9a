"""The command line: ``python -m cohortlake --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cohortlake.catalog import WATERMARKS
from cohortlake.errors import CheckFailed, ConcurrentCommit
from cohortlake.jobs import analytics, reporting, staging
from cohortlake.jobs.daily import (
    Stage,
    Warehouse,
    run_daily,
    run_day,
    run_guarded,
    stage_report,
)
from cohortlake.jobs.extract import extract
from cohortlake.plans.archive.loading import committed_cursors
from cohortlake.plans.archive.pages import LOAD_TYPES
from cohortlake.plans.archive.paging import PAGE_SIZE, Run
from cohortlake.plans.model.tables import PublishedModel
from cohortlake.session import start_session
from cohortlake.sources.archive import PageArchive
from cohortlake.sources.folder import Folder, read_all_tables

log = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "jobs",
    "plans.archive",
    "plans.model",
    "plans.quality",
    "plans.reporting",
    "plans.dashboard",
    "plans.estimates",
    "streaming",
)
_PREVIEW_ROWS = 50


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every ``queries`` module, by name."""
    modules = [
        import_module(f"cohortlake.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _show(rows: DataFrame) -> None:
    """Print all rows of a job's summary or findings, separated by tabs."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*row, sep="\t")
    print()


def _write_or_preview(rows: DataFrame, output: str | None) -> None:
    """Write all rows of a result, or else show its first ones."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_PREVIEW_ROWS, truncate=False)


def _finalize_job(spark: SparkSession, *stages: Stage) -> None:
    _show(stage_report(spark, stages))
    if failed := [rule for stage in stages for rule in stage.failed_rules]:
        raise CheckFailed(f"Failed rules: {'; '.join(failed)}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query over a folder of Parquet tables."""
    _write_or_preview(
        available_queries()[options.name](spark, options.tables), options.output
    )


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a warehouse, empty or on top of existing staging and control tables."""
    store = Warehouse(spark, options.warehouse).staging
    if options.tables:
        staging.adopt_staging(store, Folder(spark, options.tables))
    else:
        staging.create_staging(store, datetime.now(UTC))


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the source tables: in full, or with --warehouse only what lies past its watermarks."""
    cursors = None
    if options.warehouse:
        cursors = committed_cursors(
            Warehouse(spark, options.warehouse).staging.published()[WATERMARKS]
        )
    run = Run(datetime.now(UTC), cursors, options.page_size)
    _show(
        extract(
            read_all_tables(spark, options.source),
            PageArchive(spark, options.archive),
            run,
        ).summary
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate archived runs and, with --apply, load them into staging. Running it again resumes."""
    archive = PageArchive(spark, options.archive)
    load = staging.prepare_load(
        archive.objects(options.load_type, options.runs),
        archive.extract_runs(options.runs),
        Warehouse(spark, options.warehouse).staging.published(),
        options.load_type,
    )
    if options.apply:
        load = load.apply(datetime.now(UTC))
        load.verify_replay()
    else:
        _show(load.inventory.filter(f"load_type = '{options.load_type}'"))
    load.log_refusals()
    _show(load.rejected_runs)
    _show(load.table_summary())


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge staging into the typed model and its issue ledger."""
    warehouse = Warehouse(spark, options.warehouse)
    staged = warehouse.staging.published()
    build = analytics.build_model(
        staged, warehouse.analytics, datetime.now(UTC), strict=options.strict
    )
    _finalize_job(spark, Stage("analytics", build.rows_after, build.failed_rules))
    if options.verify_rerun:
        analytics.verify_rerun(staged, build.model)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the helper datasets and reports from the typed model."""
    warehouse = Warehouse(spark, options.warehouse)
    model = PublishedModel(spark, warehouse.analytics.published())
    reports = reporting.publish_reports(model, warehouse.reporting)
    _finalize_job(
        spark,
        Stage(
            "reporting", reports.totals, reports.failed_rules, reports.data_through_date
        ),
    )
    if options.verify_rerun:
        reporting.verify_rerun(model, reports)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the dashboard's snapshot of the published dimensions and reports."""
    _show(Warehouse(spark, options.warehouse).export().headline)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the archive and staging and, with --apply, load, model and report."""
    archive = PageArchive(spark, options.archive)
    warehouse = Warehouse(spark, options.warehouse)
    objects = archive.objects(
        "incremental",
        options.runs,
        staging.finished_runs(warehouse.staging.published()),
    )
    inputs = (objects, archive.extract_runs(options.runs), warehouse, datetime.now(UTC))
    if not (options.strict and options.apply):
        _finalize_job(spark, *run_daily(*inputs, options.apply))
        return
    stages, blockers = run_guarded(*inputs)
    if not blockers.isEmpty():
        _show(blockers)
        raise CheckFailed(
            "A guard stopped the run. The load is committed, but nothing was published."
        )
    _finalize_job(spark, *stages)


def _day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract what lies past the watermarks, load just that run, update the model and publish the reports."""
    archive = PageArchive(spark, options.archive)
    warehouse = Warehouse(spark, options.warehouse)
    source = read_all_tables(spark, options.source)
    _finalize_job(
        spark,
        *run_day(source, archive, warehouse, datetime.now(UTC), options.page_size),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over a warehouse's staging tables, model and reports."""
    Warehouse(spark, options.warehouse).create_views()
    _write_or_preview(spark.sql(options.statement), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortlake", description="Subscription and campaign analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    query = command(_query, "tables")
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    sql = command(_sql, "warehouse")
    sql.add_argument("statement")
    for subparser in (query, sql):
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows as Parquet instead of showing some",
        )

    command(_init, "warehouse").add_argument("--tables", metavar="FOLDER")

    extraction = command(_extract, "source", "archive")
    extraction.add_argument("--warehouse", metavar="FOLDER")
    for subparser in (extraction, command(_day, "source", "archive", "warehouse")):
        subparser.add_argument("--page-size", type=int, default=PAGE_SIZE)

    load = command(_load, "archive", "warehouse")
    daily = command(_daily, "archive", "warehouse")
    load.add_argument("--load-type", choices=LOAD_TYPES, default="incremental")
    daily.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a guard has findings after the load",
    )
    for subparser in (load, daily):
        subparser.add_argument(
            "--runs",
            default="*",
            metavar="PATTERN",
            help="run ids to consider, such as '202611*'",
        )
        subparser.add_argument("--apply", action="store_true")

    model = command(_model, "warehouse")
    report = command(_report, "warehouse")
    model.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if a row breaches a constraint",
    )
    for subparser in (model, report):
        subparser.add_argument(
            "--verify-rerun",
            action="store_true",
            help="prove that a second run changes nothing",
        )

    command(_export, "warehouse")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a check failed or another writer came first."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if options.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.run(start_session(), options)
    except (CheckFailed, ConcurrentCommit) as error:
        log.error("%s", error)
        return 1
    return 0
