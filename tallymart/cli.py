"""Load, refresh, validate and query a retail data warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallymart.jobs import JOBS_BY_CATEGORY, JOBS, STREAMS, Job
from tallymart.plans.governance.access import AccessDeniedError, query_as
from tallymart.plans.governance.export import export_star_schema
from tallymart.plans.incremental.repair import repair_customer_keys
from tallymart.plans.planning.replenishment import StockPolicy
from tallymart.plans.star.dimensions import Calendar
from tallymart.runtime import build_session, map_concurrently
from tallymart.sources.landing import LandingError
from tallymart.sources.warehouse import (
    ConcurrentWriteError,
    MissingTableError,
    Warehouse,
)
from tallymart.streaming.runner import TRIGGER_INTERVAL

# Job parameters that `run` can set, mapped to their command-line flags.
JOB_OPTIONS = {
    "target": "--target",
    "calendar": "--calendar",
    "policy": "--history",
    "as_of": "--as-of",
}
# These errors have self-explanatory messages, so they are reported without a traceback.
EXPECTED_ERRORS = (
    AccessDeniedError,
    AnalysisException,
    ConcurrentWriteError,
    FileExistsError,
    LandingError,
    MissingTableError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    try:
        options.command(options)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"tallymart: {error}") from error


def _list(_: argparse.Namespace) -> None:
    """List all jobs. Jobs marked with * write tables."""
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            name = job.__name__ + (" *" if _accepts_parameter(job, "target") else "")
            print(f"  {name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a single job to completion."""
    job = JOBS[options.job]
    job_kwargs = {
        name: value for name in JOB_OPTIONS if (value := getattr(options, name))
    }
    for name in job_kwargs:
        if not _accepts_parameter(job, name):
            raise SystemExit(f"tallymart: {options.job} takes no {JOB_OPTIONS[name]}")
    _output_result(job(build_session(), options.source, **job_kwargs), options)


def _follow(options: argparse.Namespace) -> None:
    """Process the change logs on a schedule. On restart, the job resumes where it stopped."""
    job = STREAMS[options.stream](build_session(), options.source, options.target)
    job = replace(job, max_batch_bytes=options.max_batch_bytes)
    if options.once:
        job.run_pending()
    else:
        job.follow(options.every)


def _query(options: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse tables with the given role's permissions."""
    _output_result(
        query_as(_open_loaded_warehouse(options.target), options.sql, options.role),
        options,
    )


def _export(options: argparse.Namespace) -> None:
    """Export the star schema and reconciliation as plain Parquet with a role's permissions."""
    export_star_schema(
        _open_loaded_warehouse(options.target), options.location, options.role
    )


def _repair(options: argparse.Namespace) -> None:
    """Backfill customer keys in existing facts for late-arriving customers."""
    with _open_loaded_warehouse(options.target) as warehouse:
        repair_customer_keys(warehouse)


def _tables(options: argparse.Namespace) -> None:
    """List the tables and the warehouse version in which each last changed."""
    warehouse = _open_loaded_warehouse(options.target)
    for table in sorted(warehouse.tables, key=lambda table: (table.layer, table.name)):
        print(f"{table.layer:10}{table.name:32}{warehouse.changed_in(table)}")


def _compact(options: argparse.Namespace) -> None:
    """Compact patched tables into plain Parquet and print the directories no longer in use."""
    with _open_loaded_warehouse(options.target) as warehouse:
        map_concurrently(warehouse.spark, warehouse.tables, warehouse.compact)
    for folder in warehouse.unused_folders():
        print(folder)


def _accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _period(text: str) -> Calendar:
    start_date, end_date = map(date.fromisoformat, text.split("/"))
    return Calendar(start_date, days=(end_date - start_date).days + 1)


def _history(text: str) -> StockPolicy:
    return StockPolicy(history=_period(text))


def _open_loaded_warehouse(target: str) -> Warehouse:
    warehouse = Warehouse(build_session(), target)
    if not warehouse.tables:
        raise MissingTableError(f"nothing has been loaded into {warehouse.root}")
    return warehouse


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.save(options.output, options.format, header=True)
    else:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    follow = add_command("follow", _follow)
    query = add_command("query", _query)
    tables = add_command("tables", _tables)
    compact = add_command("compact", _compact)
    export = add_command("export", _export)
    repair = add_command("repair", _repair)

    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run.add_argument(
        "--target", help="the warehouse folder; by default a new scratch folder"
    )
    run.add_argument(
        "--calendar", type=_period, help="a period such as 2025-01-01/2025-12-31"
    )
    run.add_argument(
        "--history", type=_history, dest="policy", help="the sales to plan stock from"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="the day on which orders are judged"
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--every", default=TRIGGER_INTERVAL, help="the interval; default: %(default)s"
    )
    follow.add_argument(
        "--once", action="store_true", help="process what is pending, then stop"
    )
    follow.add_argument(
        "--max-batch-bytes", type=int, help="how much of each log a batch may hold"
    )
    query.add_argument("sql")
    export.add_argument("location", help="the folder that gets one subfolder per table")
    for command in (query, export):
        command.add_argument(
            "--role", required=True, help="such as analyst or prod_operations"
        )
    for command in (run, follow):
        command.add_argument("--source", required=True, help="the landing folder")
    for command in (follow, query, tables, compact, export, repair):
        command.add_argument("--target", required=True, help="the warehouse folder")
    for command in (run, query):
        command.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        command.add_argument(
            "--format", default="parquet", choices=("parquet", "csv", "json")
        )
        command.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )
    return parser
