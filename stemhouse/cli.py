"""The command line: `python -m stemhouse <command> --help`."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from stemhouse.feeds.loader import load_feeds
from stemhouse.feeds.specs import SpecError, read_specs
from stemhouse.feeds.standard import refresh_planning
from stemhouse.plans.budget import refresh_computed_budget
from stemhouse.plans.movement_copy import MovementCopy
from stemhouse.plans.production import (
    lookback_start,
    rebuild_production,
    refresh_production,
    filter_visible_at,
)
from stemhouse.plans.refresh import (
    ALL_JOBS,
    PROJECTION_START,
    control_totals,
    refresh_warehouse,
)
from stemhouse.plans.relational import publish_table
from stemhouse.session import build_session
from stemhouse.sources.database import Database
from stemhouse.sources.folders import DropFolder
from stemhouse.sources.tables import SCHEMAS, Sources
from stemhouse.storage.locations import Location
from stemhouse.streaming.attainment import start_attainment
from stemhouse.streaming.hourly import start_hourly_rollup
from stemhouse.streaming.landing import start_landing
from stemhouse.streaming.production import start_production_fact
from stemhouse.streaming.runner import (
    BATCH_BYTES,
    StreamContext,
    read_inbox,
    run_stream,
)
from stemhouse.streaming.workbooks import start_workbook_ingest
from stemhouse.warehouse import Warehouse

# Each streaming job, and the source table whose new rows it expects in its inbox.
STREAMS = {
    "hourly-totals": (start_hourly_rollup, "movements"),
    "production-fact": (start_production_fact, "movements"),
    "landing": (start_landing, "movements"),
    "attainment": (start_attainment, "movements"),
    "budget-workbooks": (start_workbook_ingest, "drop_files"),
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the facts and dimensions. Repeat with the same --as-of to resume a stopped run."""
    sources, warehouse = _open(spark, args, lookback_start(args.as_of).date())
    written = refresh_warehouse(
        sources,
        warehouse,
        args.as_of,
        args.jobs,
        not args.redo,
        args.projections_from.date(),
    )
    for job in args.jobs:
        print(
            f"{job}: {written[job]} rows written"
            if job in written
            else f"{job}: already done"
        )
    if args.totals:
        control_totals(warehouse).show()
    return 0


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the production fact from all movements, or from those keyed in --since a time."""
    sources, warehouse = _open(spark, args)
    if args.since:
        written = refresh_production(sources, warehouse, args.as_of, args.since)
    else:
        movements = filter_visible_at(sources["movements"], args.as_of)
        written = rebuild_production(sources, warehouse, args.as_of, movements)
    print(f"fact_production: {written} rows written")
    return 0


def sync(spark: SparkSession, args: argparse.Namespace) -> int:
    """Add newly arrived movements to the day-by-day copy that --from-copy reads."""
    sources, warehouse = _open(spark, args)
    gains = MovementCopy(warehouse).sync(sources["movements"], args.as_of)
    for day, row_count in gains.orderBy("system_date").toLocalIterator():
        print(f"{day or 'undated'}: {row_count} rows added")
    return 0


def budget(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fill this year of the budget fact from movements and projections."""
    print(
        f"fact_budget: {refresh_computed_budget(*_open(spark, args), args.as_of)} rows written"
    )
    return 0


def planning(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the new workbooks of the three planning feeds, and date the new budget lines."""
    folder = DropFolder(spark, _require_existing_folder(spark, args.drop))
    refresh_planning(folder, *_open(spark, args), args.as_of)
    return 0


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the workbook feeds from their drop folders, into the warehouse or a --database."""
    folder = DropFolder(spark, _require_existing_folder(spark, args.drop))
    warehouse = Warehouse(spark, args.warehouse)
    database = args.database and Database.from_environment(spark, args.database)
    reports = load_feeds(
        args.specs or read_specs(), folder, warehouse, args.as_of, database
    )
    for report in reports:
        print(
            f"{report.feed}: {report.outcome}; {report.good_files} good and {report.bad_files} bad "
            f"files, {report.rows_read} rows read, {report.rows_stored} stored"
        )
    return int(any(report.outcome == "failed" for report in reports))


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy warehouse tables to a relational database, whole or --since and --until a time."""
    warehouse = Warehouse(spark, _require_existing_folder(spark, args.warehouse))
    database = Database.from_environment(spark, args.database)
    for name in args.tables:
        published = publish_table(warehouse, name, database, args.since, args.until)
        print(f"{name}: {published} rows published")
    return 0


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the Parquet files that turn up in an inbox."""
    job, table = STREAMS[args.job]
    context = StreamContext(*_open(spark, args), interval=args.every)
    run_stream(job, read_inbox(spark, table, args.inbox, args.batch_bytes), context)
    return 0


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a report, audit, model or extract, and show its first rows or save them all."""
    result = args.name(spark, _require_existing_folder(spark, args.sources))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stemhouse")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--sources": {"required": True, "help": "folder of the source tables"},
        "--warehouse": {"required": True, "help": "folder of the target tables"},
        "--as-of": {
            "type": _time,
            "default": datetime.now(),
            "help": "run time; by default now",
        },
        "--from-database": {
            "type": _database_source,
            "nargs": "+",
            "default": [],
            "metavar": "TABLE=PREFIX",
            "help": "read source tables from the database that PREFIX_URL names",
        },
        "--from-copy": {
            "action": "store_true",
            "help": "read movements from the copy of `sync`",
        },
    }
    connection = {
        "type": _connection,
        "metavar": "PREFIX",
        "help": "connect with the variables PREFIX_URL, PREFIX_USER and PREFIX_PASSWORD",
    }

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run, from_copy=False)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    add = command(refresh, *shared).add_argument
    add("--jobs", nargs="+", choices=ALL_JOBS, default=ALL_JOBS)
    add(
        "--projections-from",
        type=_time,
        default=str(PROJECTION_START),
        help="first day to reload",
    )
    add(
        "--redo",
        action="store_true",
        help="also run the jobs that have finished for this time",
    )
    add(
        "--totals",
        action="store_true",
        help="show a control total per target; reads them whole",
    )

    add = command(backfill, *shared).add_argument
    add("--since", type=_time)

    command(sync, "--sources", "--warehouse", "--as-of", "--from-database")
    command(budget, *shared)

    add = command(
        planning, "--sources", "--warehouse", "--as-of", "--from-database"
    ).add_argument
    add("--drop", required=True, help="root of the drop folders")

    add = command(load, "--warehouse", "--as-of").add_argument
    add("--drop", required=True, help="root of the drop folders")
    add(
        "--specs",
        type=_specs,
        help="JSON file of load specs; by default the standard feeds",
    )
    add("--database", **connection)

    add = command(publish, "--warehouse").add_argument
    add("tables", nargs="+", choices=ALL_JOBS)
    add("--database", required=True, **connection)
    add("--since", type=_time)
    add("--until", type=_time)

    add = command(stream, "--sources", "--warehouse", "--from-database").add_argument
    add("job", choices=STREAMS)
    add("--inbox", required=True, help="folder in which new Parquet files turn up")
    add("--every", help="keep running at this interval, such as '1 minute'")
    add(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input that one batch takes",
    )

    add = command(query, "--sources").add_argument
    add("name", type=_query, help="such as reports.production.production_rollup")
    add("--output", help="new folder for the result, as Parquet")
    return parser


def _open(
    spark: SparkSession, args: argparse.Namespace, first_day: date | None = None
) -> tuple[Sources, Warehouse]:
    """The sources and the warehouse. Of the movements' copy, days before `first_day` stay shut."""
    warehouse = Warehouse(spark, args.warehouse)
    given = {
        name: Database.from_environment(spark, prefix)
        for name, prefix in args.from_database
    }
    if args.from_copy:
        copy = MovementCopy(warehouse)
        _require_existing_folder(spark, copy.location.uri)
        given["movements"] = copy.read(first_day)
    return (
        Sources(spark, _require_existing_folder(spark, args.sources), **given),
        warehouse,
    )


def _require_existing_folder(spark: SparkSession, folder: str) -> str:
    """A mistyped folder must not pass for one with nothing in it."""
    if not Location(spark, folder).exists():
        raise SystemExit(f"stemhouse: error: there is no folder {folder}")
    return folder


def _time(text: str) -> datetime:
    try:
        moment = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if moment.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the farms' wall-clock time, without a zone"
        )
    return moment


def _connection(prefix: str) -> str:
    if f"{prefix}_URL" not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable {prefix}_URL is not set"
        )
    return prefix


def _database_source(text: str) -> tuple[str, str]:
    table, _, prefix = text.partition("=")
    if table not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"no source table is named {table}")
    return table, _connection(prefix)


def _specs(path: str) -> list:
    try:
        return read_specs(path)
    except (OSError, SpecError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(import_module(f"stemhouse.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no query is named {name}") from error


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stemhouse").setLevel(logging.INFO)
    return args.run(build_session(args.master), args)
