"""Load, refresh and query a cinema ticketing lakehouse."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from matinee.history.replication import replicate
from matinee.jobs import JOBS, get_job_description, run_job
from matinee.operators.merge import compact
from matinee.plans.refresh import export_and_refresh, refresh
from matinee.quality.landing_checks import LANDING_QUARANTINE, inspect_landing
from matinee.session import build_session
from matinee.sources.extracts import read_extracts
from matinee.sources.feeds import FEEDS
from matinee.sources.landing import LandingZone, export_extracts
from matinee.sources.warehouse import Warehouse
from matinee.streaming.live import LIVE_TABLES, update_live_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matinee", description=__doc__)
    parser.add_argument(
        "--landing",
        metavar="DIR",
        help="root of the feed folders (spark.matinee.landingRoot)",
    )
    parser.add_argument(
        "--tables",
        metavar="DIR",
        help="root of the published tables (spark.matinee.tableRoot)",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        type=_parse_setting,
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    command = add_command("export", _export)
    command.add_argument(
        "extracts", help="folder with a raw_<feed>.parquet table per feed"
    )
    command.add_argument(
        "--append",
        action="store_true",
        help="add files instead of replacing the last export",
    )

    command = add_command("refresh", _refresh)
    command.add_argument(
        "--full",
        action="store_true",
        help="start over from the files now in the landing zone",
    )
    command.add_argument(
        "--recompute",
        action="store_true",
        help="rebuild silver and gold even without new files",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="store a long backlog in several steps",
    )
    command.add_argument(
        "--export",
        metavar="DIR",
        help="first replace the last export by these extracts",
    )

    command = add_command("replicate", _replicate)
    command.add_argument("copies", help="root of the downstream copies")

    command = add_command("live", _live)
    command.add_argument(
        "--only",
        action="append",
        choices=LIVE_TABLES,
        help="update just this table; repeatable",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="apply a long backlog in several steps",
    )

    add_command("inspect", _inspect)
    add_command("jobs", _list_jobs)

    command = add_command("run", _run)
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument(
        "--data",
        metavar="DIR",
        help="read these extracts or tables instead of those in --tables",
    )

    command = add_command("show", _show)
    command.add_argument("table")
    command.add_argument("--rows", type=int, default=20, metavar="N")

    command = add_command("compact", _compact)
    command.add_argument(
        "--max-folders",
        type=int,
        default=8,
        metavar="N",
        help="folders that a partition may keep",
    )

    command = add_command("unused", _list_unused_dirs)
    command.add_argument(
        "--keep-versions",
        type=int,
        default=2,
        metavar="N",
        help="versions that stay readable",
    )
    return parser


def _export(arguments: Namespace) -> None:
    """Publish Parquet extracts as JSON Lines landing files, replacing the previous export."""
    export_extracts(_landing(arguments), arguments.extracts, arguments.append)


def _refresh(arguments: Namespace) -> None:
    """Ingest new landing files and rebuild the affected silver and gold tables."""
    job = refresh
    landing = _landing(arguments)
    warehouse = _warehouse(arguments)
    if arguments.export:
        job = partial(
            export_and_refresh, read_extracts(landing.spark, arguments.export)
        )
    options = {
        name: getattr(arguments, name)
        for name in ("full", "recompute", "files_per_batch")
    }
    print(f"Rebuilt: {', '.join(job(landing, warehouse, **options)) or 'nothing'}")


def _replicate(arguments: Namespace) -> None:
    """Sync downstream replicas of the bronze and silver tables from their change feeds."""
    source = _warehouse(arguments)
    print(
        f"Changed: {', '.join(replicate(source, Warehouse(source.spark, arguments.copies))) or 'nothing'}"
    )


def _live(arguments: Namespace) -> None:
    """Apply new landing files to the live operational tables."""
    table_names = arguments.only or LIVE_TABLES
    updated = update_live_tables(
        _landing(arguments),
        _warehouse(arguments),
        table_names,
        arguments.files_per_batch,
    )
    print(f"Up to date: {', '.join(updated)}")


def _inspect(arguments: Namespace) -> None:
    """Record the schema of the landing files and quarantine invalid lines with the failure reason."""
    warehouse = _warehouse(arguments)
    inspect_landing(_landing(arguments), warehouse)
    warehouse.read(LANDING_QUARANTINE).groupBy("feed", "problem").count().show()


def _list_jobs(_: Namespace) -> None:
    """List the jobs available to the run command."""
    for name in JOBS:
        print(f"{name:36}{get_job_description(name)}")


def _run(arguments: Namespace) -> None:
    """Run a report, check or model, write its result to the warehouse and print the first rows."""
    warehouse = _warehouse(arguments)
    run_job(arguments.job, arguments.data or warehouse.root, warehouse).show()


def _show(arguments: Namespace) -> None:
    """Print the first rows of a published table."""
    _warehouse(arguments).read(arguments.table).show(arguments.rows)


def _compact(arguments: Namespace) -> None:
    """Compact small files left in partitioned tables by frequent batches. Do not run alongside other commands."""
    warehouse = _warehouse(arguments)
    for table in filter(warehouse.current, warehouse.names()):
        if dates := compact(warehouse, table, arguments.max_folders):
            print(f"{table}: rewrote {len(dates)} partitions")


def _list_unused_dirs(arguments: Namespace) -> None:
    """List directories used only by old versions, old exports and failed runs. Nothing is deleted."""
    warehouse = _warehouse(arguments)
    landing = _landing(arguments)
    for table in warehouse.names():
        for folder in warehouse.unused_folders(table, arguments.keep_versions):
            print(folder)
    for feed in FEEDS:
        for folder in landing.replaced_exports(feed):
            print(folder)


def _landing(arguments: Namespace) -> LandingZone:
    return LandingZone(build_session(settings=dict(arguments.conf)), arguments.landing)


def _warehouse(arguments: Namespace) -> Warehouse:
    return Warehouse(build_session(settings=dict(arguments.conf)), arguments.tables)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
