"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from daicho.functions.names import resolve_data_month
from daicho.functions.times import as_utc
from daicho.operators.lookups import find_addresses
from daicho.operators.merge import Order
from daicho.plans.feeds import ArchiveFeed, CsvFeed, Feed
from daicho.plans.intake import land_lines
from daicho.plans.outputs import publish_views
from daicho.plans.reports import STORE_REPORTS
from daicho.plans.sync import SyncOptions, sync
from daicho.queries import all_queries
from daicho.schemas import DELIVERIES, KEY_COLUMNS, SUCCEEDED
from daicho.session import start_session
from daicho.sources.csv_files import read_csv_lines
from daicho.sources.database import SETTINGS_PREFIX, DatabaseTable
from daicho.sources.folder_feed import read_archive_folder
from daicho.storage.folders import Folder
from daicho.storage.store import KEEP_BACKUPS, Store
from daicho.streaming.archives import ArchiveSync
from daicho.streaming.inbox import ArchiveInbox

DOWNLOADS = "downloads"
STORE = "store"
LINES = "lines"

RUN_FILTER_PARSERS = {
    "source": str,
    "status": str,
    "since": datetime.fromisoformat,
    "until": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daicho").setLevel(logging.INFO)
    spark = start_session(arguments.spark)
    exit_code = arguments.command(spark, arguments) or 0
    if arguments.command is not _report:
        _refresh_views(spark, arguments)
    return exit_code


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line options, which override the settings file. The default command is ``sync``."""
    common_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    common_parser.add_argument(
        "--settings",
        type=Path,
        help='JSON file of option defaults, and Spark settings under "spark"',
    )
    settings_path = common_parser.parse_known_args(argv)[0].settings
    settings = {
        "spark": {},
        **(json.loads(settings_path.read_text()) if settings_path else {}),
    }
    if not argv or (argv[0].startswith("-") and argv[0] not in ("-h", "--help")):
        argv = ["sync", *argv]
    parser = _build_parser(common_parser, settings)
    arguments = parser.parse_args(argv)
    if arguments.command is _report:
        if arguments.workdir != settings.get("workdir"):
            arguments.data = None
        available_reports = (
            all_queries()
            if arguments.data
            else STORE_REPORTS if arguments.workdir else ()
        )
        if arguments.name not in available_reports:
            parser.error(
                f"{arguments.name} needs {'--workdir' if arguments.name in STORE_REPORTS else '--data'}"
            )
        if _get_run_filters(arguments) and arguments.name != "run_history":
            parser.error("only run_history takes conditions")
    return arguments


def _build_parser(
    common_parser: argparse.ArgumentParser, settings: dict
) -> argparse.ArgumentParser:
    store_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    store_parser.add_argument(
        "--workdir",
        required="workdir" not in settings,
        help=f"holds {STORE}/ and {DOWNLOADS}/",
    )
    store_parser.add_argument(
        "--keep-backups",
        type=int,
        default=KEEP_BACKUPS,
        help="old versions to keep readable",
    )
    store_parser.add_argument(
        "--namespace", help="catalog schema in which to keep views of the tables"
    )

    parser = argparse.ArgumentParser(
        prog="daicho", description="Keep an address master in step with its feed."
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (
        _sync,
        _watch,
        _land,
        _init,
        _reset,
        _status,
        _restore,
        _find,
        _export,
        _report,
    ):
        parents = [common_parser if command is _report else store_parser]
        commands[command] = subparsers.add_parser(
            command.__name__[1:], help=command.__doc__, parents=parents
        )

    add_argument = commands[_sync].add_argument
    add_argument(
        "--full",
        action="store_true",
        help="load the full snapshot even if the master has rows",
    )
    add_argument(
        "--yymm", type=_month, help="the data month; the previous month by default"
    )
    add_argument(
        "--order",
        type=Order,
        choices=list(Order),
        default=Order.ADD_FIRST,
        help="which half of a month goes first",
    )
    add_argument(
        "--keep-landed",
        action="store_true",
        help="leave the run's rows in the landing table",
    )
    add_argument(
        "--source-system",
        default=SyncOptions.source_system,
        help="the feed's name in the ledger",
    )
    add_argument = commands[_sync].add_mutually_exclusive_group().add_argument
    add_argument(
        "--archives",
        help=f"folder of ZIP files, with a subfolder per source; WORKDIR/{DOWNLOADS} by default",
    )
    add_argument("--deliveries", help="Parquet table of delivered archives")
    add_argument("--csv", help="folder of plain CSV files")

    add_argument = commands[_watch].add_argument
    add_argument(
        "--first-month",
        type=_month,
        required="first_month" not in settings,
        help="first YYMM the master lacks",
    )
    add_argument("--archives", help=f"folder to watch; WORKDIR/{DOWNLOADS} by default")
    add_argument(
        "--every",
        type=pd.Timedelta,
        help='keep polling at an interval such as "5 minutes" instead of stopping',
    )
    add_argument(
        "--source-system",
        default=SyncOptions.source_system,
        help="the feed's name in the ledger",
    )

    commands[_land].add_argument("folder", help="folder of CSV files")
    commands[_init].add_argument(
        "--no-ledger", action="store_true", help="leave out the run and file tables"
    )
    commands[_restore].add_argument(
        "--backup", help="name of the backup; the newest by default"
    )
    commands[_export].add_argument(
        "--append", action="store_true", help="add rows instead of replacing them"
    )
    for name in KEY_COLUMNS:
        commands[_find].add_argument(f"--{name.replace('_', '-')}")
    commands[_find].add_argument(
        "--run-id", type=int, help="the run that last wrote the rows"
    )

    add_argument = commands[_report].add_argument
    add_argument(
        "name", choices=sorted({*all_queries(), *STORE_REPORTS}), metavar="NAME"
    )
    add_argument("--data", help="folder of Parquet tables to run a query on")
    add_argument(
        "--workdir", help=f"report on its store instead: {', '.join(STORE_REPORTS)}"
    )
    for name, value_parser in RUN_FILTER_PARSERS.items():
        add_argument(f"--{name}", type=value_parser, help="a condition for run_history")
    for command in (_find, _report):
        commands[command].add_argument(
            "--output", help="new folder for the whole result; else its start is shown"
        )

    for command, subparser in commands.items():
        subparser.set_defaults(command=command, **settings)
    return parser


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load the snapshot or apply one month."""
    options = SyncOptions(
        arguments.full,
        arguments.yymm,
        arguments.order,
        arguments.keep_landed,
        arguments.source_system,
    )
    store = _store(spark, arguments)
    run = sync(store, _create_feed(spark, arguments), options)
    print(
        f"run {run.run_id} ({run.mode}, {run.version_date}): {run.status}, {run.master_rows} master rows"
    )
    print(
        f"{store.unused_bytes()} bytes are in folders that nothing uses any more; status lists them"
    )
    return 0 if run.status == SUCCEEDED else 1


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply months as their archives arrive."""
    first_month = resolve_data_month(as_utc(), arguments.first_month)
    refresh_views = partial(_refresh_views, spark, arguments)
    job = ArchiveSync(
        _store(spark, arguments),
        first_month,
        arguments.source_system,
        on_applied=refresh_views,
    )
    ArchiveInbox(spark, _resolve_archive_folder(spark, arguments), job.root).feed(
        job, arguments.every
    )
    job.statuses().groupBy("status", "problem").count().show(truncate=False)


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the good lines of loose CSV files for inspection, and set the others aside."""
    for table in land_lines(
        read_csv_lines(spark, arguments.folder), f"{arguments.workdir}/{LINES}"
    ):
        print(f"{table.live.rows} rows in {', '.join(table.locations(table.live))}")


def _init(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the tables that are missing."""
    _store(spark, arguments).set_up(ledger=not arguments.no_ledger)


def _reset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Empty all tables but keep their definitions."""
    _store(spark, arguments).reset()


def _status(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the tables and backups with their rows, and the folders that nothing uses with their bytes."""
    for table in _store(spark, arguments).tables():
        print(f"table\t{table.spec.name}\t{table.live.rows}")
        for backup in table.backups:
            print(f"backup\t{backup.name}\t{backup.rows}")
        for folder in table.leftovers():
            print(f"unused\t{folder}\t{Folder(spark, folder).size()}")


def _restore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Make a backup of the master live again."""
    _store(spark, arguments).master.restore(arguments.backup)


def _find(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Look addresses up in the live master."""
    filters = {name: getattr(arguments, name) for name in (*KEY_COLUMNS, "run_id")}
    _write_or_show(
        find_addresses(_store(spark, arguments).master.read(), **filters),
        arguments.output,
    )


def _export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Deliver the live master to the database table in the Spark settings."""
    target = DatabaseTable.from_settings(spark)
    if target is None:
        print(f"set {SETTINGS_PREFIX}url to export", file=sys.stderr)
        return 2
    write_to_target = target.append if arguments.append else target.reload
    write_to_target(_store(spark, arguments).master.read())
    return 0


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report on the job's own store, or run one of the ready-made queries on a data folder."""
    if arguments.data:
        result_df = all_queries()[arguments.name](
            spark, arguments.data, **_get_run_filters(arguments)
        )
    else:
        result_df = STORE_REPORTS[arguments.name](
            Store(spark, f"{arguments.workdir}/{STORE}"), **_get_run_filters(arguments)
        )
    _write_or_show(result_df, arguments.output)


def _get_run_filters(arguments: argparse.Namespace) -> dict[str, object]:
    return {
        name: value
        for name in RUN_FILTER_PARSERS
        if (value := getattr(arguments, name)) is not None
    }


def _refresh_views(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.namespace:
        publish_views(_store(spark, arguments), arguments.namespace)


def _month(yymm: str) -> str:
    try:
        resolve_data_month(as_utc(), yymm)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    return yymm


def _store(spark: SparkSession, arguments: argparse.Namespace) -> Store:
    return Store(spark, f"{arguments.workdir}/{STORE}", arguments.keep_backups)


def _resolve_archive_folder(spark: SparkSession, arguments: argparse.Namespace) -> str:
    if arguments.archives:
        return arguments.archives
    workdir = Folder(spark, arguments.workdir)
    workdir.make(DOWNLOADS)
    return workdir.path_of(DOWNLOADS)


def _create_feed(spark: SparkSession, arguments: argparse.Namespace) -> Feed:
    if arguments.csv:
        return CsvFeed(spark, arguments.csv)
    if arguments.deliveries:
        return ArchiveFeed(
            spark.read.schema(DELIVERIES.schema).parquet(arguments.deliveries)
        )
    return ArchiveFeed(
        read_archive_folder(spark, _resolve_archive_folder(spark, arguments))
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
