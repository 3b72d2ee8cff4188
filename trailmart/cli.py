"""Run the warehouse's jobs from a scheduler or a terminal."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from trailmart.daily import run_daily
from trailmart.dashboard.board import Dashboard
from trailmart.dashboard.charts import CHARTS
from trailmart.dashboard.filters import LIST_COLUMNS, Selection
from trailmart.erasure import erase_inactive
from trailmart.ingest.backfill import BACKFILL_REPORT, run_backfill
from trailmart.ingest.loader import LoadRejected, load_date_range
from trailmart.marts.definitions import stack_marts
from trailmart.marts.incremental import update_marts_incrementally
from trailmart.marts.rebuild import refresh_marts
from trailmart.schemas import BUCKET_OBJECTS, LOAD_REQUESTS
from trailmart.session import build_session
from trailmart.sources.bucket import DateRange, parse_date, read_folder
from trailmart.storage.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], None]

_CHARTS_BY_NAME = {chart.name.removeprefix("chart_"): chart for chart in CHARTS}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailmart").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(), args.warehouse), args)
    except (LoadRejected, FileNotFoundError, FileExistsError) as error:
        print(f"trailmart: {error}", file=sys.stderr)
        return 1
    return 0


def daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a range of file dates, then rebuild all five marts."""
    dates = DateRange(args.start_date, args.end_date)
    _print_summary(
        run_daily(
            warehouse,
            _read_objects(warehouse, args),
            dates,
            strict=args.strict,
            force=args.force,
        )
    )


def load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a range of file dates and leave the marts as they are."""
    dates = DateRange(args.start_date, args.end_date)
    _print_summary(
        load_date_range(
            warehouse,
            _read_objects(warehouse, args),
            dates,
            strict=args.strict,
            force=args.force,
        )
    )


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the date ranges in a table of requests."""
    requests = LOAD_REQUESTS.read(warehouse.spark, args.requests)
    _print_rows(
        run_backfill(warehouse, _read_objects(warehouse, args), requests).orderBy(
            "request_id"
        )
    )
    print(warehouse.table(BACKFILL_REPORT).versions.committed()[-1].path)


def marts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild all five marts from the raw tables."""
    refresh_marts(warehouse)


def catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the latest loads into the five marts, without rebuilding them."""
    _print_rows(
        stack_marts(update_marts_incrementally(warehouse), "action")
        .groupBy("mart", "action")
        .count()
        .orderBy("mart", "action")
    )


def erase(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Erase the users who have not been seen since a date, and rebuild the marts."""
    _print_rows(
        erase_inactive(warehouse, args.cut_off)
        .groupBy("raw_table")
        .sum()
        .orderBy("raw_table")
    )


def chart(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show or export a chart. Without a time range it covers the last day."""
    chosen = _CHARTS_BY_NAME[args.name]
    board = Dashboard(warehouse)
    selection = Selection(
        args.time_from,
        args.time_to,
        combinations=[
            tuple(None if side == "*" else side for side in each)
            for each in args.combination
        ],
        picked=dict(args.pick),
        **{name: getattr(args, name) for name in LIST_COLUMNS},
    )
    if args.csv:
        board.export(chosen, selection)
        print(warehouse.export(chosen.name).file)
    else:
        _print_rows(
            board.chart(chosen, selection).orderBy(
                *(["rank"] if chosen.top else chosen.dimensions)
            )
        )


def adopt(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start an empty warehouse from existing raw tables, which are read in place."""
    warehouse.raw.adopt(args.data_dir)


def compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite the raw tables without the rows of replaced and failed files."""
    warehouse.raw.compact()


def superseded(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the paths that no table needs any more."""
    for path in warehouse.superseded_paths():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailmart", description=__doc__)
    commands = parser.add_subparsers(title="commands", required=True)

    def command(run: Command, reads_bucket: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds raw tables and marts",
        )
        if reads_bucket:
            source = options.add_mutually_exclusive_group(required=True)
            source.add_argument(
                "--bucket", help="a folder of zip files, laid out by object key"
            )
            source.add_argument(
                "--bucket-table", help="a Parquet table with one row per object"
            )
        return options

    for options in (
        command(daily, reads_bucket=True),
        command(load, reads_bucket=True),
    ):
        options.add_argument(
            "--start-date",
            required=True,
            type=_date,
            help="the first file date, YYYY-MM-DD",
        )
        options.add_argument(
            "--end-date", required=True, type=_date, help="the last file date, included"
        )
        options.add_argument(
            "--strict",
            action="store_true",
            help="fail on any bad date or failed object",
        )
        options.add_argument(
            "--force",
            action="store_true",
            help="also load the objects that have not changed",
        )
    command(backfill, reads_bucket=True).add_argument(
        "--requests", required=True, help="a Parquet table of requests"
    )
    command(marts)
    command(catch_up)
    command(erase).add_argument(
        "--cut-off", required=True, type=_date, help="the first active file date"
    )

    options = command(chart)
    options.add_argument("name", choices=_CHARTS_BY_NAME)
    options.add_argument(
        "--time-from", type=datetime.fromisoformat, help="the first hour, in UTC"
    )
    options.add_argument(
        "--time-to", type=datetime.fromisoformat, help="the end of the range, excluded"
    )
    for name in LIST_COLUMNS:
        options.add_argument(
            f"--{name.replace('_', '-')}", nargs="+", default=(), metavar="VALUE"
        )
    repeated_pair = {"nargs": 2, "action": "append", "default": []}
    options.add_argument(
        "--combination",
        metavar=("BROWSER", "DEVICE_TYPE"),
        help="* fits any",
        **repeated_pair,
    )
    options.add_argument(
        "--pick",
        metavar=("COLUMN", "VALUE"),
        help="such as a page_url",
        **repeated_pair,
    )
    options.add_argument(
        "--csv", action="store_true", help="write a CSV file and print its path"
    )

    command(adopt).add_argument(
        "data_dir", help="the folder with the four raw_*.parquet tables"
    )
    command(compact)
    command(superseded)
    return parser


def _date(text: str) -> date:
    try:
        return parse_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_objects(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    spark = warehouse.spark
    return (
        read_folder(spark, args.bucket)
        if args.bucket
        else BUCKET_OBJECTS.read(spark, args.bucket_table)
    )


def _print_summary(report: DataFrame) -> None:
    _print_rows(report.groupBy("status", "reason").count().orderBy("status", "reason"))


def _print_rows(rows: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(rows.columns)
    writer.writerows(rows.toLocalIterator())
