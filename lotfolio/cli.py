"""Command-line interface for nightly jobs, ledger maintenance, file ingestion, and running or listing queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from lotfolio.jobs.bars import load_bars
from lotfolio.jobs.database_settings import apply_database_config
from lotfolio.jobs.directory import load_directory
from lotfolio.jobs.nightly import JOBS, NightlySettings, run_nightly
from lotfolio.jobs.posting import CatalogLedgers
from lotfolio.jobs.snapshots import SnapshotHistory, run_daily_snapshots
from lotfolio.jobs.year_end import close_year
from lotfolio.plans.catalog import QUERIES
from lotfolio.runtime import build_session
from lotfolio.sinks.folder_table import superseded_folders
from lotfolio.sources.tables import CatalogTables, ParquetTables


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotfolio").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="valuation day (default: today)",
    )

    parser = argparse.ArgumentParser(
        prog="lotfolio", description="Portfolio and commodity price analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    nightly = subparsers.add_parser(
        "nightly",
        parents=[common_parser],
        help="value the portfolio and refresh the metal prices",
    )
    nightly.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=list(JOBS),
        help="jobs to run (default: all)",
    )
    nightly.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    nightly.add_argument(
        "--exclude",
        nargs="*",
        metavar="ASSET",
        help="use these instead of the excluded_assets table",
    )
    nightly.add_argument(
        "--run-id", help="give a new one to redo a day that has finished"
    )
    nightly.add_argument(
        "--database",
        metavar="FILE",
        help="TOML file naming the tables that live in a database",
    )
    nightly.add_argument(
        "--catalog",
        nargs="+",
        metavar="INPUT=TABLE",
        help="inputs that are tables of the catalog",
    )
    nightly.add_argument(
        "--use-defaults",
        action="store_true",
        help="let instruments, excluded_assets and metal_prices be absent",
    )
    nightly.set_defaults(command=_run_nightly_command)

    query = subparsers.add_parser(
        "query", parents=[common_parser], help="run one query"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="a name from 'lotfolio list'"
    )
    query.add_argument(
        "--output",
        help="folder of the stored tables and reports, for queries that keep any",
    )
    query.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    query.set_defaults(command=_run_query_command)

    directory = subparsers.add_parser(
        "directory", help="load a folder of mapping files into the company directory"
    )
    directory.add_argument("--input", required=True, help="folder of the input tables")
    directory.add_argument(
        "--files",
        required=True,
        metavar="FOLDER",
        help="folder of .csv and .json files",
    )
    directory.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    directory.set_defaults(command=_run_directory_command)

    bars = subparsers.add_parser(
        "bars", help="load a folder of wide price files into the stored daily bars"
    )
    bars.add_argument(
        "--files",
        required=True,
        metavar="FOLDER",
        help="folder of the provider's .csv files",
    )
    bars.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    bars.set_defaults(command=_run_bars_command)

    snapshot = subparsers.add_parser(
        "snapshot",
        parents=[common_parser],
        help="add a day to the history of all accounts",
    )
    snapshot.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    snapshot.add_argument(
        "--keep", type=int, default=2, help="how many days stay whole (default: 2)"
    )
    snapshot.set_defaults(command=_run_snapshot_command)

    post = subparsers.add_parser(
        "post",
        parents=[common_parser],
        help="post the accepted uploads to ledgers in the catalog",
    )
    post.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    post.add_argument(
        "--prefix",
        default="",
        help="what the names of the tables buys and sells begin with",
    )
    post.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, merge the small files of all postings",
    )
    post.set_defaults(command=_run_post_command)

    close = subparsers.add_parser(
        "close-year",
        help="archive a year's settled trades and carry the balances forward",
    )
    close.add_argument("year", type=int, help="the last year to archive")
    close.add_argument("--input", required=True, help="folder of the input tables")
    close.add_argument(
        "--output", required=True, help="folder of the stored tables and reports"
    )
    close.set_defaults(command=_run_close_year_command)

    superseded = subparsers.add_parser(
        "superseded", help="list the folders of stored tables that are no longer read"
    )
    superseded.add_argument(
        "tables", nargs="+", metavar="TABLE", help="folder of a stored table"
    )
    superseded.set_defaults(command=_run_superseded_command)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_nightly_command(options: argparse.Namespace) -> None:
    tables = ParquetTables(build_session(), options.input, options.use_defaults)
    if options.catalog:
        tables = CatalogTables(
            dict(pair.split("=", 1) for pair in options.catalog), tables
        )
    settings = NightlySettings(
        tables, options.output, options.as_of, options.exclude, run_id=options.run_id
    )
    if options.database:
        settings = apply_database_config(settings, options.database)
    run_nightly(settings, options.jobs).orderBy("job", "measure").show(truncate=False)


def _run_directory_command(options: argparse.Namespace) -> None:
    tickers = ParquetTables(build_session(), options.input)["tickers"]
    load_directory(tickers, options.files, options.output).show(truncate=40)


def _run_bars_command(options: argparse.Namespace) -> None:
    load_bars(build_session(), options.files, options.output).show()


def _run_snapshot_command(options: argparse.Namespace) -> None:
    tables = ParquetTables(build_session(), options.input)
    history = SnapshotHistory(tables.spark, options.output, options.keep)
    run_daily_snapshots(tables, history, [options.as_of], tables["excluded_assets"])
    for folder in history.superseded():
        print(folder)


def _run_post_command(options: argparse.Namespace) -> None:
    tables = ParquetTables(build_session(), options.input)
    uploads = tables["trade_imports"]
    ledgers = CatalogLedgers(tables.spark, options.output, options.prefix)
    ledgers.seed(*tables.ledgers)
    ledgers.post(uploads, booked_on=options.as_of)
    if options.compact:
        ledgers.compact()
    for folder in ledgers.superseded():
        print(folder)


def _run_close_year_command(options: argparse.Namespace) -> None:
    print(
        close_year(
            *ParquetTables(build_session(), options.input).ledgers,
            options.output,
            options.year,
        ).folder
    )


def _run_superseded_command(options: argparse.Namespace) -> None:
    for table_path in options.tables:
        for folder in superseded_folders(build_session(), table_path.rstrip("/")):
            print(folder)


def _run_query_command(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    supported_params = {"as_of", "output"}.intersection(
        inspect.signature(query).parameters
    )
    result = query(
        build_session(),
        options.input,
        **{name: getattr(options, name) for name in supported_params},
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _run_list_command(_options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
