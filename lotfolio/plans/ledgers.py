"""Queries for trade import and export, data quality checks and trading activity aggregates."""

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotfolio.jobs.bookings import import_trades
from lotfolio.jobs.cleanup import clean_ledgers
from lotfolio.jobs.posting import CatalogLedgers
from lotfolio.jobs.year_end import close_year
from lotfolio.models import anomalies
from lotfolio.operators import activity, audits
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.schemas import LEDGER_SCHEMA
from lotfolio.sinks.database_table import DatabaseTable
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.database import get_session_database
from lotfolio.sources.tables import ParquetTables

log = logging.getLogger(__name__)


def purchase_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases, validated against the ledger schema."""
    return ParquetTables(spark, data_dir)["buys"]


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales, validated against the ledger schema."""
    return ParquetTables(spark, data_dir)["sells"]


def ledger_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by trade side."""
    return (
        union_trades(*ParquetTables(spark, data_dir).ledgers)
        .groupBy("side")
        .agg(count("*").alias("row_count"))
    )


def ledger_database_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite two database tables with the ledgers and read them back in a lossless round trip."""
    ledgers = ParquetTables(spark, data_dir).ledgers
    database = get_session_database(spark)
    database_ledgers = []
    for name, ledger in zip(("buys", "sells"), ledgers):
        table = DatabaseTable(database, name, LEDGER_SCHEMA, ["trade_id"])
        table.replace(ledger)
        database_ledgers.append(table.read())
        log.info("Reading %d rows from table %s", database.count(name), name)
    return union_trades(*database_ledgers).select("side", *LEDGER_SCHEMA)


def trade_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse uploaded trades into typed columns, write the valid rows and quarantine the rest."""
    return import_trades(
        ParquetTables(spark, data_dir)["trade_imports"],
        resolve_output_folder(spark, output),
    )


def upload_posting(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Post accepted uploads to the catalog ledger tables and return their effect on positions.

    Table names are derived from ``output``, so runs with the same directory share tables and are idempotent.
    """
    tables = ParquetTables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    uploads = tables["trade_imports"]
    initial_ledgers = tables.ledgers
    ledgers = CatalogLedgers(
        spark, output, f"lotfolio_{hashlib.sha256(output.encode()).hexdigest()[:12]}_"
    )
    ledgers.seed(*initial_ledgers)
    position_columns = "held_before", "held_after", "cost_before", "cost_after"
    position_changes = ledgers.effects(ledgers.post(uploads, booked_on=as_of))
    return position_changes.select(
        "import_id",
        "side",
        "trade_id",
        *PER_ACCOUNT_KEYS,
        "quantity",
        *position_columns,
    )


def ledger_year_end_close(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Archive trades settled by the end of last year and return each position's carry-forward balance."""
    return close_year(
        *ParquetTables(spark, data_dir).ledgers,
        resolve_output_folder(spark, output),
        as_of.year - 1,
    ).balances


def ledger_cleanup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid, deduplicated trades with canonical company names and return the outcome for each row."""
    return clean_ledgers(
        ParquetTables(spark, data_dir), resolve_output_folder(spark, output)
    )


def oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that sold more of an asset than they held at the time."""
    return audits.oversold_positions(*ParquetTables(spark, data_dir).ledgers)


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades, which are double-counted in a valuation."""
    return audits.duplicate_trades(*ParquetTables(spark, data_dir).ledgers)


def trade_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced far from the market close at the time, which suggests a data entry error."""
    tables = ParquetTables(spark, data_dir)
    return audits.off_market_trades(
        *tables.ledgers, tables["tickers"], tables["share_quotes"]
    )


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check, per ledger."""
    tables = ParquetTables(spark, data_dir)
    buy_issue_counts, sell_issue_counts = (
        audits.count_flaws(tables[name], tables["tickers"], name)
        for name in ("buys", "sells")
    )
    return buy_issue_counts.union(sell_issue_counts)


def unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that are anomalous for their account, ranked for review as possible booking errors."""
    tables = ParquetTables(spark, data_dir)
    return anomalies.unusual_trades(
        *tables.ledgers, tables["tickers"], tables["share_quotes"]
    )


def trading_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover, fees and active accounts by asset and month, with subtotals and a grand total."""
    return activity.activity_rollup(*ParquetTables(spark, data_dir).ledgers)


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly account sketches per asset and use them to estimate monthly and yearly distinct counts."""
    path = f"{resolve_output_folder(spark, output)}/account_sketches"
    sketch_table = FolderTable(
        spark, path, activity.ACCOUNT_SKETCHES_SCHEMA, ["asset", "trade_month"]
    )
    sketch_table.replace(
        activity.monthly_account_sketches(*ParquetTables(spark, data_dir).ledgers)
    )
    return activity.active_accounts(sketch_table.read())


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-tail purchase amounts per asset using approximate quantiles."""
    return activity.purchase_size_quantiles(ParquetTables(spark, data_dir)["buys"])


def approx_most_traded_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that account for at least 0.1% of a year's trades."""
    return activity.most_traded_assets(*ParquetTables(spark, data_dir).ledgers)
