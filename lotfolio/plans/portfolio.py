"""Queries for portfolio valuation and its individual steps. Accounts are pooled unless noted otherwise."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lotfolio.functions.dates import Period
from lotfolio.jobs import portfolio
from lotfolio.jobs.market_data import quote_history_table
from lotfolio.jobs.nightly import NightlySettings, run_nightly, run_time
from lotfolio.jobs.snapshots import SnapshotHistory, run_daily_snapshots
from lotfolio.operators import explanations, lots, quotes, tickers, valuation
from lotfolio.operators.trades import POOLED_KEYS, holdings, is_booked_by
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.runtime import checkpoint
from lotfolio.schemas import INPUT_SCHEMAS, LEDGER_SCHEMA
from lotfolio.sinks.database_table import DatabaseTable
from lotfolio.sources.database import DatabaseTables, TableSource, get_session_database
from lotfolio.sources.tables import ParquetTables, Tables

_WEEK = timedelta(days=7)


def portfolio_valuation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Value the portfolio, report its totals and unmapped assets, and overwrite the stored snapshot."""
    tables = ParquetTables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    snapshot_table = portfolio.snapshot_table(spark, output)
    return portfolio.run_valuation(
        tables, snapshot_table, output, run_time(as_of), tables["excluded_assets"]
    ).valuation


def valuation_from_downloads(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Merge the provider's downloads into the quote history, value the portfolio from it and write the snapshot."""
    tables = ParquetTables(spark, data_dir)
    output = resolve_output_folder(spark, output)
    targets = quote_history_table(spark, output), portfolio.snapshot_table(
        spark, output
    )
    result = portfolio.run_valuation_from_downloads(
        tables, *targets, output, run_time(as_of), tables["excluded_assets"]
    )
    return result.valuation


def snapshot_replace(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Atomically overwrite the stored snapshot with the valuation for ``as_of`` and read it back.

    A new table is first seeded with the full portfolio, valued at prices from one week earlier.
    """
    tables = ParquetTables(spark, data_dir)
    snapshot_table = portfolio.snapshot_table(
        spark, resolve_output_folder(spark, output)
    )
    positions = checkpoint(_positions(tables))
    seed_runs = [] if snapshot_table.exists() else [(as_of - _WEEK, ())]
    for valuation_date, excluded_assets in [
        *seed_runs,
        (as_of, tables["excluded_assets"]),
    ]:
        valued_positions = valuation.add_profit(
            _price_positions(positions, tables, valuation_date)
        )
        snapshot_table.replace(
            valuation.to_snapshot(
                valuation.exclude_assets(valued_positions, excluded_assets),
                run_time(valuation_date),
            )
        )
    return snapshot_table.read()


def account_valuation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Value each account separately, write all open positions and read them back."""
    tables = ParquetTables(spark, data_dir)
    positions = portfolio.account_positions_table(
        spark, resolve_output_folder(spark, output)
    )
    portfolio.run_account_valuation(tables, positions, as_of, tables["excluded_assets"])
    return positions.read()


def database_revaluation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Value the portfolio from a relational database before and after a week's bookings and return the changes.

    The ledgers and tickers are loaded into the database, and both runs overwrite its snapshot table.
    """
    tables = ParquetTables(spark, data_dir)
    database = get_session_database(spark)
    output = resolve_output_folder(spark, output)
    ledgers = dict(zip(("buys", "sells"), tables.ledgers))
    ticker_mapping = tables["tickers"]
    excluded_assets = tables["excluded_assets"]
    ledger_tables = {
        name: DatabaseTable(database, name, LEDGER_SCHEMA, ["trade_id"])
        for name in ledgers
    }
    snapshot_table = DatabaseTable(
        database, "position_snapshot", valuation.SNAPSHOT_SCHEMA, ()
    )
    previous_run_date = as_of - _WEEK

    def get_database_tables() -> Tables:
        return DatabaseTables(
            database,
            {name: TableSource(name) for name in (*ledgers, "tickers")},
            tables,
        )

    DatabaseTable(database, "tickers", INPUT_SCHEMAS["tickers"], ["seq"]).replace(
        ticker_mapping
    )
    for name, ledger in ledgers.items():
        ledger_tables[name].replace(ledger.filter(is_booked_by(previous_run_date)))
    portfolio.run_valuation(
        get_database_tables(),
        snapshot_table,
        output,
        run_time(previous_run_date),
        excluded_assets,
    )
    for name, ledger in ledgers.items():
        ledger_tables[name].append(ledger.filter(~is_booked_by(previous_run_date)))
    return portfolio.run_revaluation(
        get_database_tables(), snapshot_table, output, run_time(as_of), excluded_assets
    )


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    keep: int = 2,
) -> DataFrame:
    """Snapshot all accounts' positions for each weekday of the past week, rolling up all but the latest ``keep``."""
    tables = ParquetTables(spark, data_dir)
    history = SnapshotHistory(spark, resolve_output_folder(spark, output), keep)
    run_daily_snapshots(
        tables,
        history,
        Period.days_to(as_of, _WEEK.days).weekdays(),
        tables["excluded_assets"],
    )
    return history.read()


def nightly_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Run the valuation and the metal refresh, and count the rows read and written by each."""
    return run_nightly(
        NightlySettings(
            ParquetTables(spark, data_dir), resolve_output_folder(spark, output), as_of
        )
    )


def sold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity sold per asset."""
    return lots.sold_totals(ParquetTables(spark, data_dir)["sells"])


def fifo_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase lots that remain open after matching sales in FIFO order."""
    tables = ParquetTables(spark, data_dir)
    return lots.open_lots(*tables.ledgers).union(
        lots.lots_without_asset(tables["buys"])
    )


def position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open quantity and average cost per asset, without market data."""
    return _positions(ParquetTables(spark, data_dir))


def positions_with_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open positions with their current tickers."""
    tables = ParquetTables(spark, data_dir)
    return tickers.attach_tickers(_positions(tables), tables["tickers"])


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held assets that have no ticker, so the mapping can be completed."""
    tables = ParquetTables(spark, data_dir)
    return tickers.assets_without_ticker(
        holdings(*tables.pooled_ledgers, POOLED_KEYS), tables["tickers"]
    )


def held_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers of held assets, to request from a price provider."""
    return _held_tickers(ParquetTables(spark, data_dir))


def recent_quotes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the past week's raw price bars for the held tickers."""
    tables = ParquetTables(spark, data_dir)
    return quotes.filter_quotes(
        tables["share_quotes"], _held_tickers(tables), quotes.price_window(as_of)
    )


def latest_close(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each held ticker's latest close in the past week, or null if there is none."""
    tables = ParquetTables(spark, data_dir)
    prices = quotes.latest_prices(tables["share_quotes"], quotes.price_window(as_of))
    return _held_tickers(tables).join(prices, "ticker", "left")


def positions_with_prices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the open positions with their tickers and latest prices."""
    tables = ParquetTables(spark, data_dir)
    return _price_positions(_positions(tables), tables, as_of)


def position_pnl(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each position's unrealised P&L and return net of fees, with no assets excluded."""
    return portfolio.value_positions(ParquetTables(spark, data_dir), as_of)


def position_pnl_no_fees(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each position's unrealised P&L and return gross of fees, with no assets excluded."""
    return portfolio.value_positions(
        ParquetTables(spark, data_dir), as_of, include_fees=False
    ).drop("ticker")


def portfolio_totals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the portfolio's amount invested, current value and profit, as numbers and currency strings."""
    tables = ParquetTables(spark, data_dir)
    return valuation.portfolio_totals(
        portfolio.value_positions(tables, as_of, excluded=tables["excluded_assets"])
    )


def position_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the valuation snapshot rows without writing them."""
    tables = ParquetTables(spark, data_dir)
    valued_positions = portfolio.value_positions(
        tables, as_of, excluded=tables["excluded_assets"]
    )
    return valuation.to_snapshot(valued_positions, run_time(as_of))


def unpriced_positions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the held assets that cannot be priced, each with the reason and its last known close."""
    tables = ParquetTables(spark, data_dir)
    pooled_holdings = holdings(*tables.pooled_ledgers, POOLED_KEYS)
    return explanations.unpriced_holdings(
        pooled_holdings, tables["tickers"], tables["share_quotes"], as_of
    )


def weekly_value_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose each position's change in value over the past week into price and trading effects."""
    tables = ParquetTables(spark, data_dir)
    return explanations.value_changes(
        *tables.ledgers, tables["tickers"], tables["share_quotes"], as_of - _WEEK, as_of
    )


def _price_positions(positions: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    return valuation.price_positions(
        positions, tables["tickers"], tables["share_quotes"], as_of
    )


def _positions(tables: Tables) -> DataFrame:
    return lots.open_positions(*tables.pooled_ledgers)


def _held_tickers(tables: Tables) -> DataFrame:
    pooled_holdings = holdings(*tables.pooled_ledgers, POOLED_KEYS)
    return tickers.distinct_tickers(
        tickers.attach_tickers(pooled_holdings, tables["tickers"])
    )
