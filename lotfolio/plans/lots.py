"""Queries for per-account lot history and realised gains."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotfolio.functions.dates import previous_month_end
from lotfolio.functions.numbers import is_positive
from lotfolio.jobs.bookings import LedgerView
from lotfolio.operators import backtests, corporate_actions, gains, history, lots
from lotfolio.operators.quotes import latest_prices, price_window
from lotfolio.operators.tickers import map_to_assets
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.sources.tables import ParquetTables


def fifo_sale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to lots in FIFO order and return the gain and holding period of each match."""
    return gains.describe_sale_matches(
        gains.match_sales(*ParquetTables(spark, data_dir).ledgers)
    )


def realised_gains_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annual realised gain net of fees, for tax statements."""
    return gains.yearly_gains(
        gains.match_sales(*ParquetTables(spark, data_dir).ledgers)
    )


def loss_sale_repurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential wash sales: sales at a loss where the account repurchased the asset within 30 days."""
    return gains.repurchases_after_losses(*ParquetTables(spark, data_dir).ledgers)


def average_cost_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positions and realised gains using the moving-average cost method."""
    return gains.average_cost_positions(*ParquetTables(spark, data_dir).ledgers)


def open_lot_aging(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the amount each account has invested in open lots, by age bucket."""
    return lots.age_bands(
        lots.open_lots(*ParquetTables(spark, data_dir).ledgers, PER_ACCOUNT_KEYS), as_of
    )


def harvestable_losses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute how many shares of each position an account should sell to maximise its realised tax loss."""
    tables = ParquetTables(spark, data_dir)
    prices = latest_prices(
        tables["share_quotes"].filter(is_positive("close_price")), price_window(as_of)
    )
    return lots.harvestable_losses(
        *tables.ledgers, map_to_assets(prices, tables["tickers"]), as_of
    )


def split_adjusted_lots(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Adjust each account's open lots for share splits so they match the adjusted closing prices."""
    tables = ParquetTables(spark, data_dir)
    return corporate_actions.split_adjusted_lots(
        *tables.ledgers, tables["tickers"], tables["corporate_actions"], as_of
    )


def dividend_income(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's dividend income from its holdings on each ex-dividend date."""
    tables = ParquetTables(spark, data_dir)
    return corporate_actions.dividend_income(
        *tables.ledgers, tables["tickers"], tables["corporate_actions"], as_of
    )


def trailing_stop_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest a 20% trailing stop against buy-and-hold for each purchase."""
    tables = ParquetTables(spark, data_dir)
    return backtests.backtest_trailing_stop(
        tables["buys"], tables["tickers"], tables["share_quotes"], as_of
    )


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous holding periods for each account and asset."""
    return history.holding_periods(*ParquetTables(spark, data_dir).ledgers)


def late_booking_restatement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the prior year-end positions that changed because of late-booked trades."""
    return lots.restated_positions(
        *ParquetTables(spark, data_dir).ledgers, date(as_of.year - 1, 12, 31)
    )


def incremental_open_lots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output: str | None = None,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Incrementally merge trades into the open lots table in batches ending on ``cutoffs``, and read it back.

    By default there are three batches: everything booked before the month of ``as_of``, the first
    half of that month, and the rest.
    """
    view = LedgerView.of_lots(spark, resolve_output_folder(spark, output))
    trades = union_trades(*ParquetTables(spark, data_dir).ledgers)
    view.catch_up(trades, cutoffs or [previous_month_end(as_of), as_of.replace(day=15)])
    return view.table.read()
