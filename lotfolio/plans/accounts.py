"""Queries for account valuation, performance, risk and trading behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotfolio.functions.dates import Period, previous_month_end
from lotfolio.jobs.portfolio import value_positions
from lotfolio.models import propensity, recommendations, segments
from lotfolio.operators import (
    accounts,
    benchmarks,
    history,
    overlap,
    performance,
    risk,
    risk_parity,
)
from lotfolio.operators.quotes import latest_prices, price_window
from lotfolio.operators.relational import lookup_join
from lotfolio.operators.tickers import listed_assets
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, holdings
from lotfolio.operators.valuation import exclude_assets
from lotfolio.plans.defaults import AS_OF, resolve_output_folder
from lotfolio.plans.metals import metal_refresh
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.tables import ParquetTables, Tables


def account_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's totals and portfolio concentration."""
    return accounts.summarise_accounts(
        _value_account_positions(ParquetTables(spark, data_dir), as_of)
    )


def account_winners_losers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's top three and bottom three open positions by unrealised P&L."""
    return accounts.winners_and_losers(
        _value_account_positions(ParquetTables(spark, data_dir), as_of)
    )


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders of each asset."""
    return accounts.top_holders(holdings(*ParquetTables(spark, data_dir).ledgers))


def account_value_eur(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the EUR value of each account's holdings, grouped by quote currency."""
    tables = ParquetTables(spark, data_dir)
    return accounts.currency_exposure(
        holdings(*tables.ledgers),
        tables["tickers"],
        tables["share_quotes"],
        tables["fx_rates"],
        as_of,
    )


def valuation_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Recompute and overwrite the pooled portfolio's totals for every weekday of the past three years."""
    tables = ParquetTables(spark, data_dir)
    positions = exclude_assets(
        history.position_history(*tables.ledgers), tables["excluded_assets"]
    )
    totals = history.daily_totals(
        positions, tables["tickers"], tables["share_quotes"], Period.years_to(as_of, 3)
    )
    history_table = FolderTable(
        spark,
        f"{resolve_output_folder(spark, output)}/valuation_history",
        dict(totals.dtypes),
        ["as_of"],
    )
    history_table.replace(totals)
    return history_table.read()


def account_monthly_statement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's inflows, outflows and closing value for every completed month."""
    tables = ParquetTables(spark, data_dir)
    return history.monthly_statements(
        *tables.ledgers,
        tables["tickers"],
        tables["share_quotes"],
        previous_month_end(as_of),
    )


def time_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's annual time-weighted return, which excludes the effect of cash flows."""
    return performance.time_weighted_returns(
        account_monthly_statement(spark, data_dir, as_of)
    )


def money_weighted_return(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's annualised internal rate of return from its cash flows and current value."""
    tables = ParquetTables(spark, data_dir)
    prices = latest_prices(tables["share_quotes"], price_window(as_of))
    market_values = accounts.mark_to_market(_listed_holdings(tables), prices)
    return performance.money_weighted_returns(*tables.ledgers, market_values, as_of)


def metal_benchmark(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, output: str | None = None
) -> DataFrame:
    """Refresh metal prices and benchmark each account against investing its cash flows in gold, silver or copper."""
    tables = ParquetTables(spark, data_dir)
    prices = latest_prices(tables["share_quotes"], price_window(as_of))
    market_values = accounts.mark_to_market(_listed_holdings(tables), prices)
    return benchmarks.metal_benchmark(
        *tables.ledgers,
        market_values,
        metal_refresh(spark, data_dir, as_of, output),
        as_of,
    )


def account_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each account's one-day 95% value at risk (VaR) from the past year's daily returns."""
    tables = ParquetTables(spark, data_dir)
    return risk.value_at_risk(
        holdings(*tables.ledgers), tables["tickers"], tables["share_quotes"], as_of
    )


def risk_parity_weights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute target rebalancing weights that equalise the risk contributions of each account's holdings."""
    tables = ParquetTables(spark, data_dir)
    eligible_holdings = exclude_assets(
        _listed_holdings(tables), tables["excluded_assets"]
    )
    return risk_parity.risk_parity_weights(
        eligible_holdings, tables["share_quotes"], as_of
    )


def assets_held_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset pairs held together by at least five accounts."""
    return overlap.assets_held_together(
        holdings(*ParquetTables(spark, data_dir).ledgers)
    )


def held_pair_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the past year's return correlations for assets held together, to measure diversification."""
    tables = ParquetTables(spark, data_dir)
    pairs = overlap.assets_held_together(holdings(*tables.ledgers)).select(
        "asset_a", "asset_b"
    )
    return risk.pair_correlations(
        pairs, tables["tickers"], tables["share_quotes"], Period.days_to(as_of, 365)
    )


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that bought nearly the same assets, e.g. by following the same model portfolio."""
    return overlap.similar_accounts(ParquetTables(spark, data_dir)["buys"])


def sale_propensity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each position's sale probability and actual outcome for this month, training on earlier data."""
    return propensity.sale_propensities(
        *ParquetTables(spark, data_dir).ledgers, Period.month_to(as_of)
    )


def asset_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend ten new assets per account, training on purchases made before this month."""
    return recommendations.recommend_assets(
        ParquetTables(spark, data_dir)["buys"], as_of.replace(day=1)
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by trading behaviour, such as savers, holders and traders."""
    return segments.segment_accounts(
        segments.trading_profiles(*ParquetTables(spark, data_dir).ledgers)
    )


def _value_account_positions(tables: Tables, as_of: date) -> DataFrame:
    return value_positions(tables, as_of, PER_ACCOUNT_KEYS, tables["excluded_assets"])


def _listed_holdings(tables: Tables) -> DataFrame:
    return lookup_join(
        holdings(*tables.ledgers), listed_assets(tables["tickers"]), "asset"
    )
