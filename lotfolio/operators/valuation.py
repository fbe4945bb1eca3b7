"""Mark-to-market valuation of open positions: unrealised P&L, exclusions, totals and snapshots."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from lotfolio.functions.numbers import sum_amounts, null_to_zero, to_number
from lotfolio.functions.text import WHITESPACE, money_text, strip
from lotfolio.operators.quotes import attach_prices, latest_prices, price_window
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.tickers import get_latest_ticker_entries
from lotfolio.schemas import TOTAL_DECIMAL, Schema, require_columns

POSITION_SCHEMA: Schema = {
    "total_quantity": TOTAL_DECIMAL,
    "total_fee": TOTAL_DECIMAL,
    "avg_price": "double",
}
VALUATION_SCHEMA: Schema = {
    "asset": "string",
    "ticker": "string",
    **POSITION_SCHEMA,
    "last_price": "double",
    "cost_basis": "double",
    "market_value": "double",
    "pnl": "double",
    "return_pct": "double",
}
SNAPSHOT_SCHEMA: Schema = {
    "id": "string",
    "asset": "string",
    "total_quantity": TOTAL_DECIMAL,
    "recorded_at": "timestamp_ntz",
    "avg_price": "double",
    "total_fee": TOTAL_DECIMAL,
    "cost_basis": "double",
    "valued_at": "timestamp_ntz",
    "last_price": "double",
    "market_value": "double",
    "return_pct": "double",
}
_TOTAL_SOURCE_COLUMNS = {
    "invested": "cost_basis",
    "current_value": "market_value",
    "profit": "pnl",
}


def price_positions(
    positions: DataFrame, tickers: DataFrame, quotes: DataFrame, as_of: date
) -> DataFrame:
    """Add each position's stored ``ticker`` and its ``last_price`` in the week ending on ``as_of``."""
    return attach_tickers_and_prices(
        positions, tickers, latest_prices(quotes, price_window(as_of))
    )


def attach_tickers_and_prices(
    positions: DataFrame,
    tickers: DataFrame,
    prices: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each position's stored ``ticker``, plus ``last_price`` and ``extra_columns`` from ``prices``.

    ``prices`` must have one row per ticker. It is joined to the ticker mapping first, so the much
    larger table of per-account positions is joined only once.
    """
    asset_prices = attach_prices(
        get_latest_ticker_entries(tickers).select("asset", "ticker"),
        prices,
        extra_columns,
    )
    key_columns = [name for name in positions.columns if name not in POSITION_SCHEMA]
    if key_columns != ["asset"]:
        asset_prices = broadcast_if_small(asset_prices)
    return lookup_join(positions, asset_prices, "asset").select(
        *key_columns, "ticker", *POSITION_SCHEMA, "last_price", *extra_columns
    )


def add_profit(positions: DataFrame, include_fees: bool = True) -> DataFrame:
    """Add ``cost_basis``, ``market_value``, ``pnl`` and ``return_pct`` to priced positions.

    Fees reduce P&L but are not part of the cost basis. ``total_fee`` is 0 if fees are disabled or
    the column is missing. Unpriced positions have a null market value and P&L. The return is 0 for
    positions with no price or no cost basis. Non-numeric inputs are treated as null.
    """
    required_columns = ["total_quantity", "avg_price", "last_price"]
    require_columns(positions, required_columns, "positions")
    if not include_fees or "total_fee" not in positions.columns:
        positions = positions.withColumn("total_fee", lit(0).cast(TOTAL_DECIMAL))
    quantity, avg_price, last_price = map(to_number, required_columns)
    return (
        positions.withColumns(
            {"cost_basis": quantity * avg_price, "market_value": quantity * last_price}
        )
        .withColumn(
            "pnl",
            col("market_value")
            - col("cost_basis")
            - null_to_zero(to_number("total_fee")),
        )
        .withColumn(
            "return_pct", null_to_zero(try_divide(100 * col("pnl"), col("cost_basis")))
        )
    )


def exclude_assets(
    df: DataFrame, excluded_assets: DataFrame | Iterable[str]
) -> DataFrame:
    """Filter out rows whose asset is in ``excluded_assets``, a DataFrame or iterable of names.

    Matching is case-sensitive and trims whitespace from both inputs. Rows with a null asset are kept.
    """
    if isinstance(excluded_assets, DataFrame):
        excluded_names = excluded_assets.select(strip("asset").alias("excluded_name"))
        return df.join(
            excluded_names, strip("asset") == col("excluded_name"), "left_anti"
        )
    excluded_names = [name.strip(WHITESPACE) for name in excluded_assets]
    return df.filter(col("asset").isNull() | ~strip("asset").isin(excluded_names))


def total_aggregates() -> list[Column]:
    """Return aggregate expressions for ``invested``, ``current_value`` and ``profit``.

    Unpriced positions contribute only to ``invested``.
    """
    return [
        sum_amounts(to_number(source_column)).alias(name)
        for name, source_column in _TOTAL_SOURCE_COLUMNS.items()
    ]


def portfolio_totals(valuation: DataFrame) -> DataFrame:
    """Return one row with the amount invested, current value and profit, as numbers and currency strings."""
    return valuation.agg(*total_aggregates()).withColumns(
        {f"{name}_text": money_text(name) for name in _TOTAL_SOURCE_COLUMNS}
    )


def to_snapshot(valuation: DataFrame, run_time: datetime) -> DataFrame:
    """Convert a pooled valuation to the snapshot schema, timestamped with the run's local time."""
    run_timestamp = lit(run_time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return valuation.withColumns(
        {"id": col("ticker"), "recorded_at": run_timestamp, "valued_at": run_timestamp}
    ).select(*SNAPSHOT_SCHEMA)
