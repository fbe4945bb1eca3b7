"""Combine the buy and sell ledgers into one table of trades and aggregate them into holdings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, when

from lotfolio.functions.dates import date_literal
from lotfolio.schemas import TOTAL_DECIMAL

POOLED_KEYS = ("asset",)
"""Position key columns when all accounts are pooled into one portfolio."""

PER_ACCOUNT_KEYS = ("account_id", "asset")
"""Position key columns when each account is a separate portfolio."""

TIMELINE_ORDER = ("undated", "trade_ts", "side", "trade_id")
"""Sort order of a position's trades: by timestamp with nulls last, then buys before sells."""


def union_trades(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Union both ledgers, setting ``side`` to ``buy`` or ``sell``."""
    return buys.withColumn("side", lit("buy")).unionByName(
        sells.withColumn("side", lit("sell")), allowMissingColumns=True
    )


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a non-null asset and a positive quantity."""
    return trades.filter(col("asset").isNotNull() & (col("quantity") > 0))


def filter_dated_trades(trades: DataFrame) -> DataFrame:
    """Return the valid trades with a non-null timestamp, adding ``trade_date``."""
    return (
        filter_valid_trades(trades)
        .filter(col("trade_ts").isNotNull())
        .withColumn("trade_date", to_date("trade_ts"))
    )


def is_booked_by(as_of: date) -> Column:
    """Check whether a trade was booked on or before ``as_of``. A null booking date always counts as booked."""
    return col("booked_on").isNull() | (col("booked_on") <= date_literal(as_of))


def mark_undated(trades: DataFrame) -> DataFrame:
    """Add the ``undated`` flag, used to sort trades with a null timestamp last."""
    return trades.withColumn("undated", col("trade_ts").isNull())


def when_buy(value: Column | str) -> Column:
    """Return ``value`` for buys and null for sells."""
    return _when_side("buy", value)


def when_sell(value: Column | str) -> Column:
    """Return ``value`` for sells and null for buys."""
    return _when_side("sell", value)


def _when_side(side: str, value: Column | str) -> Column:
    return when(col("side") == side, col(value) if isinstance(value, str) else value)


def signed_quantity() -> Column:
    """Return the trade quantity, negated for sells."""
    return when_buy("quantity").otherwise(-col("quantity"))


def amount() -> Column:
    """Return the exact gross amount of a trade or lot before fees, or null if it has no price."""
    return col("quantity") * col("unit_price")


def held_quantity(condition: Column | bool = True) -> Column:
    """Aggregate a position's trades that match ``condition`` into the net quantity held, floored at zero.

    This equals the sum of its open lots, but is order-independent and so avoids a sort.
    """
    quantity = when(lit(condition), col("quantity"))
    bought = F.sum(when_buy(when(quantity > 0, quantity)))
    sold = F.sum(when_sell(quantity))
    return greatest(bought - greatest(sold, lit(0)), lit(0)).cast(TOTAL_DECIMAL)


def holdings(
    buys: DataFrame, sells: DataFrame, keys: Sequence[str] = PER_ACCOUNT_KEYS
) -> DataFrame:
    """Return the ``quantity`` held in each open position."""
    trades = union_trades(buys, sells).filter(col("asset").isNotNull())
    return (
        trades.groupBy(*keys)
        .agg(held_quantity().alias("quantity"))
        .filter(col("quantity") > 0)
    )
