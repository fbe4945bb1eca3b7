"""Share splits and dividends, applied to ledgers with unadjusted (as-traded) quantities.

A ticker has at most one action of each kind per day, so its actions fit in an array bounded by
the date range and can be joined to trades or balances with the asset as the only join key.

A ratio such as 1-for-3 has no exact decimal representation. Trades are therefore netted in *units*, scaled
so that a share on any date is an integer number of units and a fully sold position nets to exactly zero.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    expr,
    greatest,
    inline,
    lead,
    lit,
    product,
    sort_array,
    struct,
    when,
)

from lotfolio.functions.dates import date_literal, to_calendar_date
from lotfolio.operators.lots import remaining_lots
from lotfolio.operators.relational import (
    hint_broadcast_or_hash_join,
    latest_per_key,
    lookup_join,
)
from lotfolio.operators.tickers import map_to_assets
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    union_trades,
    filter_dated_trades,
    signed_quantity,
)
from lotfolio.runtime import required_task_count

_UNITS_DECIMAL = "decimal(38,6)"
# Tickers whose splits need more units per share than this would overflow, so they use a 15-digit approximation.
_MAX_UNITS = 1e13
_UNITS_ROUNDING_THRESHOLD = 1e12
_QUANTITY_EPSILON = 5e-7
# Euclid's algorithm, which takes at most 46 steps on 32-bit numbers.
_GCD_SQL = """
    aggregate(sequence(1, 46), array(new_shares, old_shares),
        (pair, step) -> if(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])))[0]
"""


def get_effective_actions(actions: DataFrame, kind: str, as_of: date) -> DataFrame:
    """Return the latest ``kind`` announcement per ticker and ex-date through ``as_of``, including cancellations."""
    announcements = actions.filter(
        (col("kind") == kind) & (col("ex_date") <= date_literal(as_of))
    )
    return latest_per_key(announcements, ["ticker", "ex_date"], ["seq"])


def split_adjusted_lots(
    buys: DataFrame,
    sells: DataFrame,
    tickers: DataFrame,
    actions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return each account's open lots, split-adjusted to ``as_of``, with the ``split_factor`` since purchase.

    Purchases and sales are adjusted before netting. Undated trades are not adjusted.
    """
    splits = _splits_by_asset(tickers, actions, as_of)
    lots = remaining_lots(
        _adjust_for_splits(buys, splits),
        _adjust_for_splits(sells, splits),
        PER_ACCOUNT_KEYS,
    )
    shares = col("quantity") / col("units_today")
    return lots.filter(shares > _QUANTITY_EPSILON).select(
        "trade_id",
        *PER_ACCOUNT_KEYS,
        "trade_ts",
        "split_factor",
        shares.alias("quantity"),
        (col("unit_price") / col("split_factor")).alias("unit_price"),
        "fee",
    )


def dividend_income(
    buys: DataFrame,
    sells: DataFrame,
    tickers: DataFrame,
    actions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute ``income`` per account, asset and dividend from the ``shares_held`` the day before the ex-date.

    Share counts are adjusted for any split on the ex-date. Shares bought on the ex-date are not entitled
    to the dividend; shares sold on the ex-date still are.
    """
    splits = _splits_by_asset(tickers, actions, as_of)
    dividends = get_effective_actions(actions, "dividend", as_of).filter(
        col("dividend_per_share") > 0
    )
    dividend_struct = struct("ex_date", "ticker", "dividend_per_share", "currency")
    asset_dividends = hint_broadcast_or_hash_join(
        map_to_assets(
            dividends.groupBy("ticker").agg(
                collect_list(dividend_struct).alias("dividends")
            ),
            tickers,
        )
    )

    trades = lookup_join(
        filter_dated_trades(union_trades(buys, sells)),
        hint_broadcast_or_hash_join(asset_dividends.select("asset")),
        "asset",
        "left_semi",
    )
    num_partitions = required_task_count(
        buys.sparkSession, union_trades(buys, sells).count()
    )
    position_window = Window.partitionBy(*PER_ACCOUNT_KEYS).orderBy("trade_date")
    balances = (
        _adjust_for_splits(trades, splits)
        .select(*PER_ACCOUNT_KEYS, "trade_date", signed_quantity().alias("change"))
        .repartition(num_partitions, *PER_ACCOUNT_KEYS, "trade_date")
        .groupBy(*PER_ACCOUNT_KEYS, "trade_date")
        .agg(F.sum("change").alias("change"))
        .repartition(num_partitions, *PER_ACCOUNT_KEYS)
        .withColumns(
            {
                "balance": F.sum("change").over(position_window),
                "until": lead("trade_date").over(position_window),
            }
        )
        .filter(col("balance") > 0)
    )

    def is_entitled_to(dividend: Column) -> Column:
        return dividend["ex_date"].between(
            date_add("trade_date", 1), coalesce("until", date_literal(as_of))
        )

    return (
        lookup_join(
            lookup_join(balances, asset_dividends, "asset", "inner"), splits, "asset"
        )
        .select(
            *PER_ACCOUNT_KEYS,
            "balance",
            "splits",
            "is_exact",
            inline(F.filter("dividends", is_entitled_to)),
        )
        .withColumn("shares_held", col("balance") / _units_per_share(col("ex_date")))
        .filter(col("shares_held") > _QUANTITY_EPSILON)
        .select(
            *PER_ACCOUNT_KEYS,
            "ex_date",
            "ticker",
            "shares_held",
            "dividend_per_share",
            "currency",
        )
        .withColumn("income", col("shares_held") * col("dividend_per_share"))
    )


def _splits_by_asset(tickers: DataFrame, actions: DataFrame, as_of: date) -> DataFrame:
    splits = get_effective_actions(actions, "split", as_of).filter(
        "new_shares > 0 AND old_shares > 0"
    )
    numerator, denominator = (
        col(f"{prefix}_shares") / expr(_GCD_SQL) for prefix in ("new", "old")
    )
    ticker_splits = splits.groupBy("ticker").agg(
        sort_array(
            collect_list(
                struct("ex_date", numerator.alias("new"), denominator.alias("old"))
            )
        ).alias("splits"),
        (product(greatest(numerator, denominator)) <= _MAX_UNITS).alias("is_exact"),
    )
    return hint_broadcast_or_hash_join(map_to_assets(ticker_splits, tickers))


def _units_per_share(date_col: Column) -> Column:
    """Return the number of units per share on ``date_col``.

    This is the product of ``old`` for splits on or before that date and ``new`` for later splits.
    A null date gives the value after all splits. Without splits, one share is one unit.
    """

    def apply_split(acc: Column, split: Column) -> Column:
        factor = when(split["ex_date"] > date_col, split["new"]).otherwise(split["old"])
        return acc * when(col("is_exact"), factor).otherwise(factor / split["old"])

    initial_value = when(col("is_exact"), 1.0).otherwise(_UNITS_ROUNDING_THRESHOLD)
    return coalesce(aggregate("splits", initial_value, apply_split), lit(1.0))


def _adjust_for_splits(trades: DataFrame, splits: DataFrame) -> DataFrame:
    """Convert quantities to units, adding ``units_today`` per share and the ``split_factor`` since the trade."""
    quantity = col("quantity")
    units = col("units_then")
    exact = (quantity * units.cast("decimal(14,0)")).cast(_UNITS_DECIMAL)
    rounded = (quantity * units).cast(_UNITS_DECIMAL)
    reference_dates = {
        "units_then": to_calendar_date("trade_ts"),
        "units_today": lit(None).cast("date"),
    }
    return (
        lookup_join(trades, splits, "asset")
        .withColumns(
            {
                name: _units_per_share(date_col)
                for name, date_col in reference_dates.items()
            }
        )
        .withColumn("quantity", when(~col("is_exact"), rounded).otherwise(exact))
        .withColumn("split_factor", units / col("units_today"))
        .drop("splits", "is_exact", "units_then")
    )
