"""First-in-first-out (FIFO) netting of sales against purchase lots.

Each position's total sold quantity is deducted from its oldest lots, regardless of sale dates.
Any quantity sold in excess of the lots is ignored. A partially sold lot retains its full fee.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from lotfolio.functions.dates import date_literal, to_calendar_date
from lotfolio.functions.numbers import sum_amounts, null_to_zero
from lotfolio.operators.ordered import OrderedGroups, total
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    POOLED_KEYS,
    union_trades,
    amount,
    mark_undated,
    filter_valid_trades,
)
from lotfolio.runtime import checkpoint
from lotfolio.schemas import TOTAL_DECIMAL, TRADE_DECIMAL, require_columns

_LOT_ORDER = ("undated", "trade_ts", "trade_id")
_LOT_COLUMNS = ("trade_id", "trade_ts", "quantity", "unit_price")


def sold_totals(sells: DataFrame, keys: Sequence[str] = POOLED_KEYS) -> DataFrame:
    """Return the total quantity ``sold`` per position. Negative quantities reduce the total."""
    require_columns(sells, [*keys, "quantity"], "sells")
    sells_with_asset = sells.filter(col("asset").isNotNull())
    return sells_with_asset.groupBy(*keys).agg(
        null_to_zero(F.sum("quantity")).alias("sold")
    )


def open_lots(
    buys: DataFrame, sells: DataFrame, keys: Sequence[str] = POOLED_KEYS
) -> DataFrame:
    """Return open lots that have a non-null asset, with ``quantity`` set to the exact unsold quantity."""
    return remaining_lots(buys, sells, keys).withColumn(
        "quantity", col("quantity").cast(TRADE_DECIMAL)
    )


def remaining_lots(buys: DataFrame, sells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``open_lots`` for quantities of any precision.

    Each position's sold total is added to its lots as one negative row, which sorts first because its
    sort keys are null. The running sum at a lot is then the unsold quantity of that lot and all older ones.
    """
    require_columns(buys, [*keys, "trade_id", "trade_ts", "quantity"], "buys")
    lots = mark_undated(filter_valid_trades(buys))
    sold = sold_totals(sells, keys).filter(col("sold") > 0)
    fifo_queue = lots.unionByName(
        sold.select(*keys, (-col("sold")).alias("quantity")), allowMissingColumns=True
    )
    return (
        OrderedGroups.fit(lots, keys, _LOT_ORDER)
        .through(fifo_queue, _unsold=total("quantity"))
        .filter(col("_unsold") > 0)
        .withColumn("quantity", least("quantity", "_unsold"))
        .select(buys.columns)
    )


def lots_without_asset(buys: DataFrame) -> DataFrame:
    """Return purchases with a null asset. They are never matched to a sale or included in a position."""
    return buys.filter(col("asset").isNull() & (col("quantity") > 0))


def summarise_lots(lots: DataFrame, keys: Sequence[str] = POOLED_KEYS) -> DataFrame:
    """Compute ``total_quantity``, ``total_fee`` and the quantity-weighted ``avg_price`` per position.

    A lot with a null price contributes quantity but no cost, which lowers the average.
    """
    return (
        lots.filter(col("asset").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("quantity").alias("total_quantity"),
            null_to_zero(F.sum("fee")).alias("total_fee"),
            try_divide(sum_amounts(amount()), F.sum("quantity").cast("double")).alias(
                "avg_price"
            ),
        )
    )


def open_positions(
    buys: DataFrame, sells: DataFrame, keys: Sequence[str] = POOLED_KEYS
) -> DataFrame:
    """Return the remaining quantity, fees and average cost of each open position."""
    return summarise_lots(
        open_lots(buys.select(*keys, *_LOT_COLUMNS, "fee"), sells, keys), keys
    )


def age_bands(lots: DataFrame, as_of: date) -> DataFrame:
    """Compute the lot count, ``cost`` and share of total account cost per account and ``age_band``."""
    age_days = datediff(date_literal(as_of), to_calendar_date("trade_ts"))
    band = (
        when(age_days <= 30, "month")
        .when(age_days <= 365, "year")
        .when(age_days > 365, "older")
        .otherwise("undated")
    )
    account_cost = F.sum("cost").over(Window.partitionBy("account_id")).cast("double")
    cost = null_to_zero(col("cost").cast("double"))
    return (
        lots.groupBy("account_id", band.alias("age_band"))
        .agg(count("*").alias("lots"), F.sum(amount()).alias("cost"))
        .withColumns({"cost": cost, "cost_share": try_divide(cost, account_cost)})
    )


def restated_positions(
    buys: DataFrame, sells: DataFrame, closing_date: date
) -> DataFrame:
    """Return positions as of ``closing_date`` whose quantity or cost was changed by trades booked after it.

    Only positions with late-booked trades can differ, so only those are netted, once for the reported
    view and once for the restated view.
    """
    trades = (
        union_trades(buys, sells)
        .filter(to_calendar_date("trade_ts") <= date_literal(closing_date))
        .withColumn(
            "late", coalesce(col("booked_on") > date_literal(closing_date), lit(False))
        )
        .select(*PER_ACCOUNT_KEYS, *_LOT_COLUMNS, "side", "late")
    )
    late_positions = broadcast_if_small(
        trades.filter("late").select(*PER_ACCOUNT_KEYS).distinct()
    )
    affected_trades = lookup_join(trades, late_positions, PER_ACCOUNT_KEYS, "left_semi")
    views = ("reported", "restated")
    applicable_views = when(col("late"), lit(["restated"])).otherwise(lit(list(views)))
    view_trades = checkpoint(affected_trades).withColumn(
        "view", explode(applicable_views)
    )
    lots = open_lots(
        view_trades.filter("side = 'buy'"),
        view_trades.filter("side = 'sell'"),
        (*PER_ACCOUNT_KEYS, "view"),
    )

    agg_exprs = [
        F.sum(when(col("view") == view, value).otherwise(0)).alias(f"{view}_{name}")
        for name, value in {
            "quantity": col("quantity"),
            "cost": null_to_zero(amount()),
        }.items()
        for view in views
    ]
    return (
        lots.groupBy(*PER_ACCOUNT_KEYS)
        .agg(*agg_exprs)
        .filter(
            "reported_quantity != restated_quantity OR reported_cost != restated_cost"
        )
        .withColumns(
            {f"{view}_cost": col(f"{view}_cost").cast("double") for view in views}
        )
    )


def harvestable_losses(
    buys: DataFrame, sells: DataFrame, asset_prices: DataFrame, as_of: date
) -> DataFrame:
    """Find the ``shares_to_sell`` at ``last_price`` that maximise the realised ``loss`` per account and asset.

    Sales follow FIFO order, so the largest loss may require selling a lot at a gain to reach newer,
    higher-cost lots. ``bought_recently`` flags positions with an open lot bought in the last 30 days.
    """
    lots = checkpoint(
        mark_undated(
            open_lots(
                buys.select(*PER_ACCOUNT_KEYS, *_LOT_COLUMNS), sells, PER_ACCOUNT_KEYS
            )
        )
    )
    gain = col("quantity") * (
        col("last_price").try_cast(TRADE_DECIMAL) - null_to_zero("unit_price")
    )
    candidate_sales = OrderedGroups.fit(lots, PER_ACCOUNT_KEYS, _LOT_ORDER).through(
        lookup_join(lots, broadcast_if_small(asset_prices), "asset", "inner"),
        gain=total(gain),
        shares=total("quantity"),
    )
    max_loss_sale = F.min(struct("gain", "shares"))
    return (
        candidate_sales.groupBy(*PER_ACCOUNT_KEYS)
        .agg(
            max_loss_sale["shares"].cast(TOTAL_DECIMAL).alias("shares_to_sell"),
            (-max_loss_sale["gain"]).cast("double").alias("loss"),
            (
                count_if(
                    datediff(date_literal(as_of), to_calendar_date("trade_ts")) <= 30
                )
                > 0
            ).alias("bought_recently"),
        )
        .filter(col("loss") > 0)
    )
