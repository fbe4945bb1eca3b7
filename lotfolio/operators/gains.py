"""Realised gains using FIFO lot matching or the moving-average cost method."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    datediff,
    explode,
    least,
    lit,
    make_dt_interval,
    struct,
    try_divide,
    when,
    year,
)

from lotfolio.functions.dates import to_calendar_date
from lotfolio.functions.numbers import sum_amounts, null_to_zero
from lotfolio.operators.ordered import OrderedGroups, highest, lowest, product, total
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    TIMELINE_ORDER,
    union_trades,
    amount,
    filter_dated_trades,
    mark_undated,
    when_buy,
    when_sell,
    signed_quantity,
    filter_valid_trades,
)
from lotfolio.schemas import TOTAL_DECIMAL, TRADE_DECIMAL


def match_sales(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return one row per FIFO match, with the matched ``quantity`` and both trades as ``sale`` and ``lot`` structs.

    Each lot and each sale covers an interval of the position's cumulative quantity bought or sold. A match
    starts where either interval starts and stops where either ends, so a single sweep finds all overlaps
    without joining lots to sales.
    """
    timelines, trades = _build_timelines(buys, sells)
    return timelines.separately(trades, _match_fifo)


def _build_timelines(
    buys: DataFrame, sells: DataFrame
) -> tuple[OrderedGroups, DataFrame]:
    trades = mark_undated(filter_valid_trades(union_trades(buys, sells)))
    return OrderedGroups.fit(trades, PER_ACCOUNT_KEYS, TIMELINE_ORDER), trades


def _match_fifo(timelines: OrderedGroups, trades: DataFrame) -> DataFrame:
    interval_end = when_buy("bought").otherwise(col("sold"))
    trade_struct = struct(
        interval_end.alias("end"),
        "trade_id",
        "trade_ts",
        "quantity",
        "unit_price",
        "fee",
    )
    intervals = timelines.through(
        trades, bought=total(when_buy("quantity")), sold=total(when_sell("quantity"))
    ).select(
        *PER_ACCOUNT_KEYS,
        "side",
        (interval_end - col("quantity")).alias("start"),
        trade_struct.alias("trade"),
    )

    interval_groups, intervals = timelines.refit(intervals, ["start", "side"])
    matched_quantity = least("lot.end", "sale.end") - col("start")
    return (
        interval_groups.through(
            intervals, lot=highest(when_buy("trade")), sale=highest(when_sell("trade"))
        )
        .filter("lot.end > start AND sale.end > start")
        .select(
            *PER_ACCOUNT_KEYS,
            matched_quantity.cast(TRADE_DECIMAL).alias("quantity"),
            "sale",
            "lot",
        )
    )


def _match_gain() -> Column:
    return col("quantity") * (col("sale.unit_price") - col("lot.unit_price"))


def describe_sale_matches(matches: DataFrame) -> DataFrame:
    """Flatten the output of ``match_sales``, adding ``gain`` before fees and ``days_held``."""
    return matches.select(
        col("sale.trade_id").alias("sell_id"),
        col("lot.trade_id").alias("buy_id"),
        *PER_ACCOUNT_KEYS,
        "quantity",
        _match_gain().cast("double").alias("gain"),
        datediff(
            to_calendar_date("sale.trade_ts"), to_calendar_date("lot.trade_ts")
        ).alias("days_held"),
    )


def yearly_gains(matches: DataFrame) -> DataFrame:
    """Aggregate the proceeds, cost, prorated fees and gain of priced matches per account and ``sale_year``."""
    is_priced = col("sale.unit_price").isNotNull() & col("lot.unit_price").isNotNull()
    quantity = when(is_priced, col("quantity"))
    sale_fee_per_share, lot_fee_per_share = (
        null_to_zero(f"{trade}.fee").cast("double") / col(f"{trade}.quantity")
        for trade in ("sale", "lot")
    )
    return (
        matches.filter(col("sale.trade_ts").isNotNull())
        .groupBy("account_id", year("sale.trade_ts").alias("sale_year"))
        .agg(
            sum_amounts(quantity * col("sale.unit_price")).alias("proceeds"),
            sum_amounts(quantity * col("lot.unit_price")).alias("cost"),
            sum_amounts(quantity * (sale_fee_per_share + lot_fee_per_share)).alias(
                "fees"
            ),
            sum_amounts(_match_gain()).alias("gain"),
            count_if(~is_priced).alias("unpriced_pieces"),
        )
        .withColumn("gain", col("gain") - col("fees"))
    )


def repurchases_after_losses(
    buys: DataFrame, sells: DataFrame, days: int = 30
) -> DataFrame:
    """Find potential wash sales: sales at a ``loss`` after which the account repurchased the asset within ``days``.

    Purchases in a time range equal the running total at its end minus the running total at its start.
    Each sale therefore looks up the position's totals at both boundaries, which avoids a range join.
    """
    timelines, trades = _build_timelines(buys, sells)
    return timelines.separately(trades, partial(_aggregate_repurchases, days=days))


def _aggregate_repurchases(
    timelines: OrderedGroups, trades: DataFrame, days: int
) -> DataFrame:
    losses = (
        _match_fifo(timelines, trades)
        .filter(col("sale.trade_ts").isNotNull())
        .groupBy(*PER_ACCOUNT_KEYS, "sale.trade_id", "sale.trade_ts")
        .agg((-F.sum(_match_gain())).cast("double").alias("loss"))
        .filter(col("loss") > 0)
    )
    bounds_by_sign = create_map(
        lit(-1), "trade_ts", lit(1), col("trade_ts") + make_dt_interval(lit(days))
    )
    boundary_events = losses.select(
        *PER_ACCOUNT_KEYS,
        lit("sell").alias("side"),
        "trade_id",
        "loss",
        explode(bounds_by_sign).alias("sign", "trade_ts"),
    )
    purchases = (
        filter_dated_trades(trades)
        .filter("side = 'buy'")
        .select(*PER_ACCOUNT_KEYS, "side", "trade_id", "trade_ts", "quantity")
    )
    events = purchases.unionByName(boundary_events, allowMissingColumns=True)

    timelines, events = timelines.refit(events, ["trade_ts", "side", "trade_id"])
    return (
        timelines.through(
            events, purchases=total(when_buy(lit(1))), purchased=total("quantity")
        )
        .filter(col("side") == "sell")
        .groupBy(col("trade_id").alias("sell_id"), *PER_ACCOUNT_KEYS, "loss")
        .agg(
            F.sum(col("sign") * col("purchases")).alias("repurchases"),
            F.sum(col("sign") * col("purchased"))
            .cast(TOTAL_DECIMAL)
            .alias("repurchased_quantity"),
        )
        .filter(col("repurchases") > 0)
    )


def average_cost_positions(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Compute each position's final quantity, ``avg_cost`` and ``realised_gain`` using the moving-average method.

    The method is defined iteratively over the trades, but can be expressed as running aggregates:

    * Sales are capped at the quantity held, so that quantity is the running balance plus the
      largest shortfall so far.
    * A sale reduces cost and quantity by the same fraction, so a purchase's remaining cost is
      its amount times the product of the fractions retained after each later sale.
    * The realised gain is the proceeds minus the cost basis of the shares sold.
    """
    trades = filter_dated_trades(union_trades(buys, sells)).withColumn(
        "unit_price", null_to_zero("unit_price")
    )
    timelines = OrderedGroups.fit(
        trades, PER_ACCOUNT_KEYS, ["trade_ts", "side", "trade_id"]
    )
    trades = timelines.before(trades, balance=total(signed_quantity()))
    trades = timelines.through(trades, shortfall=lowest(null_to_zero("balance")))

    held_quantity = null_to_zero("balance") - col("shortfall")
    sold_quantity = when_sell(least("quantity", held_quantity).cast(TRADE_DECIMAL))
    retained_fraction = try_divide(
        (held_quantity - sold_quantity).cast("double"), held_quantity.cast("double")
    )
    trades = timelines.after(
        trades.withColumn("removed", sold_quantity),
        left_by_later_sales=product(retained_fraction),
    )

    cost = when_buy(amount()).cast("double")
    unsold_fraction = coalesce("left_by_later_sales", lit(1.0))
    quantity = F.sum(when_buy("quantity")) - null_to_zero(F.sum("removed"))
    proceeds = sum_amounts(col("removed") * col("unit_price"))
    return (
        trades.groupBy(*PER_ACCOUNT_KEYS)
        .agg(
            quantity.cast(TOTAL_DECIMAL).alias("total_quantity"),
            try_divide(F.sum(cost * unsold_fraction), quantity.cast("double")).alias(
                "avg_cost"
            ),
            (proceeds - sum_amounts(cost * (1 - unsold_fraction))).alias(
                "realised_gain"
            ),
        )
        .filter(col("total_quantity").isNotNull())
    )
