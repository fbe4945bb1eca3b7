"""Historical holdings and valuations.

Trades are pre-aggregated by day or month, so each position's window partition is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from lotfolio.functions.dates import (
    Period,
    date_literal,
    to_calendar_date,
    date_sequence,
    is_weekday,
    truncate_to_month,
    month_sequence,
)
from lotfolio.functions.numbers import is_positive, sum_amounts, null_to_zero
from lotfolio.operators.ordered import OrderedGroups, highest, total
from lotfolio.operators.quotes import MAX_PRICE_AGE, delivered_closes
from lotfolio.operators.relational import broadcast_if_small, latest_per_key
from lotfolio.operators.tickers import map_to_assets, listed_assets
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    POOLED_KEYS,
    union_trades,
    amount,
    filter_dated_trades,
    when_buy,
    when_sell,
    signed_quantity,
)
from lotfolio.operators.valuation import POSITION_SCHEMA, add_profit, total_aggregates
from lotfolio.schemas import TOTAL_DECIMAL, TRADE_DECIMAL


def holding_periods(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return the contiguous date ranges in which each position's end-of-day balance was positive."""
    position_window = Window.partitionBy(*PER_ACCOUNT_KEYS).orderBy("trade_date")
    is_held = col("balance") > 0
    was_held = col("balance") > col("change")
    return (
        filter_dated_trades(union_trades(buys, sells))
        .groupBy(*PER_ACCOUNT_KEYS, "trade_date")
        .agg(F.sum(signed_quantity()).alias("change"))
        .withColumn("balance", F.sum("change").over(position_window))
        .filter(is_held | was_held)
        .withColumn(
            "opened_on", F.max(when(~was_held, col("trade_date"))).over(position_window)
        )
        .groupBy(*PER_ACCOUNT_KEYS, "opened_on")
        .agg(
            F.max(when(~is_held, col("trade_date"))).alias("closed_on"),
            F.max("balance").cast(TOTAL_DECIMAL).alias("peak_quantity"),
        )
    )


def monthly_statements(
    buys: DataFrame,
    sells: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
    last_month_end: date,
) -> DataFrame:
    """Return amounts bought and sold and the closing value per account and ``month_end`` since its first trade.

    Holdings are valued at their latest close, regardless of its age, and counted as ``unpriced`` if there is none.
    """
    end_date = date_literal(last_month_end)
    trades = filter_dated_trades(union_trades(buys, sells)).filter(
        col("trade_date") <= end_date
    )
    monthly_totals = trades.groupBy(
        *PER_ACCOUNT_KEYS, truncate_to_month("trade_ts").alias("month")
    ).agg(
        F.sum(signed_quantity()).alias("change"),
        sum_amounts(when_buy(amount())).alias("bought"),
        sum_amounts(when_sell(amount())).alias("sold"),
    )
    monthly_totals, partition_cols = OrderedGroups.fit(
        trades, ["account_id"], ["asset"]
    ).gather(monthly_totals)
    position_window = Window.partitionBy(*partition_cols, "asset").orderBy("month")
    positions = monthly_totals.withColumn(
        "balance", F.sum("change").over(position_window).cast("double")
    )
    is_trade_month = col("month") == col("statement_month")
    is_held = col("balance") > 0
    return (
        _forward_fill_months(positions, position_window, end_date)
        .join(
            broadcast_if_small(_month_end_closes(tickers, quotes, end_date)),
            ["asset", "statement_month"],
            "left",
        )
        .groupBy("account_id", last_day("statement_month").alias("month_end"))
        .agg(
            sum_amounts(when(is_trade_month, col("bought"))).alias("bought"),
            sum_amounts(when(is_trade_month, col("sold"))).alias("sold"),
            sum_amounts(when(is_held, col("balance") * col("close_price"))).alias(
                "closing_value"
            ),
            count_if(is_held & col("close_price").isNull()).alias("unpriced"),
        )
    )


def _month_end_closes(
    tickers: DataFrame, quotes: DataFrame, end_date: Column
) -> DataFrame:
    valid_quotes = quotes.filter(
        is_positive("close_price") & (col("quote_date") <= end_date)
    )
    quotes_with_month = valid_quotes.withColumn(
        "month", truncate_to_month("quote_date")
    )
    closes = latest_per_key(
        quotes_with_month, ["ticker", "month"], ["quote_date", "seq"]
    )
    return (
        _forward_fill_months(
            closes, Window.partitionBy("ticker").orderBy("month"), end_date
        )
        .join(listed_assets(tickers), "ticker")
        .select("asset", "statement_month", "close_price")
    )


def _forward_fill_months(
    df: DataFrame, window: WindowSpec, end_date: Column
) -> DataFrame:
    """Forward-fill each row to every ``statement_month`` before the next row, or through ``end_date`` for the last."""
    end_month = coalesce(
        add_months(lead("month").over(window), -1), trunc(end_date, "month")
    )
    return df.withColumn("until", end_month).withColumn(
        "statement_month", explode(month_sequence(col("month"), col("until")))
    )


def position_history(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return a snapshot of each pooled position after every ``trade_date``, valid until ``next_trade_date``.

    Closed positions are excluded. To avoid netting the ledger again for each day, a holding is computed
    as cumulative purchases minus the first ``sold`` shares in FIFO order. The cost and fees of those
    shares come from running totals over the asset's lots.
    """
    lots = filter_dated_trades(buys).withColumn(
        "unit_price", null_to_zero("unit_price")
    )
    sales = sells.dropna(subset=["asset", "trade_ts"]).withColumn(
        "trade_date", to_calendar_date("trade_ts")
    )
    asset_window = Window.partitionBy("asset").orderBy("trade_date")
    measures = {
        "bought": when_buy("quantity"),
        "paid": when_buy(amount()),
        "fees": when_buy(null_to_zero("fee")),
        "sold": when_sell("quantity"),
    }
    snapshots = (
        union_trades(lots, sales)
        .groupBy("asset", "trade_date")
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .withColumns({name: F.sum(name).over(asset_window) for name in measures})
        .withColumns(
            {
                "sold": greatest("sold", lit(0)),
                "next_trade_date": lead("trade_date").over(asset_window),
            }
        )
        .filter("bought > sold")
    )
    quantity = col("bought") - col("sold")
    lot_sold_quantity = (col("sold") - col("oldest.shares_before")).cast(TRADE_DECIMAL)
    cost = (
        col("paid")
        - col("oldest.paid_before")
        - lot_sold_quantity * col("oldest.unit_price")
    )
    return _with_oldest_open_lot(snapshots, lots).select(
        "asset",
        "trade_date",
        "next_trade_date",
        quantity.cast(TOTAL_DECIMAL).alias("total_quantity"),
        (col("fees") - col("oldest.fees_before"))
        .cast(TOTAL_DECIMAL)
        .alias("total_fee"),
        (cost.cast("double") / quantity.cast("double")).alias("avg_price"),
    )


def _with_oldest_open_lot(snapshots: DataFrame, lots: DataFrame) -> DataFrame:
    """Add ``oldest``: the first lot still open after ``sold`` shares, with the totals of all preceding lots."""
    running_totals = {
        "shares_before": total("quantity"),
        "paid_before": total(amount()),
        "fees_before": total("fee"),
    }
    is_lot = col("trade_date").isNull()
    lot_struct = when(
        is_lot,
        struct(
            *(null_to_zero(name).alias(name) for name in running_totals), "unit_price"
        ),
    )

    def find_oldest_lot(lot_groups: OrderedGroups, df: DataFrame) -> DataFrame:
        share_offset = coalesce("sold", null_to_zero("shares_before"))
        offsets = lot_groups.before(df, **running_totals).select(
            *snapshots.columns, share_offset.alias("share"), lot_struct.alias("lot")
        )
        # Lots have a null trade_date, so they sort before snapshots at the same share offset.
        offset_groups, offsets = lot_groups.refit(offsets, ["share", "trade_date"])
        return (
            offset_groups.through(offsets, oldest=highest("lot"))
            .filter(~is_lot)
            .select(*snapshots.columns, "oldest")
        )

    lots = lots.select("asset", "trade_ts", "trade_id", "quantity", "unit_price", "fee")
    lot_groups = OrderedGroups.fit(lots, POOLED_KEYS, ["trade_ts", "trade_id"])
    return lot_groups.separately(
        lots.unionByName(snapshots, allowMissingColumns=True), find_oldest_lot
    )


def daily_totals(
    positions: DataFrame, tickers: DataFrame, quotes: DataFrame, period: Period
) -> DataFrame:
    """Compute portfolio totals for each weekday (``as_of``) in ``period`` from the output of ``position_history``.

    Only the days on which an asset's position or price changes are shuffled. The days in between are
    forward-filled and partially aggregated within the same task.
    """
    start_date = date_literal(period.first)
    end_date = date_literal(period.last)
    closes = delivered_closes(
        quotes.filter(period.extended_back(MAX_PRICE_AGE).holds())
    )
    position_struct = struct(
        "next_trade_date",
        *(col(name).cast("double").alias(name) for name in POSITION_SCHEMA)
    )
    position_changes = positions.select(
        "asset", col("trade_date").alias("since"), position_struct.alias("held")
    )
    price_changes = map_to_assets(closes, tickers).selectExpr(
        "asset", "quote_date AS since", "(quote_date, close_price) AS quoted"
    )
    asset_window = Window.partitionBy("asset").orderBy("since")
    running_window = asset_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled_cols = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("held", "quoted")
    }
    valid_to = least(
        date_sub(least("next_change", "held.next_trade_date"), 1), end_date
    )
    last_price = when(
        datediff("day", "quoted.quote_date") <= MAX_PRICE_AGE, col("quoted.close_price")
    )
    daily_positions = (
        position_changes.unionByName(price_changes, allowMissingColumns=True)
        .withColumns(
            {**forward_filled_cols, "next_change": lead("since").over(asset_window)}
        )
        .filter(col("held").isNotNull())
        .withColumn(
            "day", explode(date_sequence(greatest("since", start_date), valid_to))
        )
        .filter(is_weekday("day"))
        .select("day", "held.*", last_price.alias("last_price"))
    )
    totals = (
        add_profit(daily_positions)
        .groupBy("day")
        .agg(
            count("*").alias("positions"),
            count_if(col("last_price").isNull()).alias("unpriced"),
            *total_aggregates()
        )
    )
    date_spine = positions.sparkSession.range(period.days).select(
        date_add(start_date, col("id").cast("int")).alias("day")
    )
    weekday_totals = date_spine.filter(is_weekday("day")).join(totals, "day", "left")
    return weekday_totals.select(
        col("day").alias("as_of"),
        *(null_to_zero(name).alias(name) for name in totals.columns[1:])
    )
