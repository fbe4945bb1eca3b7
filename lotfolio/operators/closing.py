"""Period close: flag settled trades for archiving and compute the balances to carry forward."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from lotfolio.functions.dates import date_literal, to_calendar_date
from lotfolio.functions.numbers import sum_amounts, null_to_zero
from lotfolio.operators.ordered import OrderedGroups, add_row_number, total
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades, amount
from lotfolio.schemas import LEDGER_SCHEMA, TOTAL_DECIMAL, conform_to_schema

_MAX_TRADE_QUANTITY = Decimal("999999999999.999999")


def mark_settled(
    buys: DataFrame, sells: DataFrame, closing_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return both ledgers with an ``archived`` flag marking the trades settled by the period close.

    Only trades with a non-null asset dated on or before ``closing_date`` are eligible. Of those, the flag is
    set on sales, purchases without a positive quantity, and lots fully consumed both by the eligible sales
    and by the net total of all sales. The second check keeps lots reopened by a later negative sale.
    Among the purchases, only eligible lots are shuffled.
    """
    is_eligible = _null_to_false(
        col("asset").isNotNull()
        & (to_calendar_date("trade_ts") <= date_literal(closing_date))
    )
    is_eligible_lot = is_eligible & _null_to_false(col("quantity") > 0)
    sold_totals = (
        null_to_zero(F.sum(quantity))
        for quantity in (when(is_eligible, col("quantity")), "quantity")
    )
    settled = (
        sells.groupBy(*PER_ACCOUNT_KEYS)
        .agg((-least(*sold_totals)).alias("quantity"))
        .filter("quantity < 0")
    )

    # Add the settled total to each position's FIFO queue as one negative row. Its null sort keys put it first.
    lots = buys.filter(is_eligible_lot)
    fifo_queue = lots.unionByName(settled, allowMissingColumns=True)
    netted = OrderedGroups.fit(
        lots, PER_ACCOUNT_KEYS, ["trade_ts", "trade_id"]
    ).through(fifo_queue, _unsold=total("quantity"))
    lots = netted.filter("quantity > 0").select(
        *buys.columns, (col("_unsold") <= 0).alias("archived")
    )
    return lots.union(
        buys.filter(~is_eligible_lot).withColumn("archived", is_eligible)
    ), sells.withColumn("archived", is_eligible)


def closing_balances(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return trade counts, ``archived_cost`` and ``carried_quantity`` for each position with an archived trade.

    ``carried_quantity`` is the archived sale quantity not covered by archived lots.
    """
    is_archived = col("archived")
    is_buy = col("side") == "buy"
    quantity = col("quantity")
    is_archived_lot = is_archived & is_buy & (quantity > 0)
    carried_quantity = when(is_archived & ~is_buy, quantity).when(
        is_archived_lot, -quantity
    )
    return (
        union_trades(buys, sells)
        .groupBy(*PER_ACCOUNT_KEYS)
        .agg(
            count_if(is_archived & is_buy).alias("archived_buys"),
            count_if(is_archived & ~is_buy).alias("archived_sells"),
            count_if(~is_archived & is_buy).alias("live_buys"),
            null_to_zero(F.sum(carried_quantity))
            .cast(TOTAL_DECIMAL)
            .alias("carried_quantity"),
            sum_amounts(when(is_archived_lot, amount())).alias("archived_cost"),
        )
        .filter("archived_buys + archived_sells > 0")
    )


def carried_sales(
    balances: DataFrame, closing_date: date, last_trade_id: int
) -> DataFrame:
    """Create a sale on ``closing_date`` for each non-zero carried quantity, with IDs following ``last_trade_id``.

    A quantity that would overflow the ledger's decimal type is split across multiple sales.
    """
    abs_quantity = F.abs("carried_quantity")
    part_index = col("part")
    part_indices = sequence(lit(0), (abs_quantity / _MAX_TRADE_QUANTITY).cast("int"))
    sales = balances.withColumn("side", lit("sell")).withColumn(
        "part", explode(part_indices)
    )
    sales = sales.withColumn(
        "share",
        least(
            abs_quantity - part_index * _MAX_TRADE_QUANTITY, lit(_MAX_TRADE_QUANTITY)
        ),
    ).filter("share > 0")
    ledger_cols = {
        "trade_id": col("number") + last_trade_id,
        "trade_ts": date_literal(closing_date),
        "quantity": when(col("carried_quantity") < 0, -col("share")).otherwise(
            col("share")
        ),
        "unit_price": lit(None),
        "fee": lit(0),
        "booked_on": date_literal(closing_date),
        "note": lit(f"Carried forward from {closing_date}"),
    }
    return conform_to_schema(
        add_row_number(
            sales, ["side"], [*PER_ACCOUNT_KEYS, "part"], "number"
        ).withColumns(ledger_cols),
        LEDGER_SCHEMA,
        "sales",
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
