"""Trading activity by asset and period, aggregated exactly or estimated from mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    year,
)

from lotfolio.functions.dates import truncate_to_month
from lotfolio.functions.numbers import sum_amounts, null_to_zero
from lotfolio.operators.trades import (
    union_trades,
    amount,
    filter_dated_trades,
    when_buy,
    when_sell,
    filter_valid_trades,
)
from lotfolio.schemas import TOTAL_DECIMAL, Schema

DAILY_TURNOVER_SCHEMA: Schema = {
    "asset": "string",
    "trade_date": "date",
    "trades": "bigint",
    "bought_quantity": TOTAL_DECIMAL,
    "sold_quantity": TOTAL_DECIMAL,
    "turnover": "double",
    "fees": "double",
}
ACCOUNT_SKETCHES_SCHEMA: Schema = {
    "asset": "string",
    "trade_month": "date",
    "trades": "bigint",
    "accounts": "binary",
}

_SKETCH_BITS = 14  # Gives a standard error of 0.8%.
_QUANTILE_ACCURACY = 2000  # Gives a rank error of at most 0.05%.
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_turnover(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Aggregate trade counts, quantities, turnover and fees per asset and day. Supports streaming DataFrames."""
    return (
        filter_dated_trades(union_trades(buys, sells))
        .groupBy("asset", "trade_date")
        .agg(
            count("*").alias("trades"),
            null_to_zero(F.sum(when_buy("quantity"))).alias("bought_quantity"),
            null_to_zero(F.sum(when_sell("quantity"))).alias("sold_quantity"),
            sum_amounts(amount()).alias("turnover"),
            sum_amounts("fee").alias("fees"),
        )
    )


def activity_rollup(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Aggregate trade counts, turnover, fees and distinct accounts over a cube of asset and month."""
    grain = lit(["asset_month", "asset", "month", "total"])[grouping_id().cast("int")]
    measures = {
        "trades": count("*"),
        "bought": sum_amounts("paid"),
        "sold": sum_amounts("received"),
        "fees": sum_amounts("fee"),
        "accounts": count_distinct("account_id"),
    }
    return (
        filter_dated_trades(union_trades(buys, sells))
        .withColumns(
            {
                "trade_month": truncate_to_month("trade_ts"),
                "paid": when_buy(amount()),
                "received": when_sell(amount()),
            }
        )
        .cube("asset", "trade_month")
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in measures.items())
        )
        .select("grain", "asset", "trade_month", *measures)
    )


def monthly_account_sketches(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of account IDs per asset and month."""
    return (
        filter_dated_trades(union_trades(buys, sells))
        .groupBy("asset", truncate_to_month("trade_ts").alias("trade_month"))
        .agg(
            count("*").alias("trades"),
            hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate each asset's monthly and trailing 12-month distinct account counts from monthly sketches."""
    month_index = year("trade_month") * 12 + month("trade_month")
    trailing_year_window = (
        Window.partitionBy("asset").orderBy(month_index).rangeBetween(-11, 0)
    )
    return sketches.select(
        "asset",
        "trade_month",
        "trades",
        hll_sketch_estimate("accounts").alias("month_accounts"),
        hll_sketch_estimate(hll_union_agg("accounts").over(trailing_year_window)).alias(
            "year_accounts"
        ),
    )


def purchase_size_quantiles(buys: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 amounts of positively priced purchases per asset."""
    quantiles = percentile_approx(
        amount().cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid_trades(buys)
        .filter(col("unit_price") > 0)
        .groupBy("asset")
        .agg(
            count("*").alias("purchases"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def most_traded_assets(
    buys: DataFrame, sells: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the assets that account for at least ``1 / inverse_support`` of a year's trades.

    Counts are exact. Each task shuffles one partial count per asset and year, which is no more than a
    frequent-items sketch of the required precision would hold. Unlike sketches, the counts merge in parallel.
    """
    asset_counts = (
        filter_dated_trades(union_trades(buys, sells))
        .groupBy(year("trade_ts").alias("trade_year"), "asset")
        .agg(count("*").alias("estimated_trades"))
    )
    yearly_totals = asset_counts.groupBy("trade_year").agg(
        F.sum("estimated_trades").alias("year_trades")
    )
    is_frequent = col("estimated_trades") * inverse_support >= col("year_trades")
    return asset_counts.join(broadcast(yearly_totals), "trade_year").filter(
        is_frequent
    )  # Safe to broadcast: one row per year.
