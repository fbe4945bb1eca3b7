"""Time-weighted and money-weighted rates of return per account."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    count,
    datediff,
    lag,
    product,
    sort_array,
    struct,
    year,
)

from lotfolio.functions.dates import date_literal
from lotfolio.functions.matrices import flatten_to_numpy, list_lengths
from lotfolio.functions.numbers import sum_amounts, null_to_zero
from lotfolio.operators.trades import union_trades, filter_dated_trades, signed_quantity

LOWEST_RATE, HIGHEST_RATE = -0.99, 100.0
_BISECTION_ITERATIONS = 40


def time_weighted_returns(statements: DataFrame) -> DataFrame:
    """Compound monthly statement returns, adjusted for cash flows, per account and year.

    A month is included only if it has positive invested capital and no unpriced assets at its start or end.
    """
    account_window = Window.partitionBy("account_id").orderBy("month_end")
    invested_capital = lag("closing_value", default=0.0).over(account_window) + col(
        "bought"
    )
    unpriced_count = lag("unpriced", default=0).over(account_window) + col("unpriced")
    growth = (col("closing_value") + col("sold")) / col("at_work")
    return (
        statements.withColumns(
            {"at_work": invested_capital, "unpriced": unpriced_count}
        )
        .filter("at_work > 0 AND unpriced = 0")
        .groupBy("account_id", year("month_end").alias("return_year"))
        .agg(
            count("*").cast("int").alias("months_counted"),
            (100 * (product(growth) - 1)).alias("return_pct"),
        )
    )


def money_weighted_returns(
    buys: DataFrame, sells: DataFrame, account_values: DataFrame, as_of: date
) -> DataFrame:
    """Compute each account's ``net_flow``, ``final_value`` and internal rate of return (``annual_rate``).

    ``account_values`` provides each account's ``current_value``. The rate is null unless the compounded
    balance changes sign between ``LOWEST_RATE`` and ``HIGHEST_RATE``. Cash flows are netted per day
    first, so each account's collected list has at most one entry per day regardless of trade volume.
    """
    cash_flow = -signed_quantity() * null_to_zero("unit_price") - null_to_zero("fee")
    return (
        filter_dated_trades(union_trades(buys, sells))
        .withColumn("age", datediff(date_literal(as_of), "trade_date"))
        .filter(col("age") >= 0)
        .groupBy("account_id", "age")
        .agg(sum_amounts(cash_flow).alias("flow"))
        .groupBy("account_id")
        .agg(
            F.sum("flow").alias("net_flow"),
            sort_array(collect_list(struct("age", "flow"))).alias("flows"),
        )
        .join(account_values, "account_id", "left")
        .withColumn("final_value", null_to_zero("current_value"))
        .select(
            "account_id",
            "net_flow",
            "final_value",
            _internal_rate_of_return(
                array_append("flows.age", 0),
                array_append("flows.flow", col("final_value")),
            ).alias("annual_rate"),
        )
    )


def _internal_rate_of_return(ages: Column, amounts: Column) -> Column:
    @arrow_udf("double")
    def compute_irr(age_lists: pa.Array, amount_lists: pa.Array) -> pa.Array:
        rates = _bisect(
            flatten_to_numpy(age_lists) / 365,
            flatten_to_numpy(amount_lists),
            list_lengths(age_lists),
        )
        return pa.array(rates, mask=np.isnan(rates))

    return compute_irr(ages, amounts)


def _bisect(years: np.ndarray, amounts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Solve for the IRR of each account in a batch using vectorised bisection on the log growth rate."""
    offsets = np.cumsum(lengths) - lengths

    def compute_balance_sign(log_growth: np.ndarray) -> np.ndarray:
        # Only the sign matters, so normalise each account by its largest growth factor to avoid overflow.
        exponents = np.where(
            amounts == 0, -1e300, np.repeat(log_growth, lengths) * years
        )
        exponents -= np.repeat(np.maximum.reduceat(exponents, offsets), lengths)
        return np.sign(np.add.reduceat(amounts * np.exp(exponents), offsets))

    low, high = (
        np.full(len(lengths), np.log1p(rate)) for rate in (LOWEST_RATE, HIGHEST_RATE)
    )
    low_sign = compute_balance_sign(low)
    has_root = low_sign * compute_balance_sign(high) < 0
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (low + high) / 2
        below_root = compute_balance_sign(midpoint) == low_sign
        low = np.where(below_root, midpoint, low)
        high = np.where(below_root, high, midpoint)
    return np.where(has_root, np.expm1(high), np.nan)
