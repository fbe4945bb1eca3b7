"""Deduplicate raw quotes, which include revisions and resent rows, to one value per symbol and day.

Valuations use any delivered close, including zero and negative values. Statistics use only
positive, finite closes. In both cases the row with the highest ``seq`` per day is kept. After that a
symbol has at most one row per day, so per-symbol window partitions are bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    least,
    max_by,
)

from lotfolio.functions.dates import Period, date_literal, date_sequence
from lotfolio.functions.numbers import clip, is_positive, is_present
from lotfolio.functions.text import strip_to_null
from lotfolio.operators.relational import latest_per_key, lookup_join

MAX_PRICE_AGE = 6
"""Maximum age of a usable close in days, chosen so that the lookback always covers five weekdays."""

RETURN_LIMIT = 0.2
"""Risk statistics clip daily returns to this magnitude, so that one bad tick cannot dominate them."""

SYMBOL_DAY_KEYS = ("ticker", "quote_date")


def price_window(as_of: date, max_age: int = MAX_PRICE_AGE) -> Period:
    """Return the lookback period whose closes can be used to price a position on ``as_of``."""
    return Period.days_to(as_of, max_age + 1)


def date_ordered_window(symbol_col: str = "ticker") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``quote_date``."""
    return Window.partitionBy(symbol_col).orderBy("quote_date")


def _get_latest_revisions(
    quotes: DataFrame, symbol_col: str, value_col: str
) -> DataFrame:
    return quotes.groupBy(symbol_col, "quote_date").agg(
        max_by(value_col, "seq").alias(value_col)
    )


def delivered_closes(
    quotes: DataFrame, symbol_col: str = "ticker", value_col: str = "close_price"
) -> DataFrame:
    """Return the latest non-null, non-NaN value per symbol and day. Supports streaming input."""
    return _get_latest_revisions(
        quotes.filter(is_present(value_col)), symbol_col, value_col
    )


def positive_closes(
    quotes: DataFrame, symbol_col: str = "ticker", value_col: str = "close_price"
) -> DataFrame:
    """Return the latest positive, finite value per symbol and day. Supports streaming input."""
    return _get_latest_revisions(
        quotes.filter(is_positive(value_col)), symbol_col, value_col
    )


def get_latest_quotes(
    quotes: DataFrame, columns: Sequence[str], symbol_col: str = "ticker"
) -> DataFrame:
    """Select ``columns`` from each symbol's latest row by date, breaking ties by highest ``seq``."""
    return latest_per_key(quotes, [symbol_col], ["quote_date", "seq"]).select(
        symbol_col, *columns
    )


def filter_quotes(quotes: DataFrame, tickers: DataFrame, period: Period) -> DataFrame:
    """Return the quotes in ``period`` for the given distinct ``tickers``."""
    return lookup_join(
        quotes.filter(period.holds()), tickers, "ticker", "left_semi"
    ).select(quotes.columns)


def latest_prices(quotes: DataFrame, period: Period | None = None) -> DataFrame:
    """Return each ticker's ``last_price`` and ``price_date``, within ``period`` if given. Supports streaming input."""
    priced_quotes = quotes.filter(is_present("close_price"))
    if period:
        priced_quotes = priced_quotes.filter(period.holds())
    return get_latest_quotes(priced_quotes, ["close_price", "quote_date"]).toDF(
        "ticker", "last_price", "price_date"
    )


def attach_prices(
    df: DataFrame, prices: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Left join ``last_price`` and any ``extra_columns`` on the stripped ticker. Unmatched rows get nulls."""
    price_lookup = prices.select(
        col("ticker").alias("symbol"), "last_price", *extra_columns
    )
    return lookup_join(
        df.withColumn("symbol", strip_to_null("ticker")), price_lookup, "symbol"
    ).drop("symbol")


def forward_fill_closes(
    closes: DataFrame, symbol_col: str = "ticker", max_age: int = MAX_PRICE_AGE
) -> DataFrame:
    """Forward-fill each close to one row per ``day`` until the symbol's next close, for up to ``max_age`` days.

    This turns an as-of join into an equi-join on symbol and day. The result has a sort-merge join
    hint because Spark underestimates its size after the explode and might broadcast it.
    """
    day_before_next = date_sub(
        lead("quote_date").over(date_ordered_window(symbol_col)), 1
    )
    return (
        closes.withColumn(
            "until", least(day_before_next, date_add("quote_date", max_age))
        )
        .select(
            *closes.columns,
            explode(date_sequence(col("quote_date"), col("until"))).alias("day")
        )
        .hint("merge")
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the ticker's previous close, regardless of its age; null for the first close."""
    previous_close = lag("close_price").over(date_ordered_window())
    return closes.withColumn("daily_return", col("close_price") / previous_close - 1)


def clipped_returns(quotes: DataFrame, period: Period) -> DataFrame:
    """Compute ``daily_return`` per ticker and day in ``period``, clipped to +/- ``RETURN_LIMIT``.

    Only each ticker's last close before the period is needed, so the rest of the earlier history is not shuffled.
    """
    history = quotes.filter(
        is_positive("close_price") & (col("quote_date") < date_literal(period.first))
    )
    closes = positive_closes(quotes.filter(period.holds())).union(
        get_latest_quotes(history, ["quote_date", "close_price"])
    )
    clipped_return = clip("daily_return", RETURN_LIMIT).alias("daily_return")
    return (
        with_returns(closes)
        .dropna(subset="daily_return")
        .select(*SYMBOL_DAY_KEYS, clipped_return)
    )


def latest_quote_days(quotes: DataFrame, end_date: date, num_days: int) -> list[date]:
    """Return the last ``num_days`` distinct quote dates on or before ``end_date``, in ascending order."""
    days = (
        quotes.select("quote_date")
        .filter(col("quote_date") <= date_literal(end_date))
        .distinct()
    )
    return sorted(
        row.quote_date for row in days.orderBy(desc("quote_date")).take(num_days)
    )
