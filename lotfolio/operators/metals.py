"""Convert metal futures closing prices to EUR per troy ounce."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    try_divide,
    when,
)

from lotfolio.functions.dates import Period, date_literal
from lotfolio.functions.numbers import is_finite, is_present, null_to_zero
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS, delivered_closes

EUR_USD = "EURUSD=X"
PANEL_METALS = ("gold", "silver", "copper")
PANEL_SUFFIX = "_eur_oz"
HISTORY_YEARS = 3
PRICE_KEYS = ("quote_date", "metal")


def refresh_period(as_of: date) -> Period:
    """Return the date range covered by a refresh on ``as_of``."""
    return Period.years_to(as_of, HISTORY_YEARS)


def filter_instruments(instruments: DataFrame, metals: Sequence[str]) -> DataFrame:
    """Filter instruments to ``metals``. There is at most one row per metal, so the result is broadcast."""
    return broadcast(instruments.filter(col("metal").isin(*metals)))


def dollar_rates(fx_rates: DataFrame, period: Period) -> DataFrame:
    """Return the ``rate`` in USD per EUR for each day in ``period`` that has one."""
    quotes = fx_rates.filter((col("pair") == EUR_USD) & period.holds())
    return delivered_closes(quotes, "pair", "rate").drop("pair")


def dollar_closes(
    instruments: DataFrame, metal_quotes: DataFrame, period: Period
) -> DataFrame:
    """Return the latest available ``close_price`` per instrument and quote date, or null if there is none."""
    seq_if_present = when(is_present("close_price"), col("seq"))
    grouped_quotes = metal_quotes.filter(period.holds()).groupBy(*SYMBOL_DAY_KEYS)
    return (
        grouped_quotes.agg(max_by("close_price", seq_if_present).alias("close_price"))
        .join(instruments, "ticker")
        .select(*instruments.columns, "quote_date", "close_price")
    )


def euro_ounce_price() -> Column:
    """Convert a USD close per quoted unit to EUR per troy ounce; null if the rate or the divisor is 0."""
    return try_divide(try_divide("close_price", "rate"), col("unit_divisor"))


def convert_to_euros(
    closes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    """Add the same-day ``rate`` and the EUR ``price`` to instrument closes. Rates are not forward-filled."""
    rates = broadcast(
        dollar_rates(fx_rates, period)
    )  # Safe to broadcast: at most one row per day of the period.
    return closes.join(rates, "quote_date", "left").withColumn(
        "price", euro_ounce_price()
    )


def euro_prices(
    instruments: DataFrame, metal_quotes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    """Return the EUR ``price`` per instrument and quote date in ``period``; null if the close or rate is missing."""
    return convert_to_euros(
        dollar_closes(instruments, metal_quotes, period), fx_rates, period
    )


def instruments_without_quotes(
    instruments: DataFrame, metal_quotes: DataFrame, period: Period
) -> DataFrame:
    """Return the ``metal`` and ``ticker`` of instruments with no quote rows in ``period``."""
    quoted_tickers = metal_quotes.filter(period.holds()).select("ticker").distinct()
    return instruments.join(quoted_tickers, "ticker", "left_anti").select(
        "metal", "ticker"
    )


def price_panel(
    instruments: DataFrame,
    metal_quotes: DataFrame,
    fx_rates: DataFrame,
    period: Period,
    metals: Sequence[str] = PANEL_METALS,
) -> DataFrame:
    """Return one row per quote date, sorted by date, with a ``<metal>_eur_oz`` column for each of ``metals``."""
    selected_instruments = filter_instruments(instruments, metals)
    quotes = metal_quotes.join(selected_instruments, "ticker", "left_semi")
    return to_panel(euro_prices(selected_instruments, quotes, fx_rates, period), metals)


def to_panel(prices: DataFrame, metals: Sequence[str] = PANEL_METALS) -> DataFrame:
    """Pivot ``euro_prices`` output for ``metals`` into the wide format of ``price_panel``."""
    return (
        prices.filter(col("metal").isin(*metals))
        .groupBy("quote_date")
        .agg(
            *(
                F.max(when(col("metal") == metal, col("price"))).alias(
                    metal + PANEL_SUFFIX
                )
                for metal in metals
            )
        )
        .orderBy("quote_date")
    )


def panel_head_tail(panel: DataFrame, days: int = 5) -> DataFrame:
    """Return the panel's first and last ``days`` rows, labelled ``head`` and ``tail`` in ``section``."""
    head, tail = (
        panel.orderBy(direction("quote_date"))
        .limit(days)
        .select(lit(section).alias("section"), "*")
        for section, direction in (("head", asc), ("tail", desc))
    )
    return head.union(tail)


def unpivot_panel(panel: DataFrame) -> DataFrame:
    """Unpivot a panel with any number of price columns into rows of ``quote_date``, ``metal`` and ``price``."""
    price_columns = [name for name in panel.columns if name != "quote_date"]
    metals = lit([name.removesuffix(PANEL_SUFFIX) for name in price_columns]).cast(
        "array<string>"
    )
    prices = array(*(col(f"`{name}`") for name in price_columns)).cast("array<double>")
    return panel.select(
        "quote_date", inline(arrays_zip(metals.alias("metal"), prices.alias("price")))
    )


def prepare_prices_for_storage(prices: DataFrame, load_date: date) -> DataFrame:
    """Drop null prices and add the currency, unit and load date columns for the stored price history."""
    return prices.filter(col("price").isNotNull()).select(
        *PRICE_KEYS,
        "price",
        lit("EUR").alias("currency"),
        lit("oz_troy").alias("unit"),
        date_literal(load_date).alias("load_date"),
    )


def preview_upsert(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return an upsert's insert, update and untouched row counts and largest relative price change per metal."""
    new_price = col("fresh_price")
    old_price = col("stored_price")
    relative_change = when(
        is_finite(old_price), F.abs(try_divide(new_price, old_price) - 1)
    )
    return (
        source.select(*PRICE_KEYS, col("price").alias("fresh_price"))
        .join(
            target.select(*PRICE_KEYS, col("price").alias("stored_price")),
            list(PRICE_KEYS),
            "full",
        )
        .groupBy("metal")
        .agg(
            count_if(old_price.isNull()).alias("inserts"),
            count_if(old_price.isNotNull() & new_price.isNotNull()).alias("updates"),
            count_if(new_price.isNull()).alias("untouched"),
            F.max(relative_change).alias("largest_change"),
        )
    )


def conversion_coverage(prices: DataFrame) -> DataFrame:
    """Count quoted days, priced days and days missing a close or rate per metal in ``euro_prices`` output."""
    has_close = col("close_price").isNotNull()
    has_rate = null_to_zero("rate") != 0
    return prices.groupBy("metal").agg(
        count("*").alias("quoted_days"),
        count("price").alias("priced_days"),
        count_if(~has_close).alias("days_without_close"),
        count_if(has_close & ~has_rate).alias("days_without_rate"),
        F.max(when(col("price").isNotNull(), col("quote_date"))).alias(
            "last_priced_on"
        ),
    )
