"""Reports on metal price histories. Only positive, finite closes and rates are used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    year,
)

from lotfolio.functions.dates import (
    Period,
    date_literal,
    date_sequence,
    truncate_to_month,
)
from lotfolio.functions.numbers import is_positive, has_multiple_values
from lotfolio.operators.metals import (
    EUR_USD,
    PANEL_METALS,
    euro_ounce_price,
    filter_instruments,
)
from lotfolio.operators.quotes import (
    MAX_PRICE_AGE,
    SYMBOL_DAY_KEYS,
    forward_fill_closes,
    clipped_returns,
    date_ordered_window,
    positive_closes,
)
from lotfolio.operators.relational import (
    broadcast_if_small,
    hint_broadcast_or_hash_join,
)
from lotfolio.operators.rolling import with_trailing_moments
from lotfolio.runtime import required_task_count

_EURO_PAIR_PATTERN = r"^EUR(?!EUR)([A-Z]{3})=X\z"


def _dollar_rates(fx_rates: DataFrame, period: Period) -> DataFrame:
    """Return EUR/USD rates for ``period``. There is at most one row per day, so they are safe to broadcast."""
    return positive_closes(
        fx_rates.filter((col("pair") == EUR_USD) & period.holds()), "pair", "rate"
    )


def _closes_with_rates(
    metal_quotes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    rates = broadcast(_dollar_rates(fx_rates, period).drop("pair"))
    return positive_closes(metal_quotes.filter(period.holds())).join(
        rates, "quote_date"
    )


def _filter_valid_divisors(instruments: DataFrame) -> DataFrame:
    return instruments.filter(is_positive("unit_divisor"))


def daily_filled_prices(
    instruments: DataFrame, metal_quotes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    """Return each metal's EUR ``price`` for every calendar day of ``period``, starting at its first close.

    Closes and rates are each forward-filled for up to ``MAX_PRICE_AGE`` days; ``close_date`` and
    ``rate_date`` record their source dates. Days beyond that limit are included with a null price.
    """
    start_date = date_literal(period.first)
    end_date = date_literal(period.last)
    day_before_next_quote = date_sub(lead("quote_date").over(date_ordered_window()), 1)
    is_recent = datediff("day", "quote_date") <= MAX_PRICE_AGE
    closes = (
        positive_closes(metal_quotes.filter(col("quote_date") <= end_date))
        .withColumn("until", least(day_before_next_quote, end_date))
        .join(_filter_valid_divisors(instruments), "ticker")
        .withColumn(
            "day",
            explode(date_sequence(greatest("quote_date", start_date), col("until"))),
        )
        .select(
            "metal",
            "day",
            "unit_divisor",
            when(is_recent, col("close_price")).alias("close_price"),
            when(is_recent, col("quote_date")).alias("close_date"),
        )
    )
    rates = forward_fill_closes(
        _dollar_rates(fx_rates, period.extended_back(MAX_PRICE_AGE)), "pair"
    )
    return closes.join(broadcast(rates), "day", "left").select(
        "metal",
        col("day").alias("quote_date"),
        euro_ounce_price().alias("price"),
        "close_date",
        col("quote_date").alias("rate_date"),
    )


def monthly_prices_by_currency(
    instruments: DataFrame, metal_quotes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    """Compute the mean, low, high and last troy ounce price per metal, currency and month."""
    currency = regexp_extract("pair", _EURO_PAIR_PATTERN, 1)
    foreign_rates = positive_closes(
        fx_rates.filter(period.holds() & (currency != "")), "pair", "rate"
    ).select("quote_date", currency.alias("currency"), col("rate").alias("per_euro"))
    euro_rates = _dollar_rates(fx_rates, period).select(
        "quote_date", lit("EUR"), lit(1.0)
    )
    return (
        _closes_with_rates(metal_quotes, fx_rates, period)
        .join(_filter_valid_divisors(instruments), "ticker")
        .select("metal", "quote_date", euro_ounce_price().alias("price"))
        .repartition("metal")  # Shuffle before the currency join fans out the rows.
        .join(broadcast_if_small(foreign_rates.union(euro_rates)), "quote_date")
        .withColumn("price", col("price") * col("per_euro"))
        .groupBy(
            "metal", "currency", truncate_to_month("quote_date").alias("price_month")
        )
        .agg(
            count("*").cast("int").alias("priced_days"),
            avg("price").alias("mean_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            max_by("price", "quote_date").alias("last_price"),
        )
    )


def yearly_return_attribution(
    instruments: DataFrame, metal_quotes: DataFrame, fx_rates: DataFrame, period: Period
) -> DataFrame:
    """Decompose each metal's yearly EUR return into its USD price and exchange rate components."""
    usd_growth = max_by("close_price", "quote_date") / min_by(
        "close_price", "quote_date"
    )
    fx_growth = min_by("rate", "quote_date") / max_by("rate", "quote_date")
    yearly_returns = (
        _closes_with_rates(metal_quotes, fx_rates, period)
        .groupBy("ticker", year("quote_date").alias("return_year"))
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            (usd_growth - 1).alias("usd_return"),
            (fx_growth - 1).alias("fx_return"),
            (usd_growth * fx_growth - 1).alias("eur_return"),
        )
        .filter("first_date < last_date")
    )
    return (
        instruments.select("metal", "ticker")
        .join(yearly_returns, "ticker")
        .drop("ticker")
    )


def gold_ratios(
    instruments: DataFrame, metal_quotes: DataFrame, period: Period, min_days: int = 20
) -> DataFrame:
    """Compute the gold-to-metal ounce price ratio and its trailing one-year ``z_score`` per metal and day."""
    quotes = metal_quotes.filter(period.holds())
    ounce_price = col("close_price") / col("unit_divisor")
    gold_instrument = filter_instruments(_filter_valid_divisors(instruments), ["gold"])
    gold_prices = (
        positive_closes(quotes.join(gold_instrument, "ticker", "left_semi"))
        .join(gold_instrument, "ticker")
        .select("quote_date", ounce_price.alias("gold_price"))
    )
    row_count = quotes.count()
    ratios = (
        positive_closes(
            quotes.repartition(
                required_task_count(quotes.sparkSession, row_count), *SYMBOL_DAY_KEYS
            )
        )
        .join(
            hint_broadcast_or_hash_join(
                _filter_valid_divisors(instruments).filter(col("metal") != "gold")
            ),
            "ticker",
        )
        .join(
            broadcast(gold_prices), "quote_date"
        )  # Safe to broadcast: at most one row per day of the period.
        .select(
            "metal",
            "quote_date",
            try_divide(col("gold_price"), ounce_price).alias("ratio"),
        )
    )
    z_score = try_divide(col("ratio") - col("trailing.mean"), col("trailing.deviation"))
    return with_trailing_moments(
        ratios, "metal", "ratio", days=365, rows=row_count
    ).select(
        *ratios.columns,
        when(col("trailing.count") >= min_days, z_score).alias("z_score")
    )


def share_sensitivities(
    share_quotes: DataFrame,
    instruments: DataFrame,
    metal_quotes: DataFrame,
    period: Period,
    metals: Sequence[str] = PANEL_METALS,
    min_days: int = 30,
) -> DataFrame:
    """Compute the ``beta`` and ``correlation`` of daily returns for each share and metal pair."""
    selected_instruments = filter_instruments(instruments, metals)
    metal_returns = (
        clipped_returns(
            metal_quotes.join(selected_instruments, "ticker", "left_semi"), period
        )
        .join(selected_instruments, "ticker")
        .select("metal", "quote_date", col("daily_return").alias("metal_return"))
    )
    covariance = when(
        has_multiple_values("metal_return"), covar_pop("daily_return", "metal_return")
    )
    stddev_product = when(
        has_multiple_values("daily_return"),
        stddev_pop("daily_return") * stddev_pop("metal_return"),
    )
    return (
        clipped_returns(share_quotes, period)
        .join(
            broadcast(metal_returns), "quote_date"
        )  # Safe to broadcast: one row per selected metal and day.
        .groupBy("ticker", "metal")
        .agg(
            count("*").cast("int").alias("common_days"),
            try_divide(covariance, var_pop("metal_return")).alias("beta"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(col("common_days") >= min_days)
    )
