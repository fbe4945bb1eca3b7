"""Per-ticker price history statistics.

Functions that take raw quotes first deduplicate them to one positive close per ticker and day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev,
    struct,
    unix_date,
    when,
)

from lotfolio.functions.dates import date_literal, truncate_to_month
from lotfolio.functions.numbers import array_median, is_positive, null_to_zero
from lotfolio.operators.quotes import (
    SYMBOL_DAY_KEYS,
    date_ordered_window,
    positive_closes,
    with_returns,
)
from lotfolio.operators.relational import latest_per_key
from lotfolio.operators.rolling import with_smoothed_close

TRADING_DAYS_PER_YEAR = 252


def returns_and_volatility(quotes: DataFrame, days: int = 20) -> DataFrame:
    """Compute each close's daily and total return, and the annualised volatility of the last ``days`` returns."""
    rolling_window = date_ordered_window().rowsBetween(1 - days, 0)
    volatility = (
        stddev("daily_return").over(rolling_window) * TRADING_DAYS_PER_YEAR**0.5
    )
    return with_returns(positive_closes(quotes)).withColumns(
        {
            "total_return": col("close_price")
            / first("close_price").over(date_ordered_window())
            - 1,
            "volatility": when(
                row_number().over(date_ordered_window()) > days, volatility
            ),
        }
    )


def moving_averages(
    quotes: DataFrame, short_days: int = 20, long_days: int = 50
) -> DataFrame:
    """Compute the short and long simple moving averages, their crossovers (``crossing``) and the EMA (``smoothed``)."""
    row_num = row_number().over(date_ordered_window())
    sma_columns = {
        f"mean_{days}": when(
            row_num >= days,
            avg("close_price").over(date_ordered_window().rowsBetween(1 - days, 0)),
        )
        for days in (short_days, long_days)
    }
    # The tolerance prevents floating-point error in a flat series from triggering a false crossover.
    is_bullish = col(f"mean_{short_days}") > col(f"mean_{long_days}") * (1 + 1e-9)
    is_crossover = is_bullish != lag(is_bullish).over(date_ordered_window())
    crossing = when(is_crossover & is_bullish, "up").when(is_crossover, "down")
    return (
        with_smoothed_close(positive_closes(quotes), short_days)
        .withColumns(sma_columns)
        .select(*SYMBOL_DAY_KEYS, *sma_columns, "smoothed", crossing.alias("crossing"))
    )


def max_drawdowns(quotes: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown with its peak, trough and recovery dates."""
    running_peak = F.max(struct("close_price", "quote_date")).over(
        date_ordered_window()
    )
    depth = 1 - col("close_price") / col("peak.close_price")
    earliest_date_tiebreaker = -unix_date("quote_date")
    drawdown = when(
        depth > 0,
        struct(depth.alias("depth"), earliest_date_tiebreaker, "quote_date", "peak"),
    )
    is_recovered = (col("quote_date") > col("worst.quote_date")) & (
        col("close_price") >= col("worst.peak.close_price")
    )
    return (
        positive_closes(quotes)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            null_to_zero(F.max("worst.depth")).alias("max_drawdown"),
            F.max("worst.peak.quote_date").alias("peak_date"),
            F.max("worst.quote_date").alias("trough_date"),
            F.min(when(is_recovered, col("quote_date"))).alias("recovered_on"),
        )
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly OHLCV bars per ticker, ignoring invalid prices and volumes."""
    optional_columns = ("open_price", "high_price", "low_price", "volume")
    daily_bars = latest_per_key(
        quotes.filter(is_positive("close_price")), SYMBOL_DAY_KEYS, ["seq"]
    ).withColumns(
        {name: when(is_positive(name), col(name)) for name in optional_columns}
    )
    return daily_bars.groupBy(
        "ticker", truncate_to_month("quote_date").alias("bar_month")
    ).agg(
        count("*").cast("int").alias("bars"),
        min_by(
            "open_price", when(col("open_price").isNotNull(), col("quote_date"))
        ).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "quote_date").alias("close_price"),
        null_to_zero(F.sum("volume")).alias("volume"),
        (F.sum(col("close_price") * col("volume")) / F.sum("volume")).alias(
            "weighted_close"
        ),
    )


def quote_gaps(quotes: DataFrame, as_of: date) -> DataFrame:
    """Find ranges of consecutive trading days on which a previously priced ticker has no valid close.

    A trading day is a date on which at least one ticker has a valid close.
    """
    valid_quotes = quotes.filter(
        is_positive("close_price") & (col("quote_date") <= date_literal(as_of))
    )
    calendar = (
        valid_quotes.select("quote_date")
        .distinct()
        .agg(sort_array(collect_list("quote_date")).alias("days"))
        .select("days", posexplode("days").alias("index", "quote_date"))
        .select(
            "quote_date",
            get("days", col("index") + 1).alias("day_after"),
            struct("index", get("days", col("index") - 1).alias("day_before")).alias(
                "here"
            ),
            struct(
                size("days").alias("index"), array_max("days").alias("day_before")
            ).alias("end"),
        )
    )
    gap_boundary = coalesce("next", "end")
    return (
        valid_quotes.select(*SYMBOL_DAY_KEYS)
        .distinct()
        .join(
            broadcast(calendar), "quote_date"
        )  # Safe to broadcast: one row per trading day.
        .withColumn("next", lead("here").over(date_ordered_window()))
        .select(
            "ticker",
            col("day_after").alias("gap_start"),
            gap_boundary["day_before"].alias("gap_end"),
            (gap_boundary["index"] - col("here.index") - 1).alias("missed_days"),
            col("next").isNull().alias("ongoing"),
        )
        .filter(col("missed_days") > 0)
    )


def price_spikes(
    quotes: DataFrame, radius: int = 5, factor: float = 2.0, min_neighbours: int = 4
) -> DataFrame:
    """Find closes that differ from the median of ``radius`` closes on each side by a ratio above ``factor``."""
    neighbours = [
        lead("close_price", i).over(date_ordered_window())
        for i in range(-radius, radius + 1)
        if i
    ]
    close = col("close_price")
    median = col("local_median")
    # Pre-filter on the neighbours' min and max so the median is only computed for the few candidate outliers.
    is_candidate = (close > array_min("around") * factor) | (
        close < array_max("around") / factor
    )
    return (
        positive_closes(quotes)
        .withColumn("around", array(*neighbours))
        .filter(is_candidate)
        .withColumn("neighbours", array_compact("around"))
        .filter(size("neighbours") >= min_neighbours)
        .select(
            *SYMBOL_DAY_KEYS,
            "close_price",
            array_median(col("neighbours")).alias("local_median"),
        )
        .filter((close > median * factor) | (close < median / factor))
    )


def large_moves(
    closes: DataFrame, lower_bound: float = 0.9, upper_bound: float = 1.1
) -> DataFrame:
    """Return the daily ``closes`` whose ``price_ratio`` to the previous close is at or beyond either bound."""
    return (
        closes.withColumn(
            "previous_price", lag("close_price").over(date_ordered_window())
        )
        .withColumn("price_ratio", col("close_price") / col("previous_price"))
        .filter(
            (col("price_ratio") <= lower_bound) | (col("price_ratio") >= upper_bound)
        )
    )
