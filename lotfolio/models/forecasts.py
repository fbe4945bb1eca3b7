"""Price and volatility forecasts, trained on data before a test period and reported alongside its actual values."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    percentile,
    try_divide,
    when,
)

from lotfolio.functions.dates import Period, date_literal, truncate_to_month
from lotfolio.functions.numbers import array_median, clip, null_to_zero
from lotfolio.operators.quotes import (
    RETURN_LIMIT,
    clipped_returns,
    date_ordered_window,
    positive_closes,
)
from lotfolio.runtime import checkpoint

_SCALE_DAYS = 30
_MIN_SCALE = 1e-6
_SPIKE_FACTOR = 2.0
_MAX_BAND_WIDTH = 20.0


def forecast_closes(
    instruments: DataFrame,
    metal_quotes: DataFrame,
    test_period: Period,
    coverage: float = 0.9,
    min_history: int = 60,
) -> DataFrame:
    """Return the ``actual`` close, one-day-ahead ``forecast`` and prediction interval per metal and test day.

    The forecast extrapolates a fitted fraction of the last log return. The interval is a multiple of the metal's
    recent mean absolute log return, calibrated to contain ``coverage`` of the errors before ``test_period``.
    """
    in_training = col("quote_date") < date_literal(test_period.first)
    closes = positive_closes(
        metal_quotes.filter(col("quote_date") <= date_literal(test_period.last))
    )
    examples = checkpoint(
        _close_features(closes)
        .withColumn("history", count_if(in_training).over(Window.partitionBy("ticker")))
        .filter((col("history") >= min_history) & col("scale").isNotNull())
        .join(instruments, "ticker")
        .select(
            "metal",
            "quote_date",
            col("close_price").alias("actual"),
            "level",
            "last_move",
            "scale",
        )
    )
    train_df = examples.filter(in_training)

    predictor = clip(col("last_move") / col("scale"), _MAX_BAND_WIDTH)
    target = clip(log(col("actual") / col("level")) / col("scale"), _MAX_BAND_WIDTH)
    momentum = train_df.agg(clip(_slope(predictor, target), 1.0)).first()[0]
    forecast = col("level") * exp(momentum * col("last_move"))

    # Bucket the errors into a bounded number of bins to keep the exact percentile cheap.
    error = least(
        F.abs(log(col("actual") / forecast)) / col("scale"), lit(_MAX_BAND_WIDTH)
    )
    error_quantile = train_df.agg(
        null_to_zero(percentile(ceil(error * 100), coverage) / 100)
    ).first()[0]
    band_factor = exp(error_quantile * col("scale"))
    return examples.filter(~in_training).select(
        "metal",
        "quote_date",
        "actual",
        forecast.alias("forecast"),
        (forecast / band_factor).alias("band_low"),
        (forecast * band_factor).alias("band_high"),
    )


def _close_features(closes: DataFrame) -> DataFrame:
    """Add the features known before each close: the price ``level``, ``last_move`` and the volatility ``scale``.

    The level is the previous close. If that is far from the median of the last three closes, it is treated
    as a bad tick and the median is used instead.
    """
    date_window = date_ordered_window()
    log_return = log(col("close_price") / col("previous"))
    rolling_median = array_median(
        collect_list("close_price").over(date_window.rowsBetween(-3, -1))
    )
    is_valid_tick = (col("previous") / col("usual")).between(
        1 / _SPIKE_FACTOR, _SPIKE_FACTOR
    )
    return (
        closes.withColumns(
            {"previous": lag("close_price").over(date_window), "usual": rolling_median}
        )
        .withColumn(
            "move", when(F.abs(log_return) > RETURN_LIMIT, 0.0).otherwise(log_return)
        )
        .withColumns(
            {
                "level": when(is_valid_tick, col("previous")).otherwise(col("usual")),
                "last_move": lag("move").over(date_window),
                "scale": avg(F.abs("move")).over(
                    date_window.rowsBetween(-_SCALE_DAYS, -1)
                )
                + _MIN_SCALE,
            }
        )
    )


def forecast_moves(
    quotes: DataFrame, test_period: Period, min_history: int = 20, min_returns: int = 10
) -> DataFrame:
    """Return each ticker's ``forecast`` and ``actual`` mean absolute daily return over ``test_period``.

    The forecast is a weighted average of the ticker's trailing twelve-month mean and its latest monthly
    mean. The weight is fitted on pairs of consecutive months before the test period.
    A mean of fewer than ``min_returns`` returns is neither used for fitting nor reported as actual.
    """
    in_test = col("in_test")
    month_window = Window.partitionBy("ticker", "in_test").orderBy("month")
    trailing_year = month_window.rowsBetween(-11, 0)
    mean_abs_return = when(col("moves") >= min_returns, col("moved") / col("moves"))
    monthly = checkpoint(
        clipped_returns(quotes, Period(date.min, test_period.last))
        .groupBy(
            "ticker",
            test_period.holds().alias("in_test"),
            truncate_to_month("quote_date").alias("month"),
        )
        .agg(count("*").alias("moves"), F.sum(F.abs("daily_return")).alias("moved"))
        .withColumn(
            "usual",
            F.sum("moved").over(trailing_year) / F.sum("moves").over(trailing_year),
        )
        .withColumn("excess", mean_abs_return - col("usual"))
        .withColumn(
            "next_excess", lead(mean_abs_return).over(month_window) - col("usual")
        )
    )
    persistence = (
        monthly.filter(~in_test)
        .dropna()
        .agg(_slope(col("excess"), col("next_excess")))
        .first()[0]
    )
    forecast = col("usual") + min(max(persistence, 0.0), 1.0) * null_to_zero("excess")

    num_test_returns = F.sum(when(in_test, col("moves")))
    return (
        monthly.groupBy("ticker")
        .agg(
            when(
                num_test_returns >= min_returns,
                F.sum(when(in_test, col("moved"))) / num_test_returns,
            ).alias("actual"),
            max_by(forecast, when(~in_test, col("month"))).alias("forecast"),
            F.sum(when(~in_test, col("moves"))).alias("history"),
        )
        .filter(col("history") >= min_history)
        .drop("history")
    )


def _slope(predictor: Column, target: Column) -> Column:
    """Return an aggregate expression for the least-squares slope through the origin, or 0 if it is undefined."""
    return null_to_zero(
        try_divide(F.sum(predictor * target), F.sum(predictor * predictor))
    )
