"""Estimate the probability of a near-term sale from each open position."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from lotfolio.functions.dates import Period, date_literal
from lotfolio.functions.numbers import null_to_zero
from lotfolio.operators.relational import lookup_join
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    union_trades,
    filter_dated_trades,
    when_buy,
    signed_quantity,
)
from lotfolio.runtime import checkpoint


def sale_propensities(
    buys: DataFrame, sells: DataFrame, test_period: Period
) -> DataFrame:
    """Return the ``probability`` of a sale in ``test_period``, and ``was_sold``, for each position open at its start.

    A logistic regression is trained on the preceding period of equal length, with features as of that period's
    start and its sales as labels. Trades from the start of ``test_period`` onwards never affect a probability.
    """
    examples = checkpoint(
        _build_labeled_examples(
            filter_dated_trades(union_trades(buys, sells)), test_period
        )
    )
    is_test = col("start") == date_literal(test_period.first)
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)
    if train_df.isEmpty():
        test_df = test_df.withColumn("probability", lit(0.5))
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        )
        test_df = regression.fit(
            train_df.withColumn("label", col("was_sold").cast("double"))
        ).transform(test_df)
    return test_df.select(*PER_ACCOUNT_KEYS, "was_sold", "probability")


def _build_labeled_examples(trades: DataFrame, test_period: Period) -> DataFrame:
    """Build the ``features`` and label for each position open at the ``start`` of the training or test period."""
    period_starts = array(
        date_literal(test_period.first - timedelta(days=test_period.days)),
        date_literal(test_period.first),
    )
    age = col("age")
    is_sale = col("side") == "sell"
    is_before_start = age > 0
    is_recent = age.between(1, test_period.days)
    positions = checkpoint(
        trades.withColumn("start", explode(period_starts))
        .withColumn("age", datediff("start", "trade_date"))
        .groupBy(*PER_ACCOUNT_KEYS, "start")
        .agg(
            bool_or(is_sale & age.between(1 - test_period.days, 0)).alias("was_sold"),
            F.sum(when(is_before_start, signed_quantity())).alias("held"),
            F.sum(when(is_before_start, when_buy("quantity")).cast("double")).alias(
                "bought"
            ),
            count_if(is_before_start).alias("trades"),
            count_if(is_before_start & is_sale).alias("sales"),
            count_if(is_recent).alias("recent_trades"),
            count_if(is_recent & is_sale).alias("recent_sales"),
            F.min(when(is_before_start, age)).alias("days_idle"),
            F.max(when(is_before_start, age)).alias("days_open"),
        )
        .filter(col("trades") > 0)
    )
    activity_cols = ("trades", "sales", "recent_trades", "recent_sales")
    account_stats = positions.groupBy("account_id", "start").agg(
        count("*").alias("account_positions"),
        *(F.sum(name).alias(f"account_{name}") for name in activity_cols),
    )
    count_cols = [*activity_cols, "days_idle", "days_open", *account_stats.columns[2:]]
    features = array(*map(log1p, count_cols), null_to_zero(col("held") / col("bought")))
    return lookup_join(
        positions.filter(col("held") > 0), account_stats, ["account_id", "start"]
    ).select(
        *PER_ACCOUNT_KEYS,
        "start",
        "was_sold",
        array_to_vector(features).alias("features"),
    )
