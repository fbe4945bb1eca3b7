"""Account segmentation by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    floor,
    lit,
    log,
    stddev_pop,
    when,
)

from lotfolio.functions.numbers import has_multiple_values
from lotfolio.operators.trades import union_trades, filter_valid_trades
from lotfolio.runtime import checkpoint


def trading_profiles(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Return each account's trade count, distinct asset count and proportions of sales and fractional trades."""
    return (
        filter_valid_trades(union_trades(buys, sells))
        .groupBy("account_id")
        .agg(
            count("*").alias("trades"),
            count_distinct("asset").alias("assets"),
            avg((F.col("side") == "sell").cast("int")).alias("sell_share"),
            avg((F.col("quantity") != floor("quantity")).cast("int")).alias(
                "fractional_share"
            ),
        )
    )


def segment_accounts(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each account a ``segment`` using k-means on standardised features, with counts log-transformed."""
    profiles = checkpoint(profiles)
    features = [
        log("trades"),
        log("assets"),
        F.col("sell_share"),
        F.col("fractional_share"),
    ]
    scales = profiles.agg(
        *(
            when(has_multiple_values(col), 1 / stddev_pop(col)).otherwise(0.0)
            for col in features
        )
    ).first()
    if not any(scales):
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features",
        array_to_vector(array(*(col * scale for col, scale in zip(features, scales)))),
    )
    model = KMeans(
        k=num_segments,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
        seed=0,
    ).fit(features_df)
    return model.transform(features_df).drop("features")
