"""Map asset (company) names to tickers. Names are matched exactly, and the latest entry is the current one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from lotfolio.functions.text import strip_to_null
from lotfolio.operators.ordered import OrderedGroups, highest, lowest
from lotfolio.operators.relational import latest_per_key, lookup_join
from lotfolio.schemas import require_columns


def get_latest_ticker_entries(tickers: DataFrame) -> DataFrame:
    """Return each asset's latest entry as stored, even if its ticker is null or has surrounding whitespace."""
    return latest_per_key(tickers.filter(col("asset").isNotNull()), ["asset"], ["seq"])


def listed_assets(tickers: DataFrame) -> DataFrame:
    """Return ``asset`` and stripped ``ticker`` for assets whose latest entry has a non-blank ticker."""
    return (
        get_latest_ticker_entries(tickers)
        .select("asset", strip_to_null("ticker").alias("ticker"))
        .dropna()
    )


def map_to_assets(per_ticker_df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Re-key a DataFrame with one row per ticker to one row per ``asset`` mapped to that ticker."""
    return lookup_join(listed_assets(tickers), per_ticker_df, "ticker", "inner").drop(
        "ticker"
    )


def attach_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add the ``ticker`` stored for each row's asset, or null if there is none."""
    require_columns(df, ["asset"], "positions")
    mapping = get_latest_ticker_entries(tickers).select("asset", "ticker")
    return lookup_join(df, mapping, "asset").select(*df.columns, "ticker")


def assets_without_ticker(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the distinct assets in ``df`` that have no entry, or whose latest entry has a null ticker."""
    mapped_assets = get_latest_ticker_entries(tickers).filter(col("ticker").isNotNull())
    return (
        df.select("asset").dropna().distinct().join(mapped_assets, "asset", "left_anti")
    )


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct stripped, non-blank tickers in ``df``."""
    return df.select(strip_to_null("ticker").alias("ticker")).dropna().distinct()


def ticker_versions(tickers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per asset and ticker change, valid ``from_seq`` until ``to_seq``."""
    entries = tickers.filter(col("asset").isNotNull()).withColumn(
        "ticker", strip_to_null("ticker")
    )
    asset_groups = OrderedGroups.fit(entries, ["asset"], ["seq"])
    changes = asset_groups.before(
        entries, previous=highest(struct("seq", "ticker"))
    ).filter(
        col("previous").isNull() | ~col("previous.ticker").eqNullSafe(col("ticker"))
    )
    return asset_groups.after(changes, to_seq=lowest("seq")).select(
        "asset",
        col("seq").alias("from_seq"),
        "to_seq",
        "ticker",
        col("to_seq").isNull().alias("is_current"),
    )


def reconcile_ticker_mappings(file_mapping: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the assets on which the file mapping and the ticker table differ, with the mismatch type in ``kind``."""
    file_tickers = file_mapping.select(
        "asset", strip_to_null("ticker").alias("file_ticker")
    )
    table_tickers = listed_assets(tickers).withColumnRenamed("ticker", "table_ticker")
    mismatch_type = (
        when(col("table_ticker").isNull(), "file_only")
        .when(col("file_ticker").isNull(), "table_only")
        .otherwise("conflict")
    )
    return (
        file_tickers.join(table_tickers, "asset", "full")
        .filter(~col("file_ticker").eqNullSafe(col("table_ticker")))
        .withColumn("kind", mismatch_type)
    )
