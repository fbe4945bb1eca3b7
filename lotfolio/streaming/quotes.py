"""Tables updated incrementally from quote streams. Results are independent of batching and arrival order.

A late or redelivered row never overwrites one with a higher ``seq``, because deduplication orders by
``seq`` rather than arrival time.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from lotfolio.functions.dates import Period
from lotfolio.functions.numbers import is_positive, is_present
from lotfolio.operators.accounts import mark_to_market
from lotfolio.operators.metals import (
    convert_to_euros,
    refresh_period,
    prepare_prices_for_storage,
)
from lotfolio.operators.price_series import large_moves
from lotfolio.operators.quotes import SYMBOL_DAY_KEYS, delivered_closes
from lotfolio.operators.relational import (
    broadcast_if_small,
    latest_per_key,
    lookup_join,
    top_per_key,
)
from lotfolio.operators.tickers import listed_assets
from lotfolio.operators.trades import PER_ACCOUNT_KEYS
from lotfolio.runtime import checkpoint
from lotfolio.schemas import TOTAL_DECIMAL, Schema
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.streaming.live_table import LiveTable

_TYPICAL_QUOTE_GAP = timedelta(days=31)
_CLOSE: Schema = {"ticker": "string", "quote_date": "date", "close_price": "double"}
_BAR: Schema = {**_CLOSE, "seq": "bigint"}
_LAST: Schema = {"price_date": "date", "last_seq": "bigint", "last_price": "double"}
_PREVIOUS: Schema = {
    "previous_date": "date",
    "previous_seq": "bigint",
    "previous_price": "double",
}
_HOLDING: Schema = {
    "account_id": "bigint",
    "asset": "string",
    "ticker": "string",
    "quantity": TOTAL_DECIMAL,
}

LATEST_CLOSE: Schema = {"ticker": "string", **_LAST, **_PREVIOUS}
ALERT: Schema = {**_CLOSE, "previous_price": "double", "price_ratio": "double"}
ACCOUNT_VALUE: Schema = {
    "account_id": "bigint",
    "positions": "bigint",
    "unpriced": "bigint",
    "current_value": "double",
}


def live_latest_closes(quotes: DataFrame, output_dir: str) -> LiveTable:
    """Maintain each ticker's latest and previous close.

    An older date can never become one of the latest two, so the table is the only state needed.
    """
    table = FolderTable(
        quotes.sparkSession,
        f"{output_dir}/latest_closes",
        LATEST_CLOSE,
        ["ticker"],
        "ticker",
    )
    bar_cols = ("quote_date", "seq", "close_price")

    def upsert_closes(batch: DataFrame) -> None:
        existing = table.read(batch.select("ticker").distinct())
        bars = batch.union(existing.select("ticker", *_LAST)).union(
            existing.select("ticker", *_PREVIOUS).dropna()
        )
        latest_two = top_per_key(
            latest_per_key(bars, SYMBOL_DAY_KEYS, ["seq"]),
            ["ticker"],
            [desc("quote_date")],
            2,
        )
        pivot_exprs = [
            F.max(when(col("place") == rank, col(source_col))).alias(target_col)
            for rank, target_cols in enumerate((_LAST, _PREVIOUS), start=1)
            for source_col, target_col in zip(bar_cols, target_cols)
        ]
        table.upsert(latest_two.groupBy("ticker").agg(*pivot_exprs))

    return LiveTable(
        quotes.filter(is_present("close_price")).select("ticker", *bar_cols),
        upsert_closes,
        table,
    )


def live_price_alerts(quotes: DataFrame, output_dir: str) -> LiveTable:
    """Maintain alerts for closes that moved 10% or more. A correction that undoes a move retracts its alert.

    Each batch recomputes a ticker's alerts from its earliest changed close onward. Older partitions
    are read only for tickers with no prior close in the one-month lookback window.
    """
    spark = quotes.sparkSession
    alerts = FolderTable(
        spark,
        f"{output_dir}/price_alerts",
        ALERT,
        SYMBOL_DAY_KEYS,
        partitioned_by="quote_date",
    )
    closes = FolderTable(
        spark,
        f"{alerts.path}_closes",
        _BAR,
        SYMBOL_DAY_KEYS,
        partitioned_by="quote_date",
    )

    def update_alerts(batch: DataFrame) -> None:
        _upsert_latest(closes, batch, ["seq"])
        start_dates = broadcast_if_small(
            batch.groupBy("ticker").agg(F.min("quote_date").alias("since"))
        )
        cutoff = (
            max(
                start_dates.agg(F.min("since")).first()[0],
                date.min + 2 * _TYPICAL_QUOTE_GAP,
            )
            - _TYPICAL_QUOTE_GAP
        )
        history = checkpoint(
            closes.read(during=Period(cutoff, date.max)).join(start_dates, "ticker")
        )
        missing_prior_close = start_dates.join(
            history.filter("quote_date < since"), "ticker", "left_anti"
        )
        if not missing_prior_close.isEmpty():
            older_closes = closes.read(
                during=Period(date.min, cutoff - timedelta(days=1))
            )
            history = history.union(older_closes.join(missing_prior_close, "ticker"))
        affected = history.filter("quote_date >= since")
        prior_closes = latest_per_key(
            history.filter("quote_date < since"), ["ticker"], ["quote_date"]
        )
        alerts.replace_matching(
            large_moves(affected.unionByName(prior_closes)),
            affected.select(*SYMBOL_DAY_KEYS),
        )

    return LiveTable(
        quotes.filter(is_positive("close_price")).select(*_BAR), update_alerts, alerts
    )


def live_account_values(
    quotes: DataFrame,
    holdings: DataFrame,
    tickers: DataFrame,
    output_dir: str,
    reload: bool = False,
) -> LiveTable:
    """Maintain each account's value at the latest prices.

    ``holdings`` and ``tickers`` are static. On the first run, or with ``reload``, they are stored by
    ticker and by account, and all accounts are valued. Each batch then uses the by-ticker table to
    find the affected accounts and the by-account table to load their holdings.
    """
    spark = quotes.sparkSession
    values = FolderTable(
        spark,
        f"{output_dir}/account_values",
        ACCOUNT_VALUE,
        ["account_id"],
        "account_id",
    )
    prices = FolderTable(spark, f"{values.path}_prices", _BAR, ["ticker"], "ticker")
    by_ticker, by_account = (
        FolderTable(
            spark,
            f"{values.path}_holdings_by_{column}",
            _HOLDING,
            PER_ACCOUNT_KEYS,
            column,
        )
        for column in ("ticker", "account_id")
    )

    def compute_account_values(account_holdings: DataFrame) -> DataFrame:
        return mark_to_market(
            account_holdings,
            prices.read().selectExpr("ticker", "close_price AS last_price"),
        )

    def revalue_accounts(batch: DataFrame) -> None:
        _upsert_latest(prices, batch, ["quote_date", "seq"])
        batch_tickers = broadcast_if_small(batch.select("ticker").distinct())
        affected_accounts = broadcast_if_small(
            by_ticker.read(batch_tickers).select("account_id").distinct()
        )
        values.upsert(compute_account_values(by_account.read(affected_accounts)))

    if reload or not values.exists():
        by_account.replace(lookup_join(holdings, listed_assets(tickers), "asset"))
        by_ticker.replace(by_account.read().dropna(subset="ticker"))
        values.replace(compute_account_values(by_account.read()))
    return LiveTable(
        quotes.filter(is_present("close_price")).select(*_BAR), revalue_accounts, values
    )


def _upsert_latest(table: FolderTable, batch: DataFrame, order_by: list[str]) -> None:
    """Upsert the latest row by ``order_by`` for each key in the batch, comparing existing and incoming rows."""
    existing = table.read(batch.select(*table.keys).distinct())
    table.upsert(latest_per_key(existing.unionByName(batch), table.keys, order_by))


def live_metal_history(
    metal_quotes: DataFrame,
    instruments: DataFrame,
    fx_rates: DataFrame,
    history: FolderTable,
    as_of: date,
) -> LiveTable:
    """Maintain the metal ``history`` by upserting new and revised closes from the three years up to ``as_of``."""
    period = refresh_period(as_of)

    def upsert_prices(changed_closes: DataFrame) -> None:
        prices = convert_to_euros(
            changed_closes.join(instruments, "ticker"), fx_rates, period
        )
        history.upsert(prepare_prices_for_storage(prices, as_of))

    return LiveTable(
        delivered_closes(metal_quotes.filter(period.holds())), upsert_prices, history
    )
