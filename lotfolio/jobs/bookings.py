"""Trade ingestion jobs: import uploads and incrementally update tables derived from the ledgers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotfolio.operators.lots import open_lots, open_positions
from lotfolio.operators.relational import hint_broadcast_or_hash_join
from lotfolio.operators.trades import (
    PER_ACCOUNT_KEYS,
    is_booked_by,
    when_buy,
    when_sell,
)
from lotfolio.operators.valuation import POSITION_SCHEMA
from lotfolio.runtime import checkpoint
from lotfolio.schemas import LEDGER_SCHEMA, Schema, require_columns
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from lotfolio.sources.uploads import (
    REJECTED_UPLOAD,
    TYPED_UPLOAD,
    UPLOAD,
    get_accepted_trades,
    convert_uploads,
    get_rejected_uploads,
)

log = logging.getLogger(__name__)

LOT_SCHEMA: Schema = {
    name: dtype
    for name, dtype in LEDGER_SCHEMA.items()
    if name not in ("booked_on", "note")
}


def get_imported_table(spark: SparkSession, output_dir: str, name: str) -> FolderLog:
    """Return the table of accepted uploads for ``name``, such as ``buys`` or ``sells``."""
    return FolderLog(
        spark,
        f"{output_dir}/imported_{name}",
        TYPED_UPLOAD,
        ["import_id"],
        partitioned_by="import_id",
    )


def get_quarantine_table(spark: SparkSession, output_dir: str) -> FolderLog:
    """Return the quarantine table for rejected uploads."""
    return FolderLog(
        spark,
        f"{output_dir}/quarantined_uploads",
        REJECTED_UPLOAD,
        ["import_id"],
        partitioned_by="import_id",
    )


def import_trades(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Write accepted buys and sells to separate tables, quarantine the rest, and return all parsed rows.

    The tables are keyed by ``import_id``, so the import is idempotent for resent rows and reruns.
    """
    require_columns(uploads, UPLOAD, "trade_imports")
    spark = uploads.sparkSession
    parsed_uploads = checkpoint(convert_uploads(uploads.select(*UPLOAD).distinct()))
    booked_counts = [
        get_imported_table(spark, output_dir, f"{side}s").add(
            get_accepted_trades(parsed_uploads).filter(col("side") == side)
        )
        for side in ("buy", "sell")
    ]
    rejected_count = get_quarantine_table(spark, output_dir).add(
        get_rejected_uploads(parsed_uploads)
    )
    log.info(
        "Booked %d purchases and %d sales, quarantined %d rows",
        *booked_counts,
        rejected_count,
    )
    return parsed_uploads.select(*TYPED_UPLOAD, "accepted")


@dataclass(frozen=True)
class LedgerView:
    """An incrementally maintained materialized view, computed per position by ``derive`` and stored in ``table``.

    A backdated buy or a negative sell can reopen closed lots, so ``trades`` retains the full history
    and each position affected by a batch is recomputed from all of its trades.
    """

    trades: FolderLog
    table: FolderTable
    derive: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

    @classmethod
    def of_lots(cls, spark: SparkSession, output_dir: str) -> "LedgerView":
        """Return the view of open lots per account."""
        lots = FolderTable(
            spark,
            f"{output_dir}/open_lots",
            LOT_SCHEMA,
            ["trade_id"],
            partitioned_by=PER_ACCOUNT_KEYS,
        )
        return cls._around(lots, open_lots)

    @classmethod
    def of_positions(cls, spark: SparkSession, output_dir: str) -> "LedgerView":
        """Return the view of open positions per account."""
        schema = {"account_id": "bigint", "asset": "string", **POSITION_SCHEMA}
        positions = FolderTable(
            spark,
            f"{output_dir}/open_positions",
            schema,
            PER_ACCOUNT_KEYS,
            partitioned_by=PER_ACCOUNT_KEYS,
        )
        return cls._around(positions, open_positions)

    @classmethod
    def _around(cls, table: FolderTable, derive: Callable) -> "LedgerView":
        schema = {"side": "string", **LOT_SCHEMA}
        keys = ["side", "trade_id"]
        trades = FolderLog(
            table.spark,
            f"{table.path}_trades",
            schema,
            keys,
            partitioned_by=PER_ACCOUNT_KEYS,
        )
        return cls(trades, table, derive)

    def book(self, batch: DataFrame, dedup_filter: Column | bool = True) -> None:
        """Merge new buys and sells into the view, skipping trades that are already booked.

        Trades are recorded as booked only after the table is updated, so an interrupted batch is safe to retry.
        ``dedup_filter`` must be true for every booked trade whose side and id appear in the batch.
        """
        new_trades = checkpoint(
            self.trades.unseen(batch.filter(col("asset").isNotNull()), dedup_filter)
        )
        if not self.trades.exists():
            self.table.replace(self._derived(new_trades))
        elif new_trades.isEmpty():
            return
        else:
            affected_keys = hint_broadcast_or_hash_join(
                new_trades.select(*PER_ACCOUNT_KEYS).distinct()
            )
            self.table.replace_matching(
                self._derived(
                    checkpoint(self.trades.read(affected_keys).union(new_trades))
                ),
                affected_keys,
            )
        log.info("Booked %d new trades", self.trades.append(new_trades))

    def catch_up(self, trades: DataFrame, cutoffs: Sequence[date]) -> None:
        """Book trades in one batch per booking date cutoff (inclusive), then book the remainder.

        Trades with a null booking date go into the first batch. Deduplication uses side and id,
        never the date, so late-arriving rows can have any booking date.

        Trades remaining after the first batch are read from the ledgers once and checkpointed as one DataFrame,
        so each later batch also scans the booked ids once rather than once per ledger.
        """
        dedup_filter = True
        for batch_index, cutoff in enumerate(sorted(cutoffs)):
            self.book(trades.filter(is_booked_by(cutoff)), dedup_filter)
            trades = trades.filter(~is_booked_by(cutoff))
            if batch_index == 0:
                trades, dedup_filter = _materialize_with_id_filter(
                    trades.select(*self.trades.schema, "booked_on")
                )
        self.book(trades, dedup_filter)

    def _derived(self, trades: DataFrame) -> DataFrame:
        return self.derive(
            trades.filter("side = 'buy'"),
            trades.filter("side = 'sell'"),
            PER_ACCOUNT_KEYS,
        )


def _materialize_with_id_filter(trades: DataFrame) -> tuple[DataFrame, Column]:
    """Checkpoint ``trades`` and return it with a filter that excludes only ids below its minimum for each side."""
    min_ids = Observation()
    trade_id = col("trade_id").cast(LOT_SCHEMA["trade_id"])
    trades = checkpoint(
        trades.observe(
            min_ids,
            F.min(when_buy(trade_id)).alias("buy"),
            F.min(when_sell(trade_id)).alias("sell"),
        )
    )
    buy_filter, sell_filter = (
        (col("side") != side) | (col("trade_id") >= min_id)
        for side, min_id in min_ids.get.items()
    )
    return trades, buy_filter & sell_filter
