"""Post uploaded trades to the catalog ledger tables exactly once, assigning each a unique trade ID.

Appends to catalog tables are not atomic, so the assigned IDs are first committed atomically to a write-ahead
journal. Journal entries missing from the ledgers are then appended, and the highest IDs are saved as watermarks.
The next run reads only above the watermarks, which lets Spark skip all older files using their statistics.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotfolio.functions.dates import date_literal
from lotfolio.functions.numbers import null_to_zero
from lotfolio.operators.lots import open_positions
from lotfolio.operators.ordered import add_row_number
from lotfolio.operators.relational import broadcast_if_small, lookup_join
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades
from lotfolio.runtime import checkpoint
from lotfolio.schemas import LEDGER_SCHEMA, TOTAL_DECIMAL, Schema, to_ddl
from lotfolio.sinks.catalog_table import CatalogTable
from lotfolio.sinks.folder_table import FolderLog, FolderTable
from lotfolio.sources.tables import CatalogTables, Tables
from lotfolio.sources.uploads import get_accepted_trades, convert_uploads

log = logging.getLogger(__name__)

POSTING_SCHEMA: Schema = {"import_id": "bigint", "side": "string", **LEDGER_SCHEMA}
_WATERMARK_SCHEMA: Schema = {"side": "string", "trade_id": "bigint"}
_SIDES = ("buy", "sell")


@dataclass(frozen=True)
class CatalogLedgers:
    """The catalog tables ``<prefix>buys`` and ``<prefix>sells``, stored under ``output``.

    Both are bucketed by account and asset. Concurrent writers are not supported.
    """

    spark: SparkSession
    output: str
    prefix: str = ""

    def ledger(self, side: str) -> CatalogTable:
        """Return the ledger table for ``side``, either ``buy`` or ``sell``."""
        name = f"{side}s"
        sort_columns = (*PER_ACCOUNT_KEYS, "trade_ts", "trade_id")
        return CatalogTable(
            self.spark,
            self.prefix + name,
            f"{self.output}/ledgers/{name}",
            LEDGER_SCHEMA,
            PER_ACCOUNT_KEYS,
            sort_columns,
        )

    @property
    def journal(self) -> FolderLog:
        """The write-ahead journal, with one ledger row per upload that has been assigned a trade ID."""
        return FolderLog(
            self.spark,
            f"{self.output}/ledgers/journal",
            POSTING_SCHEMA,
            ["import_id"],
            "import_id",
        )

    def seed(self, buys: DataFrame, sells: DataFrame) -> None:
        """Write the initial ledgers, unless a previous run has already seeded them."""
        for side, df in zip(_SIDES, (buys, sells)):
            self.ledger(side).seed(df)

    def among(self, fallback: Tables) -> Tables:
        """Return job inputs that read these ledgers from the catalog and all other tables from ``fallback``."""
        return CatalogTables(
            {f"{side}s": self.ledger(side).name for side in _SIDES}, fallback
        )

    def post(self, uploads: DataFrame, booked_on: date) -> DataFrame:
        """Append new accepted uploads and return the journal rows for all accepted uploads.

        New trades get consecutive IDs above their ledger's current maximum, in ``import_id`` order.
        Trades that an interrupted run journaled but did not append are also recovered.
        """
        accepted = checkpoint(get_accepted_trades(convert_uploads(uploads)).distinct())
        watermarks = dict(self._progress.read().collect())
        existing_trades = union_trades(*self._read()).unionByName(
            self.journal.read().drop("import_id")
        )
        max_ids = watermarks | dict(
            _filter_above_watermark(existing_trades, watermarks)
            .groupBy("side")
            .max("trade_id")
            .collect()
        )
        last_id = when(col("side") == "buy", max_ids.get("buy", 0)).otherwise(
            max_ids.get("sell", 0)
        )
        new_trades = add_row_number(
            checkpoint(self._unposted(accepted, booked_on)),
            ["side"],
            ["import_id"],
            "number",
        )
        posted_count = self.journal.append(
            new_trades.withColumn("trade_id", last_id + col("number"))
        )
        self._catch_up(watermarks)
        log.info("Posted %d new uploads", posted_count)
        return self.journal.read(accepted.select("import_id"))

    def compact(self) -> None:
        """Compact the small files created by posting. This rewrites both ledgers, so run it infrequently."""
        for side in _SIDES:
            self.ledger(side).compact()

    def superseded(self) -> list[str]:
        """List obsolete folders. Other runs created them, so cleanup is left to their owner."""
        tables = *map(self.ledger, _SIDES), self.journal, self._progress
        return [folder for table in tables for folder in table.superseded()]

    def effects(self, postings: DataFrame) -> DataFrame:
        """Add each position's quantity (``held_*``) and cost (``cost_*``) before and after all of ``postings``."""
        postings = checkpoint(postings)
        affected_keys = broadcast_if_small(
            postings.select(*PER_ACCOUNT_KEYS).distinct()
        )
        posted_ids = broadcast_if_small(postings.select("side", "trade_id"))
        ledgers_after = [
            lookup_join(ledger, affected_keys, PER_ACCOUNT_KEYS, "left_semi")
            for ledger in self._read()
        ]
        ledgers_with_side = (
            ledger.withColumn("side", lit(side))
            for side, ledger in zip(_SIDES, ledgers_after)
        )
        ledgers_before = [
            ledger.join(posted_ids, ["side", "trade_id"], "left_anti")
            for ledger in ledgers_with_side
        ]
        for suffix, ledgers in (("before", ledgers_before), ("after", ledgers_after)):
            quantity = (
                null_to_zero("total_quantity")
                .cast(TOTAL_DECIMAL)
                .alias(f"held_{suffix}")
            )
            cost = null_to_zero(col("total_quantity") * col("avg_price")).alias(
                f"cost_{suffix}"
            )
            positions = open_positions(*ledgers, PER_ACCOUNT_KEYS)
            postings = lookup_join(postings, positions, PER_ACCOUNT_KEYS).select(
                *postings.columns, quantity, cost
            )
        return postings

    @property
    def _progress(self) -> FolderTable:
        """The watermark table: per side, the trade ID through which the journal is known to be fully applied."""
        return FolderTable(
            self.spark,
            f"{self.output}/ledgers/posted_through",
            _WATERMARK_SCHEMA,
            ["side"],
        )

    def _read(self) -> list[DataFrame]:
        return [self.ledger(side).read() for side in _SIDES]

    def _unposted(self, accepted: DataFrame, booked_on: date) -> DataFrame:
        defaults = {
            "trade_id": lit(None),
            "booked_on": date_literal(booked_on),
            "note": lit(None),
        }
        return self.journal.unseen(accepted.withColumns(defaults))

    def _catch_up(self, watermarks: Mapping[str, int]) -> None:
        pending = _filter_above_watermark(self.journal.read(), watermarks)
        new_watermarks = dict(watermarks)
        for side, first_id, last_id in (
            pending.groupBy("side").agg(F.min("trade_id"), F.max("trade_id")).collect()
        ):
            entries = pending.filter(col("side") == side)
            ledger = self.ledger(side)
            existing = ledger.read().filter(col("trade_id") >= first_id)
            if not (
                missing := checkpoint(entries.join(existing, "trade_id", "left_anti"))
            ).isEmpty():
                ledger.append(missing)
            new_watermarks[side] = last_id
        if new_watermarks != watermarks:
            self._progress.replace(
                self.spark.createDataFrame(
                    list(new_watermarks.items()), to_ddl(_WATERMARK_SCHEMA)
                )
            )


def _filter_above_watermark(
    trades: DataFrame, watermarks: Mapping[str, int]
) -> DataFrame:
    """Keep trades whose ID is above their side's watermark. A side with no watermark keeps all its trades."""
    above_watermark = {
        side: col("trade_id") > watermark for side, watermark in watermarks.items()
    }
    return trades.filter(
        reduce(
            or_,
            (
                (col("side") == side) & above_watermark.get(side, True)
                for side in _SIDES
            ),
        )
    )
