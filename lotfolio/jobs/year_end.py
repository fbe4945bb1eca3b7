"""Year-end close: archive settled trades, leaving smaller live ledgers that produce the same valuation."""

import hashlib
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lotfolio.jobs.bookings import LOT_SCHEMA
from lotfolio.operators.closing import carried_sales, closing_balances, mark_settled
from lotfolio.operators.lots import open_lots
from lotfolio.operators.relational import fingerprint
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades
from lotfolio.schemas import LEDGER_SCHEMA, TOTAL_DECIMAL, Schema, conform_to_schema
from lotfolio.sinks.editions import CommitLog, staging_writer, read_folders

log = logging.getLogger(__name__)

BALANCE_SCHEMA: Schema = {
    "account_id": "bigint",
    "asset": "string",
    "archived_buys": "bigint",
    "archived_sells": "bigint",
    "live_buys": "bigint",
    "carried_quantity": TOTAL_DECIMAL,
    "archived_cost": "double",
}
_FLAGGED_LEDGER_SCHEMA: Schema = {**LEDGER_SCHEMA, "archived": "boolean"}


class ReconciliationError(RuntimeError):
    """Raised when the closed books do not reconcile with their source ledgers."""


@dataclass(frozen=True)
class ClosedBooks:
    """The output of one year-end close, stored in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def live(self) -> tuple[DataFrame, DataFrame]:
        """The buys and sells that remain live, including carried-forward sales."""
        return self._ledgers("NOT archived")

    @property
    def archives(self) -> tuple[DataFrame, DataFrame]:
        """The archived buys and sells, in full detail."""
        return self._ledgers("archived")

    @property
    def balances(self) -> DataFrame:
        """The archived and carried-forward totals for each position."""
        return read_folders(self.spark, BALANCE_SCHEMA, f"{self.folder}/balances")

    def marked(self, ledger_name: str) -> DataFrame:
        """Read the full ``buys`` or ``sells`` ledger, including the ``archived`` flag."""
        return read_folders(
            self.spark, _FLAGGED_LEDGER_SCHEMA, f"{self.folder}/{ledger_name}"
        )

    def _ledgers(self, condition: str) -> tuple[DataFrame, DataFrame]:
        buys, sells = (
            self.marked(name).filter(condition).select(*LEDGER_SCHEMA)
            for name in ("buys", "sells")
        )
        return buys, sells


def closed_books(spark: SparkSession, output: str, year: int) -> ClosedBooks | None:
    """Return the latest committed close for ``year``, or None if the year has not been closed."""
    commit = _editions(spark, output, year).newest()
    return ClosedBooks(spark, commit.folder) if commit else None


def close_year(
    buys: DataFrame, sells: DataFrame, output: str, year: int
) -> ClosedBooks:
    """Write the archives and live ledgers for ``year``, reconcile them, and commit them atomically.

    The inputs are not modified. Each close is identified by a fingerprint of its inputs, so rerunning on the
    same rows is a no-op, while rerunning after late bookings supersedes the previous close.
    """
    spark = buys.sparkSession
    closing_date = date(year, 12, 31)
    buys = conform_to_schema(buys, LEDGER_SCHEMA, "buys")
    sells = conform_to_schema(sells, LEDGER_SCHEMA, "sells")
    commit_log = _editions(spark, output, year)
    input_fingerprint = fingerprint(union_trades(buys, sells))
    label = hashlib.sha256(repr(input_fingerprint).encode()).hexdigest()[:16]
    previous_commit = commit_log.newest()
    if previous_commit and previous_commit.label == label:
        log.info("The books of %d are already closed on these ledgers", year)
        return ClosedBooks(spark, previous_commit.folder)

    (max_sell_id,) = sells.agg(coalesce(F.max("trade_id"), lit(0))).first()
    with commit_log.writing(label, after=previous_commit) as folder:
        books = ClosedBooks(spark, folder)
        for ledger_name, rows in zip(
            ("buys", "sells"), mark_settled(buys, sells, closing_date)
        ):
            _write_ledger(books, ledger_name, rows)
        staging_writer(
            closing_balances(books.marked("buys"), books.marked("sells"))
        ).parquet(f"{folder}/balances")
        _write_ledger(
            books,
            "sells",
            carried_sales(books.balances, closing_date, max_sell_id).withColumn(
                "archived", lit(False)
            ),
        )

        written_trades = union_trades(
            books.marked("buys"),
            books.marked("sells").filter(col("trade_id") <= max_sell_id),
        )
        if fingerprint(written_trades.drop("archived")) != input_fingerprint:
            raise ReconciliationError(
                "Not every trade is either archived or live; nothing was changed."
            )
        if _fingerprint_open_lots(*books.live) != _fingerprint_open_lots(buys, sells):
            raise ReconciliationError(
                "The live ledgers give other open lots than the originals; nothing was changed."
            )
    log.info(
        "Closed the books of %d, reconciled with all %d trades",
        year,
        input_fingerprint[0],
    )
    return books


def _editions(spark: SparkSession, output: str, year: int) -> CommitLog:
    return CommitLog(spark, f"{output}/closed_books/{year}")


def _write_ledger(books: ClosedBooks, ledger_name: str, rows: DataFrame) -> None:
    staging_writer(
        conform_to_schema(rows, _FLAGGED_LEDGER_SCHEMA, ledger_name)
    ).parquet(f"{books.folder}/{ledger_name}", partitionBy="archived")


def _fingerprint_open_lots(buys: DataFrame, sells: DataFrame) -> tuple[int, int]:
    return fingerprint(open_lots(buys.select(*LOT_SCHEMA), sells, PER_ACCOUNT_KEYS))
