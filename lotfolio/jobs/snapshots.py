"""Daily snapshots with bounded retention: recent days keep full detail, older days roll up to account totals."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lotfolio.files import exists, make_marker, remove_own
from lotfolio.functions.dates import date_literal
from lotfolio.functions.numbers import sum_amounts
from lotfolio.jobs.portfolio import Exclusions, value_positions
from lotfolio.operators.relational import fingerprint, lookup_join
from lotfolio.operators.trades import PER_ACCOUNT_KEYS, union_trades, is_booked_by
from lotfolio.operators.valuation import POSITION_SCHEMA, VALUATION_SCHEMA
from lotfolio.runtime import checkpoint, release, written_out
from lotfolio.schemas import Schema, conform_to_schema
from lotfolio.sinks.editions import Commit, CommitLog, staging_writer, read_folders
from lotfolio.sinks.folder_table import FolderTable
from lotfolio.sources.tables import Tables

log = logging.getLogger(__name__)

_ACCOUNT_DAY_SCHEMA: Schema = {"as_of": "date", "account_id": "bigint"}
_AMOUNT_COLUMNS = ("cost_basis", "market_value")
DATED_POSITION_SCHEMA: Schema = {**_ACCOUNT_DAY_SCHEMA, **VALUATION_SCHEMA}
ACCOUNT_TOTAL_SCHEMA: Schema = {
    **_ACCOUNT_DAY_SCHEMA,
    "positions": "bigint",
    **dict.fromkeys(_AMOUNT_COLUMNS, "double"),
}
_ROLLUP_MARKER = "_CONDENSED"


@dataclass(frozen=True)
class SnapshotHistory:
    """Daily position snapshots of all accounts under ``output``, with full detail for the latest ``keep`` days.

    A snapshot expires in three steps: write its account totals, write the rollup marker, and delete its folder.
    Readers rely on the marker, so a failure between steps never loses or duplicates data.
    """

    spark: SparkSession
    output: str
    keep: int = 2

    def __post_init__(self) -> None:
        if self.keep < 1:
            raise ValueError("At least one snapshot must be kept.")

    def last_day(self) -> date | None:
        """Return the date of the latest snapshot, or None if there are no snapshots."""
        return next(
            (date.fromisoformat(commit.label) for commit in self._whole()), None
        )

    def current(self) -> DataFrame:
        """Return the latest snapshot's positions. They remain readable while the next run replaces them."""
        return self._positions(self._whole()[:1])

    def read(self) -> DataFrame:
        """Read the full history, with ``grain`` set to ``position`` for detailed days and ``account`` for rollups."""
        active_commits = self._whole()
        positions = self._positions(active_commits).withColumns(
            {"grain": lit("position"), "positions": lit(1)}
        )
        rollups = self._totals.read().filter(
            ~col("as_of")
            .cast("string")
            .isin([commit.label for commit in active_commits])
        )
        history_df = positions.unionByName(
            rollups.withColumn("grain", lit("account")), allowMissingColumns=True
        )
        return history_df.select(
            "as_of",
            *PER_ACCOUNT_KEYS,
            "grain",
            "positions",
            "total_quantity",
            *_AMOUNT_COLUMNS,
        )

    def publish(self, day: date, valuation: DataFrame) -> str:
        """Atomically publish ``valuation`` as the snapshot for ``day``, then expire older snapshots.

        The write is skipped if the day is already stored with identical rows. Returns the snapshot's folder.
        """
        snapshot = conform_to_schema(
            valuation.withColumn("as_of", date_literal(day)),
            DATED_POSITION_SCHEMA,
            "valuation",
        )
        latest_commit = self._editions.newest()
        previous_commits = self._whole()
        if same_day_commits := [
            commit for commit in previous_commits if commit.label == day.isoformat()
        ]:
            snapshot = written_out(snapshot)
            folder = same_day_commits[0].folder
        if not same_day_commits or fingerprint(snapshot) != fingerprint(
            self._positions(same_day_commits)
        ):
            with self._editions.writing(day.isoformat(), after=latest_commit) as folder:
                staging_writer(snapshot).parquet(folder)
        release(snapshot)
        for commit in reversed(self._whole()[self.keep :]):
            self._condense(commit)
        self._free(still_read=previous_commits[:1])
        return folder

    def superseded(self) -> list[str]:
        """List the remaining folders of expired, replaced and uncommitted snapshots, in deletion order.

        A run deletes only the folders it created, so cleanup of earlier runs' folders is left to their owner.
        """
        return [commit.folder for commit in self._unused()] + self._totals.superseded()

    @property
    def _editions(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.output}/snapshots")

    @property
    def _totals(self) -> FolderTable:
        return FolderTable(
            self.spark,
            f"{self.output}/snapshot_totals",
            ACCOUNT_TOTAL_SCHEMA,
            list(_ACCOUNT_DAY_SCHEMA),
            "as_of",
        )

    def _whole(self) -> list[Commit]:
        """Return the latest completed commit for each day that has not been rolled up, newest day first."""
        latest_by_day = {
            commit.label: commit for commit in reversed(list(self._editions.finished()))
        }
        return [
            latest_by_day[day]
            for day in sorted(latest_by_day, reverse=True)
            if not self._is_condensed(latest_by_day[day])
        ]

    def _positions(self, commits: Iterable[Commit]) -> DataFrame:
        return read_folders(
            self.spark, DATED_POSITION_SCHEMA, *(commit.folder for commit in commits)
        )

    def _condense(self, commit: Commit) -> None:
        sum_exprs = (sum_amounts(name).alias(name) for name in _AMOUNT_COLUMNS)
        # Floating-point sums are order-dependent, so sort by asset to make them independent of the file layout.
        sorted_positions = (
            self._positions([commit])
            .repartition("account_id")
            .sortWithinPartitions(*PER_ACCOUNT_KEYS)
        )
        totals = sorted_positions.groupBy(*_ACCOUNT_DAY_SCHEMA).agg(
            count("*").alias("positions"), *sum_exprs
        )
        as_of_df = self.spark.range(1).select(
            date_literal(date.fromisoformat(commit.label)).alias("as_of")
        )
        self._totals.replace_matching(totals, as_of_df)
        make_marker(self.spark, f"{commit.folder}/{_ROLLUP_MARKER}")

    def _unused(self) -> list[Commit]:
        """Return obsolete commits, excluding attempts after the latest completed one, which may still be running."""
        latest_commit = self._editions.newest()
        active_commits = self._whole()
        candidates = (
            commit
            for commit in reversed(self._editions.attempts())
            if latest_commit and commit <= latest_commit
        )
        return [commit for commit in candidates if commit not in active_commits]

    def _free(self, still_read: list[Commit]) -> None:
        """Delete obsolete snapshots created by this run.

        The previously current snapshot (``still_read``) may have active readers, so it is kept until the next publish.
        A rolled-up commit keeps its markers while an older commit for that day exists, or the older would become active.
        """
        remaining = []
        for commit in self._unused():
            if commit not in still_read:
                has_older_version = any(
                    older.label == commit.label for older in remaining
                )
                data_files = [
                    name
                    for name in self._editions.contents(commit)
                    if not name.startswith("_")
                ]
                remove_own(
                    self.spark,
                    commit.folder,
                    (
                        data_files
                        if has_older_version and self._is_condensed(commit)
                        else None
                    ),
                )
            if exists(self.spark, commit.folder):
                remaining.append(commit)
        if obsolete_count := len(set(remaining).difference(still_read)):
            log.warning(
                "%d snapshot folders of earlier runs are no longer needed; superseded() lists them",
                obsolete_count,
            )

    def _is_condensed(self, commit: Commit) -> bool:
        return exists(self.spark, f"{commit.folder}/{_ROLLUP_MARKER}")


def run_daily_snapshots(
    tables: Tables,
    history: SnapshotHistory,
    days: Iterable[date],
    excluded: Exclusions = (),
) -> None:
    """Value all accounts from the trades booked as of each day, and publish the snapshots in date order.

    Rerunning after a failure resumes from the last stored day. Only the first day nets the full ledgers. Later
    days recompute only positions with bookings in the date range, and carry the rest forward at updated prices.
    """
    (buys, sells), last_day = tables.ledgers, history.last_day() or date.min
    days, unchanged_positions = sorted(day for day in days if day >= last_day), None
    for day in days:
        as_of_tables = tables.replacing(
            buys=buys.filter(is_booked_by(day)), sells=sells.filter(is_booked_by(day))
        )
        folder = history.publish(
            day,
            value_positions(
                as_of_tables,
                day,
                PER_ACCOUNT_KEYS,
                excluded,
                carried=unchanged_positions,
            ),
        )
        log.info("Stored the snapshot of %s", day)
        if unchanged_positions is None and day < days[-1]:
            snapshot = read_folders(history.spark, DATED_POSITION_SCHEMA, folder)
            unchanged_positions, buys, sells = _split_incremental_inputs(
                snapshot, buys, sells, day, days[-1]
            )


def _split_incremental_inputs(
    snapshot: DataFrame,
    buys: DataFrame,
    sells: DataFrame,
    snapshot_date: date,
    end_date: date,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the snapshot positions with no new bookings through ``end_date``, and the buys and sells of the rest.

    Trades with a null account never match in a join, so they are always recomputed. Columns that netting
    does not use are returned as null.
    """
    trades = union_trades(
        buys.drop("note"), sells.select(*PER_ACCOUNT_KEYS, "quantity", "booked_on")
    )
    trades = trades.filter(col("asset").isNotNull() & is_booked_by(end_date))
    changed_keys = checkpoint(
        trades.filter(~is_booked_by(snapshot_date)).select(*PER_ACCOUNT_KEYS).distinct()
    )

    has_account = col("account_id").isNotNull()
    positions = snapshot.filter(has_account).select(*PER_ACCOUNT_KEYS, *POSITION_SCHEMA)
    unchanged_positions = checkpoint(
        lookup_join(positions, changed_keys, PER_ACCOUNT_KEYS, "left_anti")
    )
    flagged_trades = lookup_join(
        trades, changed_keys.withColumn("changes", lit(True)), PER_ACCOUNT_KEYS
    )
    trades_to_net = checkpoint(
        flagged_trades.filter(col("changes") | ~has_account).drop("changes")
    ).withColumn("note", lit(None))
    return (
        unchanged_positions,
        trades_to_net.filter("side = 'buy'"),
        trades_to_net.filter("side = 'sell'"),
    )
