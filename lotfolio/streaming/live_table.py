"""A stored table maintained by a streaming query."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotfolio.schemas import create_empty_df
from lotfolio.sinks.folder_table import FolderLog, FolderTable


@dataclass(frozen=True)
class LiveTable:
    """Updates ``table`` by calling ``apply`` on each micro-batch of the ``changes`` stream.

    Spark stores its checkpoint next to the table and replays an unfinished batch on restart, so
    ``apply`` must be idempotent. No watermark is set, so late rows are never dropped and stateful
    streams should use the RocksDB state store.
    """

    changes: DataFrame
    apply: Callable[[DataFrame], object]
    table: FolderTable | FolderLog

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}_progress")
            .foreachBatch(self._apply_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply_batch(self, batch: DataFrame, _batch_id: int) -> None:
        # The streaming session disables adaptive query execution, and with it skew join optimization.
        # A union inherits the session of its left side, which rebinds the batch to the table's session.
        batch = (
            create_empty_df(self.table.spark, dict(batch.dtypes)).union(batch).persist()
        )
        try:
            # count() evaluates every partition, which commits the stream's state even if ``apply`` reads only some.
            if batch.count():
                self.apply(batch)
        finally:
            batch.unpersist()
