"""Exactly-once streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime import short_lived_scratch
from tallyhouse.sources.warehouse import Change, Warehouse

Update = Callable[[Change, DataFrame], object]

_SMALL_BATCH_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class WarehouseSink:
    """A streaming sink that writes each micro-batch in a warehouse transaction.

    With a trigger ``interval`` such as ``"1 minute"``, a query runs until stopped; without one, it
    processes the available data and terminates. Checkpoints are stored in the warehouse, so a
    restarted query resumes. Small files are compacted every ``gather_every`` micro-batches.
    """

    warehouse: Warehouse
    interval: str | None = None
    gather_every: int = 16

    def add(self, name: str, df: DataFrame, process_batch: Update) -> StreamingQuery:
        """Start an append-mode query that calls ``process_batch`` with each micro-batch.

        The batch id is committed atomically with the writes, so a batch that Spark replays after
        a restart is skipped if it was committed and reprocessed in full otherwise.
        """
        return self._start(name, df, "append", process_batch)

    def mirror(
        self, name: str, agg_df: DataFrame, process_batch: Update
    ) -> StreamingQuery:
        """Start a complete-mode query that calls ``process_batch`` with the full aggregate.

        ``process_batch`` must overwrite its output so that replays are idempotent. Replayed
        batches are reprocessed because Spark only saves its state when the batch is consumed.
        """
        return self._start(name, agg_df, "complete", process_batch)

    def _start(
        self, name: str, df: DataFrame, mode: str, process_batch: Update
    ) -> StreamingQuery:
        last_batch_key = f"{name}.batch"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(
                self.warehouse.spark
            ), self.warehouse.change() as txn:
                if mode == "append" and batch_id <= txn.notes.get(last_batch_key, -1):
                    return
                previous_batches = {
                    table: list(txn.batches(table)) for table in txn.tables
                }
                process_batch(txn, batch_df)
                txn.notes[last_batch_key] = batch_id
                if (batch_id + 1) % self.gather_every == 0:
                    for table in txn.tables:
                        if txn.batches(table) != previous_batches.get(table):
                            txn.gather_small_batches(table, _SMALL_BATCH_BYTES)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.warehouse.location}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
