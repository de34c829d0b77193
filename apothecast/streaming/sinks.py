"""Restart-safe file and ``foreachBatch`` sinks for writing streams to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from apothecast.sources.scratch import scratch_scope
from apothecast.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it fails."""
        self.query.awaitTermination()

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.wait()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """The output store and trigger interval for a stream.

    If ``every`` is set, such as ``"1 minute"``, the query runs until stopped; otherwise it processes the available
    data and terminates. Checkpoints are written to the store so that they stay with their tables.
    """

    store: Store
    every: str | None = None

    def append(self, df: DataFrame, table_name: str) -> StreamJob:
        """Append rows to a table, relying on Spark's commit log for exactly-once semantics."""
        table = self.store[table_name]
        query = self._start(
            df.writeStream.format("parquet").option(
                "path", table.stream_folder(df.schema)
            ),
            table_name,
        )
        return StreamJob(query, table.read)

    def merge(
        self,
        df: DataFrame,
        table_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamJob:
        """Pass each micro-batch and its ID to ``process_batch``, which must tolerate a replay of the last batch."""

        def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.store.spark):
                process_batch(batch_df, batch_id)

        query = self._start(
            df.writeStream.outputMode("update").foreachBatch(process_in_scratch_scope),
            table_name,
        )
        return StreamJob(query, self.store[table_name].read)

    def upsert(
        self, aggregates_df: DataFrame, table_name: str, key: Sequence[str]
    ) -> StreamJob:
        """Upsert the groups each micro-batch updates. They hold totals, not increments, so replays are idempotent."""
        return self.merge(
            aggregates_df,
            table_name,
            lambda updates_df, _: self.store[table_name].upsert(updates_df, key),
        )

    def _start(self, writer: DataStreamWriter, table_name: str) -> StreamingQuery:
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation",
            f"{self.store.location}/stream_checkpoints/{table_name}",
        ).start()
