"""Persistent tables updated by streaming queries with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ripeness.sources.keyed_table import KeyedTable

_POLL_SECONDS = 5


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and results in one folder.

    Spark records each batch's input offsets before running it, and replays an unfinished batch on
    restart. Results are keyed by batch ID, so a replay neither loses nor duplicates data.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self._stream = stream
        self._folder = folder

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's results. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all committed batches."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an `interval` such as `1 minute`, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._stream.writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(**trigger)
            .start()
        )


class LiveTable(StreamJob):
    """The materialized result of a streaming aggregation. Each batch upserts only the keys that it changed."""

    def __init__(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        folder: str,
        schema: StructType | None = None,
    ):
        super().__init__(updates, folder)
        self._table = KeyedTable(
            updates.sparkSession, f"{folder}/table", schema or updates.schema, keys
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


def run_streams(*jobs: StreamJob, interval: str | None = None) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise its error."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(job.start(interval) for job in jobs)
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
