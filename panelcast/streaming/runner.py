"""Run streaming queries whose micro-batches update versioned tables.

Spark replays the last micro-batch after a restart, so every batch function must be idempotent.
Combined with the stream's checkpoint, this gives exactly-once semantics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.stored_table import VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` function and the table that it maintains."""

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: VersionedTable

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else as ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.result.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result table."""
        self.start().awaitTermination()
        return self.result.read()
