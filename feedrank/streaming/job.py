"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedrank.sources.folders import Folder


class StreamJob(ABC):
    """Updates the tables in `folder` from a stream with exactly-once semantics.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Every write is
    labelled with that ID and skipped if already committed, so a replay causes no data loss or duplicates.
    """

    # Stateless jobs that scan each batch only once can disable caching.
    caches_batches = True

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. An aggregation passes only its updated rows to `write`."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query with the given `DataStreamWriter.trigger` options (default: every minute)."""
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .foreachBatch(self._write_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.caches_batches:
            # Force evaluation so that streaming state is committed even if all writes are skipped.
            batch.persist().count()
        try:
            self.write(batch, f"batch-{batch_id}")
        finally:
            batch.unpersist()
