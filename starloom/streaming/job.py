"""Base class for starting and draining Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime.scratch import scratch_scope
from starloom.storage.warehouse import Warehouse


class StreamingJob(ABC):
    """A job that applies each micro-batch of a stream to a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self._checkpoint = warehouse.stream_checkpoint(name)

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, even when retried after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's latest committed result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without an interval, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._apply_and_release)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, interval=None).awaitTermination()
        return self.read()

    def _apply_and_release(self, batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, epoch_id)
