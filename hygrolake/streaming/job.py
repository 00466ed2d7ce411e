"""Base classes for starting and resuming streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hygrolake.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Reads a stream with the schema of `input_table` and stores its tables and checkpoints under `path`."""

    input_table: ClassVar[str] = "readings"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Trigger a micro-batch every `interval`, such as "1 minute". If omitted, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        queries = self.start(stream_df)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators via `foreachBatch`."""

    output_mode: ClassVar[str] = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Override to apply filters and projections. Those applied to a micro-batch are not pushed down to the source."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent, because Spark replays uncommitted batches."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch_df, batch_id)

        return {
            "batches": self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        }
