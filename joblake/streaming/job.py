"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (e.g. '5 minutes') or with availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the stored output."""
        self.start(*streams).awaitTermination()
        return self.read()
