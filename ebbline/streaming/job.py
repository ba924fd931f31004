"""Base class for streaming jobs: output directory, checkpointing and run modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "15 minutes"}


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in ``folder`` and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, source_df: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start the queries, passing ``trigger_options`` to ``DataStreamWriter.trigger``.

        By default, the queries run until stopped.
        """
        return [
            writer.trigger(**(trigger_options or DEFAULT_TRIGGER)).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(source_df).items()
        ]

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        queries = self.start(source_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()
