"""Base class for streaming jobs: a file source, a checkpoint and idempotent micro-batches.

Jobs must retain every call and accept late rows, so no watermark can bound a state store. State is
kept in date-partitioned tables instead: each micro-batch reads and rewrites only the affected
partitions, using batch operators that pre-aggregate or split skewed keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quayside.sources.inputs import SCHEMAS


class StreamJob(ABC):
    """A streaming job over Parquet files with the schema of the input table ``source``.

    Tables and the checkpoint are stored under ``folder``. A new job with the same folder resumes
    from that checkpoint.
    """

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch. Must be idempotent, as a restart can replay the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output from its stored tables."""

    def read(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        """Stream rows from ``input_path``, which may be another stream's output."""
        return reader.schema(SCHEMAS[self.source]).parquet(
            input_path, recursiveFileLookup=True
        )

    def start(
        self, input_path: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Poll ``input_path`` every ``interval``; if unset, process the available data and stop."""
        reader = self.spark.readStream
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(self.read(reader, input_path))
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
