"""Base class for all streaming views."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimwright.session import temporary_settings
from claimwright.sources.versioned import MergeFunction, VersionedTable

# Claim lines may arrive arbitrarily late, so state never expires and must be able to outgrow the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingView(ABC):
    """A materialized view maintained incrementally from a stream of claim lines.

    ``folder`` contains both the stream's checkpoint and its tables, which must be kept together. Each micro-batch
    is committed with its batch id as the version, so restarting on the same folder resumes with exactly-once
    semantics. Static inputs are assumed not to change while the folder is in use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Apply the streaming transformations. After an aggregation, each micro-batch contains only updated rows."""
        return lines

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. The same batch may be replayed after a restart."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result over all claim lines processed so far."""

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="10 minutes"``."""
        writer = (
            self.prepare(lines)
            .writeStream.outputMode("update")
            .foreachBatch(self.take_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with temporary_settings(lines.sparkSession, STATE_STORE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, lines: DataFrame) -> DataFrame:
        """Process all available claim lines, stop, and return the result."""
        self.start(lines, availableNow=True).awaitTermination()
        return self.current()

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge: MergeFunction | None = None,
        **options,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, merge, **options
        )
