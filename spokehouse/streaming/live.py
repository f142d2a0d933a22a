"""Base class and helpers for streaming tables: input streams, storage paths and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse.operators.frames import create_empty_df
from spokehouse.session import temporary_settings
from spokehouse.sources import files
from spokehouse.sources.raw import RAW_SCHEMAS

# State is never evicted, so it is kept on disk rather than on the heap, unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_raw_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream with a raw table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses when it replays a batch."""
    return stream.withColumn("_batch_time", F.current_timestamp())


def is_first_occurrence() -> Column:
    """Return an aggregate over ``_batch_time`` that is true if a group has appeared in only one batch so far.

    In update mode this flags each group exactly once, like ``dropDuplicates``. However, partial aggregation
    combines duplicates before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return F.min("_batch_time") == F.max("_batch_time")


class LiveTable(ABC):
    """A table maintained from one or more input streams, with its data and checkpoints stored in ``folder``."""

    # Raw table name of each input stream, in argument order.
    FEEDS: tuple[str, ...] = ("bike_rentals",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers that maintain the table, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the queries, using ``every`` as the trigger interval, or ``availableNow`` if unset.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
        after the first run, so choose it for the eventual state size.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            name: value
            for name, value in STATE_STORE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            return [
                writer.option("checkpointLocation", self.path("checkpoints", name))
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def drain(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop the queries and return the table."""
        queries = self.start(*streams, state_partitions=state_partitions)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def path(self, *parts: str) -> str:
        """Return a path inside the table's folder."""
        return files.join_path(self.folder, *parts)

    def _append_files(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self.path(name))

    def _read_files(self, name: str, schema: str) -> DataFrame:
        if not files.exists(self.spark, self.path(name)):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))
