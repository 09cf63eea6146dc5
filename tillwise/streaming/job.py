"""Base classes for streaming jobs: checkpointing, triggers and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import tune_partitioning_for, is_local_mode
from tillwise.sources import files
from tillwise.sources.scratch import materialize, scratch_scope

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`. Keys stay in state indefinitely because duplicates may arrive late."""
    return stream.dropDuplicates([key])


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder`; reuse it to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if omitted, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        dir_entries = files.list_names(self.spark, self.folder)
        if "started" in dir_entries and "checkpoint" not in dir_entries:
            # Batch IDs would restart from zero, so new batches would be mistaken for replays.
            raise RuntimeError(
                f"the checkpoint in {self.folder} is gone; start in a new folder"
            )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _query_start_lock, self._state_settings():
            query = writer.trigger(**trigger).start()
        if "started" not in dir_entries:
            files.create_marker(self.spark, f"{self.folder}/started")
        return query

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Temporarily apply state store defaults without overriding explicit settings.

        A query copies the session config at startup, so the defaults can be unset afterwards.
        """
        conf = self.spark.conf
        defaults = dict(_STATE_STORE_CONFIG)
        if is_local_mode(self.spark):
            # Each shuffle partition has its own state store and is never coalesced at runtime.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        missing = {
            key: value for key, value in defaults.items() if not conf.get(key, None)
        }
        for key, value in missing.items():
            conf.set(key, value)
        try:
            yield
        finally:
            for key in missing:
                conf.unset(key)


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to versioned tables.

    Batch n reads the tables as of version n and commits version n + 1. Replays after a restart are
    idempotent: the batch reads the same state and skips any writes that were already committed.
    """

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to what `apply` needs."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply the batch to the job's tables and commit them as `version`."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a `foreachBatch` writer that materializes each batch and passes it to `apply`.

        A materialized batch is computed once, has a known size and allows adaptive query execution.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                materialized = materialize(self.condense(batch), self.spark)
                self.apply(tune_partitioning_for(materialized), batch_id + 1)

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
