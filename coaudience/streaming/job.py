"""Base class and helpers for streaming jobs: storage paths, query startup and the upsert sink."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coaudience.sources.upsert_store import Transaction, UpsertStore
from coaudience.workspace import get_parallelism, session_defaults

# State is unbounded without a watermark, so keep it on disk with changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming job that stores its output and checkpoint under ``path``.

    When restarted with the same ``path``, the job resumes from its checkpoint with exactly-once
    semantics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.output_path = f"{path}/output"
        self.checkpoint_path = f"{path}/checkpoint"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream_df`` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.checkpoint_path
        )
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with session_defaults(self.spark, ROCKSDB_STATE_CONFIG | shuffle_config):
            return writer.trigger(**trigger).start()


def get_batch_transaction_id(batch_id: int) -> str:
    """Return a micro-batch's transaction ID, which is stable when Spark replays the batch."""
    return f"batch-{batch_id}"


def create_upsert_sink(
    updates_df: DataFrame,
    store: UpsertStore,
    stage_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a sink for a stateful stream, running ``stage_batch`` in one transaction per batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has(get_batch_transaction_id(batch_id)):
            # A replayed batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.deliver(get_batch_transaction_id(batch_id)) as transaction:
            stage_batch(transaction, batch_df)

    return updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
