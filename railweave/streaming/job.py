"""Base classes for streaming jobs, with a state and output directory and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railweave.storage.store import KeyedStore
from railweave.storage.workspace import materialize, scratch_space

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for a streaming job that maintains tables in ``folder``.

    Spark replays an interrupted batch from its checkpoint, and batch writes are idempotent, so a job
    can be stopped at any time and restarted on the same directory. Jobs use no watermark because edits
    and releases must be processed however late they arrive. State grows with the number of keys and
    is stored off-heap in RocksDB, unless the session configures another state store provider.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, which defaults to ``availableNow``."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space():
                self.write_batch(batch_df, batch_id)

        with _use_rocksdb_state_store(stream.sparkSession):
            return (
                self.transform(stream)
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(write_batch_with_cleanup)
                .trigger(**(trigger or {"availableNow": True}))
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming aggregation that upserts changed rows into a table with one row per ``key``."""

    key: tuple[str, ...]

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: the batch must execute exactly once, even on replay, for Spark to advance its state.
        self._store(batch_df.sparkSession).commit(batch_id, materialize(batch_df))

    def result(self) -> DataFrame:
        return self._store(self.spark).read()

    def _store(self, spark: SparkSession) -> KeyedStore:
        return KeyedStore(spark, f"{self.folder}/table", self.key)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for queries started in this context, which copy the session config at startup."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
