"""Shared streaming infrastructure: checkpointing, idempotent batch writes and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peermart.operators.joins import estimated_bytes
from peermart.scratch import scratch_folder

# Use RocksDB because state never expires and would outgrow Spark's default on-heap state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
_REPLAYED_BYTES_PER_STORE = 256 * 1024 * 1024


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one shared folder.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Writes are keyed by
    batch ID, so a retry replaces the first attempt. Jobs do not use watermarks because metrics can
    be restated years later and late data must not be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new or updated rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its last completed micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Without a trigger interval, such as ``1 minute``, it processes available data and stops.
        ``state_partitions`` cannot change after the first start. It defaults to the session's
        shuffle partition count and never depends on the number of active executors.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        with _state_settings(self.spark, state_partitions):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )


@contextmanager
def _state_settings(spark: SparkSession, num_partitions: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = num_partitions or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY
    )
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_parquet_stream(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a location, spreading any backlog over multiple micro-batches.

    ``maxFileAge`` is raised because by default Spark ignores files a week older than the newest.
    """
    max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(location)


def replay(job: StreamJob, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay a static table through a job in two halves, restarting the query between them.

    Rows are split by a hash of ``keys``, so the second half updates results from the first.
    The input size is known up front and determines the number of state partitions.
    """
    input_folder = scratch_folder(job.spark, "inbox")
    in_first_half = F.xxhash64(*keys) < 0
    estimated_partitions = estimated_bytes(source_df) // _REPLAYED_BYTES_PER_STORE
    state_partitions = max(
        estimated_partitions, job.spark.sparkContext.defaultParallelism
    )
    for index, predicate in enumerate((in_first_half, ~in_first_half)):
        source_df.filter(predicate).write.parquet(f"{input_folder}/delivery-{index}")
        stream_df = read_parquet_stream(
            job.spark, f"{input_folder}/*", source_df.schema
        )
        job.start(stream_df, state_partitions=state_partitions).awaitTermination()
    return job.read()
