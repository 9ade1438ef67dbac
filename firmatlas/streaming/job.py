"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmatlas.storage import brief_scratch, session_settings

# State grows with the number of keys, so keep it on executor disks in RocksDB rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that writes micro-batches to ``folder``.

    Spark replays the last micro-batch if a job stops before committing it to the checkpoint. Every
    :meth:`write_batch` implementation must be idempotent, so that each row is counted exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._write_and_tidy)
        )
        defaults = {
            # State is never repartitioned, and Spark's default of 200 partitions suits few clusters.
            "spark.sql.shuffle.partitions": str(
                2 * self.spark.sparkContext.defaultParallelism
            ),
            **_ROCKSDB_STATE_SETTINGS,
        }
        missing_settings = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_settings(self.spark, missing_settings):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _write_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with brief_scratch(self.spark):
            self.write_batch(batch_df, batch_id)
