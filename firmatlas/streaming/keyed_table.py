"""Keyed upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from firmatlas.sources.outputs import read_partitions, write_output
from firmatlas.storage import create_empty_df, glob_paths

BATCHES_PER_SNAPSHOT = 10


class KeyedTable:
    """A merge-on-read table updated by a stream. The first column of ``schema`` is the primary key.

    Each batch writes only its changed rows to ``batch=<id>``, and readers take the latest row per key.
    Every tenth batch writes a full snapshot, so a reader never opens more than ten partitions. Partitions
    older than the latest snapshot are no longer read and can be expired by a storage lifecycle policy.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in ``changes``, whose keys must be unique. Replaying a batch is idempotent."""
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            previous_df = self._versions(self._batches(batch_id))
            changes = _get_latest_per_key(
                previous_df.unionByName(changes.withColumn("batch", lit(batch_id)))
            )
        write_output(changes, self.folder, f"batch={batch_id}")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before ``before_batch``."""
        batch_ids = self._batches(before_batch)
        versions = self._versions(batch_ids)
        return (
            _get_latest_per_key(versions)
            if len(batch_ids) > 1
            else versions.drop("batch")
        )

    def _batches(self, before_batch: int | None) -> list[int]:
        """Return the IDs of committed batches from the latest snapshot onwards."""
        markers = glob_paths(self.spark, self.folder, "batch=*/_SUCCESS")
        committed = [
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        ]
        committed = [
            batch for batch in committed if before_batch is None or batch < before_batch
        ]
        latest_snapshot = max(
            (batch for batch in committed if batch % BATCHES_PER_SNAPSHOT == 0),
            default=0,
        )
        return [batch for batch in committed if batch >= latest_snapshot]

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return read_partitions(
            self.spark,
            self.folder,
            schema,
            [f"{self.folder}/batch={batch}" for batch in batch_ids],
        )


def _get_latest_per_key(versions: DataFrame) -> DataFrame:
    key, *value_cols = versions.drop("batch").columns
    return (
        versions.groupBy(key)
        .agg(max_by(struct(*value_cols), "batch").alias("newest"))
        .select(key, "newest.*")
    )
