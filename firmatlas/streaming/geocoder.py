"""Streaming jobs over the geocoder response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    lit,
    sha2,
    struct,
    timestamp_seconds,
    to_json,
    unhex,
    unix_micros,
    unix_seconds,
)

from firmatlas.geocoding.fallback import build_response_cache, parse_responses
from firmatlas.sources.outputs import (
    rebalance_for_write,
    read_partitions,
    write_partitions,
)
from firmatlas.storage import glob_paths, materialize, materialize_with_metrics
from firmatlas.streaming.job import StreamingJob
from firmatlas.streaming.keyed_table import KeyedTable

# A response logged more than this long after its request counts as late.
LATENESS_THRESHOLD = "10 minutes"

_HEALTH_AGGREGATES = {
    "requests": "count(*)",
    "http_errors": "count_if(outcome = 'http_error')",
    "accepted": "count_if(outcome = 'accepted')",
    "late_rows": "count_if(is_late)",
}


class GeocoderCache(StreamingJob):
    """Maintains the latest accepted response for each query text, regardless of arrival order."""

    output_mode = "update"
    schema = (
        "query_text string, responses bigint, last_fetched_at timestamp, "
        "latitude double, longitude double, answered_at timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the same aggregation as the batch jobs."""
        return build_response_cache(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the cache entries updated by this micro-batch."""
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the current cache table."""
        return self.table.read()


class GeocoderHealth(StreamingJob):
    """Counts requests, errors, hits and late rows per UTC hour, deduplicating repeated log rows.

    Arbitrarily late rows are counted without using the state store. Digests of the rows counted so far are
    partitioned by request date, and each micro-batch is deduplicated only against the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in _HEALTH_AGGREGATES)
        self.table = KeyedTable(
            spark, f"{self.folder}/table", f"hour_start timestamp, {counts_schema}"
        )
        self._digests_path = f"{self.folder}/digests"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Project each response to its digest and the columns needed for the hourly counts."""
        timestamps = (
            unix_micros(name).alias(name) for name in ("fetched_at", "logged_at")
        )
        row_json = to_json(
            struct("query_text", "response_body", "http_status", *timestamps)
        )
        epoch_hour = floor(unix_seconds("fetched_at") / 3600)
        return parse_responses(stream).select(
            unhex(sha2(row_json, 256)).alias("digest"),
            timestamp_seconds(epoch_hour * 3600).alias("hour_start"),
            "outcome",
            expr(f"logged_at > fetched_at + INTERVAL {LATENESS_THRESHOLD}").alias(
                "is_late"
            ),
            floor(epoch_hour / 24).alias("day"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate against earlier batches, store the new digests and update the hourly counts."""
        new_df, metrics = materialize_with_metrics(
            batch_df.distinct(), "replies", days=collect_set("day")
        )
        days = ",".join(map(str, metrics["days"] or ()))
        digest_paths = (
            glob_paths(self.spark, self._digests_path, f"day={{{days}}}/batch=*")
            if days
            else []
        )
        if previous_paths := [
            path for path in digest_paths if int(path.rpartition("=")[2]) < batch_id
        ]:
            seen_df = read_partitions(
                self.spark, self._digests_path, "digest binary", previous_paths
            )
            new_df = materialize(
                new_df.join(seen_df.select("digest"), "digest", "left_anti"),
                "new-replies",
            )
        digests = rebalance_for_write(
            new_df.select("digest", "day", lit(batch_id).alias("batch")), "day"
        )
        write_partitions(digests, self._digests_path, ["day", "batch"])

        deltas = new_df.groupBy("hour_start").agg(
            *(expr(sql).alias(name) for name, sql in _HEALTH_AGGREGATES.items())
        )
        previous_counts = self.table.read(before_batch=batch_id).join(
            deltas, "hour_start", "left_semi"
        )
        totals = (F.sum(name).alias(name) for name in _HEALTH_AGGREGATES)
        self.table.upsert(
            deltas.unionByName(previous_counts).groupBy("hour_start").agg(*totals),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the hourly counts with a ``hit_rate`` column."""
        return self.table.read().withColumn(
            "hit_rate", col("accepted") / col("requests")
        )
