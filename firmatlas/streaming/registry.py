"""Streaming jobs over incoming archives and registry rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_set,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    when,
)

from firmatlas.functions.identifiers import full_cnpj
from firmatlas.geocoding.cascade import prepare_municipal_rows, geocode_subset
from firmatlas.ingest.listing import with_kind
from firmatlas.ingest.store import RegistryStore
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.registry.selection import active, is_active
from firmatlas.sources.outputs import read_partitions, write_partitions
from firmatlas.storage import create_empty_df, has_data_files, materialize
from firmatlas.streaming.job import StreamingJob
from firmatlas.streaming.keyed_table import KeyedTable


class ArchiveIngest(StreamingJob):
    """Ingests archives into a :class:`RegistryStore` as they land. Failed archives are logged and skipped."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = RegistryStore(spark, self.folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to registry archives."""
        return with_kind(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the micro-batch. The store skips archives it already holds, so replays are idempotent."""
        self.store.ingest(batch_df)

    def result(self) -> DataFrame:
        """Return converted and failed archive counts, stored rows and the latest landing time per month and kind."""
        return (
            self.store.status()
            .groupBy("snapshot_month", "kind")
            .agg(
                count_if(col("status") == "converted").alias("converted_archives"),
                count_if(col("status") == "failed").alias("failed_archives"),
                F.sum("stored_rows").alias("stored_rows"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )


class EstablishmentGeocoder(StreamingJob):
    """Geocodes incoming active establishments against municipal ``points`` into a table partitioned by month."""

    schema = (
        "snapshot_month string, cnpj string, uf string, municipio string, cep string, numero string, "
        "stage string, latitude double, longitude double"
    )

    def __init__(self, spark: SparkSession, folder: str, points: DataFrame) -> None:
        super().__init__(spark, folder)
        self.points = points
        self.table_path = f"{self.folder}/geocoded"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter to active rows and clean them. The projection here enables column pruning in the file scan."""
        prepared_df = prepare_municipal_rows(active(stream))
        return prepared_df.select(
            "snapshot_month", "cnpj", "uf", "municipio", "siafi", "cep", "numero"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Geocode the micro-batch and write it to its own partition within each month, which a replay overwrites."""
        geocoded = geocode_subset(batch_df, self.points).drop("siafi")
        write_partitions(
            geocoded.withColumn("batch", lit(batch_id)),
            self.table_path,
            ["snapshot_month", "batch"],
        )

    def result(self) -> DataFrame:
        """Return all geocoded rows."""
        empty_df = create_empty_df(self.spark, self.schema)
        if not has_data_files(self.spark, self.table_path):
            return empty_df
        return read_partitions(
            self.spark, self.table_path, f"{self.schema}, batch bigint"
        ).select(*empty_df.columns)


class Watchlist(StreamingJob):
    """Tracks the status and status changes of each watchlisted tax ID. Snapshots may arrive out of order.

    The table stores the months in which an ID was seen and those in which it was active. Merging these
    sets is order-independent, and the other columns are derived from them after each merge.
    """

    schema = (
        "cnpj string, months_seen bigint, last_month string, is_active boolean, status_changes bigint, "
        "last_change_month string, seen_in array<string>, active_in array<string>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, watchlist_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.listed = watchlist_df
        self.table = KeyedTable(spark, f"{self.folder}/status", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Project each row to its tax ID, snapshot month and active flag."""
        return stream.select(
            full_cnpj().alias("cnpj"),
            col("snapshot_month").alias("month"),
            is_active().alias("was_active"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's rows for watchlisted IDs with their history from earlier batches."""
        new_df = materialize(
            skew_safe_join(batch_df, self.listed, ["cnpj"], "left_semi").distinct(),
            "sightings",
        )
        previous_df = (
            self.table.read(before_batch=batch_id)
            .join(new_df, "cnpj", "left_semi")
            .withColumn("month", explode("seen_in"))
            .select(
                "cnpj",
                "month",
                array_contains("active_in", col("month")).alias("was_active"),
            )
        )
        merged_df = (
            new_df.unionByName(previous_df)
            .groupBy("cnpj")
            .agg(
                sort_array(collect_set("month")).alias("seen_in"),
                sort_array(collect_set(when(col("was_active"), col("month")))).alias(
                    "active_in"
                ),
            )
        )
        self.table.upsert(_with_status(merged_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per watchlisted tax ID that has appeared in any snapshot."""
        return self.table.read().drop("seen_in", "active_in")


def _with_status(history_df: DataFrame) -> DataFrame:
    def was_active(month: Column) -> Column:
        return array_contains("active_in", month)

    change_months = F.filter(
        "seen_in",
        lambda month, i: was_active(month) != was_active(get("seen_in", i - 1)),
    )
    return history_df.select(
        "cnpj",
        size("seen_in").cast("long").alias("months_seen"),
        array_max("seen_in").alias("last_month"),
        was_active(array_max("seen_in")).alias("is_active"),
        size(change_months).cast("long").alias("status_changes"),
        array_max(change_months).alias("last_change_month"),
        "seen_in",
        "active_in",
    )
