"""Write and read named Snappy-compressed Parquet outputs.

Each output is a subdirectory, named by the job, of a directory chosen by the caller. It is replaced
using Spark's overwrite mode, and nothing else in the caller's directory is modified.
"""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmatlas.storage import create_marker, glob_paths, session_settings

COMPRESSION = "snappy"
RETIRED_MARKER = "_RETIRED"

# Opening a file costs more than writing a few kilobytes of rows, so keep small writes spread across all cores.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}


def write_output(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite output ``name``, write a _SUCCESS marker and read it back. An empty output keeps its schema."""
    path = f"{folder}/{name}"
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(path, mode="overwrite", compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by the partition columns to reduce the number of output files. Spark splits oversized partitions."""
    return rows.hint("rebalance", *columns)


def write_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    keep_others: bool = True,
    all_new: bool = False,
) -> None:
    """Write ``rows`` partitioned by ``columns``, overwriting existing partitions.

    With ``keep_others``, partitions absent from ``rows`` are preserved, and new partitions are committed
    only once all are written. Spark replaces partitions sequentially, which is slow for thousands of
    them; set ``all_new`` to skip that step when none of the partitions exists yet.
    """
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    if keep_others and all_new:
        # With the default attempt ID, completed tasks from a killed write would be committed along with this one.
        writer = rows.write.mode("append").option(
            "mapreduce.job.application.attempt.id", uuid4().int % 2**31
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
    with session_settings(rows.sparkSession, _SMALL_PARTITION_SETTINGS):
        writer.parquet(path, partitionBy=list(columns), compression=COMPRESSION)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partitions: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read a partitioned table, or only the given partition paths. The schema keeps partition codes as strings."""
    # By default, Spark launches one listing task per partition directory.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with session_settings(spark, settings):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .load(list(partitions or [path]), fmt)
        )


def retire_partitions(
    spark: SparkSession, path: str, column: str, values: Sequence[str]
) -> set[str]:
    """Mark the partitions for ``values`` as retired and return the values whose partition exists.

    No data is deleted. Overwriting a partition clears its marker.
    """
    partitions = {
        unquote(subdir.rpartition("=")[2]): subdir
        for subdir in glob_paths(spark, path, f"{column}=*")
    }
    retired = partitions.keys() & set(values)
    for value in retired:
        create_marker(spark, f"{partitions[value]}/{RETIRED_MARKER}")
    return retired


def read_current_partitions(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a partitioned table, excluding retired partitions. Raise ``FileNotFoundError`` if none remain."""
    retired = {
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, path, f"{column}=*/{RETIRED_MARKER}")
    }
    current = [
        partition
        for partition in glob_paths(spark, path, f"{column}=*")
        if partition not in retired
    ]
    if not current:
        raise FileNotFoundError(f"No current output at {path}")
    return spark.read.option("basePath", path).parquet(*current)
