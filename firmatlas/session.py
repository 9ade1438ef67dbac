"""SparkSession factory with default settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Registry rows compress well and are expensive to clean, so even a few megabytes benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.files.openCostInBytes": "512KB",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value from spark-submit is used."""
    conf = (
        SparkConf()
        .setAppName("firmatlas")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
