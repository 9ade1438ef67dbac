"""Jobs that clean, summarise and assess the address points."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.geocoding.point_quality import (
    holdout_report,
    outlying_points,
    postcode_summaries,
)
from firmatlas.geocoding.points import ADDRESS_KEY, deduplicate_addresses
from firmatlas.sources.tables import Tables


def clean_address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate address points to one position per municipality, postcode and house number."""
    addresses = deduplicate_addresses(Tables(spark, data_dir).address_points)
    return addresses.select(*ADDRESS_KEY, "latitude", "longitude", "point_count")


def postcode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postcode with its centre and house number range."""
    return postcode_summaries(Tables(spark, data_dir).address_points)


def point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier points within each postcode, such as those with swapped, zeroed or unsigned coordinates."""
    return outlying_points(Tables(spark, data_dir).address_points)


def nearest_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leave-one-out error of nearest-number geocoding per municipality."""
    return holdout_report(Tables(spark, data_dir).address_points)
