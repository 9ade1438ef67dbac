"""Discovery of months and archives in the publisher's listing or in a landing folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    length,
    lit,
    split,
    substring_index,
    try_element_at,
    when,
)

from firmatlas.functions.text import full_match
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.reporting import report_rows
from firmatlas.schemas import KINDS
from firmatlas.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

MONTH_PATTERN = "[0-9]{4}-[0-9]{2}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_landed_archives(
    spark: SparkSession, folder: str, as_stream: bool = False
) -> DataFrame:
    """List the non-empty files in the ``YYYY-MM`` subfolders of ``folder`` without reading their content."""
    reader = (
        spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        if as_stream
        else spark.read
    )
    files_df = reader.load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    return files_df.select(
        col("path").alias("href"),
        _parent_folder_name("path").alias("snapshot_month"),
        substring_index("path", "/", -1).alias("archive_name"),
        col("modificationTime").alias("landed_at"),
        col("length").alias("size_bytes"),
    ).filter(full_match("snapshot_month", MONTH_PATTERN))


def filter_by_kinds(archives: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return one row per ZIP archive and ``kind`` found in its file name, matched case-insensitively."""
    return archives.withColumn("kind", explode(_kinds_in_filename(kinds)))


def with_kind(archives: DataFrame) -> DataFrame:
    """Return one row per registry ZIP archive with its ``kind``. Names matching both kinds count as establishments."""
    return archives.withColumn("kind", get(_kinds_in_filename(KINDS), 0)).filter(
        "kind IS NOT NULL"
    )


def list_published_months(listing: DataFrame) -> DataFrame:
    """List the ``YYYY-MM`` folders in ascending order, as ``snapshot_month`` and ``is_latest``."""
    months_df = _select_month_folders(listing).distinct()
    latest_month = months_df.select(F.max("snapshot_month")).scalar()
    return months_df.withColumn(
        "is_latest", col("snapshot_month") == latest_month
    ).orderBy("snapshot_month")


def list_published_archives(
    listing: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """List the archives of each kind directly under a month folder, and report months that are missing a kind."""
    files_df = _select_files(listing).filter(
        full_match("snapshot_month", MONTH_PATTERN)
    )
    archives_df = filter_by_kinds(files_df, kinds).select(
        "href", "kind", "snapshot_month", "archive_name", "size_bytes"
    )

    found_kinds_df = files_df.select(
        "snapshot_month", explode_outer(_kinds_in_filename(kinds)).alias("kind")
    )
    missing_kinds_df = (
        found_kinds_df.unionByName(
            _select_month_folders(listing), allowMissingColumns=True
        )
        .groupBy("snapshot_month")
        .agg(array_except(lit(list(kinds)), collect_set("kind")).alias("kinds"))
        .select("snapshot_month", explode("kinds").alias("kind"))
    )
    report_rows(
        logging.WARNING,
        "incomplete_months",
        "Months without archives of a kind",
        missing_kinds_df,
    )
    return archives_df


def reconcile_landed(listing: DataFrame, archives: DataFrame) -> DataFrame:
    """Reconcile landed archives against the listing by path and size, for the months present in ``archives``."""
    months_df = archives.select("snapshot_month").distinct()
    expected_df = skew_safe_join(
        _select_files(listing), months_df, ["snapshot_month"], "left_semi"
    )
    archive_size = (
        length("zip_bytes") if "zip_bytes" in archives.columns else col("size_bytes")
    )
    listed_bytes = col("listed_bytes")
    landed_bytes = col("landed_bytes")
    status = (
        when(landed_bytes.isNull(), "missing")
        .when(listed_bytes.isNull(), "unlisted")
        .when(listed_bytes != landed_bytes, "wrong_size")
        .otherwise("complete")
    )
    return (
        expected_df.select("href", col("size_bytes").alias("listed_bytes"))
        .join(
            archives.select("href", archive_size.cast("long").alias("landed_bytes")),
            "href",
            "full",
        )
        .withColumn("status", status)
    )


def _kinds_in_filename(kinds: Sequence[str]) -> Column:
    unknown_kinds = [kind for kind in kinds if kind not in KINDS]
    if unknown_kinds:
        raise ValueError(
            f"Unknown archive kind {', '.join(unknown_kinds)}; choose from {', '.join(KINDS)}"
        )
    filename = col("archive_name")
    return array_compact(
        array(*(when(filename.rlike(rf"(?is){kind}.*\.zip\z"), kind) for kind in kinds))
    )


def _parent_folder_name(path_col: str) -> Column:
    return try_element_at(split(path_col, "/"), lit(-2))


def _select_files(listing: DataFrame) -> DataFrame:
    files_df = listing.filter(~col("is_dir")).withColumnRenamed(
        "entry_name", "archive_name"
    )
    return files_df.withColumn("snapshot_month", _parent_folder_name("href"))


def _select_month_folders(listing: DataFrame) -> DataFrame:
    folders_df = listing.filter(col("is_dir") & full_match("entry_name", MONTH_PATTERN))
    return folders_df.select(col("entry_name").alias("snapshot_month"))
