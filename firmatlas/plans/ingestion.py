"""Jobs that discover, validate and ingest the registry archives."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.ingest.archives import VerifiedArchives
from firmatlas.ingest.listing import (
    filter_by_kinds,
    list_published_archives,
    list_published_months,
    reconcile_landed,
    with_kind,
)
from firmatlas.ingest.store import RegistryStore
from firmatlas.schemas import COMPANIES, ESTABLISHMENTS, KINDS, LINEAGE_COLUMNS
from firmatlas.sources.tables import Tables
from firmatlas.storage import new_scratch_path


def snapshot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published snapshot months, flagging the latest."""
    return list_published_months(Tables(spark, data_dir).file_listing)


def select_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's establishment and company archives from the publisher's listing."""
    return list_published_archives(Tables(spark, data_dir).file_listing)


def reconcile_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each listed or landed file, showing which must be downloaded again."""
    tables = Tables(spark, data_dir)
    return reconcile_landed(tables.file_listing, tables.registry_archives)


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt archives, and the short, long and multi-line records in the readable ones."""
    return VerifiedArchives(
        with_kind(Tables(spark, data_dir).registry_archives)
    ).audit()


def scan_registry_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every establishment record from the landed archives, with all data and lineage columns."""
    return VerifiedArchives(
        filter_by_kinds(Tables(spark, data_dir).registry_archives, [ESTABLISHMENTS])
    ).rows(ESTABLISHMENTS)


def ingest_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest month's establishment archives, and return the active rows as stored."""
    return _ingest_latest(spark, data_dir, output_dir, ESTABLISHMENTS)


def ingest_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the latest month's company archives, and return the rows as stored."""
    return _ingest_latest(spark, data_dir, output_dir, COMPANIES)


def ingest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest the latest month's establishment and company archives, and return each archive's status."""
    store = RegistryStore(spark, output_dir or new_scratch_path(spark, "registry"))
    store.ingest_month(Tables(spark, data_dir).registry_archives, KINDS)
    return store.status().select(*LINEAGE_COLUMNS, "kind", "status", "stored_rows")


def _ingest_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    store = RegistryStore(spark, output_dir or new_scratch_path(spark, "registry"))
    month = store.ingest_month(Tables(spark, data_dir).registry_archives, [kind])
    return store.read(kind, month)
