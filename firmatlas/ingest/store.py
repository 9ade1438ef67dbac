"""Parquet storage for the converted registry, with a log of ingested archives."""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    max_by,
    md5,
    struct,
    when,
    zeroifnull,
)

from firmatlas.ingest.archives import VerifiedArchives
from firmatlas.ingest.listing import filter_by_kinds
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.registry.selection import active, filter_by_month, get_latest_month
from firmatlas.reporting import log, reporting_to
from firmatlas.schemas import (
    ESTABLISHMENTS,
    KINDS,
    LINEAGE_COLUMNS,
    RECORD_LAYOUTS,
    STORED_LAYOUTS,
    build_string_schema,
)
from firmatlas.sources.csv_files import parse_record_fields
from firmatlas.sources.outputs import read_partitions, write_partitions
from firmatlas.storage import create_empty_df, has_data_files, glob_paths, materialize

LATEST = "latest"
ARCHIVE_KEY = ["snapshot_month", "kind", "archive_name", "archive_id"]

# By default, progress is committed after this many uncompressed bytes per core.
GROUP_BYTES_PER_CORE = 2**30

# Above this many archives per kind and month, file-open overhead is a large part of every scan.
MANY_ARCHIVES = 256

_LOG_SCHEMA = (
    "snapshot_month string, kind string, archive_name string, href string, "
    "landed_at timestamp, status string, error string, attempted_at timestamp"
)
_FILE_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {build_string_schema(ARCHIVE_KEY)}"


class RegistryStore:
    """A store of active establishments and companies, loaded incrementally and partitioned by archive::

        snapshot_month=2026-02/kind=ESTABELE/archive_name=Estabelecimentos0.zip/archive_id=.../*.parquet
        archive_log/*.parquet

    An archive's id is the hash of its ``href``, since two archives may share a month and a name.
    Its rows are moved into place first and then committed by logging it as converted. Readers see only
    committed archives, and a later run overwrites any uncommitted files. A run can therefore be
    interrupted at any point without losing, duplicating or partially publishing an archive.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, group_bytes: int | None = None
    ) -> None:
        self.spark = spark
        self.group_bytes = (
            group_bytes or GROUP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        self.folder = str(folder).rstrip("/")
        self._log_path = f"{self.folder}/archive_log"

    def month_folder(self, month: str) -> str:
        """Return the path of a month's partition folder."""
        return f"{self.folder}/snapshot_month={month}"

    def ingest(self, archives: DataFrame) -> DataFrame:
        """Convert the archives that are not yet in the store. ``archives`` must have a ``kind`` column.

        Archives are written and logged in groups of about ``group_bytes`` uncompressed, so an interruption loses at
        most one group's work. Returns each archive's key and its ``status`` in this run: converted, failed or skipped.
        """
        archives = _with_archive_id(archives)
        converted_df = self._converted()
        with reporting_to(self.folder):
            pending = VerifiedArchives(
                archives.join(converted_df, ARCHIVE_KEY, "left_anti")
            )
        attempts_df = pending.manifest.select(
            *ARCHIVE_KEY,
            "href",
            "landed_at",
            when(isnull("error"), "converted").otherwise("failed").alias("status"),
            "error",
            current_timestamp().alias("attempted_at"),
        )
        for kind in pending.kinds:
            all_partitions_new = not self._has_leftovers(kind, pending.manifest)
            for group_filter in pending.groups(kind, self.group_bytes):
                self._store(
                    kind, pending.records([kind], group_filter), all_partitions_new
                )
                log_entries_df = attempts_df.filter(
                    (col("kind") == kind) & group_filter
                )
                log_entries_df.hint("rebalance").write.parquet(
                    self._log_path, mode="append"
                )

        skipped_df = archives.join(converted_df, ARCHIVE_KEY, "left_semi").select(
            *ARCHIVE_KEY, lit("skipped").alias("status")
        )
        return attempts_df.select(*ARCHIVE_KEY, "status").unionByName(skipped_df)

    def ingest_month(
        self, archives: DataFrame, kinds: Sequence[str], month: str = LATEST
    ) -> str:
        """Convert one month's archives of the given kinds, and return that month.

        Failed archives are reported and do not block the others. Raises an error if a kind has no
        archives in the month, or if all of them fail.
        """
        month = get_latest_month(archives) if month == LATEST else month
        status_df = self.ingest(
            filter_by_kinds(filter_by_month(archives, month), kinds)
        )
        counts = {
            (kind, status): count
            for kind, status, count in status_df.groupBy("kind", "status")
            .count()
            .collect()
        }
        for kind in kinds:
            converted, skipped, failed = (
                counts.get((kind, status), 0)
                for status in ("converted", "skipped", "failed")
            )
            if not converted + skipped + failed:
                raise FileNotFoundError(f"No {kind} archive for month {month}")
            if not converted + skipped:
                raise RuntimeError(
                    f"None of the {failed} {kind} archives of {month} could be converted"
                )
            log.info(
                "%s archives of %s: %d converted, %d skipped, %d failed",
                kind,
                month,
                converted,
                skipped,
                failed,
            )
        return month

    def read(self, kind: str, month: str) -> DataFrame:
        """Read the rows for a kind and month. Raises ``FileNotFoundError`` if no such archive has been converted."""
        if (
            filter_by_month(self._converted(), month)
            .filter(col("kind") == kind)
            .isEmpty()
        ):
            raise FileNotFoundError(
                f"{self.folder} holds no {kind} data for month {month}"
            )
        return self._rows(kind, month).select(*STORED_LAYOUTS[kind], *LINEAGE_COLUMNS)

    def read_for_reuse(self, kind: str, month: str) -> DataFrame:
        """Like :meth:`read`, but for repeated scans: compacts the data into scratch storage if it has many files."""
        df = self.read(kind, month)
        num_archives = (
            filter_by_month(self._converted(), month)
            .filter(col("kind") == kind)
            .count()
        )
        return materialize(df, "month-rows") if num_archives > MANY_ARCHIVES else df

    def status(self) -> DataFrame:
        """Return the latest attempt for each logged archive, with ``stored_rows`` counted from the stored data."""
        attempts_df = self._log()
        latest_attempt = max_by(
            struct(*attempts_df.drop(*ARCHIVE_KEY).columns),
            struct(isnull("error"), "attempted_at"),
        )
        stored_df = reduce(
            DataFrame.unionByName,
            (self._rows(kind, "*").select(*ARCHIVE_KEY) for kind in KINDS),
        )
        return (
            attempts_df.groupBy(*ARCHIVE_KEY)
            .agg(latest_attempt.alias("last"))
            .join(stored_df.groupBy(*ARCHIVE_KEY).count(), ARCHIVE_KEY, "left")
            .select(*ARCHIVE_KEY, "last.*", zeroifnull("count").alias("stored_rows"))
        )

    def _has_leftovers(self, kind: str, pending_df: DataFrame) -> bool:
        """Check whether an interrupted run left files for a pending archive of this kind, without opening any."""
        subfolders = glob_paths(
            self.spark, self.folder, f"snapshot_month=*/kind={kind}"
        )
        if not subfolders:
            return False
        months = pending_df.select("snapshot_month").fillna("").distinct().collect()
        suffixes = tuple(f"{month}/kind={kind}" for (month,) in months)
        subfolders = [
            subfolder
            for subfolder in subfolders
            if unquote(subfolder).endswith(suffixes)
        ]
        if not subfolders:
            return False
        files_df = read_partitions(
            self.spark, self.folder, _FILE_SCHEMA, subfolders, "binaryFile"
        )
        return not pending_df.join(files_df, "archive_id", "left_semi").isEmpty()

    def _store(self, kind: str, records: DataFrame, all_partitions_new: bool) -> None:
        parsed_df = records.select(
            parse_record_fields("record", RECORD_LAYOUTS[kind]), *ARCHIVE_KEY
        )
        output_df = active(parsed_df) if kind == ESTABLISHMENTS else parsed_df
        write_partitions(
            output_df.select(*STORED_LAYOUTS[kind], *ARCHIVE_KEY),
            self.folder,
            ARCHIVE_KEY,
            True,
            all_partitions_new,
        )

    def _rows(self, kind: str, month_pattern: str) -> DataFrame:
        schema = build_string_schema((*STORED_LAYOUTS[kind], *ARCHIVE_KEY))
        subfolders = glob_paths(
            self.spark, self.folder, f"snapshot_month={month_pattern}/kind={kind}"
        )
        if not subfolders:
            return create_empty_df(self.spark, schema)
        df = read_partitions(self.spark, self.folder, schema, subfolders)
        return skew_safe_join(
            df, self._converted().filter(col("kind") == kind), ARCHIVE_KEY, "left_semi"
        )

    def _converted(self) -> DataFrame:
        return self._log().filter("status = 'converted'").select(*ARCHIVE_KEY)

    def _log(self) -> DataFrame:
        """Read a snapshot of the log. Attempts appended later are not visible in the returned DataFrame."""
        if not has_data_files(self.spark, self._log_path):
            return _with_archive_id(create_empty_df(self.spark, _LOG_SCHEMA))
        return _with_archive_id(
            self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        )


def compare_runs(
    store: RegistryStore, first_run: DataFrame, second_run: DataFrame
) -> DataFrame:
    """Return both :meth:`RegistryStore.ingest` statuses and the stored row count for each archive in ``second_run``."""
    return (
        second_run.withColumnRenamed("status", "second_status")
        .join(first_run, ARCHIVE_KEY, "left")
        .join(
            store.status().select(*ARCHIVE_KEY, "href", "stored_rows"),
            ARCHIVE_KEY,
            "left",
        )
        .select(
            "href",
            *LINEAGE_COLUMNS,
            "kind",
            coalesce("status", lit("absent")).alias("first_status"),
            "second_status",
            "stored_rows",
        )
    )


def _with_archive_id(archives: DataFrame) -> DataFrame:
    return archives.withColumn("archive_id", md5("href"))
