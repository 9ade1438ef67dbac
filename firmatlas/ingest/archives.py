"""Verifying, parsing and auditing registry archives."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from firmatlas.reporting import report_rows
from firmatlas.schemas import KINDS, LINEAGE_COLUMNS, RECORD_LAYOUTS
from firmatlas.sources.csv_files import field_count, parse_record_fields
from firmatlas.sources.zip_files import (
    BLOCK_BYTES,
    read_archive_records,
    check_archives,
    repartition_by_file,
)
from firmatlas.storage import materialize_with_metrics

# By default, each task parses the total uncompressed size divided by the core count, clamped to this range.
MIN_TASK_BYTES = 16 * 2**20
MAX_TASK_BYTES = 4 * 2**30

_ARCHIVE_METADATA_COLUMNS = ("href", "archive_id", "kind", *LINEAGE_COLUMNS)


class VerifiedArchives:
    """Archives with a ``kind`` column whose checksums have been verified.

    Corruption may not be detectable until an archive's last byte. Verifying first is far cheaper than
    parsing and ensures that a corrupt archive produces no rows, so no staging or rollback is needed.
    Corrupt archives are reported, and ``manifest`` holds the verification result for each archive.
    """

    def __init__(self, archives: DataFrame, task_bytes: int | None = None) -> None:
        self._identity = [
            name for name in _ARCHIVE_METADATA_COLUMNS if name in archives.columns
        ]
        self._with_content = archives if "zip_bytes" in archives.columns else None
        self.manifest, self._totals = materialize_with_metrics(
            check_archives(
                repartition_by_file(archives)
                if self._with_content is None
                else archives
            ),
            "archive-manifest",
            archives=count("*"),
            failed=count("error"),
            unclosed=F.sum("unclosed_members"),
            all_bytes=F.sum("unpacked_bytes"),
            largest_bytes=F.max("unpacked_bytes"),
            **{kind: count_if(col("kind") == kind) for kind in KINDS},
        )
        self.kinds = [kind for kind in KINDS if self._totals[kind]]
        self._cores = archives.sparkSession.sparkContext.defaultParallelism
        bytes_per_core = self._totals["all_bytes"] // self._cores
        self._task_bytes = task_bytes or min(
            max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES
        )
        if self._totals["failed"]:
            failed_df = self.manifest.filter("error IS NOT NULL").select(
                "href", "error"
            )
            report_rows(
                logging.WARNING, "unreadable_archives", "Unreadable archives", failed_df
            )
        if self._totals["unclosed"]:
            unclosed_df = self.manifest.filter("unclosed_members > 0").select(
                "href", "unclosed_members"
            )
            report_rows(
                logging.WARNING,
                "unclosed_quotes",
                "Archives with members that end inside a quote",
                unclosed_df,
            )

    def groups(self, kind: str, group_bytes: int) -> list[Column]:
        """Return filters that split a kind's archives into ``href`` ranges of about ``group_bytes`` uncompressed."""
        if self._totals["all_bytes"] <= group_bytes:
            return [lit(True)]
        preceding_rows = (
            Window.partitionBy("kind")
            .orderBy("href")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        group_id = floor(
            zeroifnull(F.sum("unpacked_bytes").over(preceding_rows)) / group_bytes
        )
        grouped_df = self.manifest.filter(col("kind") == kind).withColumn(
            "group", group_id
        )
        href_ranges = (
            grouped_df.groupBy("group").agg(F.min("href"), F.max("href")).collect()
        )
        return [
            col("href").between(min_href, max_href)
            for _, min_href, max_href in sorted(href_ranges)
        ]

    def records(
        self, kinds: Sequence[str], group_filter: Column | None = None
    ) -> DataFrame:
        """Return the raw records of readable archives of these kinds, optionally limited to one of :meth:`groups`.

        Decompressing an archive cannot be split across tasks. Most archives are parsed in the same task;
        records from an archive much larger than the target task size are repartitioned to avoid skew.
        """
        archive_filter = col("kind").isin(*kinds) & (
            lit(True) if group_filter is None else group_filter
        )
        size_limit = 2 * self._task_bytes
        regular_df = read_archive_records(
            self._selected(archive_filter, col("unpacked_bytes") <= size_limit)
        )
        if self._totals["largest_bytes"] <= size_limit:
            return regular_df
        oversized_df = read_archive_records(
            self._selected(archive_filter, col("unpacked_bytes") > size_limit)
        )
        num_partitions = self._totals["all_bytes"] // self._task_bytes
        chunk_index = floor(col("block") / max(self._task_bytes // BLOCK_BYTES // 4, 1))
        partition_id = pmod(F.hash("href") + chunk_index, num_partitions).cast("int")
        return regular_df.unionByName(
            oversized_df.repartitionById(num_partitions, partition_id)
        )

    def rows(self, kind: str) -> DataFrame:
        """Parse all records of one kind into the full layout, with their source month, archive and member."""
        return self.records([kind]).select(
            parse_record_fields("record", RECORD_LAYOUTS[kind]),
            *LINEAGE_COLUMNS,
            "member_name",
        )

    def audit(self) -> DataFrame:
        """Return each archive's readability, size and counts of irregular records that the parser accepts."""
        expected_fields = coalesce(
            *(
                when(col("kind") == kind, len(layout))
                for kind, layout in RECORD_LAYOUTS.items()
            )
        )
        metrics = {
            "records": count("*"),
            "short_records": count_if(col("surplus_fields") < 0),
            "long_records": count_if(col("surplus_fields") > 0),
            "multiline_records": count_if(col("record").contains("\n")),
        }
        counts_df = (
            self.records(KINDS)
            .withColumn("surplus_fields", field_count("record") - expected_fields)
            .groupBy("href", "kind")
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        is_readable = isnull("error")
        return self.manifest.join(counts_df, ["href", "kind"], "left").select(
            *LINEAGE_COLUMNS,
            is_readable.alias("is_readable"),
            "members",
            "unpacked_bytes",
            *(when(is_readable, zeroifnull(name)).alias(name) for name in metrics),
        )

    def _selected(self, archive_filter: Column, size_filter: Column) -> DataFrame:
        """Return the archives that match both filters, partitioned across the available cores."""
        if self._with_content is None:
            return repartition_by_file(
                self.manifest.filter(archive_filter & size_filter).select(
                    *self._identity
                )
            )
        excluded_df = self.manifest.filter(~size_filter.eqNullSafe(True))
        selected_df = self._with_content.filter(archive_filter).join(
            excluded_df, "href", "left_anti"
        )
        selected_df = selected_df.select(*self._identity, "zip_bytes")
        # A table large enough to give every core a full-size task already gets enough partitions from its scan.
        return (
            selected_df
            if self._task_bytes == MAX_TASK_BYTES
            else selected_df.repartition(self._cores)
        )
