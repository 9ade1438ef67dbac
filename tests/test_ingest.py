"""Test archive ingestion against Python's standard readers and with interrupted runs, retries and corrupt input."""

import hashlib
import io
import logging
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, md5, spark_partition_id

from firmatlas.ingest.archives import VerifiedArchives
from firmatlas.ingest.listing import list_landed_archives, filter_by_kinds, with_kind
from firmatlas.ingest.store import ARCHIVE_KEY, RegistryStore, compare_runs
from firmatlas.plans import ingestion, steps
from firmatlas.schemas import (
    COMPANIES,
    ESTABLISHMENT_COLUMNS,
    ESTABLISHMENTS,
    RAW_ESTABLISHMENT_COLUMNS,
)
from firmatlas.sources.outputs import write_partitions
from tests.brute_force import pad_or_truncate, unpack_archive
from tests.comparison import assert_same_rows
from tests.tables import (
    archive,
    company,
    to_csv_text,
    make_establishment,
    table,
    make_zip,
)

COLUMN_COUNTS = {ESTABLISHMENTS: 30, COMPANIES: 7}


@pytest.fixture(scope="module")
def sample_archives(sample_dir):
    """Return the month, name, kind and unpacked members of each registry archive."""
    return [
        (
            row["snapshot_month"],
            row["archive_name"],
            kind,
            unpack_archive(row["zip_bytes"]),
        )
        for row in pq.read_table(f"{sample_dir}/registry_archives.parquet").to_pylist()
        for kind in COLUMN_COUNTS
        if kind in row["archive_name"].upper()
        and row["archive_name"].lower().endswith(".zip")
    ]


def raw_rows(archives, target_kind):
    return [
        (*pad_or_truncate(record, COLUMN_COUNTS[kind]), month, name, member)
        for month, name, kind, members in archives
        if kind == target_kind
        for member, records in (members or {}).items()
        for record in records
    ]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in directory.glob("snapshot_month=*/**/*.parquet")
    }


def write_corrupt_file(base_dir, archive_row):
    """Write a synthetic, unreadable Parquet file to the partition directory of a company archive."""
    partition_values = archive_row | {
        "kind": COMPANIES,
        "archive_id": hashlib.md5(archive_row["href"].encode()).hexdigest(),
    }
    partition_dir = base_dir.joinpath(
        *(f"{name}={partition_values[name]}" for name in ARCHIVE_KEY)
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("made-up junk")


def test_raw_scans_match_stdlib_readers(spark, sample_dir, sample_archives, caplog):
    assert_same_rows(
        ingestion.scan_registry_archives(spark, sample_dir).collect(),
        raw_rows(sample_archives, ESTABLISHMENTS),
    )
    assert_same_rows(
        steps.scan_zip_csv(spark, sample_dir).collect(),
        raw_rows(sample_archives, COMPANIES),
    )
    assert all(
        name in caplog.text
        for _, name, _, members in sample_archives
        if members is None
    )


def test_latest_month_is_stored_with_active_establishments_only(
    spark, sample_dir, sample_archives
):
    latest_archives = [
        entry
        for entry in sample_archives
        if entry[0] == max(month for month, *_ in sample_archives)
    ]
    column_indices = [
        *map(RAW_ESTABLISHMENT_COLUMNS.index, ESTABLISHMENT_COLUMNS),
        30,
        31,
    ]
    establishments = [
        [row[i] for i in column_indices]
        for row in raw_rows(latest_archives, ESTABLISHMENTS)
        if row[5] == "02"
    ]
    companies = [row[:-1] for row in raw_rows(latest_archives, COMPANIES)]
    assert_same_rows(
        ingestion.ingest_establishments(spark, sample_dir).collect(), establishments
    )
    assert_same_rows(ingestion.ingest_companies(spark, sample_dir).collect(), companies)

    source_archive_names = [row[-1] for row in establishments + companies]
    statuses = [
        (
            month,
            name,
            kind,
            "failed" if members is None else "converted",
            source_archive_names.count(name),
        )
        for month, name, kind, members in latest_archives
    ]
    assert_same_rows(ingestion.ingest_snapshot(spark, sample_dir).collect(), statuses)


def test_audit_counts_irregular_records(spark, sample_dir, sample_archives):
    archive_rows = pq.read_table(f"{sample_dir}/registry_archives.parquet").to_pylist()
    zip_buffers = {
        (row["snapshot_month"], row["archive_name"]): io.BytesIO(row["zip_bytes"])
        for row in archive_rows
    }
    expected = []
    for month, name, kind, members in sample_archives:
        records = [
            record
            for member_records in (members or {}).values()
            for record in member_records
        ]
        counts = [
            len(members or {}),
            sum(
                len(zipfile.ZipFile(zip_buffers[month, name]).read(member))
                for member in members or {}
            ),
            len(records),
            sum(len(record) < COLUMN_COUNTS[kind] for record in records),
            sum(len(record) > COLUMN_COUNTS[kind] for record in records),
            sum("\n" in "".join(record) for record in records),
        ]
        expected.append(
            (month, name, False, *[None] * 6)
            if members is None
            else (month, name, True, *counts)
        )
    assert_same_rows(ingestion.audit_archives(spark, sample_dir).collect(), expected)


def test_rerun_skips_converted_retries_failed_and_ingests_new_archives(spark, tmp_path):
    valid = archive(
        "Estabelecimentos0.zip",
        [
            make_establishment(1),
            make_establishment(1),
            make_establishment(2, situacao_cadastral="2"),
        ],
    )
    empty = archive("Empresas0.zip", make_zip(""))
    corrupt = archive("Empresas1.zip", b"made-up junk")
    refetched = archive("Estabelecimentos1.zip", [make_establishment(3)])
    truncated = refetched | {"zip_bytes": refetched["zip_bytes"][:40]}
    late_arriving = archive("Empresas0.zip", [company(1)], month="2025-10")
    store = RegistryStore(spark, str(tmp_path))

    first_run_df = store.ingest(
        with_kind(table(spark, "registry_archives", [valid, empty, corrupt, truncated]))
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    second_run_df = store.ingest(
        with_kind(
            table(
                spark,
                "registry_archives",
                [valid, empty, corrupt, refetched, late_arriving],
            )
        )
    )

    assert (
        initial_mtimes and initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(
        compare_runs(store, first_run_df, second_run_df).drop("href").collect(),
        [
            (
                "2026-02",
                "Estabelecimentos0.zip",
                ESTABLISHMENTS,
                "converted",
                "skipped",
                2,
            ),
            (
                "2026-02",
                "Estabelecimentos1.zip",
                ESTABLISHMENTS,
                "failed",
                "converted",
                1,
            ),
            ("2026-02", "Empresas0.zip", COMPANIES, "converted", "skipped", 0),
            ("2026-02", "Empresas1.zip", COMPANIES, "failed", "failed", 0),
            ("2025-10", "Empresas0.zip", COMPANIES, "absent", "converted", 1),
        ],
    )


def test_uncommitted_rows_are_ignored_and_overwritten(spark, tmp_path):
    store = RegistryStore(spark, str(tmp_path))
    uncommitted_df = table(
        spark,
        "companies",
        [company(9, snapshot_month="2026-02", archive_name="Empresas1.zip")],
    )
    partition_cols = {
        "kind": lit(COMPANIES),
        "archive_id": md5(lit("/share/2026-02/Empresas1.zip")),
    }
    write_partitions(
        uncommitted_df.withColumns(partition_cols), store.folder, ARCHIVE_KEY
    )
    with pytest.raises(FileNotFoundError):
        store.read(COMPANIES, "2026-02")

    for name, root, expected in [
        ("Empresas0.zip", 1, ["00000001"]),
        ("Empresas1.zip", 2, ["00000001", "00000002"]),
    ]:
        store.ingest_month(
            table(spark, "registry_archives", [archive(name, [company(root)])]),
            [COMPANIES],
        )
        assert (
            sorted(
                row.cnpj_basico for row in store.read(COMPANIES, "2026-02").collect()
            )
            == expected
        )


def test_resumed_run_skips_completed_batches_within_a_kind(
    spark, tmp_path, monkeypatch
):
    archive_rows = [
        archive(f"Empresas{root}.zip", [company(root)]) for root in range(4)
    ]
    archives_df = with_kind(table(spark, "registry_archives", archive_rows))
    store = RegistryStore(
        spark, str(tmp_path), group_bytes=2 * len(to_csv_text([company(0)]))
    )
    writers = iter([write_partitions])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            "firmatlas.ingest.store.write_partitions",
            lambda *args: next(writers)(*args),
        )
        store.ingest(archives_df)
    statuses = store.ingest(archives_df).orderBy("archive_name").collect()
    assert [row.status for row in statuses] == [
        "skipped",
        "skipped",
        "converted",
        "converted",
    ]
    assert store.read(COMPANIES, "2026-02").count() == 4


def test_partition_overwrite_is_used_only_when_uncommitted_files_exist(
    spark, tmp_path, monkeypatch
):
    all_new_flags = []

    def spy_write_partitions(*args):
        all_new_flags.append(args[-1])
        write_partitions(*args)

    monkeypatch.setattr("firmatlas.ingest.store.write_partitions", spy_write_partitions)
    store = RegistryStore(spark, str(tmp_path))
    archive_rows = [
        archive(f"Empresas{root}.zip", [company(root)]) for root in range(3)
    ]
    store.ingest(with_kind(table(spark, "registry_archives", archive_rows[:1])))
    write_corrupt_file(tmp_path, archive_rows[2])
    for count in (2, 3):
        store.ingest(with_kind(table(spark, "registry_archives", archive_rows[:count])))
    assert all_new_flags == [True, True, False]
    assert sorted(
        int(row.cnpj_basico) for row in store.read(COMPANIES, "2026-02").collect()
    ) == [0, 1, 2]


def test_task_output_from_killed_write_is_not_committed(spark, tmp_path):
    archive_row = archive("Empresas0.zip", [company(1)])
    write_corrupt_file(
        tmp_path / "_temporary/0/task_202602120000_0001_m_000000", archive_row
    )
    store = RegistryStore(spark, str(tmp_path))
    store.ingest(with_kind(table(spark, "registry_archives", [archive_row])))
    assert [row.cnpj_basico for row in store.read(COMPANIES, "2026-02").collect()] == [
        "00000001"
    ]


def test_read_for_reuse_compacts_small_files(spark, tmp_path, monkeypatch):
    roots = range(2 * spark.sparkContext.defaultParallelism + 2)
    archive_rows = [
        archive(f"Empresas{root}.zip", [company(root), company(root)]) for root in roots
    ]
    store = RegistryStore(spark, str(tmp_path))
    month = store.ingest_month(
        table(spark, "registry_archives", archive_rows), [COMPANIES]
    )
    monkeypatch.setattr("firmatlas.ingest.store.MANY_ARCHIVES", 2)
    compacted_df = store.read_for_reuse(COMPANIES, month)
    assert (
        len(compacted_df.inputFiles())
        < len(get_file_mtimes(tmp_path))
        == len(archive_rows)
    )
    assert_same_rows(compacted_df.collect(), store.read(COMPANIES, month).collect())


def test_archives_are_streamed_from_landing_directory(spark, tmp_path):
    roots_by_path = {
        "2026-01/Empresas0.zip": 1,
        "2026-02/Empresas 100%.ZIP": 2,
        "2026-02/old/Empresas0.zip": 3,
        "2026-02/Socios.zip": 4,
    }
    for relative_path, root in roots_by_path.items():
        path = tmp_path / "landing zone" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(make_zip(to_csv_text([company(root)])))
    store = RegistryStore(spark, str(tmp_path / "store"))

    month = store.ingest_month(
        list_landed_archives(spark, str(tmp_path / "landing zone")), [COMPANIES]
    )
    result_df = store.read(COMPANIES, month).select(
        "cnpj_basico", "snapshot_month", "archive_name"
    )
    assert result_df.collect() == [("00000002", "2026-02", "Empresas 100%.ZIP")]


def test_each_landed_archive_is_read_in_its_own_partition(spark, tmp_path):
    (tmp_path / "2026-02").mkdir()
    for i in range(12):
        (tmp_path / "2026-02" / f"Empresas{i}.zip").write_bytes(
            make_zip(to_csv_text([company(i)]))
        )
    companies_df = VerifiedArchives(
        with_kind(list_landed_archives(spark, str(tmp_path)))
    ).rows(COMPANIES)
    assert len(set(companies_df.select(spark_partition_id()).collect())) == 12


def test_month_without_usable_archives_raises(spark, tmp_path):
    archives_df = table(
        spark, "registry_archives", [archive("Empresas0.zip", b"made-up junk")]
    )
    store = RegistryStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No ESTABELE archive"):
        store.ingest_month(archives_df, [ESTABLISHMENTS])
    with pytest.raises(RuntimeError, match="None of the 1 EMPRE archives"):
        store.ingest_month(archives_df, [COMPANIES])
    with pytest.raises(ValueError, match="SOCIOS"):
        filter_by_kinds(archives_df, ["SOCIOS"])


def test_oversized_archive_is_split_across_tasks(spark):
    record = to_csv_text([company(1, razao_social="X" * 2000)])
    archive_rows = [
        archive("Empresas0.zip", make_zip(record * 12_000)),
        archive("Empresas1.zip", [company(2)]),
    ]
    verified_archives = VerifiedArchives(
        with_kind(table(spark, "registry_archives", archive_rows)), task_bytes=2**20
    )
    partition_counts = (
        verified_archives.rows(COMPANIES)
        .groupBy("archive_name", spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 12_001
    assert max(row["count"] for row in partition_counts) < 7_000


def test_warns_about_months_missing_an_archive_kind(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING, "firmatlas"):
        ingestion.select_archives(spark, awkward_dir)
    assert "2025-09 ESTABELE; 2025-13 EMPRE; 2025-13 ESTABELE" in caplog.text
