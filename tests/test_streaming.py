"""Tests that streaming jobs match batch results regardless of arrival order and across restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from firmatlas.ingest.listing import list_landed_archives
from firmatlas.sources.tables import Tables
from firmatlas.streaming.geocoder import GeocoderHealth
from firmatlas.streaming.keyed_table import KeyedTable
from firmatlas.streaming.registry import ArchiveIngest
from tests.comparison import assert_same_rows
from tests.tables import (
    NOON,
    make_edge_case_tables,
    company,
    to_csv_text,
    make_df,
    make_geocoder_response,
    write_tables,
    make_zip,
)


def run_stream_with_restart(
    spark, tmp_path, monkeypatch, run_job, job_class, source_table
):
    """Stream a table in two shuffled halves and return the job's final result and the input directory.

    The job is made to fail after writing the second half but before committing its checkpoint, then restarted.
    """
    tables = make_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(1).shuffle(rows)
    input_dir = write_tables(tmp_path / "in", **tables, **{source_table: rows[::2]})
    output_dir = str(tmp_path / "out")
    run_job(spark, input_dir, output_dir)

    write_tables(tmp_path / "in", **{source_table: rows[1::2]})
    original_write_batch = job_class.write_batch

    def write_then_fail(*args):
        original_write_batch(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(job_class, "write_batch", write_then_fail)
        run_job(spark, input_dir, output_dir)
    return run_job(spark, input_dir, output_dir), input_dir


def test_ingests_landed_archives_regardless_of_file_age(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path / "store"))
    (tmp_path / "landing" / "2026-02").mkdir(parents=True)
    for i, days_old in enumerate([0, 400]):
        path = tmp_path / "landing" / "2026-02" / f"Empresas{i}.zip"
        path.write_bytes(make_zip(to_csv_text([company(i)])))
        os.utime(path, (0, NOON.timestamp() - days_old * 86_400))
        result_df = job.catch_up(
            list_landed_archives(spark, str(tmp_path / "landing"), as_stream=True)
        )
    assert_same_rows(result_df.collect(), [("2026-02", "EMPRE", 2, 0, 2, NOON)])


def test_deduplicates_responses_arriving_months_late_across_restarts(spark, tmp_path):
    for minutes in ([0, 0], [200_000], [0, 1, 200_000]):
        responses = [
            make_geocoder_response("text", "[]", minute=minute) for minute in minutes
        ]
        stream_df = Tables(
            spark, write_tables(tmp_path / "in", geocoder_responses=responses)
        ).stream("geocoder_responses")
        result_df = GeocoderHealth(spark, str(tmp_path / "out")).catch_up(stream_df)
    assert [row.requests for row in result_df.orderBy("hour_start").collect()] == [2, 1]
    assert not (tmp_path / "out" / "progress" / "state").exists()


def test_keyed_table_snapshots_retain_keys_from_earlier_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int")
    for batch_id, keys in [(0, "ab"), (9, "bc"), (10, "c"), (10, "c"), (11, "d")]:
        table.upsert(
            make_df(spark, table.schema, [(key, batch_id) for key in keys]), batch_id
        )
    assert dict(table.read().collect()) == {"a": 0, "b": 9, "c": 10, "d": 11}
    assert dict(table.read(before_batch=10).collect()) == {"a": 0, "b": 9, "c": 9}
    assert not any("batch=9" in path for path in table.read().inputFiles())
