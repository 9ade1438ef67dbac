"""Test scalability properties of query plans and scratch storage that results on small inputs do not reveal."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, rand

from firmatlas.functions.geo import position
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.proximity import find_nearest_within_radius
from firmatlas.operators.ranking import top_n_per_group
from firmatlas.plans import geocoding, registry, steps
from firmatlas.storage import (
    brief_scratch,
    has_data_files,
    materialize,
    new_scratch_path,
    session_settings,
)
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    make_establishment,
    point,
    write_tables,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_skew_safe_join_splits_hot_key_when_plain_join_does_not(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, skew_conf):
        skewed_df = spark.range(60_000, numPartitions=8).withColumn(
            "key", expr("if(id % 3 = 0, 0, id % 5000)")
        )
        counts_df = spark.range(5000).groupBy(expr("id div 2").alias("key")).count()
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key", "left"), capsys
        )
        assert "skew=true" in get_final_plan(
            skew_safe_join(skewed_df, counts_df, ["key"]), capsys
        )


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(top_n_per_group(df, ["key"], ["id"], 3), capsys),
    )


@pytest.mark.parametrize(
    "job",
    [
        geocoding.geocode_nearest,
        geocoding.geocode_interpolated,
        registry.activity_rollup,
    ],
)
def test_plan_avoids_python_udfs_and_cross_joins_and_prunes_scans(
    spark, sample_dir, capsys, job
):
    plan = get_final_plan(job(spark, sample_dir), capsys)
    assert not re.search("Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan)
    scans = re.findall("FileScan.*establishments.parquet.*", plan)
    assert scans and all(
        "EqualTo(situacao_cadastral,02)" in scan and "email" not in scan
        for scan in scans
    )


def test_geocode_nearest_scans_and_shuffles_points_once(spark, sample_dir, capsys):
    plan = get_final_plan(geocoding.geocode_nearest(spark, sample_dir), capsys)
    assert len(re.findall("FileScan.*address_points.parquet", plan)) == 1
    assert re.search("ReusedExchange.*block", plan)


def test_nearest_search_in_dense_area_materializes_few_rows_per_probe(spark):
    def make_dense_points(num_rows, seed):
        position_col = position(rand(seed) / 100 - 20, rand(seed + 100) / 100 - 50)
        return spark.range(num_rows, numPartitions=2).select(
            col("id").alias("target"), position_col.alias("position")
        )

    with brief_scratch(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "unused").removeprefix("file:")
        ).parent
        assert (
            find_nearest_within_radius(
                make_dense_points(4000, 1),
                make_dense_points(2000, 5),
                100_000,
                capacity=32,
            ).count()
            == 4000
        )
        assert (
            0
            < sum(
                pq.read_metadata(path).num_rows
                for path in scratch_dir.rglob("*.parquet")
            )
            <= 2 * (4000 + 2000)
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_brief_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_file = materialize(spark.range(3), "numbers").inputFiles()[0]
    with brief_scratch(spark):
        scoped_file = materialize(spark.range(3), "numbers").inputFiles()[0]
    assert has_data_files(spark, outer_file) and not has_data_files(spark, scoped_file)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


@pytest.mark.parametrize(
    ("job", "table", "filters"),
    [
        (
            steps.filter_municipality,
            "establishments",
            ["In(municipio, [", "StringStartsWith(municipio,0000)"],
        ),
        (
            steps.scope_coords,
            "address_points",
            ["EqualTo(uf,MS)", "EqualTo(cod_municipio,5000001)"],
        ),
    ],
)
def test_municipality_filters_are_pushed_down(
    spark, tmp_path, capsys, job, table, filters
):
    input_dir = write_tables(
        tmp_path,
        establishments=[make_establishment(1)],
        address_points=[point("10", -1, -41)],
        municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
        municipality_requests=[{"ibge": MUNICIPALITY["ibge"], "uf": "MS"}],
    )
    (pushed_filters,) = re.findall(
        f"FileScan.*{table}.parquet.*PushedFilters(.*)",
        get_final_plan(job(spark, input_dir), capsys),
    )
    assert all(expected_filter in pushed_filters for expected_filter in filters)
