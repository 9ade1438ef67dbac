"""Tests for geocoding establishments by street name. All addresses and tax IDs are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from firmatlas.plans.geocoding import geocode_by_street_name
from firmatlas.storage import session_settings
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    cnpj,
    make_establishment,
    point,
    write_tables,
)

UNMATCHED_RESULT = (None,) * 5


@pytest.fixture
def many_streets(tmp_path):
    """Write input tables for a municipality with thousands of streets, only one of which has an establishment."""
    unrelated_points = [
        point("1", -2, -42, logradouro=f"PROJETADA {i**3:x}") for i in range(5000)
    ]
    return write_tables(
        tmp_path,
        establishments=[
            make_establishment(1, cep=None, bairro="CENTRO", nome_fantasia="PADARIA")
        ],
        address_points=[point("10", -1, -41), *unrelated_points],
        municipality_map=[MUNICIPALITY],
    )


def test_points_are_not_shuffled_by_street_when_few_streets_are_queried(
    spark, many_streets, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        geocoded_df = geocode_by_street_name(spark, many_streets)
        geocoded_df.explain()
        assert_same_rows(
            geocoded_df.collect(), [(cnpj(1), "10", "DAS FLORES", 0, 10.0, -1.0, -41.0)]
        )
    assert not re.search(
        "Exchange hashpartitioning.*logradouro", capsys.readouterr().out
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_handles_nulls_blanks_and_duplicates_with_and_without_broadcast_joins(
    spark, tmp_path, broadcast_limit
):
    input_dir = write_tables(
        tmp_path,
        establishments=[
            make_establishment(1),
            *[make_establishment(2, cep=None, logradouro=" das  flôres")] * 2,
            make_establishment(None, cep="3", logradouro="DO SOLO", numero="nº 7"),
            make_establishment(4, cep=None, logradouro=None),
            make_establishment(5, cep=None, logradouro=" "),
            make_establishment(6, municipio=None),
            make_establishment(7, cep=None, numero=None),
            make_establishment(8, cep="2"),
        ],
        address_points=[
            *[point("8", -1, -41)] * 2,
            point("12", -2, -42, cep=None, logradouro="Das Flores"),
            point("5", -3, -43, cep=None, logradouro="DO SOL"),
            point("7", None, -44, cep="3", logradouro="DO SOLO"),
            point("10", -5, -45, cep="2", logradouro=None),
            point("10", -6, -46, logradouro=" "),
        ],
        municipality_map=[MUNICIPALITY, MUNICIPALITY, OTHER_MUNICIPALITY],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        geocoded_rows = geocode_by_street_name(spark, input_dir).collect()
    assert_same_rows(
        geocoded_rows,
        [
            *[(cnpj(2), "10", "DAS FLORES", 0, 12.0, -2.0, -42.0)] * 2,
            (None, "7", "DO SOL", 1, 5.0, -3.0, -43.0),
            *[(cnpj(cnpj_root), "10", *UNMATCHED_RESULT) for cnpj_root in (4, 5, 6)],
        ],
    )


def test_rows_are_unmatched_without_address_points(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        establishments=[make_establishment(1)],
        municipality_map=[MUNICIPALITY],
    )
    assert_same_rows(
        geocode_by_street_name(spark, input_dir).collect(),
        [(cnpj(1), "10", *UNMATCHED_RESULT)],
    )
