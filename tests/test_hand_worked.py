"""Test jobs on two small synthetic registries against manually computed expected rows."""

import math

import pytest

from firmatlas.cli import discover_jobs
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    cnpj,
    company,
    make_establishment,
    hit,
    point,
    make_geocoder_response,
    write_tables,
)

NOV, DEC, JAN = "2025-11", "2025-12", "2026-01"
CEP, OTHER_CEP = "01001010", "99999999"
HOME = ("0900", CEP, "10")
NOWHERE = (None, None, None)
ONE_DEGREE_M = 6_371_000 * math.pi / 180

# The street has house numbers 10 and 20. Rows 1 to 3 have a usable address; each later row has a different data gap.
SINGLE_STREET_EXPECTED = {
    "geocode_interpolated": [
        (cnpj(2), CEP, "12", 10.0, 20.0, -1.2, -41.4),
        (cnpj(3), CEP, "30", 20.0, None, -2.0, -43.0),
    ],
    "geocode_by_street_name": [
        (cnpj(4), "15", "DAS FLORES", 1, 20.0, -2.0, -43.0),
        *((cnpj(root), "10", None, None, None, None, None) for root in (6, 7, 8)),
    ],
    "geocode_by_area_centre": [
        (cnpj(4), "0900", OTHER_CEP, "municipality", -1.0, -41.0, 3),
        (cnpj(5), "0900", CEP, "postcode", -2.0, -43.0, 2),
        (cnpj(6), "0900", None, "municipality", -1.0, -41.0, 3),
        (cnpj(7), "0901", CEP, "none", None, None, 0),
        (cnpj(8), "7777", CEP, "none", None, None, 0),
    ],
    "unplaced_reasons": [
        ("0900", "no_points_in_postcode", 1, 1),
        ("0900", "no_house_number", 1, 1),
        ("0900", "no_postcode", 1, 0),
        ("0901", "no_points_in_municipality", 1, 1),
        ("7777", "unknown_municipality", 1, 1),
    ],
    "geocoder_backlog": [
        ("RUA das flôris 15 MS Brasil", 1, 0),
        ("BAR", 1, 0),
        ("RUA DAS FLORES 10 MS Brasil", 2, 2),
    ],
    "geocode_best_effort": [
        (cnpj(1), "MS", "0900", CEP, "10", "exact", -1.0, -41.0),
        (cnpj(2), "MS", "0900", CEP, "12", "interpolated", -1.2, -41.4),
        (cnpj(3), "MS", "0900", CEP, "30", "nearest", -2.0, -43.0),
        (cnpj(4), "MS", "0900", OTHER_CEP, "15", "street", -2.0, -43.0),
        (cnpj(5), "MS", "0900", CEP, "", "postcode", -2.0, -43.0),
        (cnpj(6), "MS", "0900", None, "10", "address", -5.0, -45.0),
        (cnpj(7), "MS", "0901", CEP, "10", "none", None, None),
        (cnpj(8), "MS", "7777", CEP, "10", "none", None, None),
    ],
}


@pytest.fixture(scope="module")
def three_months(tmp_path_factory):
    retail_fields = {"cnae_principal": "4711301", "data_inicio_atividades": "20240101"}
    rows = [make_establishment(root, snapshot_month=NOV) for root in (1, 2, 3, 4)]
    rows += [make_establishment(root, snapshot_month=DEC) for root in (1, 4)]
    rows += [
        make_establishment(2, municipio="901", snapshot_month=month)
        for month in (DEC, JAN)
    ]
    rows += [
        make_establishment(1),
        make_establishment("1", cep="1001-010", municipio="900", uf=" ms"),
    ]
    rows += [make_establishment(3, **retail_fields)] * 2
    rows += [
        make_establishment(
            4,
            situacao_cadastral="08",
            data_situacao_cadastral="20251215",
            **retail_fields,
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("months"),
        establishments=rows,
        companies=[company(1), company("1"), company(8)],
        address_points=[
            point("10", -1, -41),
            point("10", -2, -41, cod_municipio=OTHER_MUNICIPALITY["ibge"]),
        ],
        municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
        cnpj_list=[{"raw_value": cnpj(root)} for root in (1, 1, 4, 8, 9)],
    )


@pytest.fixture(scope="module")
def one_street(tmp_path_factory):
    rows = [
        *(
            make_establishment(root, numero=number)
            for root, number in [(1, "10"), (2, "Nº 12"), (3, "30")]
        ),
        make_establishment(4, numero="15", cep=OTHER_CEP, logradouro="das flôris"),
        make_establishment(5, numero="S/N", nome_fantasia=" BAR "),
        make_establishment(6, cep=None, logradouro="OUTRA"),
        make_establishment(7, municipio="0901"),
        make_establishment(8, municipio="7777"),
    ]
    timeouts = [
        make_geocoder_response("RUA DAS FLORES 10 MS Brasil", None, None, minute)
        for minute in (0, 0, 1)
    ]
    responses = [
        make_geocoder_response("RUA DAS FLORES MS Brasil", "[]"),
        make_geocoder_response("RUA OUTRA 10 MS Brasil", hit(-5, -45)),
    ]
    other_street_point = point("1", -0.5, -40, cep="01001020", logradouro="DO PORTO")
    return write_tables(
        tmp_path_factory.mktemp("street"),
        establishments=rows,
        address_points=[point("10", -1, -41), point("20", -2, -43), other_street_point],
        municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
        geocoder_responses=timeouts + responses,
    )


@pytest.mark.parametrize("name", SINGLE_STREET_EXPECTED)
def test_single_street_jobs_return_expected_rows(spark, one_street, name):
    assert_same_rows(
        discover_jobs()[name](spark, one_street).collect(), SINGLE_STREET_EXPECTED[name]
    )
