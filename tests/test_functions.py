"""Test column functions on hand-picked values. The tax IDs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from firmatlas.functions import address, identifiers, text
from firmatlas.functions.geo import haversine_distance_m, position
from tests.tables import make_df

CASES = {
    "digits": (
        text.digits,
        {"12-14": "1214", "S/N": "", "007": "007", "١٢ 3": "3", None: None},
    ),
    "postcode": (
        address.postcode,
        {
            "1001-000": "01001000",
            "010010009": "010010009",
            "S/C": "00000000",
            None: None,
        },
    ),
    "non_blank": (
        text.non_blank,
        {"\t a  b\x85\xa0": "a  b", "　": None, "​": "​", None: None},
    ),
    "has_text": (
        text.has_text,
        {text.WHITE_SPACE: False, "": False, " .": True, "\x1f": True},
    ),
    "folded": (
        text.folded,
        {" são\t\xa0joão ": "SAO JOAO", "Açaí": "ACAI", "1º Ü": "1º U", "\n": ""},
    ),
    "decimal": (
        text.decimal_value,
        {"-20.5": -20.5, "+2": 2.0, "1,5": None, "1e3": None, ".5": None, "5\n": None},
    ),
    "integer": (
        text.integer_code,
        {
            "0900": 900,
            "0" * 30 + "9": 9,
            "+9": None,
            " 9": None,
            "9" * 30: None,
            "": None,
        },
    ),
    "date": (
        text.registry_date,
        {"20200229": date(2020, 2, 29), "20210229": None, "17991231": None, "0": None},
    ),
    "amount": (
        text.registry_amount,
        {"5000,25": Decimal("5000.25"), "5000": None, "1" * 17 + ",00": None},
    ),
    "house_number": (
        address.plain_house_number,
        {"Nº 0120": "120", "000": "0", "S/N": None},
    ),
    "activities": (
        identifiers.activity_codes,
        {"47, 1 ,x,47,12345678": ["0000001", "0000047"], "": [], None: []},
    ),
    "label": (
        lambda name: address.municipality_label(name, lit(51)),
        {"São João/Sul": "ESTAB_São_João-Sul_51"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_string_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    df = make_df(spark, "value string", [(value,) for value in expected])
    assert dict(df.select("value", function("value")).collect()) == expected


def test_full_cnpj_pads_without_truncating_and_propagates_nulls(spark):
    parts = [("1", "1", "9"), ("123456789", "0001", "91"), ("1", None, "91")]
    df = make_df(spark, "cnpj_basico string, cnpj_ordem string, cnpj_dv string", parts)
    assert [row[0] for row in df.select(identifiers.full_cnpj()).collect()] == [
        "00000001000109",
        "123456789000191",
        None,
    ]


def test_both_check_digits_must_be_valid(spark):
    expected = {
        11222333000181: True,
        11222333000180: False,
        11222333000171: False,
        0: True,
    }
    df = make_df(spark, "number long", [(number,) for number in expected])
    assert (
        dict(
            df.select("number", identifiers.has_valid_check_digits("number")).collect()
        )
        == expected
    )


def test_address_text_omits_blank_parts(spark):
    schema = ", ".join(f"{name} string" for name in address.ADDRESS_PARTS)
    df = make_df(spark, schema, [("RUA", " A  b\xa0", "", None, "ms"), (None,) * 5])
    assert [row[0] for row in df.select(address.address_text()).collect()] == [
        "RUA A  b ms Brasil",
        "Brasil",
    ]


def test_haversine_distance_matches_known_values(spark):
    pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 0.0, -8.0, 180.0),
        (5.0, 5.0, 5.0, 5.0),
        (None, None, 1.0, 1.0),
    ]
    df = make_df(spark, "a double, b double, c double, d double", pairs)
    distances = [
        row[0]
        for row in df.select(
            haversine_distance_m(position("a", "b"), position("c", "d"))
        ).collect()
    ]
    assert distances == [
        pytest.approx(111_194.93),
        pytest.approx(111_194.93),
        pytest.approx(20_015_086.8),
        0,
        None,
    ]
