"""Test the geocoding rules against hand-computed results."""

import logging

import pytest
from pyspark.sql.functions import col

from firmatlas.geocoding.cascade import geocode
from firmatlas.geocoding.fallback import (
    get_latest_accepted_results,
    apply_geocoder_fallback,
    parse_responses,
)
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    cnpj,
    make_establishment,
    hit,
    point,
    make_geocoder_response,
    table,
)


def make_input_dfs(spark, establishments, points):
    return (
        table(spark, "establishments", establishments),
        table(spark, "address_points", points),
        table(spark, "municipality_map", [MUNICIPALITY, OTHER_MUNICIPALITY]),
    )


def test_cascade_matches_exact_house_number_then_nearest(spark):
    points = [
        point("10", -1.0, -41),
        point("10", -1.5, -41, cep="1001010"),
        point("0010", -1.7, -41),
        point("20", -2.0, -42, cep="01001-010"),
        point("SN", -3.0, -43),
        point("30", None, -44),
        point("5", 2.75, -60.5, cep="69301000"),
        point("14", -9.0, -49, cod_municipio=OTHER_MUNICIPALITY["ibge"]),
    ]
    cases = [
        ("01001-010", "N 10", "exact", -1.5),
        ("01001010", "010", "nearest", -1.7),
        ("01001010", "14", "nearest", -1.7),
        ("01001010", "15", "nearest", -2.0),
        ("01001010", "0", "nearest", -1.7),
        ("01001010", "30", "nearest", -2.0),
        ("01001010", "12-14", "nearest", -2.0),
        ("01001010", "9" * 400, "nearest", -2.0),
        ("01001010", "S/N", "none", None),
        ("01001010", None, "none", None),
        (None, "10", "none", None),
        ("010010109", "10", "none", None),
        ("69301000", "5", "exact", 2.75),
    ]
    rows = [
        make_establishment(root, cep=cep, numero=number)
        for root, (cep, number, _, _) in enumerate(cases)
    ]
    geocoded_df = geocode(*make_input_dfs(spark, rows, points)).select(
        "cnpj", "stage", "latitude"
    )
    assert_same_rows(
        geocoded_df.collect(),
        [(cnpj(root), *case[2:]) for root, case in enumerate(cases)],
    )


def test_raises_when_points_lack_a_required_column(spark):
    establishments_df, points_df, municipality_map_df = make_input_dfs(spark, [], [])
    with pytest.raises(ValueError, match="latitude"):
        geocode(establishments_df, points_df.drop("latitude"), municipality_map_df)


def test_responses_are_parsed_strictly(spark):
    # All response bodies, including the malformed ones, are synthetic.
    valid_hit = '{"lat":"-1.5","lon":-2}'
    bodies_by_outcome = {
        "accepted": [
            f"[{valid_hit}]",
            f' [\n{valid_hit} , 3, "x"] ',
            '[{"lon":-0.2e1,"x":1,"x":[],"lat":-15E-1}]',
        ],
        "empty": ["[]", " [ ]\n"],
        "rejected": [hit(2.8, -60), hit(0, -60), hit(-1, 0.0)],
        "malformed": [
            None,
            "",
            "oops",
            valid_hit,
            f"[{valid_hit}",
            f"[{valid_hit}] x",
            f"[{valid_hit}]]",
            f"[{valid_hit}],1",
            f"[{valid_hit},]",
            "[] []",
            f'[{valid_hit}],["end"]] junk',
        ]
        + [
            f"[[{valid_hit}]]",
            f"[{{}},{valid_hit}]",
            "[null]",
            f"[{valid_hit}]".replace('"', "'"),
            '["{\\"lat\\":-1,\\"lon\\":-1}"]',
        ]
        + [
            f'[{{"lat":{value},"lon":-2}}]'
            for value in (
                '"-1e1"',
                '"-1,5"',
                "true",
                "null",
                "NaN",
                "[-1]",
                '"NaN"',
                "-01",
            )
        ],
    }
    responses = [
        make_geocoder_response(outcome, body)
        for outcome, bodies in bodies_by_outcome.items()
        for body in bodies
    ]
    responses += [
        make_geocoder_response("http_error", f"[{valid_hit}]", status)
        for status in (None, 429)
    ]
    for row in parse_responses(table(spark, "geocoder_responses", responses)).collect():
        expected_coords = (-1.5, -2.0) if row.query_text == "accepted" else (None, None)
        assert (row.outcome, row.latitude, row.longitude) == (
            row.query_text,
            *expected_coords,
        ), row.response_body


def test_custom_predicate_accepts_northern_latitudes(spark):
    responses_df = table(
        spark,
        "geocoder_responses",
        [make_geocoder_response("BOA VISTA", hit(2.8, -60.7))],
    )
    assert get_latest_accepted_results(responses_df, col("latitude") < 6).collect() == [
        ("BOA VISTA", (2.8, -60.7))
    ]


def test_fallback_tries_address_then_name_and_never_overwrites(spark):
    rows = [
        make_establishment(
            root, nome_fantasia=" PADARIA ", numero="10", cep=None, logradouro=street
        )
        for root, street in enumerate("AB")
    ]
    rows += [
        make_establishment(2, nome_fantasia="PADARIA"),
        make_establishment(3, nome_fantasia="padaria", cep=None),
    ]
    responses = [
        make_geocoder_response("RUA A 10 MS Brasil", hit(-9, -9)),
        make_geocoder_response("RUA A 10 MS Brasil", hit(-5, -5), minute=1),
        make_geocoder_response("RUA A 10 MS Brasil", "[]", minute=2),
        make_geocoder_response("PADARIA", hit(-6, -6)),
        make_geocoder_response("PADARIA", hit(-7, -7)),
    ]
    geocoded_df = geocode(*make_input_dfs(spark, rows, [point("10", -1, -1)]))
    result_df = apply_geocoder_fallback(
        geocoded_df, table(spark, "geocoder_responses", responses)
    )
    expected = [
        (cnpj(0), "address", -5.0),
        (cnpj(1), "name", -7.0),
        (cnpj(2), "exact", -1.0),
        (cnpj(3), "none", None),
    ]
    assert_same_rows(result_df.select("cnpj", "stage", "latitude").collect(), expected)
