"""Test that reports list every case without truncation. All test data, valid or corrupt, is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas.geocoding.point_checks import QUARANTINE_REASONS, validate_points
from firmatlas.ingest.store import RegistryStore
from firmatlas.plans import extraction
from firmatlas.schemas import COMPANIES
from firmatlas.sources.point_files import PointFiles, read_point_files
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    archive,
    make_establishment,
    hit,
    point,
    make_geocoder_response,
    table,
    write_tables,
    make_zip,
)


def read_report(output_dir, name):
    return pq.read_table(output_dir / "reports" / name).to_pylist()


def test_run_report_includes_every_request(spark, tmp_path, caplog):
    requests = [
        {"ibge": code, "uf": "ms"} for code in (5000001, 5000001, 5000002, *range(100))
    ]
    unnumbered_rows = [
        make_establishment(3, numero="S/N", nome_fantasia="BAR"),
        make_establishment(4, numero=None),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        establishments=[
            make_establishment(1),
            make_establishment(2, numero="11"),
            *unnumbered_rows,
        ],
        address_points=[
            point("10", -1, -41),
            point("10", -2, -42),
            point("7", -1, -4, cep=None),
            point("SN", -1, -4),
        ],
        municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
        municipality_requests=requests,
        geocoder_responses=[make_geocoder_response("BAR", hit(-3, -43))],
    )
    report_df = extraction.municipality_run_report(
        spark, input_dir, str(tmp_path)
    ).drop("point_uf", "label")
    expected_accepted = [
        (5000001, "extracted", 4, 1, 2, 3, 4, 2),
        (5000002, "empty", *[0] * 6),
    ]
    assert_same_rows(
        report_df.collect(),
        expected_accepted
        + [(code, "unknown_code", *[None] * 6) for code in range(100)],
    )
    assert sorted(
        row["ibge"] for row in read_report(tmp_path, "refused_requests")
    ) == list(range(100))
    assert f"all 100 are in {tmp_path}/reports/refused_requests" in caplog.text


def test_every_corrupt_archive_and_unclosed_quote_is_reported(spark, tmp_path):
    corrupt_archives = [
        archive(f"Empresas{i}.zip", b"made-up junk") for i in range(100)
    ]
    unclosed_quote_archive = archive(
        "EmpresasX.zip", make_zip('1;"never closed\n2;lost?\n3;no')
    )
    store = RegistryStore(spark, str(tmp_path))
    store.ingest_month(
        table(spark, "registry_archives", [*corrupt_archives, unclosed_quote_archive]),
        [COMPANIES],
    )
    assert {row["href"] for row in read_report(tmp_path, "unreadable_archives")} == {
        row["href"] for row in corrupt_archives
    }
    assert read_report(tmp_path, "unclosed_quotes") == [
        {"href": unclosed_quote_archive["href"], "unclosed_members": 1}
    ]
    assert [row.razao_social for row in store.read(COMPANIES, "2026-02").collect()] == [
        "never closed\n2;lost?\n3;no"
    ]


def test_validates_only_required_point_files_and_quarantines_invalid_points(
    spark, tmp_path, caplog
):
    valid_point = point("10", -1, -41, cod_municipio="5000001")
    invalid_codes = [{"cod_municipio": "5x"}, {"cod_municipio": "7"}]
    invalid_points = [
        valid_point | override
        for override in (
            *invalid_codes,
            {"cep": None},
            {"num_endereco": "SN"},
            {"latitude": "1,5"},
        )
    ]
    pq.write_table(
        pa.Table.from_pylist([valid_point, *invalid_points]),
        tmp_path / "coord_MS.parquet",
    )
    (tmp_path / "coord_SP.parquet").write_text("made-up junk")
    establishments_df = table(
        spark,
        "establishments",
        [make_establishment(uf=state) for state in (" ms", "AC", "EX", None)],
    )
    municipalities_df = table(spark, "municipality_map", [MUNICIPALITY, MUNICIPALITY])
    quarantine_df = validate_points(
        PointFiles(spark, str(tmp_path)),
        establishments_df,
        municipalities_df,
        str(tmp_path / "out"),
    )

    reasons = sorted(
        [reason for reason in QUARANTINE_REASONS if row[reason]]
        for row in quarantine_df.collect()
    )
    assert reasons == sorted([reason] for reason in QUARANTINE_REASONS)
    assert pq.read_table(tmp_path / "out" / "accepted").to_pylist() == [
        valid_point | {"cod_municipio": 5000001}
    ]
    assert read_report(tmp_path / "out", "states_without_points") == [{"uf": "AC"}]
    assert "coord_MS.parquet 5x" in caplog.text
    with pytest.raises(Exception, match="cod_municipio is no integer: 5x"):
        read_point_files(spark, str(tmp_path), ["MS"]).collect()
