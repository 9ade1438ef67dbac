"""Test the output written by the extract jobs and the monthly run, including on reruns."""

import logging
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmatlas.cli import main
from firmatlas.extracts.monthly import MonthlyInputs, run_month
from firmatlas.extracts.municipalities import read_municipalities
from firmatlas.plans import extraction, registry, steps
from firmatlas.schemas import COMPANY_COLUMNS, GEOCODED_COLUMNS
from firmatlas.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_MUNICIPALITY,
    MUNICIPALITY,
    archive,
    cnpj,
    company,
    to_csv_text,
    make_establishment,
    point,
    table,
    write_tables,
    make_zip,
)

TOWN_FOLDER = "label=ESTAB_SÃO_JOÃO-SUL_5000001"
NEXT_TOWN_FOLDER = "label=ESTAB_VILA_NOVA_5000002"


def list_subfolders(directory):
    return sorted(path.name for path in directory.iterdir() if path.is_dir())


def test_municipality_extract_overwrites_only_requested_partitions(
    spark, tmp_path, caplog
):
    empty_municipality = {
        "siafi": "0902",
        "ibge": 5000003,
        "municipio_nome": "DESERTA",
        "uf": "MS",
    }

    def run_extract(run_name, requests, copies):
        data_dir = write_tables(
            tmp_path / run_name,
            establishments=[
                make_establishment(1),
                make_establishment(2, municipio="901"),
            ]
            * copies,
            address_points=[point("12", -1, -41)],
            municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY, empty_municipality],
            municipality_requests=[
                {"ibge": code, "uf": uf} for code, uf in requests.items()
            ],
        )
        return extraction.extract_by_municipality(
            spark, data_dir, str(tmp_path / "out")
        )

    with caplog.at_level(logging.INFO, "firmatlas"):
        run_extract(
            "first", {5000001: "MS", 5000002: "MS", 5000003: "MS", 42: "MS"}, copies=1
        )
        rerun_df = run_extract("second", {5000001: "ms", 5000002: "AC"}, copies=3)

    output_dir = tmp_path / "out" / "municipio"
    assert rerun_df.select("ibge", "latitude").collect() == [(5000001, -1.0)] * 3
    row_counts = {
        name: len(pq.read_table(output_dir / name))
        for name in list_subfolders(output_dir)
    }
    assert row_counts == {TOWN_FOLDER: 3, NEXT_TOWN_FOLDER: 1}
    metadata = pq.read_metadata(next((output_dir / TOWN_FOLDER).glob("*.parquet")))
    assert (
        tuple(metadata.schema.names),
        metadata.row_group(0).column(0).compression,
    ) == (GEOCODED_COLUMNS, "SNAPPY")
    for message in (
        "unknown_code 42",
        "no_point_file 5000002 AC",
        "ESTAB_DESERTA",
        "0 by exact number, 3 with nearest",
    ):
        assert message in caplog.text


def test_split_fully_overwrites_previous_output(spark, tmp_path):
    for run_name, codes in [("first", ["0900", "0901"]), ("second", ["0901"])]:
        rows = [make_establishment(1, municipio=code) for code in codes]
        data_dir = write_tables(
            tmp_path / run_name,
            establishments=rows,
            municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
        )
        row_counts_df = extraction.split_by_municipality(
            spark, data_dir, str(tmp_path / "out")
        )
    assert dict(row_counts_df.select("ibge", "row_count").collect()) == {
        5000001: 0,
        5000002: 1,
    }
    assert list_subfolders(tmp_path / "out" / "by_municipality") == [NEXT_TOWN_FOLDER]


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (steps.write_by_municipality, "by_municipality"),
        (extraction.extract_by_municipality, "municipio"),
    ],
)
def test_reruns_preserve_other_partitions_and_invalidate_emptied_ones(
    spark, tmp_path, job, output
):
    def run_job(run_name, municipality, codes):
        data_dir = write_tables(
            tmp_path / run_name,
            establishments=[make_establishment(1, municipio=code) for code in codes],
            address_points=[point("12", -1, -41)],
            municipality_map=[MUNICIPALITY, OTHER_MUNICIPALITY],
            municipality_requests=[{"ibge": municipality["ibge"], "uf": "MS"}],
        )
        result_rows = job(spark, data_dir, str(tmp_path / "out")).collect()
        current_rows = read_municipalities(
            spark, str(tmp_path / "out"), output
        ).collect()
        return sum(row.asDict().get("row_count", 1) for row in result_rows), sorted(
            row.municipio for row in current_rows
        )

    code_variants = ["0000000900", "000900", "0900", "900"]
    assert run_job("first", MUNICIPALITY, [*code_variants, "901", "00009000"]) == (
        4,
        code_variants,
    )
    assert run_job("other", OTHER_MUNICIPALITY, ["901"]) == (1, [*code_variants, "901"])
    assert run_job("emptied", MUNICIPALITY, ["901"]) == (0, ["901"])
    assert run_job("back", MUNICIPALITY, ["900"]) == (1, ["900", "901"])


def test_raises_when_locale_cannot_encode_partition_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "firmatlas.extracts.municipalities.allows_accented_names", lambda *_: False
    )
    data_dir = write_tables(
        tmp_path / "in",
        establishments=[make_establishment(1)],
        municipality_map=[MUNICIPALITY],
    )
    with pytest.raises(OSError, match="UTF-8 locale"):
        extraction.split_by_municipality(spark, data_dir, str(tmp_path))


def test_empty_extracts_preserve_schema(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        establishments=[make_establishment(1)],
        companies=[company(1)],
        cnpj_list=[{"raw_value": cnpj(2)}],
    )
    output_dir = tmp_path / "out"
    assert extraction.extract_establishments_by_cnpj(
        spark, data_dir, str(output_dir)
    ).isEmpty()
    assert extraction.extract_companies_by_cnpj(
        spark, data_dir, str(output_dir)
    ).isEmpty()
    assert extraction.extract_by_municipality(
        spark, data_dir, str(output_dir)
    ).isEmpty()
    assert (
        tuple(pq.read_table(output_dir / "cnpj_estab" / "ESTAB_CNPJ").column_names)
        == GEOCODED_COLUMNS
    )
    assert (
        tuple(pq.read_table(output_dir / "cnpj_empresa" / "EMPRESA_CNPJ").column_names)
        == COMPANY_COLUMNS
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    registry.validate_establishments(spark, awkward_dir, str(tmp_path))
    input_df = Tables(spark, awkward_dir).establishments
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert accepted_df.columns == input_df.columns and not accepted_df.isEmpty()
    assert_same_rows(
        accepted_df.collect() + quarantined_df.select(*input_df.columns).collect(),
        input_df.collect(),
    )


def test_monthly_run_converts_only_required_archives(spark, tmp_path):
    archives = [
        archive("Empresas0.zip", [company(1)], month)
        for month in ("2026-01", "2026-02")
    ]
    archives.append(
        archive("Estabelecimentos0.zip", [make_establishment(1)], "2026-01")
    )
    inputs = MonthlyInputs(
        table(spark, "registry_archives", archives),
        id_list=table(spark, "cnpj_list", []),
    )
    with pytest.raises(ValueError, match="municipio needs requests"):
        run_month(inputs, str(tmp_path))

    summary_df = run_month(inputs, str(tmp_path), ["cnpj_empresa"], month="2026-01")
    assert summary_df.collect() == [
        ("2026-01", "cnpj_empresa", "EMPRESA_CNPJ", 0, None)
    ]
    assert list_subfolders(tmp_path) == ["archive_log", "snapshot_month=2026-01"]
    assert list_subfolders(tmp_path / "snapshot_month=2026-01") == [
        "kind=EMPRE",
        "outputs",
    ]


def test_cli_runs_monthly_pipeline_from_local_files(spark, tmp_path, capsys):
    (tmp_path / "zips" / "2026-02").mkdir(parents=True)
    (tmp_path / "zips" / "2026-02" / "Estabelecimentos0.zip").write_bytes(
        make_zip(to_csv_text([make_establishment(1), make_establishment(2)]))
    )
    (tmp_path / "codes.csv").write_bytes(
        "a;b;c;d\n0900;5000001;SÃO JOÃO/SUL;MS\n".encode("latin-1")
    )
    (tmp_path / "ids.csv").write_text(cnpj(2))
    pq.write_table(
        pa.Table.from_pylist([point("10", -20.5, -54.5)]), tmp_path / "coord_MS.parquet"
    )
    (tmp_path / "coord_SP.parquet").write_text(
        "made-up junk in a state that nobody needs"
    )

    main(
        f"""monthly --archives-dir {tmp_path}/zips --base-dir {tmp_path} --outputs municipio cnpj_estab
            --municipalities 5000001 --municipality-file {tmp_path}/codes.csv --id-list {tmp_path}/ids.csv""".split()
    )
    output_dir = tmp_path / "snapshot_month=2026-02" / "outputs"
    assert pq.read_table(output_dir / "municipio" / TOWN_FOLDER)[
        "latitude"
    ].to_pylist() == [-20.5, -20.5]
    assert pq.read_table(output_dir / "cnpj_estab" / "ESTAB_CNPJ")[
        "cnpj"
    ].to_pylist() == [cnpj(2)]
    assert sorted(pq.read_table(output_dir / "summary")["row_count"].to_pylist()) == [
        1,
        2,
    ]
    assert "ESTAB_CNPJ" in capsys.readouterr().out


def test_cli_rejects_output_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        main(
            "monthly --archives-dir zips --base-dir base --outputs cnpj_empresa".split()
        )
    assert "cnpj_empresa needs --id-list" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, tmp_path, capsys):
    main(["jobs"])
    assert "normalize_cnpj_list" in capsys.readouterr().out
    data_dir = write_tables(tmp_path / "in", cnpj_list=[{"raw_value": cnpj(2)}])
    main(
        [
            "run",
            "normalize_cnpj_list",
            "--data-dir",
            data_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "normalize_cnpj_list" / "result")[
        "root"
    ].to_pylist() == ["00000002"]
