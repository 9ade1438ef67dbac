"""Test data builders. All names, tax IDs, phone numbers, e-mail addresses and corrupt files are synthetic."""

import io
import random
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmatlas.schemas import COMPANY_COLUMNS, RAW_ESTABLISHMENT_COLUMNS
from firmatlas.sources.tables import TABLE_SCHEMAS

SCHEMAS = {
    **TABLE_SCHEMAS,
    "address_points": (
        "cod_municipio bigint, cep string, num_endereco string, latitude string, longitude string, "
        "logradouro string, uf string"
    ),
}
NOON = datetime(2026, 2, 12, 12, tzinfo=UTC)
MUNICIPALITY = {
    "siafi": "0900",
    "ibge": 5000001,
    "municipio_nome": "SÃO JOÃO/SUL",
    "uf": "MS",
}
OTHER_MUNICIPALITY = {
    "siafi": "0901",
    "ibge": 5000002,
    "municipio_nome": "VILA NOVA",
    "uf": "MS",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Other tables are created empty if missing."""
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(name, rows.get(name, [])),
                path / f"{uuid4().hex}.parquet",
            )
    return str(data_dir)


def make_establishment(root: int | str | None = 1, **overrides: str | None) -> dict:
    """Build an establishment row, by default an active head office at house number 10 in ``MUNICIPALITY``."""
    return {
        "cnpj_basico": f"{root:08}" if isinstance(root, int) else root,
        "cnpj_ordem": "0001",
        "cnpj_dv": "00",
        "matriz_filial": "1",
        "situacao_cadastral": "02",
        "tipo_logradouro": "RUA",
        "logradouro": "DAS FLORES",
        "numero": "10",
        "cep": "01001010",
        "uf": "MS",
        "municipio": "0900",
        "snapshot_month": "2026-01",
        "archive_name": "Estabelecimentos0.zip",
    } | overrides


def cnpj(root: int) -> str:
    """Return the tax ID of ``make_establishment(root)``."""
    return f"{root:08}000100"


def company(root: int | str | None = 1, **overrides: str | None) -> dict:
    return {
        "cnpj_basico": f"{root:08}" if isinstance(root, int) else root,
        "razao_social": f"FIRMA {root} LTDA",
        "snapshot_month": "2026-01",
        "archive_name": "Empresas0.zip",
    } | overrides


def point(
    house_number: str | None, latitude: object, longitude: object, **overrides: object
) -> dict:
    """Build an address point row with the same street and postcode as ``make_establishment()``."""
    return {
        "cod_municipio": MUNICIPALITY["ibge"],
        "cep": "01001010",
        "num_endereco": house_number,
        "latitude": None if latitude is None else str(latitude),
        "longitude": None if longitude is None else str(longitude),
        "logradouro": "DAS FLORES",
        "uf": "MS",
    } | overrides


def make_geocoder_response(
    query: str,
    body: str | None,
    status: int | None = 200,
    minute: int = 0,
    delay: int = 0,
) -> dict:
    """Build a geocoder response fetched ``minute`` minutes after ``NOON`` and logged ``delay`` minutes later."""
    fetched_at = NOON + timedelta(minutes=minute)
    timestamps = {
        "fetched_at": fetched_at,
        "logged_at": fetched_at + timedelta(minutes=delay),
    }
    return {
        "query_text": query,
        "response_body": body,
        "http_status": status,
    } | timestamps


def hit(latitude: float, longitude: float) -> str:
    return f'[{{"lat":"{latitude}","lon":"{longitude}"}}]'


def to_csv_text(rows: Sequence[dict]) -> str:
    """Serialize establishment or company rows in the publisher's CSV format."""
    columns = (
        COMPANY_COLUMNS
        if rows and "razao_social" in rows[0]
        else RAW_ESTABLISHMENT_COLUMNS
    )
    return "".join(
        ";".join(
            '"' + (row.get(name) or "").replace('"', '""') + '"' for name in columns
        )
        + "\n"
        for row in rows
    )


def make_zip(*members: str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for index, text in enumerate(members):
            zip_file.writestr(f"PART{index}.CSV", text.encode("latin-1"))
    return buffer.getvalue()


def archive(
    name: str, content: bytes | Sequence[dict], month: str = "2026-02", minute: int = 0
) -> dict:
    """Build a landed archive row from raw bytes, or from rows zipped as a single CSV member."""
    return {
        "href": f"/share/{month}/{name}",
        "snapshot_month": month,
        "archive_name": name,
        "landed_at": NOON + timedelta(minutes=minute),
        "zip_bytes": (
            content if isinstance(content, bytes) else make_zip(to_csv_text(content))
        ),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables from small pools of edge-case values to force duplicates and key collisions."""
    rng = random.Random(seed)
    choice = rng.choice
    months = ["2025-09", "2025-11", "2025-12", "2026-01"]
    roots = [*range(1, 40), "7", "12", "123456789", "1.2", "", None]
    house_numbers = [
        "5",
        "7",
        "007",
        "10",
        "Nº 10",
        "15",
        "20",
        "12-14",
        "0",
        "000",
        "9000",
        "70000",
        "9" * 22,
        "S/N",
        "",
        None,
    ]
    postcodes = [
        "01001010",
        "1001010",
        "01001-010",
        "79002000",
        "79002000",
        "79002010",
        "010010109",
        "SEM CEP",
        "",
        None,
    ]
    streets = [
        "DAS FLORES",
        "das  flores\xa0",
        "DAS FLORE",
        "DOS FLORES",
        "SÃO JOÃO",
        "SAO JOAO",
        "SAO JOAOS",
        "A",
        " ",
        None,
    ]
    trade_names = [
        "PADARIA ESTRELA",
        "Padaria  Estrela",
        "PADARIA ESTRELAS",
        "AÇAÍ 1º",
        "ACAI 1O",
        "AAA",
        "AAAA",
        "AB",
        "\t",
        None,
    ]
    legal_names = [
        "AÇO FORTE LTDA",
        "ACO FORTE LTDA",
        "ACO FORT LTDA",
        "AÇO NORTE LTDA",
        "B",
        'C; "D"',
        " ",
        None,
    ]
    queries = [
        f"RUA DAS FLORES {suffix}Brasil" for suffix in ("MS ", "10 MS ", "7 SP ", "")
    ]
    queries += ["PADARIA ESTRELA", "AAA", "AB"]
    bodies = [
        hit(-20.5003, -54.5007),
        hit(-20.501, -54.5),
        hit(-95, -54),
        hit(2.8, -60.7),
        "[]",
        "<html>",
        '{"lat":-1}',
        None,
    ]

    def sample_coordinate(mean: float) -> str | None:
        edge_cases = [None, "", "N/D", "-20,5", "1e1", "0", "95.5", "+2.75", " -20.5"]
        return (
            choice(edge_cases)
            if rng.random() < 0.1
            else f"{mean + rng.gauss(0, 0.002):.6f}"
        )

    establishments = [
        make_establishment(
            choice(roots),
            cnpj_ordem=choice(["0001", "0001", "1", "0002", "0003", None]),
            cnpj_dv=choice(["00", "00", "00", "0", "36"]),
            situacao_cadastral=choice(["02"] * 6 + ["2", "08", None]),
            nome_fantasia=choice(trade_names),
            data_inicio_atividades=choice(
                [
                    "20200229",
                    "20210229",
                    "17991231",
                    "18000101",
                    "0",
                    "20200101\n",
                    None,
                ]
            ),
            cnae_principal=choice(
                ["4711301", "4721102", "111301", "5611201", "47.11", "47113010", None]
            ),
            cnae_secundaria=choice(["4711301, 111301,4711301", "x,,1", "", None]),
            logradouro=choice(streets),
            numero=choice(house_numbers),
            bairro=choice([None, None, " ", "CEN\nTRO\x85"]),
            cep=choice(postcodes),
            uf=choice(
                ["MS", "MS", "MS", " ms", "SP", "sp\xa0", "AC", "EX", "ex ", "", None]
            ),
            municipio=choice(
                [
                    "0900",
                    "0900",
                    "900",
                    "00900",
                    "0901",
                    "0902",
                    "0903",
                    "9999",
                    "N/D",
                    "900\n",
                    "",
                    None,
                ]
            ),
            ddd1=choice(["67", "(67)", "6", "", None]),
            telefone_1=choice(["0000-0000", None, str(rng.randrange(150))]),
            email=choice(
                [
                    None,
                    " ",
                    f"Conta{rng.randrange(200)}@firma.example ",
                    f"conta{rng.randrange(200)}@firma.example",
                ]
            ),
            snapshot_month=choice([*months, months[-1]]),
            archive_name=choice(["Estabelecimentos0.zip", "ESTABELECIMENTOS1.ZIP"]),
        )
        for _ in range(1200)
    ]
    unmapped_rows = [
        make_establishment(1, uf="Sp", municipio="9999", numero=number)
        for number in house_numbers
    ]
    points = [
        point(
            choice(
                [
                    choice(house_numbers),
                    str(rng.randrange(400)),
                    str(rng.randrange(400)),
                ]
            ),
            sample_coordinate(-20.5),
            sample_coordinate(-54.5),
            cod_municipio=choice([5000001, 5000001, 5000002, 5000003, 5999999, None]),
            cep=choice(postcodes[:5] + postcodes[-2:]),
            logradouro=choice([streets[0], streets[3], streets[4], "B", " ", None]),
            uf=choice(["MS", "MS", "SP", "EX"]),
        )
        for _ in range(400)
    ]
    companies = [
        company(
            choice(roots[5:] + [90, 91]),
            razao_social=choice(legal_names),
            porte=choice(["01", "05", None]),
            capital_social=choice(
                ["5000,00", "0,00", "5000", "1" * 16 + ",99", "1" * 17 + ",00", None]
            ),
            snapshot_month=choice([*months[1:], "2026-02"]),
        )
        for _ in range(200)
    ]
    raw_cnpjs = [
        *map(cnpj, range(1, 45, 2)),
        "00.000.002/0002-00",
        "CNPJ",
        "1000100",
        cnpj(4) + ".0",
        cnpj(90),
        None,
    ]
    responses = [
        make_geocoder_response(
            choice(queries),
            choice(bodies),
            choice([200, 200, 429, None]),
            choice([0, 1, 59, 60, 600]),
            choice([0, 10, 11, 7000]),
        )
        for _ in range(40)
    ]
    archives = [
        archive("Estabelecimentos0.zip", establishments[:300]),
        archive("ESTABELECIMENTOS1.ZIP", establishments[300:350], minute=5),
        archive("Estabelecimentos2.zip", b"no archive"),
        archive("Empresas0.zip", companies),
        archive("Empresas0.zip", companies[:5], month="2025-10"),
        archive("Socios0.zip", make_zip("1;2\n")),
    ]
    listing_paths = [
        "2026-02/",
        "2025-13/",
        "x2026-03/",
        "old/2026-02/",
        "2026-04",
        "2026-02/EmpreEstabele.zip",
        "2026-02/a/Empre.zip",
    ]
    listing_paths += [
        "2025-13/Estabele.txt",
        "2025-09/empresas.ZIP",
        "2026-02/Estabelecimentos2.zip",
        "2026-02/Empresas0.zip",
    ]
    return {
        "establishments": establishments + establishments[:60] + unmapped_rows,
        "companies": companies + companies[:10],
        "address_points": points + points[:30],
        "registry_archives": archives,
        "file_listing": [
            {
                "href": f"/share/{path}",
                "entry_name": Path(path).name,
                "is_dir": path.endswith("/"),
                "size_bytes": 10,
            }
            for path in listing_paths
        ],
        "municipality_map": [
            MUNICIPALITY,
            MUNICIPALITY,
            OTHER_MUNICIPALITY,
            OTHER_MUNICIPALITY
            | {"siafi": "900", "municipio_nome": 'VILA "VELHA"; 100%'},
            {
                "siafi": "0902",
                "ibge": 5000003,
                "municipio_nome": "ALTO D'ÁGUA",
                "uf": "SP",
            },
            {
                "siafi": "0903",
                "ibge": 5000004,
                "municipio_nome": "SEM PONTOS",
                "uf": "AC",
            },
            {"siafi": "0904", "ibge": 5000005, "municipio_nome": "DESERTA", "uf": "MS"},
            {
                "siafi": "09O5",
                "ibge": 5000006,
                "municipio_nome": "ILEGÍVEL",
                "uf": "MS",
            },
        ],
        "municipality_requests": [
            {"ibge": 5000000 + code, "uf": uf}
            for code, uf in [
                (1, "SP"),
                (1, "ms"),
                (2, "MS"),
                (2, "MS"),
                (3, "sp"),
                (4, "AC"),
                (5, "MS"),
                (6, "MS"),
                (7, "MS"),
            ]
        ],
        "cnpj_list": [
            {"raw_value": choice(raw_cnpjs), "company_name": None} for _ in range(60)
        ]
        + [
            {"raw_value": "?", "company_name": name}
            for name in ["aço  forte ltda", "ACO MORTE LTDA", "X", "NENHUMA", " "]
        ],
        "geocoder_responses": responses + responses[:8],
    }


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )
