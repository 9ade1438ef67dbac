"""Schemas of the registry and its related tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Fields of an establishment record, in the order of the published CSV files.
RAW_ESTABLISHMENT_COLUMNS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_inicio_atividades",
    "cnae_principal",
    "cnae_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd1",
    "telefone_1",
    "ddd2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)

# Fields excluded from all extracts: foreign address, secondary contacts and special status.
UNPUBLISHED_COLUMNS = (
    "nome_cidade_exterior",
    "pais",
    "ddd2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)

ESTABLISHMENT_COLUMNS = tuple(
    name for name in RAW_ESTABLISHMENT_COLUMNS if name not in UNPUBLISHED_COLUMNS
)
GEOCODED_COLUMNS = (*ESTABLISHMENT_COLUMNS, "cnpj", "latitude", "longitude")

# Fields of a company record, in the order of the published CSV files.
COMPANY_COLUMNS = (
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte",
    "ente_federativo",
)

# Required columns of every address point file.
POINT_COLUMNS = ("cod_municipio", "cep", "num_endereco", "latitude", "longitude")

# Registry codes: the status of an active establishment, and the placeholder state of a foreign one.
ACTIVE_STATUS = "02"
ABROAD_STATE_CODE = "EX"

# Substrings of an archive's file name that identify its record type.
ESTABLISHMENTS = "ESTABELE"
COMPANIES = "EMPRE"
KINDS = (ESTABLISHMENTS, COMPANIES)

RECORD_LAYOUTS = {ESTABLISHMENTS: RAW_ESTABLISHMENT_COLUMNS, COMPANIES: COMPANY_COLUMNS}
STORED_LAYOUTS = {ESTABLISHMENTS: ESTABLISHMENT_COLUMNS, COMPANIES: COMPANY_COLUMNS}
LINEAGE_COLUMNS = ("snapshot_month", "archive_name")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema with every column typed as string, so that codes keep their leading zeros."""
    return ", ".join(f"{name} string" for name in columns)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``, whose column names may be in any case."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
