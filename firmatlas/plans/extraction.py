"""Jobs that publish registry extracts for user-requested municipalities and tax IDs."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.extracts.enriched import enrich_with_company_data
from firmatlas.extracts.id_lists import (
    get_listed_company_branches,
    extract_listed_companies,
    extract_listed_establishments,
    load_listed_ids,
)
from firmatlas.extracts.monthly import MonthlyInputs, run_month
from firmatlas.extracts.municipalities import (
    build_request_report,
    extract_municipalities,
    split_municipalities,
)
from firmatlas.functions.identifiers import CNPJ_PARTS
from firmatlas.geocoding.cascade import geocode
from firmatlas.registry.municipalities import build_municipality_directory
from firmatlas.registry.selection import (
    active,
    current,
    get_listed_cnpj_status,
    filter_latest_month,
    filter_by_month,
    get_latest_month,
    parse_listed_cnpjs,
    count_selected_rows_per_file,
)
from firmatlas.sources.outputs import write_output
from firmatlas.sources.tables import Tables
from firmatlas.storage import new_scratch_path


def monthly_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the latest month's landed archives into all three extracts, and return the size of each output."""
    tables = Tables(spark, data_dir)
    inputs = MonthlyInputs(
        archives=tables.registry_archives,
        requests=tables.municipality_requests,
        id_list=tables.cnpj_list,
        points=tables.address_points,
        municipality_map=tables.municipality_map,
        geocoder_responses=tables.geocoder_responses,
    )
    return run_month(inputs, output_dir or new_scratch_path(spark, "registry"))


def extract_by_municipality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the geocoded active establishments as one output per requested municipality."""
    tables = Tables(spark, data_dir)
    return extract_municipalities(
        current(tables.establishments),
        tables.municipality_requests,
        tables.address_points,
        tables.municipality_map,
        tables.geocoder_responses,
        output_dir or new_scratch_path(spark, "extracts"),
    )


def municipality_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each requested municipality's size (or why it is missing), address points and rows geocoded per stage."""
    tables = Tables(spark, data_dir)
    return build_request_report(
        current(tables.establishments),
        tables.municipality_requests,
        tables.address_points,
        tables.municipality_map,
        tables.geocoder_responses,
        output_dir or new_scratch_path(spark, "extracts"),
    )


def extract_establishments_by_cnpj(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the geocoded active establishments whose tax IDs are in the user's list."""
    tables = Tables(spark, data_dir)
    return extract_listed_establishments(
        current(tables.establishments),
        load_listed_ids(tables.cnpj_list),
        tables.address_points,
        tables.municipality_map,
        tables.geocoder_responses,
        output_dir or new_scratch_path(spark, "extracts"),
    )


def extract_companies_by_cnpj(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the companies that own the tax IDs in the user's list."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "extracts")
    return extract_listed_companies(
        filter_latest_month(tables.companies),
        load_listed_ids(tables.cnpj_list),
        output_path,
    )


def split_by_municipality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the active establishments as one output per municipality nationwide, and return the output sizes."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "extracts")
    return split_municipalities(
        current(tables.establishments), tables.municipality_map, output_path
    )


def establishments_with_company(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a typed table of the geocoded active establishments with their company's name, size and capital."""
    tables = Tables(spark, data_dir)
    month = get_latest_month(tables.establishments)
    geocoded = geocode(
        active(filter_by_month(tables.establishments, month)),
        tables.address_points,
        tables.municipality_map,
    )
    enriched = enrich_with_company_data(
        geocoded, filter_by_month(tables.companies, month)
    )
    return write_output(
        enriched,
        output_dir or new_scratch_path(spark, "extracts"),
        "enriched_establishments",
    )


def expand_list_to_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active branches of the companies in the user's list, geocoded."""
    tables = Tables(spark, data_dir)
    establishments = current(tables.establishments).select(
        *CNPJ_PARTS, "matriz_filial", "uf", "municipio", "cep", "numero"
    )
    branches = get_listed_company_branches(
        establishments,
        load_listed_ids(tables.cnpj_list),
        tables.address_points,
        tables.municipality_map,
    )
    return branches.select(
        "root",
        "cnpj",
        "matriz_filial",
        "is_listed",
        "uf",
        "municipio",
        "stage",
        "latitude",
        "longitude",
    )


def normalize_cnpj_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the user's raw list to distinct 14-digit tax IDs with their company roots."""
    return parse_listed_cnpjs(Tables(spark, data_dir).cnpj_list)


def reconcile_cnpj_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed tax ID is included in the extract and, if not, why."""
    tables = Tables(spark, data_dir)
    month = get_latest_month(tables.establishments)
    listed_ids = load_listed_ids(tables.cnpj_list)
    return get_listed_cnpj_status(
        listed_ids,
        filter_by_month(tables.establishments, month),
        filter_by_month(tables.companies, month),
    )


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass each selection filter, per source file."""
    tables = Tables(spark, data_dir)
    requested_municipalities = build_municipality_directory(
        tables.municipality_map
    ).join(tables.municipality_requests, "ibge", "left_semi")
    return count_selected_rows_per_file(
        tables.establishments,
        requested_municipalities,
        parse_listed_cnpjs(tables.cnpj_list),
    )
