"""Individual ingestion, selection and geocoding steps, each run as a standalone job over full tables.

Use them to inspect a single step's output when an extract has fewer rows or coordinates than expected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from firmatlas.extracts.municipalities import (
    filter_requested_points,
    split_municipalities,
)
from firmatlas.functions import address, text
from firmatlas.functions.identifiers import CNPJ_PARTS, full_cnpj
from firmatlas.geocoding import cascade, fallback
from firmatlas.geocoding.points import get_states_with_points, filter_usable_points
from firmatlas.ingest.archives import VerifiedArchives
from firmatlas.ingest.listing import filter_by_kinds
from firmatlas.registry import selection
from firmatlas.registry.municipalities import (
    get_map_rows_in_use,
    build_municipality_directory,
    resolve_requests,
)
from firmatlas.schemas import (
    ABROAD_STATE_CODE,
    COMPANIES,
    COMPANY_COLUMNS,
    ESTABLISHMENT_COLUMNS,
)
from firmatlas.sources.outputs import write_output
from firmatlas.sources.tables import Tables
from firmatlas.storage import to_local_relation, new_scratch_path


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and decode the company records from all landed archives, with lineage columns."""
    return VerifiedArchives(
        filter_by_kinds(Tables(spark, data_dir).registry_archives, [COMPANIES])
    ).rows(COMPANIES)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest monthly snapshot of establishments, unmodified."""
    return selection.filter_latest_month(Tables(spark, data_dir).establishments)


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active establishments across all months."""
    return selection.active(Tables(spark, data_dir).establishments)


def project_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all establishments to the 21 columns included in extracts."""
    return Tables(spark, data_dir).establishments.select(*ESTABLISHMENT_COLUMNS)


def write_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current establishments to one output, overwriting the previous one, and return the written data."""
    current_df = _get_current_establishments(Tables(spark, data_dir))
    return write_output(
        current_df,
        output_dir or new_scratch_path(spark, "extracts"),
        "current_establishments",
    )


def write_by_municipality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each requested municipality's establishments without geocoding them, and return the row counts."""
    tables = Tables(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "extracts")
    return split_municipalities(
        _get_current_establishments(tables),
        tables.municipality_map,
        target_dir,
        tables.municipality_requests,
    )


def lookup_ibge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the SIAFI code, name and state for each IBGE code in the address points; null if unmatched."""
    tables = Tables(spark, data_dir)
    point_counts = tables.address_points.groupBy(
        col("cod_municipio").alias("ibge")
    ).agg(count("*").alias("points"))
    return point_counts.join(
        build_municipality_directory(tables.municipality_map).drop("label"),
        "ibge",
        "left",
    )


def lookup_siafi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all IBGE codes mapped to each SIAFI code used in the registry."""
    tables = Tables(spark, data_dir)
    return (
        get_map_rows_in_use(tables.municipality_map, tables.establishments)
        .select("siafi", "ibge")
        .distinct()
    )


def filter_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current establishments in the requested municipalities, each with its matching IBGE code."""
    tables = Tables(spark, data_dir)
    directory = build_municipality_directory(tables.municipality_map)
    requested = to_local_relation(
        directory.join(tables.municipality_requests, "ibge", "left_semi")
    )
    return selection.in_chosen_municipalities(
        _get_current_establishments(tables), requested
    ).select("ibge", *ESTABLISHMENT_COLUMNS)


def municipality_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current establishment to the label of the municipality output that contains it."""
    tables = Tables(spark, data_dir)
    labelled = selection.in_municipalities(
        _get_current_establishments(tables),
        build_municipality_directory(tables.municipality_map),
    )
    return labelled.select(full_cnpj().alias("cnpj"), "label")


def semi_join_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current establishments whose CNPJs are listed, before any cleaning or geocoding."""
    tables = Tables(spark, data_dir)
    return selection.filter_by_listed_cnpj(
        _get_current_establishments(tables),
        selection.parse_listed_cnpjs(tables.cnpj_list),
    )


def semi_join_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company rows, across all months, whose root matches a listed CNPJ."""
    tables = Tables(spark, data_dir)
    companies = tables.companies.select("snapshot_month", *COMPANY_COLUMNS)
    return selection.filter_by_listed_root(
        companies, selection.parse_listed_cnpjs(tables.cnpj_list)
    )


def cnpj_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branches per company root in the user's CNPJ list."""
    listed_cnpjs = selection.parse_listed_cnpjs(Tables(spark, data_dir).cnpj_list)
    return listed_cnpjs.groupBy("root").agg(count("*").alias("listed_branches"))


def clean_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned address points that are usable for geocoding."""
    points = filter_usable_points(Tables(spark, data_dir).address_points)
    return points.select(
        "uf", "cod_municipio", "cep", "house_number", "latitude", "longitude"
    )


def scope_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable address points for geocoding each requested municipality."""
    return _get_requested_points(Tables(spark, data_dir)).select(
        "ibge", "cep", "house_number", "latitude", "longitude"
    )


def dedupe_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate address points to one per requested municipality, postcode and house number."""
    points_by_address = _get_requested_points(Tables(spark, data_dir)).groupBy(
        "ibge", "cep", "house_number"
    )
    return points_by_address.agg(F.min("position").alias("position")).select(
        "ibge", "cep", "house_number", "position.*"
    )


def distinct_state_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw state and municipality pairs of the current establishments, excluding nulls."""
    return (
        _get_current_establishments(Tables(spark, data_dir))
        .select("uf", "municipio")
        .dropna()
        .distinct()
    )


def split_by_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each current establishment has a house number and whether it is geocoded from address points."""
    tables = Tables(spark, data_dir)
    return cascade.geocode(
        _get_current_establishments(tables),
        tables.address_points,
        tables.municipality_map,
    ).select(
        "cnpj",
        address.has_house_number().eqNullSafe(True).alias("has_house_number"),
        isnotnull("latitude").alias("has_coordinates"),
    )


def fill_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode by exact match and fall back to geocoder responses, skipping nearest-house-number matching."""
    tables = Tables(spark, data_dir)
    matched = cascade.find_exact_matches(
        _get_current_establishments(tables),
        tables.address_points,
        tables.municipality_map,
    )
    stage = when(isnull("latitude"), "none").otherwise("exact").alias("stage")
    geocoded = matched.select(
        "cnpj", *fallback.TEXT_COLUMNS, stage, "latitude", "longitude"
    )
    filled = fallback.apply_geocoder_fallback(geocoded, tables.geocoder_responses)
    return filled.drop(*fallback.TEXT_COLUMNS)


def union_vertical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows selected by municipality with those selected by CNPJ, keeping duplicates."""
    return (
        filter_municipality(spark, data_dir)
        .drop("ibge")
        .unionByName(semi_join_cnpj(spark, data_dir))
    )


def union_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union prepared domestic rows with unmodified foreign or null-state rows, which get a null ``cnpj``."""
    current_df = _get_current_establishments(Tables(spark, data_dir))
    is_domestic = (address.state() != ABROAD_STATE_CODE).eqNullSafe(True)
    return cascade.prepare(current_df.filter(is_domestic)).unionByName(
        current_df.filter(~is_domestic), allowMissingColumns=True
    )


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw house number with the digits used for matching."""
    return _count_by_value(Tables(spark, data_dir).establishments, "numero").withColumn(
        "digits", text.digits("numero")
    )


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw postcode with the zero-padded form used for matching."""
    return _count_by_value(Tables(spark, data_dir).establishments, "cep").withColumn(
        "postcode", address.postcode()
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw state with its normalized form and an ``is_abroad`` flag."""
    state_counts = _count_by_value(Tables(spark, data_dir).establishments, "uf")
    return state_counts.withColumns(
        {"state": address.state(), "is_abroad": address.state() == ABROAD_STATE_CODE}
    )


def compose_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each establishment's three stored CNPJ parts and the full CNPJ built from them."""
    return Tables(spark, data_dir).establishments.select(
        *CNPJ_PARTS, full_cnpj().alias("cnpj")
    )


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast house numbers and coordinates to numbers (null if invalid), and municipality codes strictly to integers."""
    return Tables(spark, data_dir).address_points.select(
        "num_endereco",
        "latitude",
        "longitude",
        text.decimal_value(text.digits("num_endereco")).alias("number_value"),
        text.decimal_value("latitude").alias("latitude_value"),
        text.decimal_value("longitude").alias("longitude_value"),
        text.parse_integer_strict("cod_municipio").alias("municipality_code"),
    )


def build_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct single-line addresses of the current establishments, formatted as geocoder queries."""
    prepared = cascade.prepare(_get_current_establishments(Tables(spark, data_dir)))
    return _count_by_value(
        prepared.withColumn("address_text", address.address_text()), "address_text"
    )


def parse_geocoder_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback coordinates from the latest accepted geocoder result for each query."""
    return fallback.get_latest_accepted_results(
        Tables(spark, data_dir).geocoder_responses
    ).select("query_text", "answer.*")


def _get_current_establishments(tables: Tables) -> DataFrame:
    return selection.current(tables.establishments).select(*ESTABLISHMENT_COLUMNS)


def _get_requested_points(tables: Tables) -> DataFrame:
    resolved_requests = resolve_requests(
        tables.municipality_requests,
        tables.municipality_map,
        get_states_with_points(tables.address_points),
    )
    return filter_usable_points(
        filter_requested_points(
            tables.address_points,
            to_local_relation(resolved_requests.filter("status = 'ok'")),
        )
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("row_count"))
