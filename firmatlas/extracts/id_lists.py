"""Extracts for a user-supplied list of tax IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from firmatlas.functions.address import state
from firmatlas.functions.identifiers import company_root
from firmatlas.geocoding.cascade import (
    prepare_municipal_points,
    prepare_municipal_rows,
    geocode_subset,
)
from firmatlas.geocoding.coverage import logged_coverage
from firmatlas.geocoding.fallback import apply_geocoder_fallback
from firmatlas.geocoding.states import geocode_by_state
from firmatlas.registry.selection import (
    flag_listed,
    parse_listed_cnpjs,
    filter_by_listed_cnpj,
    filter_by_listed_root,
)
from firmatlas.reporting import log, reporting_to
from firmatlas.schemas import (
    ABROAD_STATE_CODE,
    COMPANY_COLUMNS,
    ESTABLISHMENT_COLUMNS,
    GEOCODED_COLUMNS,
)
from firmatlas.sources.outputs import write_output
from firmatlas.sources.point_files import PointFiles, PointSource
from firmatlas.storage import brief_scratch, materialize_with_metrics

# Each output's subdirectory, and its name within that subdirectory.
ESTABLISHMENT_OUTPUT = "cnpj_estab"
ESTABLISHMENT_OUTPUT_NAME = "ESTAB_CNPJ"
COMPANY_OUTPUT = "cnpj_empresa"
COMPANY_OUTPUT_NAME = "EMPRESA_CNPJ"


def load_listed_ids(id_list: DataFrame) -> DataFrame:
    """Materialize the list's distinct valid tax IDs and log their count. The table's size determines the join strategy."""
    listed_ids, metrics = materialize_with_metrics(
        parse_listed_cnpjs(id_list), "listed-ids", ids=count("*")
    )
    log.info("The list holds %d valid tax IDs", metrics["ids"])
    return listed_ids


def extract_listed_establishments(
    establishments: DataFrame,
    listed_ids: DataFrame,
    points: PointSource,
    municipality_map: DataFrame,
    responses: DataFrame | None,
    output_dir: str,
) -> DataFrame:
    """Geocode the listed establishments by state, falling back to ``responses`` if given, then write and return them."""
    with brief_scratch(establishments.sparkSession), reporting_to(output_dir):
        selected = filter_by_listed_cnpj(
            establishments.select(*ESTABLISHMENT_COLUMNS), listed_ids
        )
        selected, metrics = materialize_with_metrics(
            selected, "listed-rows", rows=count("*")
        )
        if isinstance(points, PointFiles):
            points = points.read(
                selected.select(state().alias("uf")).filter(
                    col("uf") != ABROAD_STATE_CODE
                )
            )
        geocoded = apply_geocoder_fallback(
            geocode_by_state(selected, points, municipality_map, metrics["rows"]),
            responses,
        )
        with logged_coverage(geocoded, ESTABLISHMENT_OUTPUT_NAME) as observed:
            return write_output(
                observed.select(*GEOCODED_COLUMNS),
                f"{output_dir}/{ESTABLISHMENT_OUTPUT}",
                ESTABLISHMENT_OUTPUT_NAME,
            )


def extract_listed_companies(
    companies: DataFrame, listed_ids: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the companies that own a listed tax ID."""
    listed_companies = filter_by_listed_root(
        companies.select(*COMPANY_COLUMNS), listed_ids
    )
    return write_output(
        listed_companies, f"{output_dir}/{COMPANY_OUTPUT}", COMPANY_OUTPUT_NAME
    )


def get_listed_company_branches(
    establishments: DataFrame,
    listed_ids: DataFrame,
    points: DataFrame,
    municipality_map: DataFrame,
) -> DataFrame:
    """Geocode all establishments of the companies that own a listed tax ID, adding ``root`` and ``is_listed``."""
    branches = flag_listed(
        prepare_municipal_rows(filter_by_listed_root(establishments, listed_ids)),
        listed_ids,
    )
    geocoded = geocode_subset(
        branches, prepare_municipal_points(points, municipality_map)
    )
    return geocoded.drop("siafi").withColumn("root", company_root())
