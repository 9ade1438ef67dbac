"""Spatial analysis jobs for geocoded establishments."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.analytics.moves import aggregate_relocation_flows
from firmatlas.analytics.sites import (
    compute_business_centres,
    find_dense_districts,
    compute_company_footprints,
    count_sites_by_grid_cell,
    build_sites,
    assign_territories,
)
from firmatlas.analytics.surroundings import (
    summarize_access_by_municipality,
    compute_catchment_counts,
    find_nearest_competitors,
    find_nearest_addresses,
    service_distances,
)
from firmatlas.functions.address import state
from firmatlas.functions.identifiers import division
from firmatlas.geocoding.cascade import geocode
from firmatlas.geocoding.fallback import get_latest_accepted_results
from firmatlas.registry.selection import current, parse_listed_cnpjs
from firmatlas.sources.outputs import write_output
from firmatlas.sources.tables import Tables
from firmatlas.storage import brief_scratch, new_scratch_path


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments and companies per cell in three spatial grids."""
    return count_sites_by_grid_cell(
        build_sites(_geocode_current_establishments(Tables(spark, data_dir)))
    )


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic extent of each company with multiple geocoded branches."""
    return compute_company_footprints(
        build_sites(_geocode_current_establishments(Tables(spark, data_dir)))
    )


def commercial_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business districts as connected components of high-density grid cells."""
    return find_dense_districts(
        build_sites(_geocode_current_establishments(Tables(spark, data_dir)))
    )


def municipality_business_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each municipality's establishments, e.g. to locate a depot."""
    return compute_business_centres(
        _geocode_current_establishments(Tables(spark, data_dir))
    )


def service_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each state's establishments into eight compact territories for field visits or deliveries."""
    return assign_territories(
        build_sites(
            _geocode_current_establishments(Tables(spark, data_dir)), state=state()
        )
    )


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed establishment, find the three nearest owned by other companies in the same industry division."""
    tables = Tables(spark, data_dir)
    return find_nearest_competitors(
        build_sites(_geocode_current_establishments(tables), division=division()),
        parse_listed_cnpjs(tables.cnpj_list),
    )


def catchment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses and known addresses within 200 metres of each listed establishment."""
    tables = Tables(spark, data_dir)
    return compute_catchment_counts(
        build_sites(_geocode_current_establishments(tables)),
        parse_listed_cnpjs(tables.cnpj_list),
        tables.address_points,
    )


def reverse_geocode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known address to each geocoder result to identify its municipality and postcode."""
    tables = Tables(spark, data_dir)
    return find_nearest_addresses(
        get_latest_accepted_results(tables.geocoder_responses), tables.address_points
    )


def service_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each address's distance to the nearest shop, school and health service, and summarize by municipality."""
    tables = Tables(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "service-access")
    with brief_scratch(spark):
        distances = service_distances(
            _geocode_current_establishments(tables).withColumn("division", division()),
            tables.address_points,
        )
        written_df = write_output(distances, target_dir, "service_distances")
    return summarize_access_by_municipality(written_df)


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate month-over-month relocations between municipalities, including the distances moved."""
    tables = Tables(spark, data_dir)
    return aggregate_relocation_flows(
        tables.establishments, tables.address_points, tables.municipality_map
    )


def _geocode_current_establishments(tables: Tables) -> DataFrame:
    return geocode(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )
