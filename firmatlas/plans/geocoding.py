"""Jobs that geocode establishments and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.functions.address import address_text, name_text
from firmatlas.functions.identifiers import CNPJ_PARTS
from firmatlas.geocoding import cascade, coverage, fallback, refinements, states
from firmatlas.geocoding.incremental import GeocodedRegistry
from firmatlas.registry.selection import active, current
from firmatlas.sources.outputs import write_output
from firmatlas.sources.tables import Tables
from firmatlas.storage import new_scratch_path

_GEOCODE_RESULT_COLUMNS = (
    "cnpj",
    "uf",
    "municipio",
    "cep",
    "numero",
    "stage",
    "latitude",
    "longitude",
)


def prepare_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month's active establishments with normalized join keys and both free-text geocoder queries."""
    prepared = cascade.prepare(active(Tables(spark, data_dir).establishments))
    return prepared.withColumns(
        {"address_text": address_text(), "name_text": name_text()}
    ).select("snapshot_month", "cnpj", "cep", "numero", "address_text", "name_text")


def geocode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode by exact match on postcode and house number, and include the count of matching address points."""
    tables = Tables(spark, data_dir)
    matched = cascade.find_exact_matches(
        active(tables.establishments), tables.address_points, tables.municipality_map
    )
    return matched.select(
        "snapshot_month",
        "cnpj",
        "cep",
        "numero",
        "latitude",
        "longitude",
        "matching_points",
    )


def geocode_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each establishment to the nearest known house number in its postcode, and include the number gap."""
    tables = Tables(spark, data_dir)
    matched = cascade.find_nearest_matches(
        active(tables.establishments), tables.address_points, tables.municipality_map
    )
    return matched.select(
        "snapshot_month",
        "cnpj",
        "cep",
        "numero",
        "matched_number",
        "number_gap",
        "latitude",
        "longitude",
    )


def geocode_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode every month's active establishments by exact house number, falling back to the nearest."""
    tables = Tables(spark, data_dir)
    geocoded = cascade.geocode(
        active(tables.establishments), tables.address_points, tables.municipality_map
    )
    return _write_with_coverage(
        geocoded.select("snapshot_month", *_GEOCODE_RESULT_COLUMNS),
        output_dir,
        "geocoded",
    )


def geocode_multi_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode the current establishments against each state's combined address points, passing through the rest."""
    tables = Tables(spark, data_dir)
    geocoded = states.geocode_by_state(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )
    return _write_with_coverage(
        geocoded.select(*_GEOCODE_RESULT_COLUMNS), output_dir, "geocoded_by_state"
    )


def geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the current establishments from address points, falling back to geocoder responses."""
    return _geocode_with_fallback(Tables(spark, data_dir)).select(
        "cnpj", "cep", "numero", "stage", "latitude", "longitude"
    )


def geocode_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine nearest-number matches by interpolating between the known house numbers on either side."""
    tables = Tables(spark, data_dir)
    interpolated = refinements.interpolate(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )
    return interpolated.select(
        "cnpj", "cep", "numero", "low_number", "high_number", "latitude", "longitude"
    )


def geocode_by_area_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the position of establishments unmatched by the cascade with their postcode or municipality centre."""
    tables = Tables(spark, data_dir)
    geocoded = refinements.place_at_area_centre(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )
    return geocoded.select(
        "cnpj", "municipio", "cep", "area", "latitude", "longitude", "points_used"
    )


def geocode_by_street_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode establishments with a wrong or missing postcode by street name, allowing up to one typo."""
    tables = Tables(spark, data_dir)
    geocoded = refinements.place_by_street(
        _get_current_addresses(tables),
        tables.address_points,
        tables.municipality_map,
        columns=["numero"],
    )
    return geocoded.select(
        "cnpj", "numero", "street", "edits", "matched_number", "latitude", "longitude"
    )


def geocode_best_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most precise position available for each current establishment, labelled by geocoding method."""
    tables = Tables(spark, data_dir)
    addresses = _get_current_addresses(tables)
    responses = tables.geocoder_responses
    geocoded = refinements.place_by_any_means(
        addresses, tables.address_points, tables.municipality_map, responses
    )
    return geocoded.select(*_GEOCODE_RESULT_COLUMNS)


def upsert_geocoded_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each new month into the geocoded table, geocoding only new and changed addresses."""
    tables = Tables(spark, data_dir)
    registry = GeocodedRegistry(
        spark, output_dir or new_scratch_path(spark, "geocoded-registry")
    )
    registry.catch_up(
        tables.establishments, tables.address_points, tables.municipality_map
    )
    return registry.read()


def parse_geocoder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each geocoder response into accepted coordinates or a failure reason."""
    responses = fallback.parse_responses(Tables(spark, data_dir).geocoder_responses)
    return responses.select(
        "query_text", "fetched_at", "outcome", "latitude", "longitude"
    )


def geocoder_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pending geocoder queries, with the number of rows that depend on each."""
    tables = Tables(spark, data_dir)
    points = cascade.prepare_municipal_points(
        tables.address_points, tables.municipality_map
    )
    unmatched = cascade.find_unmatched_rows(
        cascade.prepare_municipal_rows(current(tables.establishments)), points
    )
    return fallback.get_pending_queries(unmatched, tables.geocoder_responses)


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current establishments that have coordinates after each stage, per state and in total."""
    return coverage.coverage_by_state(_geocode_with_fallback(Tables(spark, data_dir)))


def unplaced_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why establishments could not be geocoded from the address points, per municipality."""
    tables = Tables(spark, data_dir)
    return coverage.reasons_for_misses(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )


def state_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the states and municipalities in the current registry, and the address points available for them."""
    tables = Tables(spark, data_dir)
    return states.scope_report(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )


def geocode_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample, stratified by state and geocoding stage, for manual review."""
    tables = Tables(spark, data_dir)
    geocoded = cascade.geocode(
        current(tables.establishments), tables.address_points, tables.municipality_map
    )
    return coverage.stratified_sample(geocoded)


def approx_number_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the house number gap in nearest-number matches, per month and state."""
    tables = Tables(spark, data_dir)
    matched = cascade.find_nearest_matches(
        active(tables.establishments), tables.address_points, tables.municipality_map
    )
    return coverage.number_gap_quantiles(matched)


def _get_current_addresses(tables: Tables) -> DataFrame:
    """Select only the columns that geocoding needs, since Spark cannot prune columns through a materialized table."""
    return current(tables.establishments).select(
        *CNPJ_PARTS, "municipio", "cep", *fallback.TEXT_COLUMNS
    )


def _geocode_with_fallback(tables: Tables) -> DataFrame:
    geocoded = cascade.geocode(
        _get_current_addresses(tables), tables.address_points, tables.municipality_map
    )
    return fallback.apply_geocoder_fallback(
        geocoded.drop(*CNPJ_PARTS), tables.geocoder_responses
    )


def _write_with_coverage(
    geocoded: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    with coverage.logged_coverage(geocoded, name) as observed:
        return write_output(
            observed,
            output_dir or new_scratch_path(geocoded.sparkSession, "geocoding"),
            name,
        )
