"""Jobs that validate the registry, analyse it over time and compute aggregate counts."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.analytics import counts
from firmatlas.analytics.survival import compute_survival_curves
from firmatlas.registry import quality
from firmatlas.registry.selection import active, current, filter_latest_month
from firmatlas.schemas import LINEAGE_COLUMNS
from firmatlas.sources.tables import Tables
from firmatlas.storage import new_scratch_path


def validate_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows whose ID, postcode or municipality would break a selection, and return their validation flags."""
    tables = Tables(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark, "validation")
    _, quarantined = quality.quarantine_invalid_rows(
        tables.establishments, tables.municipality_map, output_path
    )
    return quarantined.select(*LINEAGE_COLUMNS, "cnpj", *quality.VALIDATION_FLAGS)


def registry_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and conflicting IDs, and company roots present in only one of the two tables, per month."""
    tables = Tables(spark, data_dir)
    return quality.build_integrity_report(tables.establishments, tables.companies)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current establishments and companies by state, municipality and business activity, with subtotals."""
    return counts.rollup_by_location_and_activity(
        current(Tables(spark, data_dir).establishments)
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where many companies are registered, such as office blocks and mailbox services."""
    return counts.find_shared_addresses(current(Tables(spark, data_dir).establishments))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct establishments, companies and postcodes per state and month, and across all months."""
    return counts.estimate_distinct_counts(
        active(Tables(spark, data_dir).establishments)
    )


def heavy_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's heavy-hitter (catch-all) postcodes, where house number matching is unreliable."""
    return counts.find_heavy_hitter_postcodes(
        active(Tables(spark, data_dir).establishments)
    )


def establishment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute establishment survival rates by year of age for each business activity."""
    return compute_survival_curves(
        filter_latest_month(Tables(spark, data_dir).establishments)
    )
