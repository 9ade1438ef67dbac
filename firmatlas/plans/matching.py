"""Entity resolution jobs that match companies and businesses across different names and IDs."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.analytics.identities import business_identities
from firmatlas.analytics.linkage import (
    match_companies_by_name,
    group_by_shared_contacts,
    find_similar_trade_names,
)
from firmatlas.registry.selection import filter_latest_month
from firmatlas.sources.tables import Tables


def match_list_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match list rows without a valid tax ID to companies by name, allowing up to one typo."""
    tables = Tables(spark, data_dir)
    return match_companies_by_name(
        tables.cnpj_list, filter_latest_month(tables.companies)
    )


def linked_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are linked, directly or transitively, by a shared phone number or e-mail address."""
    return group_by_shared_contacts(
        filter_latest_month(Tables(spark, data_dir).establishments)
    )


def similar_trade_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate trade names within a postcode, which may indicate a duplicate registration."""
    return find_similar_trade_names(
        filter_latest_month(Tables(spark, data_dir).establishments)
    )


def resolve_business_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each business to a single identity across tax IDs, renames, relocations and successor companies."""
    tables = Tables(spark, data_dir)
    return business_identities(tables.establishments, tables.companies)
