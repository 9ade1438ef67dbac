"""A typed table of geocoded establishments enriched with company attributes."""

from pyspark.sql import DataFrame

from firmatlas.functions.identifiers import activity_codes, company_root
from firmatlas.functions.ordering import smallest
from firmatlas.functions.text import registry_amount, registry_date
from firmatlas.operators.lookup import skew_safe_join


def enrich_with_company_data(geocoded: DataFrame, companies: DataFrame) -> DataFrame:
    """Join company attributes to each geocoded establishment, parsing dates, activities and capital into typed columns.

    ``companies`` must be from the same month. It is deduplicated by root, keeping the most complete row and
    breaking ties by the smallest values.
    """
    company_attributes = companies.groupBy(company_root().alias("root")).agg(
        smallest("razao_social", "porte", "capital_social").alias("company")
    )
    return skew_safe_join(
        geocoded.withColumn("root", company_root()), company_attributes, ["root"]
    ).select(
        "cnpj",
        "uf",
        registry_date("data_inicio_atividades").alias("opened_on"),
        activity_codes("cnae_secundaria").alias("secondary_activities"),
        "company.razao_social",
        "company.porte",
        registry_amount("company.capital_social").alias("capital"),
        "latitude",
        "longitude",
    )
