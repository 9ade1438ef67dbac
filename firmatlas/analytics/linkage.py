"""Record linkage of companies and establishments by fuzzy name matching and shared contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    zeroifnull,
)

from firmatlas.functions.address import postcode
from firmatlas.functions.identifiers import company_root, contacts
from firmatlas.functions.text import folded, has_text
from firmatlas.operators.components import (
    build_edges_from_shared_keys,
    with_component_aggregates,
)
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.similarity import find_similar_text_pairs
from firmatlas.operators.typos import match_closest_names
from firmatlas.registry.selection import is_valid_entry
from firmatlas.storage import materialize


def match_companies_by_name(id_list: DataFrame, companies: DataFrame) -> DataFrame:
    """Match the names of list entries without a valid tax ID to company legal names, allowing one typo.

    ``candidates`` is the number of matching companies, and ``root`` is the smallest matching root.
    """
    query_names = id_list.filter(~is_valid_entry() & has_text("company_name")).select(
        folded("company_name").alias("typed")
    )
    query_names = materialize(query_names.distinct(), "typed-names")
    legal_names = companies.filter(isnotnull("cnpj_basico") & has_text("razao_social"))
    legal_names = materialize(
        legal_names.select(
            folded("razao_social").alias("known"), company_root().alias("root")
        ),
        "legal-names",
    )
    # Materialize the matches so Spark knows their size and only shuffles the companies if there are many matches.
    closest_names = materialize(
        match_closest_names(query_names, legal_names), "matched-names"
    )
    matches = (
        skew_safe_join(legal_names, closest_names, ["known"], "inner")
        .groupBy("typed", "edits")
        .agg(F.min("root").alias("root"), count_distinct("root").alias("candidates"))
    )
    return query_names.join(matches, "typed", "left").select(
        col("typed").alias("list_name"),
        "root",
        "edits",
        zeroifnull("candidates").alias("candidates"),
    )


def group_by_shared_contacts(establishments: DataFrame) -> DataFrame:
    """Group companies into connected components by shared phones and e-mails, returning one row per ``root``."""
    records = establishments.filter("cnpj_basico IS NOT NULL").withColumn(
        "root", company_root()
    )
    edges = build_edges_from_shared_keys(
        records.select(explode(contacts()).alias("key"), col("root").alias("node"))
    )
    aggregates = (F.min("root").alias("group_root"), count("*").alias("group_size"))
    return with_component_aggregates(
        records.select("root").distinct(), "root", edges, *aggregates
    )


def find_similar_trade_names(
    establishments: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return pairs of distinct normalized trade names in the same postcode with trigram similarity >= ``threshold``."""
    complete_rows = establishments.dropna(subset=["cep", "nome_fantasia"])
    names = complete_rows.select(
        postcode().alias("cep"), folded("nome_fantasia").alias("text")
    )
    return find_similar_text_pairs(names, ["cep"], threshold).withColumnsRenamed(
        {"text_a": "name_a", "text_b": "name_b"}
    )
