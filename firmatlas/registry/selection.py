"""Filters for registry rows by status, month, municipality or a list of CNPJs (tax IDs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, length, lit, when

from firmatlas.functions.identifiers import (
    CNPJ_LENGTH,
    company_root,
    full_cnpj,
    extract_cnpj_root,
)
from firmatlas.functions.text import digits, integer_code
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.schemas import ACTIVE_STATUS, LINEAGE_COLUMNS


def is_active() -> Column:
    """Return whether an establishment is active. The status is compared as a string, so ``2`` does not match ``02``."""
    return col("situacao_cadastral") == ACTIVE_STATUS


def active(establishments: DataFrame) -> DataFrame:
    """Return the active establishments."""
    return establishments.filter(is_active())


def get_latest_month(df: DataFrame) -> str | None:
    """Return the latest ``snapshot_month``, or ``None`` if ``df`` is empty."""
    return df.agg(F.max("snapshot_month")).first()[0]


def list_months(df: DataFrame) -> list[str]:
    """Return the distinct months in ascending order. Safe to collect, as there are at most twelve per year."""
    return sorted(
        month for (month,) in df.select("snapshot_month").distinct().collect()
    )


def filter_by_month(df: DataFrame, month: str | None) -> DataFrame:
    """Filter to one month. Comparing with a literal enables partition and row group pruning."""
    return df.filter(col("snapshot_month") == lit(month))


def filter_latest_month(df: DataFrame) -> DataFrame:
    """Filter to the latest ``snapshot_month``."""
    return filter_by_month(df, get_latest_month(df))


def current(establishments: DataFrame) -> DataFrame:
    """Return the establishments that are active in the latest month."""
    return active(filter_latest_month(establishments))


def is_valid_entry() -> Column:
    """Return whether a list row's ``raw_value`` contains exactly 14 digits, the length of a CNPJ. Never null."""
    return length(digits("raw_value")).eqNullSafe(CNPJ_LENGTH)


def parse_listed_cnpjs(id_list: DataFrame) -> DataFrame:
    """Parse a user's ID list into distinct ``cnpj`` values, each with its ``root`` and ``mentions`` count.

    Short entries are not zero-padded, since they could be either personal IDs or CNPJs missing their leading zeros.
    """
    return (
        id_list.filter(is_valid_entry())
        .groupBy(digits("raw_value").alias("cnpj"))
        .agg(count("*").alias("mentions"))
        .select("cnpj", extract_cnpj_root("cnpj").alias("root"), "mentions")
    )


def filter_by_listed_cnpj(
    establishments: DataFrame, listed_cnpjs: DataFrame
) -> DataFrame:
    """Filter to the establishments whose full CNPJ is listed, preserving the input columns."""
    keyed = establishments.withColumn("cnpj", full_cnpj())
    return skew_safe_join(
        keyed, listed_cnpjs.select("cnpj"), ["cnpj"], "left_semi"
    ).select(*establishments.columns)


def filter_by_listed_root(df: DataFrame, listed_cnpjs: DataFrame) -> DataFrame:
    """Filter to the companies or establishments whose root matches a listed CNPJ, preserving the input columns."""
    keyed = df.withColumn("root", company_root())
    return skew_safe_join(
        keyed, listed_cnpjs.select("root").distinct(), ["root"], "left_semi"
    ).select(*df.columns)


def flag_listed(df: DataFrame, listed_cnpjs: DataFrame) -> DataFrame:
    """Add a non-null ``is_listed`` flag to a DataFrame that has a ``cnpj`` column."""
    flagged = skew_safe_join(
        df, listed_cnpjs.select("cnpj", lit(True).alias("is_listed")), ["cnpj"]
    )
    return flagged.withColumn("is_listed", isnotnull("is_listed"))


def in_municipalities(
    establishments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Inner join establishments to ``municipalities`` on ``siafi``, producing one row per match."""
    return skew_safe_join(
        establishments.withColumn("siafi", integer_code("municipio")),
        municipalities,
        ["siafi"],
        "inner",
    )


def in_chosen_municipalities(
    establishments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Apply :func:`in_municipalities` to a subset of the mapping table, pushing its codes down as a scan filter.

    A code may have any number of leading zeros. The filter enumerates variants with up to three and passes all
    of the rare values with more, leaving the exact match to the join.
    """
    codes = sorted({code for (code,) in municipalities.select("siafi").collect()})
    code_literals = (
        ", ".join(
            f"'{'0' * num_zeros}{code:d}'" for code in codes for num_zeros in range(4)
        )
        or "NULL"
    )
    candidates = establishments.filter(
        f"municipio IN ({code_literals}) OR startswith(municipio, '0000')"
    )
    return in_municipalities(candidates, municipalities)


def count_selected_rows_per_file(
    establishments: DataFrame, municipalities: DataFrame, listed_cnpjs: DataFrame
) -> DataFrame:
    """Count total rows, active rows and the active rows that each extract would select, per source file."""
    requested = municipalities.select(
        "siafi", lit(True).alias("is_requested")
    ).distinct()
    keyed = establishments.withColumns(
        {"siafi": integer_code("municipio"), "cnpj": full_cnpj()}
    )
    return (
        flag_listed(skew_safe_join(keyed, requested, ["siafi"]), listed_cnpjs)
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            count("*").alias("raw_rows"),
            count_if(is_active()).alias("active_rows"),
            count_if(is_active() & col("is_requested")).alias("municipality_rows"),
            count_if(is_active() & col("is_listed")).alias("listed_rows"),
        )
    )


def get_listed_cnpj_status(
    listed_cnpjs: DataFrame, establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return each listed CNPJ's ``status`` in a monthly snapshot: active, not_active, company_only or unknown."""
    match_counts = (
        filter_by_listed_cnpj(establishments, listed_cnpjs)
        .groupBy(full_cnpj().alias("cnpj"))
        .agg(
            count("*").alias("registry_rows"),
            count_if(is_active()).alias("active_rows"),
        )
    )
    company_roots = companies.select(
        company_root().alias("root"), lit(True).alias("company_found")
    ).distinct()
    status = (
        when(col("active_rows") > 0, "active")
        .when(col("registry_rows") > 0, "not_active")
        .when(col("company_found"), "company_only")
        .otherwise("unknown")
    )
    return (
        skew_safe_join(
            listed_cnpjs.join(match_counts, "cnpj", "left"), company_roots, ["root"]
        )
        .fillna({"registry_rows": 0, "active_rows": 0, "company_found": False})
        .select(
            "cnpj",
            "registry_rows",
            "active_rows",
            "company_found",
            status.alias("status"),
        )
    )
