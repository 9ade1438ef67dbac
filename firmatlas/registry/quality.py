"""Row-level validation and referential integrity checks for the establishment and company tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    xxhash64,
)

from firmatlas.functions.address import POSTCODE_LENGTH, state
from firmatlas.functions.identifiers import (
    CNPJ_PARTS,
    cnpj_number,
    company_root,
    full_cnpj,
    has_valid_check_digits,
)
from firmatlas.functions.text import digits, integer_code
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.registry.municipalities import get_valid_map_rows
from firmatlas.schemas import ABROAD_STATE_CODE, RAW_ESTABLISHMENT_COLUMNS
from firmatlas.sources.outputs import write_output

VALIDATION_FLAGS = ("bad_cnpj", "bad_check_digits", "bad_postcode", "bad_municipality")


def flag_invalid_rows(
    establishments: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Add ``cnpj`` and a non-null column for each of ``VALIDATION_FLAGS``. Foreign addresses are not validated."""
    known_municipalities = get_valid_map_rows(municipality_map).select(
        "siafi", col("uf").alias("state"), lit(True).alias("is_known")
    )
    keyed = establishments.withColumns(
        {"cnpj": full_cnpj(), "siafi": integer_code("municipio"), "state": state()}
    )
    keyed = keyed.withColumn("cnpj_number", cnpj_number("cnpj"))
    has_valid_postcode = (
        col("cep").rlike("[1-9]") & (length(digits("cep")) <= POSTCODE_LENGTH)
    ).eqNullSafe(True)
    is_domestic = ~col("state").eqNullSafe(ABROAD_STATE_CODE)
    return skew_safe_join(
        keyed, known_municipalities.distinct(), ["siafi", "state"]
    ).select(
        *establishments.columns,
        "cnpj",
        isnull("cnpj_number").alias("bad_cnpj"),
        has_valid_check_digits("cnpj_number")
        .eqNullSafe(False)
        .alias("bad_check_digits"),
        (is_domestic & ~has_valid_postcode).alias("bad_postcode"),
        (is_domestic & isnull("is_known")).alias("bad_municipality"),
    )


def quarantine_invalid_rows(
    establishments: DataFrame, municipality_map: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid rows to separate outputs, and return both.

    ``accepted`` holds the valid rows unchanged. ``quarantine`` holds the full invalid rows with their validation flags.
    """
    flagged = flag_invalid_rows(establishments, municipality_map)
    is_invalid = greatest(*VALIDATION_FLAGS)
    accepted = write_output(
        flagged.filter(~is_invalid).select(*establishments.columns),
        output_dir,
        "accepted",
    )
    return accepted, write_output(flagged.filter(is_invalid), output_dir, "quarantine")


def build_integrity_report(
    establishments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count duplicate IDs, conflicting IDs and company roots missing from either table, per month."""
    non_key_columns = [
        name for name in RAW_ESTABLISHMENT_COLUMNS if name not in CNPJ_PARTS
    ]
    # Shuffle a 64-bit hash instead of the full row. xxhash64 skips nulls, so include a null indicator per column.
    row_hash = xxhash64(*non_key_columns, *map(isnull, non_key_columns))
    duplicate_counts = (
        establishments.dropna(subset=CNPJ_PARTS)
        .select("snapshot_month", full_cnpj().alias("cnpj"), row_hash.alias("digest"))
        .groupBy("snapshot_month", "cnpj")
        .agg(
            count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("is_conflicting"),
        )
        .groupBy("snapshot_month")
        .agg(
            count_if(col("rows") > 1).alias("repeated_cnpjs"),
            count_if("is_conflicting").alias("conflicting_cnpjs"),
        )
    )

    def select_roots(df: DataFrame, is_company: bool) -> DataFrame:
        return df.select(
            "snapshot_month",
            company_root().alias("root"),
            lit(is_company).alias("is_company"),
        )

    establishment_count = col("branches")
    company_count = col("entries")
    has_root = isnotnull("root")
    coverage = (
        select_roots(establishments, False)
        .unionByName(select_roots(companies, True))
        .groupBy("snapshot_month", "root")
        .agg(
            count_if(~col("is_company")).alias("branches"),
            count_if("is_company").alias("entries"),
        )
        .groupBy("snapshot_month")
        .agg(
            F.sum(establishment_count).alias("establishment_rows"),
            F.sum(company_count).alias("company_rows"),
            count_if(has_root & (company_count > 1)).alias("repeated_roots"),
            count_if(has_root & (company_count == 0)).alias("roots_without_company"),
            count_if(has_root & (establishment_count == 0)).alias(
                "roots_without_establishment"
            ),
        )
    )
    return (
        coverage.join(duplicate_counts, "snapshot_month", "left")
        .fillna(0)
        .select(
            "snapshot_month",
            "establishment_rows",
            "company_rows",
            "repeated_cnpjs",
            "conflicting_cnpjs",
            "repeated_roots",
            "roots_without_company",
            "roots_without_establishment",
        )
    )
