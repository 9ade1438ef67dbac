"""Establishment and company counts by location, address and economic activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from firmatlas.functions.address import (
    has_house_number,
    pad_municipality_code,
    plain_house_number,
    postcode,
    state,
)
from firmatlas.functions.identifiers import (
    CNPJ_PARTS,
    company_root,
    division,
    full_cnpj,
)
from firmatlas.functions.text import folded, has_text
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

ALL_MONTHS = "all"


def rollup_by_location_and_activity(establishments: DataFrame) -> DataFrame:
    """Count rows and distinct companies by state, municipality and division, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    group with null keys. ``share_of_parent`` is the group's row count as a fraction of its parent group's.
    """
    dimensions = {
        "state": state(),
        "municipio": pad_municipality_code(),
        "division": division(),
    }
    depth = col("depth")
    parent_window = Window.partitionBy(
        depth, when(depth > 1, col("state")), when(depth > 2, col("municipio"))
    )
    parent_row_count = when(depth > 0, F.sum("establishment_rows").over(parent_window))
    return (
        establishments.withColumns({**dimensions, "root": company_root()})
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("establishment_rows"),
            count_distinct("root").alias("companies"),
        )
        .select("depth", *dimensions, "establishment_rows", "companies")
        .withColumn("share_of_parent", col("establishment_rows") / parent_row_count)
    )


def find_shared_addresses(
    establishments: DataFrame, min_companies: int = 3
) -> DataFrame:
    """Return complete addresses where at least ``min_companies`` distinct companies are registered."""
    complete_rows = establishments.dropna(
        subset=[*CNPJ_PARTS, "municipio", "cep"]
    ).filter(has_house_number() & has_text("logradouro"))
    address_cols = {
        "municipio": pad_municipality_code(),
        "cep": postcode(),
        "street": folded("logradouro"),
        "house_number": plain_house_number(),
    }
    return (
        complete_rows.withColumns(
            {**address_cols, "root": company_root(), "cnpj": full_cnpj()}
        )
        .groupBy(*address_cols)
        .agg(
            count_distinct("root").alias("companies"),
            count_distinct("cnpj").alias("establishments"),
        )
        .filter(col("companies") >= min_companies)
    )


def estimate_distinct_counts(
    establishments: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count rows and estimate distinct tax IDs, companies and postcodes per state, by month and across all months.

    A single scan builds HyperLogLog sketches, which are merged to produce the all-months totals.
    With 14 bits the standard error is 0.8%.
    """
    sketch_cols = {
        "cnpjs": full_cnpj(),
        "roots": company_root(),
        "postcodes": postcode(),
    }
    return (
        establishments.withColumns(sketch_cols)
        .groupBy(state().alias("state"), "snapshot_month")
        .agg(
            count("*").alias("row_count"),
            *(hll_sketch_agg(name, sketch_bits).alias(name) for name in sketch_cols),
        )
        .withColumn("snapshot_month", explode(array("snapshot_month", lit(ALL_MONTHS))))
        .groupBy("state", "snapshot_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def find_heavy_hitter_postcodes(
    establishments: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the postcodes that account for at least ``min_share`` of each month's rows with a non-null postcode.

    Partial aggregation already collapses the hot keys before the shuffle, so no sketch is needed and
    ``estimated_rows`` is exact.
    """
    with_postcode = establishments.filter("cep IS NOT NULL")
    totals = materialize(
        with_postcode.groupBy("snapshot_month").agg(count("*").alias("month_rows")),
        "month-totals",
    )
    counts = with_postcode.groupBy("snapshot_month", postcode().alias("cep")).agg(
        count("*").alias("estimated_rows")
    )
    counts_with_totals = skew_safe_join(counts, totals, ["snapshot_month"], "inner")
    return counts_with_totals.filter(
        col("estimated_rows") >= col("month_rows") * min_share
    )
