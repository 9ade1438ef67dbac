"""Mapping between SIAFI municipality codes (registry) and IBGE codes (requests and address points)."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, upper, when

from firmatlas.functions.address import municipality_label
from firmatlas.functions.text import integer_code
from firmatlas.reporting import report_rows


def get_valid_map_rows(municipality_map: DataFrame) -> DataFrame:
    """Return the mapping rows whose ``siafi`` is all digits, with ``siafi`` cast to an integer."""
    return municipality_map.withColumn(
        "siafi", integer_code(col("siafi").cast("string"))
    ).filter("siafi IS NOT NULL")


def get_code_pairs(municipality_map: DataFrame) -> DataFrame:
    """Return the distinct ``siafi`` and ``ibge`` pairs. The mapping can be many-to-many."""
    return get_valid_map_rows(municipality_map).select("siafi", "ibge").distinct()


def get_codes_in_use(establishments: DataFrame) -> DataFrame:
    """Return the distinct integer ``siafi`` codes used by the establishments."""
    return (
        establishments.select("municipio")
        .distinct()
        .select(integer_code("municipio").alias("siafi"))
        .distinct()
    )


def get_map_rows_in_use(
    municipality_map: DataFrame, establishments: DataFrame
) -> DataFrame:
    """Return the valid mapping rows whose SIAFI code is used by an establishment. Unmapped codes are ignored."""
    return get_valid_map_rows(municipality_map).join(
        get_codes_in_use(establishments), "siafi", "left_semi"
    )


def build_municipality_directory(municipality_map: DataFrame) -> DataFrame:
    """Deduplicate by ``ibge``, keeping the minimum (``siafi``, ``municipio_nome``, ``map_uf``), and add ``label``."""
    return (
        get_valid_map_rows(municipality_map)
        .groupBy("ibge")
        .agg(
            F.min(struct("siafi", "municipio_nome", col("uf").alias("map_uf"))).alias(
                "entry"
            )
        )
        .select(
            "ibge",
            "entry.*",
            municipality_label("entry.municipio_nome", "ibge").alias("label"),
        )
    )


def resolve_requests(
    requests: DataFrame, municipality_map: DataFrame, states_with_points: DataFrame
) -> DataFrame:
    """Return one row per requested ``ibge`` with its directory entry, address point state and ``status``.

    The status is ok, unknown_code or no_point_file. A request with a null ``uf`` defaults to the
    municipality's own state. ``states_with_points`` must have one row per ``uf`` that has address points.
    """
    directory = build_municipality_directory(municipality_map)
    status = (
        when(isnull("siafi"), "unknown_code")
        .when(isnull("uf"), "no_point_file")
        .otherwise("ok")
    )
    return (
        requests.groupBy("ibge")
        .agg(F.min(upper("uf")).alias("point_uf"))
        .join(directory, "ibge", "left")
        .withColumn("point_uf", coalesce("point_uf", "map_uf"))
        .join(states_with_points, col("point_uf") == col("uf"), "left")
        .select(
            "ibge",
            "point_uf",
            "siafi",
            "municipio_nome",
            "map_uf",
            "label",
            status.alias("status"),
        )
    )


def report_rejected_requests(resolved_requests: DataFrame) -> None:
    """Report the resolved requests whose status is not ok as errors."""
    rejected = resolved_requests.filter("status != 'ok'").select(
        "status", "ibge", "point_uf"
    )
    report_rows(
        logging.ERROR,
        "refused_requests",
        "Requests with an unknown code or no point file",
        rejected,
    )
