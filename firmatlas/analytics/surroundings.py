"""Proximity analyses: nearby competitors, sites, services and known addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from firmatlas.functions.geo import coordinates, has_valid_coordinates, position
from firmatlas.geocoding.points import ADDRESS_KEY, deduplicate_addresses
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.proximity import find_nearest_within_radius, sum_within_radius
from firmatlas.operators.quantiles import Quantile, exact_quantiles
from firmatlas.storage import materialize_with_metrics

# CNAE divisions for retail, education and health.
SERVICE_DIVISIONS = ("47", "85", "86")

# Exceeds the largest great-circle distance on Earth.
_UNBOUNDED_RADIUS_M = 21_000_000


def find_nearest_competitors(
    sites: DataFrame, listed_ids: DataFrame, k: int = 3, radius_m: float = 5_000
) -> DataFrame:
    """For each listed site, find the ``k`` nearest sites of other companies in the same division within the radius.

    ``sites`` must have a ``division`` column.
    """
    sites = sites.filter("division IS NOT NULL").select(
        "cnpj", "division", "root", "position"
    )
    listed_sites = sites.join(listed_ids, "cnpj", "left_semi")
    nearest = find_nearest_within_radius(
        listed_sites,
        sites.withColumnRenamed("cnpj", "target"),
        radius_m,
        k,
        ["division"],
        "root",
    )
    return skew_safe_join(
        listed_sites, nearest, ["division", "root", "position"], "inner"
    ).select(
        "cnpj",
        col("rank").alias("competitor_rank"),
        col("target").alias("competitor_cnpj"),
        "division",
        "distance_m",
    )


def compute_catchment_counts(
    sites: DataFrame, listed_ids: DataFrame, points: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Count the other sites and the known addresses within ``radius_m`` of each listed site."""

    def with_weights(df: DataFrame, site_weight: int, address_weight: int) -> DataFrame:
        return df.select(
            "position",
            lit(site_weight).alias("sites"),
            lit(address_weight).alias("addresses"),
        )

    listed_sites = sites.join(listed_ids, "cnpj", "left_semi")
    targets = with_weights(sites, 1, 0).unionByName(
        with_weights(
            deduplicate_addresses(points).filter(has_valid_coordinates()), 0, 1
        )
    )
    nearby_counts = sum_within_radius(
        listed_sites, targets, ["sites", "addresses"], radius_m
    )
    return skew_safe_join(listed_sites, nearby_counts, ["position"], "inner").select(
        "cnpj",
        "latitude",
        "longitude",
        (col("sites") - 1).alias("nearby_sites"),
        col("addresses").alias("nearby_addresses"),
    )


def find_nearest_addresses(
    geocoder_results: DataFrame, points: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Join each geocoder result to the nearest known address within the radius, or to nulls if there is none."""
    geocoder_results = geocoder_results.withColumnRenamed(
        "answer", "position"
    ).withColumns(coordinates("position"))
    addresses = (
        deduplicate_addresses(points)
        .filter(has_valid_coordinates())
        .select(struct(*ADDRESS_KEY).alias("target"), "position")
    )
    nearest = find_nearest_within_radius(
        geocoder_results.filter(has_valid_coordinates()), addresses, radius_m
    )
    return skew_safe_join(geocoder_results, nearest, ["position"]).select(
        "query_text", "latitude", "longitude", "target.*", "distance_m"
    )


def service_distances(
    geocoded: DataFrame, points: DataFrame, services: Sequence[str] = SERVICE_DIVISIONS
) -> DataFrame:
    """Compute ``distance_m`` from each known address to the nearest provider of each ``division`` in ``services``.

    Providers are the ``geocoded`` rows in that ``division``, at any distance. The distance is null if there are none.
    """
    provider_rows = geocoded.filter(
        col("division").isin(*services) & has_valid_coordinates()
    )
    providers = provider_rows.select("division", position().alias("target"))
    providers, metrics = materialize_with_metrics(
        providers.distinct(), "providers", offered=collect_set("division")
    )
    providers = providers.withColumn("position", col("target"))
    addresses = (
        deduplicate_addresses(points)
        .filter(has_valid_coordinates())
        .select(*ADDRESS_KEY, "position")
    )
    available_services = [
        service for service in services if service in (metrics["offered"] or ())
    ]

    def expand_addresses(divisions: list[str]) -> DataFrame:
        return addresses.withColumn(
            "division", explode(lit(divisions).cast("array<string>"))
        )

    nearest = find_nearest_within_radius(
        expand_addresses(available_services),
        providers,
        _UNBOUNDED_RADIUS_M,
        keys=["division"],
        capacity=32,
        identity=ADDRESS_KEY,
    )
    if missing_services := [
        service for service in services if service not in available_services
    ]:
        nearest = nearest.unionByName(
            expand_addresses(missing_services), allowMissingColumns=True
        )
    return nearest.select(*ADDRESS_KEY, "position.*", "division", "distance_m")


def summarize_access_by_municipality(distances: DataFrame) -> DataFrame:
    """Aggregate :func:`service_distances` by municipality and division: addresses, count within 1 km, median and p90."""
    keys = ["cod_municipio", "division"]
    quantiles = {
        "median_distance_m": Quantile("distance_m", 0.5),
        "p90_distance_m": Quantile("distance_m", 0.9),
    }
    counts = distances.groupBy(*keys).agg(
        count("*").alias("addresses"),
        count_if(col("distance_m") <= 1_000).alias("within_1km"),
    )
    distance_quantiles = exact_quantiles(
        distances.filter("distance_m IS NOT NULL"), keys, quantiles
    )
    return counts.join(distance_quantiles.select(*keys, *quantiles), keys, "left")
