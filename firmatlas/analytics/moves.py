"""Establishment relocations between municipalities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, posexplode, when

from firmatlas.functions.geo import (
    has_valid_coordinates,
    haversine_distance_m,
    position,
)
from firmatlas.functions.text import integer_code
from firmatlas.geocoding.cascade import prepare_municipal_points, geocode_subset
from firmatlas.registry.history import address_changes

_FLOW_KEY = ("snapshot_month", "from_municipio", "to_municipio")


def aggregate_relocation_flows(
    establishments: DataFrame, points: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Count moves per month and municipality pair, with the count and mean distance of those geocoded at both ends.

    Only the origin and destination of each move are geocoded, not the whole registry.
    """
    endpoints = (
        address_changes(establishments)
        .withColumns(
            {
                "from_municipio": col("old.municipio"),
                "to_municipio": col("new.municipio"),
            }
        )
        .filter("from_municipio != to_municipio")
        .select(
            *_FLOW_KEY, "cnpj", posexplode(array("old", "new")).alias("end", "address")
        )
        .select(*_FLOW_KEY, "cnpj", "end", "address.*")
        .withColumn("siafi", integer_code("municipio"))
    )
    geocoded = geocode_subset(
        endpoints, prepare_municipal_points(points, municipality_map)
    )
    origin, destination = (
        F.min(when(has_valid_coordinates() & (col("end") == index), position()))
        for index in (0, 1)
    )
    return (
        geocoded.groupBy(*_FLOW_KEY, "cnpj")
        .agg(haversine_distance_m(origin, destination).alias("distance_m"))
        .groupBy(*_FLOW_KEY)
        .agg(
            count("*").alias("moves"),
            count("distance_m").alias("located_moves"),
            avg("distance_m").alias("mean_distance_m"),
        )
    )
