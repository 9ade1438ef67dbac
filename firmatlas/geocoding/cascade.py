"""Geocoding against address points: exact house number match, then the nearest number in the postcode.

A *scope* is a join key, present on both the rows and the points, that restricts which points a row can
match: its municipality, request or state. All scopes are geocoded in a single query plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from firmatlas.functions.address import postcode
from firmatlas.functions.geo import coordinates
from firmatlas.functions.identifiers import full_cnpj
from firmatlas.functions.text import digits, integer_code
from firmatlas.geocoding.points import filter_usable_points, with_registry_code
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.neighbours import nearest_neighbour, with_neighbours
from firmatlas.storage import materialize_with_metrics

MUNICIPAL_POSTCODE_KEY = ("siafi", "cep")
MISSING_NUMBER_CONDITION = "(numero IS NULL OR numero = '')"

# Maximum row count for pruning points, which broadcasts an 8-byte postcode hash per row.
POINT_PRUNING_ROW_THRESHOLD = 1_000_000


def prepare(establishments: DataFrame) -> DataFrame:
    """Add ``cnpj`` and normalize ``cep`` and ``numero`` to digits for address matching."""
    return establishments.withColumns(
        {"cnpj": full_cnpj(), "cep": postcode(), "numero": digits("numero")}
    )


def prepare_municipal_rows(establishments: DataFrame) -> DataFrame:
    """Apply :func:`prepare` and add the integer municipality code ``siafi`` as the scope."""
    return prepare(establishments).withColumn("siafi", integer_code("municipio"))


def prepare_municipal_points(
    points: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Return usable points with the same ``siafi`` scope as :func:`prepare_municipal_rows`."""
    return with_registry_code(filter_usable_points(points), municipality_map)


def match_house_numbers(
    df: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the exact and nearest point matches for each distinct ``keys`` and ``numero`` combination in ``df``.

    ``point`` is the position of the exact string match and ``value`` is the numeric house number. ``below``,
    ``above`` and ``nearest`` are the closest known numbers, each a struct of ``value`` and ``point``.

    Rows and points are deduplicated by address before the first shuffle, so each address is processed
    once however many establishments and months share it, and wide rows stay out of the search.
    """
    query_addresses = df.select(*keys, "numero", lit(True).alias("wanted")).filter(
        col("numero") != ""
    )
    reference_addresses = points.select(
        *keys,
        col("house_number").alias("numero"),
        lit(False).alias("wanted"),
        "position",
    )
    addresses = (
        query_addresses.unionByName(reference_addresses, allowMissingColumns=True)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in (*keys, "numero")))
        .groupBy(*keys, "numero")
        .agg(F.min("position").alias("point"), F.max("wanted").alias("wanted"))
        .withColumn("value", col("numero").try_cast("double"))
    )
    return with_neighbours(addresses, keys).withColumn("nearest", nearest_neighbour())


def place(df: DataFrame, points: DataFrame, scope: str = "siafi") -> DataFrame:
    """Geocode prepared rows, adding ``stage`` (exact, nearest or none), ``latitude`` and ``longitude``.

    No rows are added or dropped, and each row's result is independent of the other rows.
    """
    keys = [scope, "cep"]
    matches = match_house_numbers(df, points, keys).select(
        *keys,
        "numero",
        isnotnull("point").alias("is_exact"),
        coalesce("point", "nearest.point").alias("found"),
    )
    stage = (
        when(isnull("found"), "none")
        .when(col("is_exact"), "exact")
        .otherwise("nearest")
    )
    geocoded_df = skew_safe_join(df, matches, [*keys, "numero"]).withColumns(
        {"stage": stage, **coordinates("found")}
    )
    return geocoded_df.select(*df.columns, "stage", "latitude", "longitude")


def geocode_subset(df: DataFrame, points: DataFrame) -> DataFrame:
    """Materialize municipal rows that are expensive to compute and possibly few, then apply :func:`place`."""
    df, metrics = materialize_with_metrics(df, "selected-rows", rows=count("*"))
    return place(df, prune_points_by_postcode(points, df, metrics["rows"]))


def prune_points_by_postcode(
    points: DataFrame, prepared_df: DataFrame, row_count: int
) -> DataFrame:
    """If ``prepared_df`` is small, filter the points to its postcodes to avoid shuffling the rest."""
    if row_count > POINT_PRUNING_ROW_THRESHOLD:
        return points
    postcode_hashes = prepared_df.select(xxhash64("cep").alias("wanted_postcode"))
    return points.join(
        broadcast(postcode_hashes),
        xxhash64("cep") == col("wanted_postcode"),
        "left_semi",
    )


def geocode(
    establishments: DataFrame, points: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Geocode each establishment against the points of its own municipality."""
    return place(
        prepare_municipal_rows(establishments),
        prepare_municipal_points(points, municipality_map),
    ).drop("siafi")


def find_exact_matches(
    establishments: DataFrame, points: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Run only the exact-match stage, adding ``matching_points``, the number of points at the row's address."""
    keys = [*MUNICIPAL_POSTCODE_KEY, "numero"]
    addresses = (
        prepare_municipal_points(points, municipality_map)
        .withColumnRenamed("house_number", "numero")
        .groupBy(*keys)
        .agg(F.min("position").alias("found"), count("*").alias("matching_points"))
    )
    joined_df = skew_safe_join(prepare_municipal_rows(establishments), addresses, keys)
    return (
        joined_df.withColumns(coordinates("found"))
        .fillna({"matching_points": 0})
        .drop("siafi", "found")
    )


def find_nearest_matches(
    establishments: DataFrame, points: DataFrame, municipality_map: DataFrame
) -> DataFrame:
    """Run only the nearest-number stage, adding ``matched_number`` and ``number_gap``, its distance from ``numero``."""
    df = prepare_municipal_rows(establishments)
    matches = match_house_numbers(
        df, prepare_municipal_points(points, municipality_map), MUNICIPAL_POSTCODE_KEY
    ).select(
        *MUNICIPAL_POSTCODE_KEY,
        "numero",
        col("nearest.value").alias("matched_number"),
        F.abs(col("nearest.value") - col("value")).alias("number_gap"),
        "nearest.point.*",
    )
    return skew_safe_join(df, matches, [*MUNICIPAL_POSTCODE_KEY, "numero"]).drop(
        "siafi"
    )


def find_unmatched_rows(df: DataFrame, points: DataFrame) -> DataFrame:
    """Return the municipal rows that :func:`place` cannot geocode, with a ``postcode_has_points`` flag.

    One point is enough to geocode every row with a house number in its postcode, so no number search is needed.
    """
    postcodes = (
        points.select(*MUNICIPAL_POSTCODE_KEY)
        .distinct()
        .withColumn("postcode_has_points", lit(True))
    )
    flagged_df = skew_safe_join(df, postcodes, MUNICIPAL_POSTCODE_KEY).fillna(
        {"postcode_has_points": False}
    )
    return flagged_df.filter(f"NOT postcode_has_points OR {MISSING_NUMBER_CONDITION}")
