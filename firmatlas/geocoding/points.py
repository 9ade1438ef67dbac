"""Transformations for address points, the reference addresses with known coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from firmatlas.functions.address import has_house_number, postcode
from firmatlas.functions.geo import coordinates, position
from firmatlas.functions.text import digits, is_decimal, parse_integer_strict
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.registry.municipalities import get_code_pairs
from firmatlas.schemas import POINT_COLUMNS, require_columns

ADDRESS_KEY = ("cod_municipio", "cep", "house_number")


def with_integer_codes(points: DataFrame) -> DataFrame:
    """Cast ``cod_municipio`` to an integer. A non-integer code fails the job rather than dropping the point."""
    require_columns(points, POINT_COLUMNS, "The table of address points")
    is_integral = points.select("cod_municipio").dtypes[0][1] in ("int", "bigint")
    code = (
        col("cod_municipio").cast("long")
        if is_integral
        else parse_integer_strict("cod_municipio")
    )
    return points.withColumn("cod_municipio", code)


def join_points_to_scope(points: DataFrame, scope_df: DataFrame) -> DataFrame:
    """Inner join points to ``scope_df``, whose size is bounded by the code table, on ``uf`` and ``cod_municipio``.

    The join keys are also collected and pushed down as literal filters, so the scan skips other files and row groups.
    """
    scope_rows = scope_df.select("uf", "cod_municipio").collect()
    code_literals = ", ".join(f"{row.cod_municipio:d}L" for row in scope_rows) or "NULL"
    state_points = with_integer_codes(
        points.filter(col("uf").isin(sorted({row.uf for row in scope_rows})))
    )
    return skew_safe_join(
        state_points.filter(f"cod_municipio IN ({code_literals})"),
        scope_df,
        ["uf", "cod_municipio"],
        "inner",
    )


def has_coordinates(points: DataFrame) -> Column:
    """Check whether both coordinates are decimal strings or finite numbers, depending on their column types."""
    dtypes = points.select("latitude", "longitude").dtypes
    has_latitude, has_longitude = (
        is_decimal(name) if dtype == "string" else F.abs(name) < float("inf")
        for name, dtype in dtypes
    )
    return has_latitude & has_longitude


def filter_usable_points(points: DataFrame) -> DataFrame:
    """Return the points with a house number and two numeric coordinates. Sign and range are not checked.

    Also normalizes ``cep``, casts the coordinates to double, and adds ``house_number`` and ``position``.
    """
    usable_points = with_integer_codes(points).filter(
        has_house_number("num_endereco") & has_coordinates(points)
    )
    return usable_points.withColumns(
        {
            "cep": postcode(),
            "house_number": digits("num_endereco"),
            "latitude": col("latitude").try_cast("double"),
            "longitude": col("longitude").try_cast("double"),
        }
    ).withColumn("position", position())


def deduplicate_addresses(points: DataFrame) -> DataFrame:
    """Return one row per municipality, postcode and house number, with its minimum position and ``point_count``."""
    return (
        filter_usable_points(points.dropna(subset=["cod_municipio", "cep"]))
        .groupBy(*ADDRESS_KEY)
        .agg(F.min("position").alias("position"), count("*").alias("point_count"))
        .withColumns(coordinates("position"))
    )


def with_registry_code(points: DataFrame, municipality_map: DataFrame) -> DataFrame:
    """Add the registry code ``siafi``, returning one row per point and code mapped to its municipality."""
    code_pairs = get_code_pairs(municipality_map).withColumnRenamed(
        "ibge", "cod_municipio"
    )
    return skew_safe_join(points, code_pairs, ["cod_municipio"], "inner")


def get_states_with_points(points: DataFrame) -> DataFrame:
    """Return the distinct ``uf`` values that have address points."""
    return points.select("uf").distinct()
