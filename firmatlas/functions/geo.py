"""Geospatial column expressions. A position is a struct that sorts by latitude, then longitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    struct,
)

from firmatlas.functions.text import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Combine latitude and longitude into a position struct."""
    return struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def coordinates(position_col: ColumnOrName) -> dict[str, Column]:
    """Unpack a position struct into ``latitude`` and ``longitude`` columns, for ``withColumns``."""
    position_col = as_column(position_col)
    return {
        "latitude": position_col["latitude"],
        "longitude": position_col["longitude"],
    }


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are in range. Returns null if the coordinates are missing."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def haversine_distance_m(origin: ColumnOrName, target: ColumnOrName) -> Column:
    """Great-circle distance between two positions, by the haversine formula. Null if either is null."""
    origin = as_column(origin)
    target = as_column(target)
    sin_half_dlat = sin(radians(target["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(target["longitude"] - origin["longitude"]) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(origin["latitude"]))
        * cos(radians(target["latitude"]))
        * sin_half_dlon**2
    )
    # For antipodal points, floating-point error can push the sum slightly above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


def to_cartesian(position_col: str) -> dict[str, Column]:
    """Convert a position column to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    latitude = radians(f"{position_col}.latitude")
    longitude = radians(f"{position_col}.longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_M
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_M,
    }


def planar_distance_degrees(origin: ColumnOrName, target: ColumnOrName) -> Column:
    """Straight-line distance between two positions in the plane of latitude and longitude."""
    origin = as_column(origin)
    target = as_column(target)
    return sqrt(
        (target["latitude"] - origin["latitude"]) ** 2
        + (target["longitude"] - origin["longitude"]) ** 2
    )


def grid_cell(cells_per_degree: Column | int) -> dict[str, Column]:
    """Bucket ``latitude`` and ``longitude`` into grid indices ``cell_y`` and ``cell_x``, for ``withColumns``."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }
