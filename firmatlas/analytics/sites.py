"""Spatial analyses of business locations. A *site* is a tax ID with a single representative position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from firmatlas.functions.address import pad_municipality_code
from firmatlas.functions.geo import (
    coordinates,
    grid_cell,
    has_valid_coordinates,
    haversine_distance_m,
    position,
)
from firmatlas.functions.identifiers import extract_cnpj_root
from firmatlas.operators.centres import compute_geometric_medians, k_means
from firmatlas.operators.components import with_component_aggregates
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

# A grid cell's ID is cell_y * _ROW_STRIDE + cell_x, so its neighbours are at fixed offsets.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def build_sites(geocoded: DataFrame, **attributes: Column) -> DataFrame:
    """Materialize one row per ``cnpj`` with valid coordinates, keeping its minimum position.

    ``is_exact`` is true if any row got that position from an exact match. Each of ``attributes`` becomes a
    column holding its minimum over all the tax ID's rows, including those without valid coordinates.
    """
    is_approximate = col("stage") != "exact"
    candidate = when(
        has_valid_coordinates(),
        struct(position().alias("position"), is_approximate.alias("is_rough")),
    )
    sites = (
        geocoded.filter("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(
            F.min(candidate).alias("best"),
            *(F.min(value).alias(name) for name, value in attributes.items()),
        )
        .filter("best IS NOT NULL")
        .select(
            "cnpj",
            "best.position",
            (~col("best.is_rough")).alias("is_exact"),
            *attributes,
        )
    )
    return materialize(sites, "sites").withColumns(
        {"root": extract_cnpj_root("cnpj"), **coordinates("position")}
    )


def count_sites_by_grid_cell(
    sites: DataFrame, resolutions: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Count sites, exact-match sites and distinct companies per grid cell at each resolution (cells per degree)."""
    return (
        sites.withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .withColumns(grid_cell(col("cells_per_degree")))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            count("*").alias("sites"),
            count_if("is_exact").alias("exact_sites"),
            count_distinct("root").alias("companies"),
        )
    )


def compute_company_footprints(sites: DataFrame) -> DataFrame:
    """Compute each multi-site company's bounding box and the mean and maximum distance from its first site."""
    bounding_box = {
        "min_latitude": F.min("latitude"),
        "max_latitude": F.max("latitude"),
        "min_longitude": F.min("longitude"),
        "max_longitude": F.max("longitude"),
    }
    first_sites = sites.groupBy("root").agg(
        F.min(struct("cnpj", "position")).alias("first"), count("*").alias("sites")
    )
    distance = when(
        col("cnpj") != col("first.cnpj"),
        haversine_distance_m("first.position", "position"),
    )
    return (
        skew_safe_join(sites, first_sites.filter("sites > 1"), ["root"], "inner")
        .withColumns({"first_cnpj": col("first.cnpj"), "distance_m": distance})
        .groupBy("root", "sites", "first_cnpj")
        .agg(
            *(bound.alias(name) for name, bound in bounding_box.items()),
            avg("distance_m").alias("mean_distance_m"),
            F.max("distance_m").alias("max_distance_m"),
        )
        .select(
            "root",
            "sites",
            *bounding_box,
            "first_cnpj",
            "mean_distance_m",
            "max_distance_m",
        )
    )


def find_dense_districts(
    sites: DataFrame, cells_per_degree: int = 256, min_sites: int = 3
) -> DataFrame:
    """Return each grid cell with at least ``min_sites`` and its district (connected component of adjacent dense cells)."""
    dense_cells = (
        sites.withColumns(grid_cell(cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(count("*").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    dense_cells = materialize(
        dense_cells.withColumn("cell", col("cell_y") * _ROW_STRIDE + col("cell_x")),
        "dense-cells",
    )
    adjacency_edges = (
        dense_cells.select(
            col("cell").alias("a"),
            explode(lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("offset"),
        )
        .withColumn("b", col("a") + col("offset"))
        .join(dense_cells.select(col("cell").alias("b")), "b", "left_semi")
    )
    return with_component_aggregates(
        dense_cells,
        "cell",
        adjacency_edges,
        F.min(
            struct(col("cell_y").alias("district_y"), col("cell_x").alias("district_x"))
        ).alias("corner"),
        count("*").alias("district_cells"),
        F.sum("sites").alias("district_sites"),
    ).select(
        "cell_y", "cell_x", "sites", "corner.*", "district_cells", "district_sites"
    )


def compute_business_centres(geocoded: DataFrame) -> DataFrame:
    """Compute the geometric median of each municipality's geocoded establishments, with distances in degrees."""
    positions = geocoded.filter(has_valid_coordinates()).select(
        pad_municipality_code().alias("municipio"), position().alias("position")
    )
    return compute_geometric_medians(positions, ["municipio"]).select(
        "municipio",
        col("group_rows").alias("located_rows"),
        *_centre_columns(),
        "mean_distance",
    )


def assign_territories(sites: DataFrame, clusters_per_state: int = 8) -> DataFrame:
    """Cluster each state's sites into compact territories with k-means. ``sites`` must have a ``state`` column."""
    return k_means(
        sites.filter("state IS NOT NULL"), ["state"], clusters_per_state
    ).select(
        "cnpj",
        "state",
        "latitude",
        "longitude",
        col("cluster").alias("territory"),
        *_centre_columns(),
    )


def _centre_columns() -> list[Column]:
    return [
        value.alias(f"centre_{name}") for name, value in coordinates("centre").items()
    ]
