"""Exact nearest-neighbour search and radius aggregation on the sphere.

Both use 3D Cartesian coordinates, which avoids special cases for the poles and the antimeridian.

Radius aggregation indexes the targets in a hierarchical grid of cubes, subdividing overfull cubes level by
level. Probes traverse the levels with equi-joins and expand only the cubes that cross their radius boundary.

Nearest-neighbour search shuffles each probe to the target tile that contains it, and searches other tiles
only if they are closer than the matches found there. Candidate pairs are pruned within each task, so the
shuffle volume depends on neither the point density nor the radius.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    getbit,
    isnull,
    lit,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from firmatlas.functions.geo import EARTH_RADIUS_M, to_cartesian, haversine_distance_m
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.ranking import top_n_per_group
from firmatlas.operators.regions import DISTANCE_TOLERANCE_M
from firmatlas.operators.tiles import TiledTargets
from firmatlas.storage import materialize, materialize_with_metrics

CUBE_CAPACITY = 128

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4

# Another grid level is only worth its cost if some cube holds more than this multiple of its capacity.
_MAX_OVERFLOW_FACTOR = 3


class _GridLevel(NamedTuple):
    """The contents of one level's cubes: individual targets, or child cubes (``inner_cube``) with their bounding boxes."""

    contents: DataFrame
    is_last: bool


def sum_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    weight_cols: Sequence[str],
    radius_m: float,
    capacity: int = CUBE_CAPACITY,
) -> DataFrame:
    """Sum the ``weight_cols`` of the targets within the radius of each distinct probe ``position``.

    Both inputs must have an in-range ``position``. Positions with no targets in the radius may be omitted.
    A cube that lies entirely inside the radius contributes its pre-aggregated total without being expanded.
    """
    sum_exprs = [F.sum(name).alias(name) for name in weight_cols]
    targets = targets.groupBy(col("position").alias("target_position")).agg(*sum_exprs)
    frontier = _assign_top_level_cubes(probes.select("position").distinct(), radius_m)
    chord_radius = _chord_length(radius_m)
    is_single_target = isnull("inner_cube")
    is_terminal = is_single_target | (_max_distance_to_box() < chord_radius)
    passes_exact_check = when(
        is_single_target,
        haversine_distance_m("position", "target_position") <= radius_m,
    ).otherwise(True)

    partial_sums = []
    for contents, is_last in _build_grid_levels(targets, radius_m, capacity, sum_exprs):
        level_sums = (
            skew_safe_join(frontier, contents, ["cube"], "inner")
            .filter((_min_distance_to_box() <= chord_radius) & passes_exact_check)
            .groupBy(
                "position", *_AXES, when(~is_terminal, col("inner_cube")).alias("cube")
            )
            .agg(*sum_exprs)
        )
        if not is_last:
            level_sums = materialize(level_sums, "radius-search")
            frontier = level_sums.filter("cube IS NOT NULL").drop(*weight_cols)
        partial_sums.append(level_sums.filter("cube IS NULL"))
    return (
        reduce(DataFrame.unionByName, partial_sums).groupBy("position").agg(*sum_exprs)
    )


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    k: int = 1,
    keys: Sequence[str] = (),
    owner_col: str | None = None,
    capacity: int = CUBE_CAPACITY,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` nearest targets within the radius of each distinct probe.

    Both inputs must have an in-range ``position`` and non-null ``keys``, which act as equi-join keys. If
    ``owner_col`` names a non-null column of both, pairs with the same owner are excluded. ``targets`` must
    also have a unique ``target`` column, whose smallest value breaks ties. The result contains the keys,
    the owner column, the probe's ``position``, ``rank``, ``target`` and ``distance_m``.

    ``identity`` optionally names columns that, together with the keys, uniquely identify a probe. They are
    included in the result, which avoids deduplicating the probes and joining the matches back.
    """
    owner_cols = [owner_col] if owner_col else []
    probe_cols = [*keys, *owner_cols, *identity, "position"]
    targets = _prune_colocated_targets(targets, k, keys, owner_col).withColumnRenamed(
        "position", "target_position"
    )
    tiles = TiledTargets(
        targets.select(*keys, *owner_cols, "target", "target_position"), keys, owner_col
    )

    probes = (
        probes.select(*probe_cols)
        if identity
        else probes.select(*probe_cols).distinct()
    )
    probes = probes.withColumns(
        {
            "tile": tiles.home_tile("position"),
            "reach": lit(_chord_length(radius_m) + DISTANCE_TOLERANCE_M),
        }
    )
    home_tile_results = tiles.search(
        materialize(probes, "tiled-probes"), k, capacity, refer=True
    )
    home_tile_results, metrics = materialize_with_metrics(
        home_tile_results, "nearest-search", referred=count("tile")
    )
    matches = home_tile_results.filter("tile IS NULL")
    unique_matches = matches.filter("is_sole")
    candidates = matches.filter("NOT is_sole")
    if metrics["referred"]:
        cross_tile_probes = home_tile_results.filter("tile IS NOT NULL").select(
            *probes.columns
        )
        candidates = candidates.unionByName(
            tiles.search(cross_tile_probes, k, capacity, refer=False)
        )

    def filter_within_radius(pairs: DataFrame) -> DataFrame:
        distance = haversine_distance_m("position", "target_position").alias(
            "distance_m"
        )
        return pairs.select(*probe_cols, "target", distance).filter(
            col("distance_m") <= radius_m
        )

    ranked = top_n_per_group(
        filter_within_radius(candidates), probe_cols, ["distance_m", "target"], k
    )
    return ranked.unionByName(
        filter_within_radius(unique_matches).withColumn("rank", lit(1))
    )


def _prune_colocated_targets(
    targets: DataFrame, k: int, keys: Sequence[str], owner_col: str | None
) -> DataFrame:
    """Among targets that share a position, keep those that could rank in some probe's top ``k``."""
    if owner_col is None:
        return top_n_per_group(targets, [*keys, "position"], ["target"], k)
    # Keep 2 * k targets: at most k share the probe's owner, which leaves enough from other owners.
    top_per_owner = top_n_per_group(
        targets, [*keys, "position", owner_col], ["target"], k
    )
    return top_n_per_group(top_per_owner, [*keys, "position"], ["target"], 2 * k)


def _build_grid_levels(
    targets: DataFrame, radius_m: float, capacity: int, aggregates: Sequence[Column]
) -> Iterator[_GridLevel]:
    """Yield grid levels, subdividing overfull cubes while worthwhile. ``aggregates`` are computed per child cube."""
    cube_size = _top_level_cube_size(radius_m)
    coords = to_cartesian("target_position")
    bbox_cols = {
        f"{bound}_{axis}": coords[axis] for axis in _AXES for bound in ("min", "max")
    }
    bbox_aggregates = [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in bbox_cols
    ]
    level_targets = materialize(
        targets.withColumn("cube", _cube_id(coords.values(), cube_size)), "cube-members"
    )
    while True:
        cube_counts = level_targets.groupBy("cube").count()
        overfull_cubes, metrics = materialize_with_metrics(
            cube_counts.filter(col("count") > capacity),
            "crowded-cubes",
            fullest=F.max("count"),
        )
        if (
            metrics["fullest"] <= _MAX_OVERFLOW_FACTOR * capacity
            or cube_size < DISTANCE_TOLERANCE_M
        ):
            yield _GridLevel(
                level_targets.withColumns(
                    {**bbox_cols, "inner_cube": lit(None).cast("long")}
                ),
                True,
            )
            return
        cube_size /= _SPLITS_PER_AXIS
        leaf_targets = skew_safe_join(
            level_targets, overfull_cubes, ["cube"], "left_anti"
        ).withColumns(bbox_cols)
        child_targets = skew_safe_join(
            level_targets, overfull_cubes, ["cube"], "left_semi"
        ).withColumn("inner_cube", _cube_id(coords.values(), cube_size))
        child_targets = materialize(child_targets, "cube-members")
        child_cubes = (
            child_targets.withColumns(bbox_cols)
            .groupBy("cube", "inner_cube")
            .agg(*bbox_aggregates, *aggregates)
        )
        yield _GridLevel(
            leaf_targets.unionByName(child_cubes, allowMissingColumns=True), False
        )
        level_targets = child_targets.drop("cube").withColumnRenamed(
            "inner_cube", "cube"
        )


def _assign_top_level_cubes(probes: DataFrame, radius_m: float) -> DataFrame:
    """Explode each probe to the eight top-level cubes around its nearest grid vertex, which cover its search radius."""
    cube_size = _top_level_cube_size(radius_m)
    probes = probes.withColumns(to_cartesian("position")).withColumn(
        "corner", explode(sequence(lit(0), lit(7)))
    )
    grid_indices = (
        floor(col(axis) / cube_size - 0.5) + getbit("corner", lit(bit))
        for bit, axis in enumerate(_AXES)
    )
    return probes.withColumn("cube", xxhash64(*grid_indices)).drop("corner")


def _cube_id(coords: Iterable[Column], cube_size: float) -> Column:
    return xxhash64(*(floor(coord / cube_size) for coord in coords))


def _top_level_cube_size(radius_m: float) -> float:
    return 2 * (radius_m + DISTANCE_TOLERANCE_M)


def _chord_length(arc_m: float) -> float:
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def _min_distance_to_box() -> Column:
    """Return a lower bound on the Euclidean distance from the probe to any point in the row's bounding box."""
    return (
        _euclidean_norm(
            expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)")
            for axis in _AXES
        )
        - DISTANCE_TOLERANCE_M
    )


def _max_distance_to_box() -> Column:
    """Return an upper bound on the Euclidean distance from the probe to any point in the row's bounding box."""
    return (
        _euclidean_norm(
            expr(f"greatest({axis} - min_{axis}, max_{axis} - {axis})")
            for axis in _AXES
        )
        + DISTANCE_TOLERANCE_M
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return sqrt(reduce(operator.add, (offset * offset for offset in offsets)))
