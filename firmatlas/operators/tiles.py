"""Spatial partitioning of targets into balanced tiles, and nearest-neighbour search of probes within each tile."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmatlas.functions.geo import EARTH_RADIUS_M, to_cartesian
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.regions import (
    KDNode,
    find_nearest_pairs,
    build_kd_tree,
    assign_to_leaves,
    find_leaves_in_range,
    with_bounding_boxes,
)
from firmatlas.storage import materialize, materialize_with_metrics
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_TARGETS = 16_384
PROBES_PER_GROUP = 100_000

# Tile boundaries come from a sample, which affects only load balance. Tiles grow once the sample size hits its cap.
_SAMPLES_PER_TILE = 32
_MAX_SAMPLES = 250_000

_TARGET_COLUMNS = ("target", "target_position")


class TiledTargets:
    """Targets partitioned into spatial tiles per key, with ``keys``, ``target``, ``target_position`` and an optional ``owner``.

    A key with few targets has only tile 0.
    """

    def __init__(
        self, targets: DataFrame, keys: Sequence[str], owner_col: str | None
    ) -> None:
        self._keys, self._owner = list(keys), owner_col
        # Keys whose hashes collide share tile boundaries but are still searched separately.
        self._layer = xxhash64(lit(0), *keys)
        targets, metrics = materialize_with_metrics(
            targets.withColumn("layer", self._layer), "targets", rows=count("*")
        )
        self._layouts = (
            _build_layouts_from_sample(targets, metrics["rows"])
            if metrics["rows"] > TILE_TARGETS
            else {}
        )
        self._targets = targets.withColumn("tile", self.home_tile("target_position"))
        if self._layouts:
            self._targets = materialize(self._targets, "tiled-targets")
            self._layouts = _with_exact_bounding_boxes(self._layouts, self._targets)

    def home_tile(self, position_col: str) -> Column:
        """Return the ID of the tile that contains each row's position, among the tiles for its keys."""
        layouts = self._layouts

        def assign_tiles(layers: pa.Array, positions: pa.Array) -> pa.Array:
            layers, points, tiles = (
                layers.to_numpy(),
                _to_cartesian(positions),
                np.zeros(len(layers), np.int32),
            )
            for layer in layouts.keys() & set(np.unique(layers).tolist()):
                for tile, indices in assign_to_leaves(
                    layouts[layer], points, np.flatnonzero(layers == layer)
                ):
                    tiles[indices] = tile
            return pa.array(tiles)

        return (
            arrow_udf(assign_tiles, "int")(self._layer, position_col)
            if layouts
            else lit(0)
        )

    def search(
        self, probes: DataFrame, k: int, capacity: int, refer: bool
    ) -> DataFrame:
        """Join materialized probes to the ``k`` nearest targets in their ``tile`` and within the radius ``reach``.

        All near-ties are kept. With ``refer``, a probe also gets a null-target row for each other tile that could
        contain an equally close target; only these rows have a ``tile`` and ``reach``. ``is_sole`` is true when a
        probe has exactly one output row.
        """
        layouts = self._layouts if refer else {}
        owner_col = self._owner
        probe_cols = probes.drop("tile", "reach").columns
        schema = StructType(
            [
                *probes.select(*probe_cols).schema,
                *self._targets.select(*_TARGET_COLUMNS).schema,
            ]
        )
        schema.add("tile", "integer").add("reach", "double").add("is_sole", "boolean")

        def search_tile(tile_probes: pa.Table, tile_targets: pa.Table) -> pa.Table:
            points = _to_cartesian(tile_probes["position"])
            owners = (
                _encode_owners(tile_probes[owner_col], tile_targets[owner_col])
                if owner_col
                else None
            )
            probe_indices, target_indices, radii = find_nearest_pairs(
                points,
                _to_cartesian(tile_targets["target_position"]),
                tile_probes["reach"].to_numpy(),
                k,
                capacity,
                owners,
            )
            chunks = [(probe_indices, target_indices, np.full(len(probe_indices), -1))]
            if layout := layouts.get(tile_probes["layer"][0].as_py()):
                for tile, probe_indices in find_leaves_in_range(
                    layout, points, radii, np.arange(len(radii))
                ):
                    if tile != tile_probes["tile"][0].as_py():
                        chunks.append(
                            (
                                probe_indices,
                                np.full(len(probe_indices), -1),
                                np.full(len(probe_indices), tile),
                            )
                        )
            probe_indices, target_indices, tiles = map(np.concatenate, zip(*chunks))
            is_match = tiles < 0
            match_indices = pa.array(target_indices, mask=~is_match)
            return pa.table(
                {
                    **{
                        name: tile_probes[name].take(probe_indices)
                        for name in probe_cols
                    },
                    **{
                        name: tile_targets[name].take(match_indices)
                        for name in _TARGET_COLUMNS
                    },
                    "tile": pa.array(tiles, pa.int32(), mask=is_match),
                    "reach": pa.array(radii[probe_indices], mask=is_match),
                    "is_sole": np.bincount(probe_indices)[probe_indices] == 1,
                }
            )

        # Salt tiles with many probes to limit skew, replicating their targets once per salt value.
        tile_keys = [*self._keys, "tile"]
        salt_counts = probes.groupBy(*tile_keys).agg(
            ceil(count("*") / PROBES_PER_GROUP).alias("shares")
        )
        salt_counts = materialize(salt_counts, "tile-shares")
        salted_probes = skew_safe_join(probes, salt_counts, tile_keys, "inner").select(
            *probes.columns,
            self._layer.alias("layer"),
            pmod(xxhash64(*probe_cols), "shares").alias("share"),
        )
        replicated_targets = skew_safe_join(
            self._targets, salt_counts, tile_keys, "inner"
        ).select(
            *self._targets.columns,
            explode(sequence(lit(0), col("shares") - 1)).alias("share"),
        )
        return (
            salted_probes.groupBy(*tile_keys, "share")
            .cogroup(replicated_targets.groupBy(*tile_keys, "share"))
            .applyInArrow(search_tile, schema)
        )


def _build_layouts_from_sample(targets: DataFrame, row_count: int) -> dict[int, KDNode]:
    """Build a k-d tree of tile boundaries from sampled targets for each layer that needs more than one tile."""
    sample_interval = max(
        TILE_TARGETS // _SAMPLES_PER_TILE, row_count // _MAX_SAMPLES, 1
    )
    sample = targets.filter(
        pmod(xxhash64("layer", "target_position"), lit(sample_interval)) == 0
    )
    sample = sample.select("layer", "target_position").toArrow().sort_by("layer")
    layers, offsets = np.unique(sample["layer"].to_numpy(), return_index=True)
    points_by_layer = np.split(
        _to_cartesian(sample["target_position"]), offsets[1:], axis=1
    )
    return {
        layer: build_kd_tree(points, _SAMPLES_PER_TILE)
        for layer, points in zip(layers.tolist(), points_by_layer)
        if points.shape[1] > _SAMPLES_PER_TILE
    }


def _with_exact_bounding_boxes(
    layouts: Mapping[int, KDNode], targets: DataFrame
) -> dict[int, KDNode]:
    """Return the layouts with bounding boxes that cover all of each tile's targets, not just the sampled ones."""
    coordinates = to_cartesian("target_position").values()
    bounds = array(array(*map(F.min, coordinates)), array(*map(F.max, coordinates)))
    tiled_targets = targets.filter(col("layer").isin(list(layouts)))
    boxes = defaultdict(dict)
    for layer, tile, box in (
        tiled_targets.groupBy("layer", "tile").agg(bounds).collect()
    ):
        boxes[layer][tile] = np.array(box)
    return {
        layer: with_bounding_boxes(layout, boxes[layer])
        for layer, layout in layouts.items()
    }


def _encode_owners(
    probe_owners: pa.ChunkedArray, target_owners: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    unique_owners = target_owners.unique()
    return (
        pc.index_in(probe_owners, unique_owners).fill_null(-1).to_numpy(),
        pc.index_in(target_owners, unique_owners).to_numpy(),
    )


def _to_cartesian(positions: pa.Array | pa.ChunkedArray) -> np.ndarray:
    latitude, longitude = (
        np.radians(pc.struct_field(positions, name))
        for name in ("latitude", "longitude")
    )
    axis_distance = np.cos(latitude) * EARTH_RADIUS_M
    return np.array(
        [
            axis_distance * np.cos(longitude),
            axis_distance * np.sin(longitude),
            np.sin(latitude) * EARTH_RADIUS_M,
        ]
    )
