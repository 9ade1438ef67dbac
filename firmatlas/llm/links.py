"""Shared helpers for near-duplicate search: tiling of skewed buckets and per-task edge reduction."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def assign_tiles(
    members: DataFrame, bucket_col: str, member_col: str, tile_side: int
) -> DataFrame:
    """Split buckets into tiles of bounded size, so that each pair in a bucket is compared in exactly one tile.

    ``members`` must have a ``size`` column with the size of each row's bucket. The result replaces it with ``tile``
    and ``side``. Within a tile, compare the rows whose sides sum to 0. A bucket with at most ``tile_side`` rows
    forms a single tile.
    """
    num_strips = ceil(col("size") / tile_side)
    strip_pairs = members.withColumn("strip", pmod(xxhash64(member_col), num_strips))
    strip_pairs = strip_pairs.withColumn(
        "other", explode(sequence(lit(0), num_strips - 1))
    )
    tile = xxhash64(bucket_col, least("strip", "other"), greatest("strip", "other"))
    side = signum(col("strip") - col("other")).cast("byte")
    return strip_pairs.withColumns({"tile": tile, "side": side}).drop(
        "size", "strip", "other"
    )


class SpanningForest:
    """Union-find over ``size`` rows that preserves connectivity while storing at most one edge per row."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect the rows ``a[i]`` and ``b[i]``."""
        while len(a):
            a, b = self._roots(a), self._roots(b)
            is_disjoint = a != b
            a, b = a[is_disjoint], b[is_disjoint]
            np.minimum.at(self._parents, np.maximum(a, b), np.minimum(a, b))

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component."""
        return self._roots(np.arange(len(self._parents)))

    def _roots(self, rows: np.ndarray) -> np.ndarray:
        ancestors = self._parents[rows]
        while not np.array_equal(next_ancestors := self._parents[ancestors], ancestors):
            self._parents[rows] = ancestors = next_ancestors
        return ancestors
