"""Geometric median and k-means for groups of planar positions.

Both run on a bounded-size coreset of each group, following Har-Peled and Mazumdar (2004). Spark aggregates
the positions into a polar grid whose cells grow with the distance from an anchor, so the number of cells
does not depend on the row count. A task solves the problem on the weighted cells, and Spark validates the
solution against all the original positions. Groups that fail validation are retried on a finer grid,
anchored at their previous solution. Only validated solutions are returned.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    atan2,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    ln,
    map_from_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from firmatlas.functions.geo import planar_distance_degrees, position
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.ranking import top_n_per_group
from firmatlas.storage import materialize, materialize_with_metrics
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_POSITION_TYPE = "struct<latitude: double, longitude: double>"
_PASSES_BEFORE_FAILING = 20
_GRID_REFINEMENT = 0.9
_MAX_STEPS = 500
_K_MEANS_RESTARTS = 6


def compute_geometric_medians(
    df: DataFrame, keys: Sequence[str], tolerance: float = 5e-4
) -> DataFrame:
    """Return a ``centre`` per group whose ``mean_distance`` to the rows is within relative ``tolerance`` of the minimum.

    ``df`` must have non-null ``keys`` and a ``position``. The output column ``group_rows`` is the group's row count.
    """
    positions = _weighted_positions(df, keys)

    def run_iteration(anchors: DataFrame, cell_scale: float) -> DataFrame:
        cells = _aggregate_polar_cells(
            positions, anchors, keys, cell_angle=cell_scale * tolerance**0.5
        )
        candidates = _solve_groups(
            cells,
            keys,
            partial(_solve_geometric_median, tolerance / 4),
            "least_possible double",
        )
        distance = planar_distance_degrees("position", col("anchors")[0])
        return (
            skew_safe_join(positions, candidates, keys, "inner")
            .groupBy(*keys, "anchors", "least_possible")
            .agg(
                F.sum("weight").alias("group_rows"),
                _weighted_mean(distance).alias("mean_distance"),
            )
            # Replacing positions with their mean never increases the total distance, so the lower bound still holds.
            .withColumn(
                "is_good",
                col("mean_distance") <= col("least_possible") * (1 + tolerance),
            )
        )

    medians = _iterate_until_converged(
        run_iteration, _sample_initial_anchors(positions, keys, 1), keys
    )
    return medians.select(
        *keys, "group_rows", col("anchors")[0].alias("centre"), "mean_distance"
    )


def k_means(
    df: DataFrame, keys: Sequence[str], k: int, stray_share: float = 0.005
) -> DataFrame:
    """Split each group into ``k`` clusters, or one per distinct position if it has fewer than ``k``.

    ``df`` must have non-null ``keys`` and a ``position``. Adds a 1-based ``cluster`` and its centroid, ``centre``.
    At most a fraction ``stray_share`` of a group's rows are closer to another cluster's centroid.
    """
    positions = _weighted_positions(df, keys)
    cluster = _find_nearest("anchors")["index"]

    def run_iteration(anchors: DataFrame, cell_scale: float) -> DataFrame:
        cells = _aggregate_polar_cells(
            positions, anchors, keys, cell_angle=cell_scale / 8
        )
        candidates = _solve_groups(
            cells, keys, partial(_solve_k_means, k), "is_sharp boolean"
        )
        centroid = position(
            _weighted_mean(col("position.latitude")),
            _weighted_mean(col("position.longitude")),
        )
        centroids = (
            skew_safe_join(positions, candidates, keys, "inner")
            .groupBy(*keys, cluster.alias("cluster"))
            .agg(centroid.alias("mean"))
            .groupBy(*keys)
            .agg(
                map_from_entries(collect_list(struct("cluster", "mean"))).alias("means")
            )
        )
        candidates = materialize(
            candidates.join(centroids, list(keys)), "cluster-means"
        )
        is_misassigned = _find_nearest(map_values("means"))[
            "distance"
        ] < planar_distance_degrees("position", col("means")[cluster])
        misassignment_rates = (
            skew_safe_join(positions, candidates, keys, "inner")
            .groupBy(*keys)
            .agg(_weighted_mean(is_misassigned.cast("double")).alias("strays"))
        )
        no_empty_clusters = size("means") == size("anchors")
        return candidates.join(misassignment_rates, list(keys)).withColumn(
            "is_good",
            col("is_sharp") & no_empty_clusters & (col("strays") <= stray_share),
        )

    solutions = _iterate_until_converged(
        run_iteration, _sample_initial_anchors(positions, keys, k), keys
    )
    return (
        skew_safe_join(df, solutions.select(*keys, "anchors", "means"), keys, "inner")
        .withColumn("cluster", cluster)
        .select(
            *df.columns,
            expr("cluster + 1 AS cluster"),
            expr("means[cluster] AS centre"),
        )
    )


def _weighted_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        df.groupBy(*keys, "position").agg(count("*").alias("weight")), "positions"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def _sample_initial_anchors(
    positions: DataFrame, keys: Sequence[str], num_anchors: int
) -> DataFrame:
    sampled = top_n_per_group(
        positions, keys, [xxhash64("position"), "position"], num_anchors
    )
    return materialize(
        sampled.groupBy(*keys).agg(
            sort_array(collect_list("position")).alias("anchors")
        ),
        "anchors",
    )


def _find_nearest(candidates: Column | str) -> Column:
    """Return the ``distance`` and ``index`` of the array element nearest to the row's position."""

    def distance_with_index(candidate: Column, index: Column) -> Column:
        return struct(
            planar_distance_degrees("position", candidate).alias("distance"),
            index.alias("index"),
        )

    return array_min(transform(candidates, distance_with_index))


def _aggregate_polar_cells(
    positions: DataFrame, anchors: DataFrame, keys: Sequence[str], cell_angle: float
) -> DataFrame:
    """Return the weight, centroid and within-cell sum of squares (``scatter``) of each non-empty cell."""
    north, east = col("north"), col("east")
    anchor = col("anchors")[col("closest.index")]
    offsets = (
        skew_safe_join(positions, anchors, keys, "inner")
        .withColumn("closest", _find_nearest("anchors"))
        .withColumns(
            {
                "anchor_latitude": anchor["latitude"],
                "anchor_longitude": anchor["longitude"],
            }
        )
        .withColumn("north", col("position.latitude") - col("anchor_latitude"))
        .withColumn("east", col("position.longitude") - col("anchor_longitude"))
    )
    ring = floor(ln("closest.distance") / cell_angle)
    sector = floor(atan2(north, east) / cell_angle)
    cells = offsets.groupBy(
        *keys, "anchor_latitude", "anchor_longitude", ring, sector
    ).agg(
        F.sum("weight").cast("double").alias("cell_weight"),
        _weighted_mean(north).alias("north"),
        _weighted_mean(east).alias("east"),
        _weighted_mean(north**2 + east**2).alias("mean_square"),
    )
    return cells.select(
        *keys,
        col("cell_weight").alias("weight"),
        (col("anchor_latitude") + north).alias("latitude"),
        (col("anchor_longitude") + east).alias("longitude"),
        (col("cell_weight") * (col("mean_square") - (north**2 + east**2))).alias(
            "scatter"
        ),
    )


def _solve_groups(
    cells: DataFrame, keys: Sequence[str], solver: Callable[..., dict], extra_field: str
) -> DataFrame:
    """Apply ``solver`` to each group's cells. It must return the next ``anchors`` and the extra field."""
    key_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in cells.select(*keys).dtypes
    )
    # The cells are small but CPU-intensive, so set the partition count explicitly instead of leaving it to AQE.
    repartitioned = cells.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, *keys
    )
    solutions = repartitioned.groupBy(*keys).applyInArrow(
        lambda group: _solve_group(group, keys, solver),
        f"{key_fields}, anchors array<{_POSITION_TYPE}>, {extra_field}",
    )
    return materialize(solutions, "centres")


def _iterate_until_converged(
    run_iteration: Callable[[DataFrame, float], DataFrame],
    anchors: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return each group's first result where ``is_good`` is true, retrying only the unconverged groups."""
    converged_dfs = []
    for iteration in range(_PASSES_BEFORE_FAILING):
        results = run_iteration(anchors, _GRID_REFINEMENT**iteration)
        results, metrics = materialize_with_metrics(
            results, "checked-centres", open=count_if(expr("is_good IS NOT TRUE"))
        )
        converged_dfs.append(results.filter("is_good"))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, converged_dfs)
        anchors = results.filter("is_good IS NOT TRUE").select(*keys, "anchors")
    raise ArithmeticError(
        f"No centre was confirmed for {metrics['open']} groups, such as {anchors.first()}"
    )


def _solve_group(
    cells: pa.Table, keys: Sequence[str], solver: Callable[..., dict]
) -> pa.Table:
    """Run ``solver`` on one group, encoding each position as the complex number latitude + i * longitude."""
    cells = cells.sort_by([("latitude", "ascending"), ("longitude", "ascending")])
    points = cells["latitude"].to_numpy() + 1j * cells["longitude"].to_numpy()
    solution = solver(points, cells["weight"].to_numpy(), cells["scatter"].to_numpy())
    solution["anchors"] = [
        {"latitude": centre.real, "longitude": centre.imag}
        for centre in solution["anchors"]
    ]
    return pa.table(
        {
            **{key: cells[key][:1] for key in keys},
            **{name: [value] for name, value in solution.items()},
        }
    )


def _solve_geometric_median(
    tolerance: float, points: np.ndarray, weights: np.ndarray, _scatter: np.ndarray
) -> dict:
    """Minimise the mean distance until the subgradient bound shows it is within ``tolerance`` of the optimum.

    Each iteration picks the best of the Weiszfeld and Newton steps at several step sizes and the nearest other
    point. This avoids slow convergence on collinear points, such as a street, and stalling near a high-weight point.
    """
    norm_weights = weights / weights.sum()
    centre = points[norm_weights.argmax()]
    for _ in range(_MAX_STEPS):
        distances = np.abs(points - centre)
        mean_distance = norm_weights @ distances
        off_centre = distances > mean_distance * tolerance / 4
        idw_weights = norm_weights[off_centre] / distances[off_centre]
        directions = (points[off_centre] - centre) / distances[off_centre]
        neg_gradient = norm_weights[off_centre] @ directions
        subgradient_norm = max(abs(neg_gradient) - norm_weights[~off_centre].sum(), 0.0)
        # The lower bound holds because the objective is convex and the optimum is at most two mean distances away.
        lower_bound = (
            mean_distance * (1 - 2 * subgradient_norm)
            - 2 * norm_weights[~off_centre] @ distances[~off_centre]
        )
        if mean_distance - lower_bound <= mean_distance * tolerance:
            break
        hessian_trace = idw_weights.sum()
        anisotropy = idw_weights @ directions**2
        newton_step = (
            2
            * (hessian_trace * neg_gradient + anisotropy * neg_gradient.conjugate())
            / (hessian_trace**2 * (1 + 1e-9) - abs(anisotropy) ** 2)
        )
        weiszfeld_step = (
            neg_gradient / abs(neg_gradient) * subgradient_norm / hessian_trace
        )
        step_scales = 2.0 ** np.arange(12)
        nearest_point = points[off_centre][distances[off_centre].argmin()]
        candidates = np.concatenate(
            [
                centre + weiszfeld_step * step_scales,
                centre + newton_step / step_scales,
                [nearest_point],
            ]
        )
        centre = candidates[
            (np.abs(candidates[:, None] - points) @ norm_weights).argmin()
        ]
    return {"anchors": [centre], "least_possible": float(lower_bound)}


def _solve_k_means(
    k: int, points: np.ndarray, weights: np.ndarray, scatter: np.ndarray
) -> dict:
    """Return the best of several runs of Lloyd's algorithm. ``is_sharp`` means within-cell scatter is small relative to the cost."""
    rng = np.random.default_rng(0)
    runs = (
        _run_lloyd(points, weights, _k_means_plus_plus_init(points, weights, k, rng))
        for _ in range(_K_MEANS_RESTARTS)
    )
    cost, centres = min(runs, key=lambda run: run[0])
    return {"anchors": np.sort(centres), "is_sharp": bool(scatter.sum() <= 0.25 * cost)}


def _k_means_plus_plus_init(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    seeds = [rng.choice(points, p=weights / weights.sum())]
    costs = weights * np.abs(points - seeds[0]) ** 2
    while len(seeds) < k and costs.any():
        candidates = rng.choice(points, size=4, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * np.abs(candidates[:, None] - points) ** 2
        )
        best_idx = candidate_costs.sum(axis=1).argmin()
        seeds.append(candidates[best_idx])
        costs = candidate_costs[best_idx]
    return np.array(seeds)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    labels = None
    for _ in range(_MAX_STEPS):
        new_labels = np.abs(points[:, None] - centres).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        offsets = weights * (points - centres[labels])
        cluster_weights, north, east = (
            np.bincount(labels, values, len(centres))
            for values in (weights, offsets.real, offsets.imag)
        )
        centres = centres + (north + 1j * east) / np.maximum(cluster_weights, 1)
    return float(weights @ np.abs(points - centres[labels]) ** 2), centres
