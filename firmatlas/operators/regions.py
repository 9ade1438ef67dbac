"""A 3D k-d tree, used both to partition points into tiles across tasks and to search for neighbours within a task."""

import itertools
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Absorbs floating-point error in the bounds, so that borderline cases are decided by the exact distance alone.
DISTANCE_TOLERANCE_M = 1e-6

_PROBE_BATCH_SIZE = 2048


class KDNode(NamedTuple):
    """A k-d tree node with its bounding box. Internal nodes split at ``cut`` along ``axis`` into two children, ``halves``."""

    number: int
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    cut: float = 0.0
    halves: tuple = ()


def build_kd_tree(
    points: np.ndarray, capacity: int, node_ids: Iterator[int] | None = None
) -> KDNode:
    """Split ``points`` (one per column) until each leaf has at most ``capacity`` points or only duplicates. The root ID is 0."""
    node_ids = node_ids or itertools.count()
    node = KDNode(next(node_ids), points.min(axis=1), points.max(axis=1))
    axis = int(np.argmax(node.high - node.low))
    if points.shape[1] <= capacity or node.low[axis] == node.high[axis]:
        return node
    split_value = max(np.median(points[axis]), np.nextafter(node.low[axis], np.inf))
    is_left = points[axis] < split_value
    children = tuple(
        build_kd_tree(points[:, mask], capacity, node_ids)
        for mask in (is_left, ~is_left)
    )
    return node._replace(axis=axis, cut=split_value, halves=children)


def with_bounding_boxes(node: KDNode, leaf_boxes: Mapping[int, np.ndarray]) -> KDNode:
    """Return a tree with the same splits and bounding boxes recomputed from the given low and high corners of each leaf."""
    if not node.halves:
        low, high = leaf_boxes.get(node.number, (node.low, node.high))
        return node._replace(low=low, high=high)
    left, right = children = tuple(
        with_bounding_boxes(child, leaf_boxes) for child in node.halves
    )
    return node._replace(
        low=np.minimum(left.low, right.low),
        high=np.maximum(left.high, right.high),
        halves=children,
    )


def assign_to_leaves(
    node: KDNode, points: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf ID with the ``indices`` of the ``points`` that the splits route to that leaf."""
    if not node.halves:
        yield node.number, indices
    elif len(indices):
        is_left = points[node.axis][indices] < node.cut
        for child, mask in zip(node.halves, (is_left, ~is_left)):
            yield from assign_to_leaves(child, points, indices[mask])


def find_leaves_in_range(
    node: KDNode, points: np.ndarray, search_radii: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf ID with the ``indices`` of points in range of its bounding box. ``search_radii`` may shrink between yields."""
    query_points = points.take(indices, axis=1)
    offsets = query_points - query_points.clip(node.low[:, None], node.high[:, None])
    indices = indices[
        np.sqrt(np.einsum("ij,ij->j", offsets, offsets)) <= search_radii[indices]
    ]
    if not node.halves:
        yield node.number, indices
    elif len(indices):
        for child in node.halves:
            yield from find_leaves_in_range(child, points, search_radii, indices)


def find_nearest_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    search_radii: np.ndarray,
    k: int,
    capacity: int,
    owners: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return probe and target indices for each probe's ``k`` nearest targets within ``search_radii``, including near-ties.

    Also returns each probe's updated search radius: the maximum distance at which a target could still qualify.
    If ``owners`` is given as (probe owners, target owners), pairs with the same owner are excluded.
    """
    all_indices, search_radii = np.arange(len(search_radii)), search_radii.copy()
    if not targets.size or not probes.size:
        return all_indices[:0], all_indices[:0], search_radii
    tree = build_kd_tree(targets, capacity)
    targets_by_leaf = dict(assign_to_leaves(tree, targets, np.arange(targets.shape[1])))
    best_distances = np.full((len(search_radii), k), np.inf)
    home_leaves = np.empty_like(all_indices)
    pairs = []

    def search_leaf(leaf_id: int, leaf_probes: np.ndarray) -> None:
        leaf_targets = targets_by_leaf[leaf_id]
        for start in range(0, len(leaf_probes), _PROBE_BATCH_SIZE):
            batch = leaf_probes[start : start + _PROBE_BATCH_SIZE]
            distances = np.sqrt(
                sum(
                    (probe_coords[batch, None] - target_coords[leaf_targets]) ** 2
                    for probe_coords, target_coords in zip(probes, targets)
                )
            )
            if owners:
                distances[owners[0][batch, None] == owners[1][leaf_targets]] = np.inf
            best_distances[batch] = np.partition(
                np.hstack([best_distances[batch], distances]), k - 1, axis=1
            )[:, :k]
            search_radii[batch] = np.minimum(
                search_radii[batch], best_distances[batch, -1] + DISTANCE_TOLERANCE_M
            )
            row, column = np.nonzero(distances <= search_radii[batch, None])
            pairs.append((batch[row], leaf_targets[column], distances[row, column]))

    for leaf_id, indices in assign_to_leaves(tree, probes, all_indices):
        home_leaves[indices] = leaf_id
        search_leaf(leaf_id, indices)
    for leaf_id, indices in find_leaves_in_range(
        tree, probes, search_radii, all_indices
    ):
        search_leaf(leaf_id, indices[home_leaves[indices] != leaf_id])
    probe_indices, target_indices, pair_distances = map(np.concatenate, zip(*pairs))
    in_range = pair_distances <= search_radii[probe_indices]
    return probe_indices[in_range], target_indices[in_range], search_radii
