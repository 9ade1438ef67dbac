"""Tests for E8 lattice hashing and embedding deduplication against a brute-force pairwise reference."""

import math

import numpy as np
import pytest

from firmatlas.llm.e8 import NEIGHBOUR_STEPS, LatticeHash, nearest_lattice_points
from firmatlas.llm.embedding_dedup import cluster_embeddings
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_connected_components, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert NEIGHBOUR_STEPS.shape == (240, 8)
    assert (
        (nearest.sum(axis=1) % 2 == 0).all()
        and (nearest % 1 == nearest[:, :1] % 1).all()
        and (nearest % 0.5 == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T).max() <= 1 + 1e-9


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_similarity_threshold(dimensions):
    a, noise = map(
        unit, np.random.default_rng(1).standard_normal((2, 1000, dimensions))
    )
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * unit(
        noise - (noise * a).sum(axis=1, keepdims=True) * a
    )
    cells_a, cells_b = (LatticeHash().cells(vectors, 0.98) for vectors in (a, b))
    assert ((cells_a[..., :1] == cells_b) | (cells_b[..., :1] == cells_a)).any(
        axis=(1, 2)
    ).mean() >= 0.99


@pytest.mark.parametrize("tile_side", [512, 16])
def test_each_similar_pair_is_counted_once(spark, tile_side):
    rng = np.random.default_rng(2)
    centres = unit(rng.standard_normal((60, 64)))[[0] * 60 + list(range(60)) * 2]
    vectors = centres + rng.standard_normal(centres.shape) * rng.choice(
        [0.004, 0.008, 0.04], (len(centres), 1)
    )
    vectors = np.concatenate([vectors, vectors[:20], 3 * vectors[:5]])
    labels = (np.arange(len(vectors)) % 9 == 0).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, components[i], components[i] == i)
        for i in components
    ]
    rows = list(zip(components, vectors.tolist(), labels.tolist()))
    assert_same_rows(
        cluster_embeddings(table(spark, rows), tile_side=tile_side).collect(), expected
    )


def test_invalid_vectors_and_null_keys_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [(31, [1.0, 2.0], 1), (31, [1.0, 2.0], 1), (30, [1e300, 2e300], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 2, 30, row[0] == 30) for row in duplicate_rows
    ]
    signed_zero_rows = [(40, [-0.0, 5.0], 1), (41, [0.0, 5.0], 1)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert_same_rows(
        cluster_embeddings(
            table(spark, rows + duplicate_rows + signed_zero_rows)
        ).collect(),
        expected,
    )


def test_vectors_of_different_dimensions_cluster_separately(spark):
    rows = [
        (10 * length + i, [1.0 + i / 100] + [1.0] * length, 0)
        for length in range(1, 6)
        for i in range(3)
    ]
    expected = [
        (vec_id, 2, vec_id - vec_id % 10, vec_id % 10 == 0) for vec_id, _, _ in rows
    ]
    assert_same_rows(cluster_embeddings(table(spark, rows)).collect(), expected)


def test_clustering_is_transitive(spark):
    rows = [
        (9 - step, [math.cos(0.15 * step), math.sin(0.15 * step)], 0)
        for step in range(4)
    ]
    expected = [(9, 1, 6, False), (8, 2, 6, False), (7, 2, 6, False), (6, 1, 6, True)]
    assert_same_rows(cluster_embeddings(table(spark, rows)).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
