"""Test the generic operators against brute force, with thresholds low enough to exercise the hot-key code paths."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from firmatlas.operators.centres import compute_geometric_medians, k_means
from firmatlas.operators.components import connected_components
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.operators.neighbours import nearest_neighbour, with_neighbours
from firmatlas.operators.proximity import find_nearest_within_radius, sum_within_radius
from firmatlas.operators.similarity import SignatureTuning, find_similar_text_pairs
from firmatlas.operators.typos import match_closest_names
from tests.brute_force import edit_distance, haversine_distance, min_mean_distance
from tests.comparison import assert_same_rows
from tests.tables import make_df

POSITION_SCHEMA = "position struct<latitude: double, longitude: double>"


@pytest.fixture
def draw():
    return random.Random(11)


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        skew_safe_join(
            make_df(spark, "key int", [(1,)]),
            make_df(spark, "key long", [(1,)]),
            ["key"],
        )


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("block_width", [3, 4096])
def test_neighbours_match_brute_force(spark, draw, strict, block_width):
    values = [*map(float, range(-20, 60)), 1e6, 1e22, 1e300]
    rows = [
        (
            row_id,
            draw.choice("aaaaaabbc" + "defghijk"[row_id % 8]),
            draw.choice(values),
            draw.choice([None, None, None, 1, 2]),
        )
        for row_id in range(500)
    ]
    df = make_df(spark, "id int, key string, value double, point int", rows)
    df = df.withColumn("wanted", col("id") % 4 > 0)
    result_df = with_neighbours(df, ["key"], strict, block_width).select(
        "id", "below", "above", nearest_neighbour()
    )

    expected = {}
    for row_id, key, value, _ in rows:
        points = [
            (v, p)
            for _, k, v, p in rows
            if k == key and p is not None and not (strict and v == value)
        ]
        below = min(
            (point for point in points if point[0] <= value),
            key=lambda point: (-point[0], point[1]),
            default=None,
        )
        above = min((point for point in points if point[0] >= value), default=None)
        nearest = min(
            points,
            key=lambda point: (abs(point[0] - value), -point[0], point[1]),
            default=None,
        )
        if row_id % 4:
            expected[row_id] = (below, above, nearest)
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == expected


def make_random_positions(rng, count):
    """Sample positions from a dense hotspot, a town, the antimeridian, a pole and the globe, with many duplicates."""
    samplers = [
        lambda: (-20.5 + rng.gauss(0, 1e-4), -54.5 + rng.gauss(0, 1e-4)),
        lambda: (-20.5 + rng.gauss(0, 2e-3), -54.5 + rng.gauss(0, 2e-3)),
        lambda: (rng.gauss(0, 2e-3), rng.choice([-1, 1]) * (180 - rng.random() * 3e-3)),
        lambda: (90 - rng.random() * 3e-3, rng.uniform(-180, 180)),
        lambda: (-20.5, -54.5),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.mark.parametrize("capacity", [12, 1000])
def test_sum_within_radius_matches_brute_force(spark, draw, capacity):
    probes = make_random_positions(draw, 150)
    targets = [
        (position, draw.randint(1, 3)) for position in make_random_positions(draw, 600)
    ]
    probes_df = make_df(spark, POSITION_SCHEMA, [(position,) for position in probes])
    result_df = sum_within_radius(
        probes_df,
        make_df(spark, f"{POSITION_SCHEMA}, n int", targets),
        ["n"],
        200,
        capacity,
    )
    expected = {
        probe: sum(
            n for position, n in targets if haversine_distance(probe, position) <= 200
        )
        for probe in probes
    }
    assert {tuple(row.position): row.n for row in result_df.collect()} == {
        probe: n for probe, n in expected.items() if n
    }


@pytest.mark.parametrize(
    ("capacity", "owner"), [(12, "owner"), (12, None), (1000, "owner")]
)
def test_nearest_targets_match_brute_force(spark, draw, capacity, owner):
    rows = [
        (position, draw.choice("xy"), draw.choice("aaaabc"), row_id)
        for row_id, position in enumerate(make_random_positions(draw, 600))
    ]
    df = make_df(
        spark, f"{POSITION_SCHEMA}, key string, owner string, target int", rows
    )
    result_df = find_nearest_within_radius(
        df.filter("target < 150"),
        df.filter("target >= 100"),
        250,
        3,
        ["key"],
        owner,
        capacity,
    )

    expected = set()
    for probe, key, probe_owner, _ in rows[:150]:
        candidates = sorted(
            (haversine_distance(probe, p), n)
            for p, k, o, n in rows[100:]
            if k == key and not (owner and o == probe_owner)
        )
        ranked = enumerate(
            (target_id for distance, target_id in candidates[:3] if distance <= 250),
            start=1,
        )
        expected |= {
            (probe, key, owner and probe_owner, rank, target_id)
            for rank, target_id in ranked
        }
    actual = [
        (tuple(row.position), row.key, owner and row.owner, row.rank, row.target)
        for row in result_df.collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("radius_m", "count", "owner"),
    [(21e6, 1, None), (21e6, 3, "owner"), (250, 3, "owner")],
)
def test_nearest_targets_are_found_across_tiles_and_probe_groups(
    spark, draw, monkeypatch, radius_m, count, owner
):
    monkeypatch.setattr("firmatlas.operators.tiles.TILE_TARGETS", 64)
    monkeypatch.setattr("firmatlas.operators.tiles.PROBES_PER_GROUP", 10)
    keys = [
        *draw.choices(["x", "y", "rare", "absent"], k=300),
        "rare",
        "rare",
        *draw.choices("xxxy", k=898),
    ]
    rows = [
        (position, key, draw.choice("aaaabc"), row_id)
        for row_id, (position, key) in enumerate(
            zip(make_random_positions(draw, 1200), keys)
        )
    ]
    df = make_df(
        spark, f"{POSITION_SCHEMA}, key string, owner string, target int", rows
    )
    probes_df = df.filter("target < 300").withColumnRenamed("target", "id")
    result_df = find_nearest_within_radius(
        probes_df,
        df.filter("target >= 300"),
        radius_m,
        count,
        ["key"],
        owner,
        4,
        ["id"],
    )

    expected = []
    for probe, key, probe_owner, probe_id in rows[:300]:
        candidates = sorted(
            (haversine_distance(probe, p), n)
            for p, k, o, n in rows[300:]
            if k == key and not (owner and o == probe_owner)
        )
        expected += [
            (probe_id, rank, n)
            for rank, (distance, n) in enumerate(candidates[:count], start=1)
            if distance <= radius_m
        ]
    assert_same_rows(result_df.select("id", "rank", "target").collect(), expected)


def test_names_within_one_edit_match_brute_force(spark, draw):
    def make_random_names(count):
        return [
            (draw.choice([1, 2]), "".join(draw.choices("ABº😀", k=draw.randint(1, 6))))
            for _ in range(count)
        ]

    queries = [*make_random_names(200), (1, "AB" * 300 + "C")]
    references = [*make_random_names(300), (1, "AB" * 300)]
    result_df = match_closest_names(
        make_df(spark, "key int, typed string", queries),
        make_df(spark, "key int, known string", references),
        ["key"],
    )
    expected = {
        (key, query, reference, int(query != reference))
        for (key, query), (reference_key, reference) in itertools.product(
            set(queries), set(references)
        )
        if key == reference_key and abs(len(query) - len(reference)) <= 1
        if edit_distance(query, reference) == ((key, query) not in references)
    }
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    ("threshold", "comparisons_per_row"), [(0.7, 32), (0.7, 0), (0.5, 1)]
)
def test_similar_texts_match_brute_force(spark, draw, threshold, comparisons_per_row):
    prefixes = ["PADARIA ESTRELA", "PADARIA DO SOL", "BAR", "AAA", "😀😀 LOJA", ""]
    texts = {
        (
            draw.choice("aab"),
            draw.choice(prefixes) + "".join(draw.choices("AB ", k=draw.randint(0, 6))),
        )
        for _ in range(400)
    }
    df = make_df(spark, "key string, text string", [*texts, *texts])
    tuning = SignatureTuning(comparisons_per_row, negligible_comparisons=0, tile_side=9)
    result_df = find_similar_text_pairs(df, ["key"], threshold, tuning)

    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for _, text in texts
    }
    pairs = (
        (key, a, b)
        for (key, a), (other_key, b) in itertools.combinations(sorted(texts), 2)
        if key == other_key and trigrams[a]
    )
    scored_pairs = [
        (key, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for key, a, b in pairs
    ]
    assert_same_rows(
        result_df.collect(), [pair for pair in scored_pairs if pair[3] >= threshold]
    )


@pytest.mark.parametrize("edges_per_chunk", [60, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(
    spark, draw, edges_per_chunk
):
    shuffled_nodes = draw.sample(range(1000, 1400), 400)
    components = [
        list(range(400)),
        shuffled_nodes,
        [2000, 2001],
        [3000, 3001, 3002],
        list(range(4000, 4300)),
    ]
    edges = [pair for nodes in components[:4] for pair in itertools.pairwise(nodes)]
    edges += [(4150, node) for node in components[4]] + [
        (3002, 3000),
        (2001, 2000),
        (9, 9),
        (5000, 5000),
        (None, 1),
    ]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges), edges_per_chunk
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == list(
        map(sorted, components)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_geometric_medians_are_within_tolerance(spark, draw):
    town_positions = [
        (draw.gauss(-20, 0.01), draw.gauss(-54, 0.01)) for _ in range(3000)
    ]
    groups = {
        "one position": [(0.1, 0.7)] * 3,
        "two positions": [(0.0, 0.0), (1.0, 1.0)],
        "nearly balanced": [(0.0, 0.0)] * 500 + [(3.0, 4.0)] * 501,
        "triangle": [(0.0, 0.0), (0.0, 1.0), (0.8, 0.5)],
        "heavy corner": [(0.0, 0.0)] * 14 + [(1.0, 0.0)] * 10 + [(0.0, 1.0)] * 10,
        "street": [
            (step / 1000, step / 500 + draw.gauss(0, 1e-7)) for step in range(200)
        ],
        "town with strays": [*town_positions, (0.0, 0.0), (20.0, 54.0)],
        "tight villages": [
            (draw.gauss(y, 1e-3), draw.gauss(x, 1e-3))
            for y, x in [(0, 0), (0, 0), (1, 0), (0, 1)] * 100
        ],
    }
    df = make_df(
        spark,
        f"key string, {POSITION_SCHEMA}",
        [
            (key, position)
            for key, positions in groups.items()
            for position in positions
        ],
    )
    medians = {row.key: row for row in compute_geometric_medians(df, ["key"]).collect()}
    for key, positions in groups.items():
        assert medians[key].group_rows == len(positions)
        assert medians[key].mean_distance == pytest.approx(
            np.mean(
                [math.dist(position, medians[key].centre) for position in positions]
            )
        )
        assert medians[key].mean_distance <= min_mean_distance(positions) * 1.0005, key
    assert (medians["one position"].centre, medians["one position"].mean_distance) == (
        (0.1, 0.7),
        0,
    )


def test_k_means_recovers_known_clusters_and_leaves_none_empty(spark, draw):
    true_centres = [(3.0 * step, step % 3) for step in range(8)]
    groups = {
        "towns": [
            (draw.gauss(y, 0.01), draw.gauss(x, 0.01))
            for i, (y, x) in enumerate(true_centres)
            for _ in range(2**i)
        ],
        "three positions": [(0.0, 0.0), (0.0, 1.0), (5.0, 5.0)] * 4,
        "specks far apart": [
            (y + step * 1e-6, 0.0) for y in (-60, 60) for step in range(12)
        ],
        "even": [(draw.random(), draw.random()) for _ in range(3000)],
    }
    df = make_df(
        spark,
        f"key string, {POSITION_SCHEMA}",
        [
            (key, position)
            for key, positions in groups.items()
            for position in positions
        ],
    )
    assignments = k_means(df, ["key"], 8).collect()

    costs = {}
    for key, positions in groups.items():
        group_rows = [row for row in assignments if row.key == key]
        centres = {row.cluster: row.centre for row in group_rows}
        assert len(group_rows) == len(positions)
        assert sorted(centres) == list(range(1, min(8, len(set(positions))) + 1))
        for cluster, centre in centres.items():
            assert tuple(centre) == pytest.approx(
                np.mean(
                    [row.position for row in group_rows if row.cluster == cluster],
                    axis=0,
                )
            )
        misassigned_count = sum(
            min(math.dist(row.position, c) for c in centres.values())
            < math.dist(row.position, row.centre)
            for row in group_rows
        )
        assert misassigned_count <= 0.005 * len(group_rows)
        costs[key] = np.mean(
            [math.dist(row.position, row.centre) ** 2 for row in group_rows]
        )
    assert costs["towns"] < 2.5e-4
    assert costs["specks far apart"] < 2e-12


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("firmatlas.operators.centres._PASSES_BEFORE_FAILING", 1)
    df = make_df(
        spark,
        "key int, position struct<latitude: double, longitude: double>",
        [(1, (0.0, 0.0))],
    )
    with pytest.raises(ArithmeticError, match="1 groups"):
        k_means(df, ["key"], 2, stray_share=-1)
