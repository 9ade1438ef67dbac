"""Tests for SimHash clustering against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from firmatlas.llm import jobs
from firmatlas.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    cluster_by_simhash,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_clusters_match_brute_force_reference(spark, tmp_path):
    near_duplicates = [
        (200 + n, prose(n % 3, 400) + " " + prose(50 + n, n)) for n in range(24)
    ]
    rows = [*make_edge_case_rows(), *near_duplicates, (None, near_duplicates[0][1])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    nodes = [
        (row[0] is None, row[0] or 0, reference_fingerprint(row[1])) for row in rows
    ]
    components = reference_connected_components(
        nodes, [(a, b) for a, b in combinations(nodes, 2) if distance(a[2], b[2]) <= 4]
    )
    assert any(node[2] != components[node][2] for node in nodes)
    expected = [
        (row[0], f"{n[2]:016x}", None if components[n][0] else components[n][1])
        for row, n in zip(rows, nodes)
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize(
    ("max_distance", "list_size"), [(4, 4096), (4, 8), (7, 16), (1, 4096)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, list_size
):
    rng = random.Random(max_distance)
    fingerprints = {rng.getrandbits(24) << 16 for _ in range(120)}
    for byte_indices in combinations(range(8), max_distance):
        base = rng.getrandbits(64)
        neighbour = base ^ sum(
            1 << 8 * byte_index + rng.randrange(8) for byte_index in byte_indices
        )
        fingerprints |= {
            base,
            neighbour,
            base ^ sum(1 << bit for bit in rng.sample(range(64), max_distance + 1)),
        }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)
    df = (
        spark.createDataFrame(
            [(value,) for value in signed_fingerprints], "fingerprint long"
        )
        .coalesce(1)
        .cache()
    )
    edges = [
        tuple(edge)
        for edge in link_similar_fingerprints(df, max_distance, list_size).collect()
    ]
    expected = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    text_c = prose(3, 200)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(3, text_a), (3, text_b), (None, text_c), (8, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
