"""Near-duplicate detection for embeddings, using lattice LSH for candidates and cosine similarity to verify them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from firmatlas.llm.batches import from_byte_buffer, to_byte_buffer, rebatch_by_key
from firmatlas.llm.e8 import LatticeHash
from firmatlas.llm.frames import materialize_lookup_table
from firmatlas.llm.links import SpanningForest, assign_tiles
from firmatlas.operators.components import connected_components
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_SIZE = 512

_VECTORS_PER_CALL = 256
_PAIRS_PER_CHUNK = 2**16


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``, ``label``) into groups of near-duplicates.

    Two rows are linked if they have the same label and a cosine similarity of at least ``threshold``. For every row,
    returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id`` (the smallest
    id in its connected component) and ``kept``. A pair is compared if one vector probes the other's cell in any hash
    table. The default hashing has about 99.9% recall at the threshold, and higher recall for more similar pairs.

    Exact duplicates are collapsed before the search. Full vectors are shuffled only to cells with collisions, and
    large cells are split into tiles. Tasks return a count and one link per vector rather than all pairs.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, zero or has a null
    or non-finite component. Vectors of different lengths are never linked. Duplicate rows are linked to each other.
    Extra columns are ignored, and empty input returns no rows.
    """
    if not -1 < threshold < 1:
        raise ValueError("The cosine threshold must lie between -1 and 1")
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(array_compact(embedding)) = size(embedding) "
        "AND nullif(greatest(array_max(embedding), -array_min(embedding)), 0) < double('Infinity')"
    )
    rows = embeddings.select(
        "vec_id", when(is_valid, struct("label", "embedding")).alias("vector")
    )
    valid_rows = rows.filter("vector IS NOT NULL")
    distinct_vectors = valid_rows.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    vectors = _hash_vectors(distinct_vectors, hashing, threshold)
    links = materialize(
        _link_similar_vectors(vectors, hashing, threshold, tile_side), "vector-links"
    )

    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    linked_vectors = vectors.join(components, "node").select("component", "first_id")
    component_ids = skew_safe_join(
        components,
        linked_vectors.groupBy("component").agg(F.min("first_id").alias("name")),
        ["component"],
        "inner",
    )
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(component_ids, "node")
    )
    # Only vectors with exact duplicates need to be joined back to their input rows.
    results = vectors.withColumn("vector", when(col("copies") > 1, col("vector"))).join(
        link_counts, "node", "left"
    )
    output_exprs = (
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(name, first_id) AS component_id",
    )
    results = materialize(
        results.selectExpr("first_id", "vector", *output_exprs), "vector-verdicts"
    )
    unique_rows = results.filter("vector IS NULL").selectExpr(
        "first_id AS vec_id", "n_links", "component_id"
    )
    duplicate_rows = materialize(results.filter("vector IS NOT NULL"), "copied-vectors")
    duplicate_rows = skew_safe_join(
        valid_rows, duplicate_rows, ["vector"], "inner"
    ).select(*unique_rows.columns)
    invalid_rows = rows.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    all_rows = unique_rows.unionByName(duplicate_rows).unionByName(invalid_rows)
    return all_rows.withColumn("kept", expr("vec_id <=> component_id"))


def _hash_vectors(
    distinct_vectors: DataFrame, hashing: LatticeHash, threshold: float
) -> DataFrame:
    """Add a ``node`` id and LSH ``codes`` to each vector, materialized so that later steps see the same values."""

    @arrow_udf("binary")
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        codes = np.empty((len(embeddings), hashing.tables), hashing.code_type)
        for dimension_group in _group_rows_by_dimension(embeddings):
            for indices in np.array_split(
                dimension_group, -(-len(dimension_group) // _VECTORS_PER_CALL)
            ):
                codes[indices] = hashing.codes(
                    _l2_normalize(embeddings.take(indices)), threshold
                )
        offsets = np.arange(len(codes) + 1) * hashing.tables * codes.itemsize
        return from_byte_buffer(codes.ravel().view(np.uint8), offsets).cast(pa.binary())

    hashed_vectors = distinct_vectors.withColumns(
        {
            "node": monotonically_increasing_id(),
            "codes": compute_codes("vector.embedding"),
        }
    )
    return materialize(hashed_vectors, "hashed-vectors")


def _link_similar_vectors(
    vectors: DataFrame, hashing: LatticeHash, threshold: float, tile_side: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its count of linked rows and a ``root`` it is connected to."""

    @arrow_udf("array<long>")
    def decode_cell_ids(codes: pa.Array) -> pa.Array:
        offsets = np.arange(len(codes) + 1) * hashing.tables * (1 + hashing.probes)
        return pa.ListArray.from_arrays(offsets, _decode_cells(codes, hashing).ravel())

    probes = vectors.select(
        "node",
        "vector.label",
        posexplode_outer(decode_cell_ids("codes")).alias("visit", "cell"),
    )
    probes = probes.select("node", "visit", xxhash64("label", "cell").alias("bucket"))
    is_home_cell = col("visit") % (1 + hashing.probes) == 0
    buckets = probes.groupBy("bucket").agg(
        count("*").alias("size"), bool_or(is_home_cell).alias("inhabited")
    )
    candidate_buckets, _ = materialize_lookup_table(
        buckets.filter("size > 1 AND inhabited").drop("inhabited"), "shared-cells"
    )
    candidate_probes = materialize(
        probes.join(candidate_buckets, "bucket"), "cell-members"
    )
    members = skew_safe_join(
        candidate_probes,
        vectors.select("node", "copies", "vector.*", "codes"),
        ["node"],
        "inner",
    )
    tiles = (
        assign_tiles(members, "bucket", "node", tile_side)
        .drop("bucket")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, hashing, threshold), "node long, links long, root long"
    )


def _decode_cells(codes: pa.Array, hashing: LatticeHash) -> np.ndarray:
    return hashing.expand(
        to_byte_buffer(codes)[0].view(hashing.code_type).reshape(-1, hashing.tables)
    )


def _group_rows_by_dimension(embeddings: pa.Array) -> list[np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Return equal-length vectors as float64 unit rows. Scaling first prevents overflow when squaring."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    hashing: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_batches = rebatch_by_key(batches, "tile")
    for batch in (
        tiles.take(indices)
        for tiles in tile_batches
        for indices in _group_rows_by_dimension(tiles["embedding"])
    ):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        forest = SpanningForest(len(batch))
        for a, b in _find_unique_links(batch, hashing, threshold):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            forest.link(a, b)
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": nodes[forest.roots()]}
        ).filter(link_counts > 0)


def _find_unique_links(
    tiles: pa.RecordBatch, hashing: LatticeHash, threshold: float
) -> Iterator[np.ndarray]:
    """Yield similar pairs, deduplicated so that each pair is reported by exactly one cell.

    A pair is assigned to the first hash table in which it collides. If both vectors probe each other's cell in
    that table, it is assigned to the home cell of the lower node id.
    """
    nodes = tiles["node"].to_numpy()
    labels = tiles["label"].to_numpy(zero_copy_only=False)
    table_ids, probe_ids = np.divmod(tiles["visit"].to_numpy(), 1 + hashing.probes)
    cells = _decode_cells(tiles["codes"], hashing)

    def probes_home_cell(
        table_id: int | np.ndarray, query_rows: np.ndarray, target_rows: np.ndarray
    ) -> np.ndarray:
        return (cells[query_rows, table_id] == cells[target_rows, table_id, :1]).any(
            axis=1
        )

    for a, b in _find_similar_pairs(tiles, probe_ids == 0, threshold):
        for table_id in range(table_ids[a].max(initial=0)):
            no_earlier_collision = (table_ids[a] <= table_id) | ~(
                probes_home_cell(table_id, a, b) | probes_home_cell(table_id, b, a)
            )
            a = a[no_earlier_collision]
            b = b[no_earlier_collision]
        should_emit = (
            (nodes[a] < nodes[b]) | ~probes_home_cell(table_ids[a], a, b)
        ) & (labels[a] == labels[b])
        yield np.stack([a[should_emit], b[should_emit]])


def _find_similar_pairs(
    tiles: pa.RecordBatch, is_home_cell: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield row index pairs of home-cell vectors and the similar vectors on the opposite ``side`` of their tile.

    Pairs are accumulated across tiles into chunks of bounded size.
    """
    unit_vectors = _l2_normalize(tiles["embedding"])
    side = tiles["side"].to_numpy()
    _, starts, sizes = np.unique(
        tiles["tile"].to_numpy(), return_index=True, return_counts=True
    )
    chunk, num_pairs = [], 0
    for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
        home_rows = is_home_cell[start:end].nonzero()[0] + start
        is_similar = unit_vectors[home_rows] @ unit_vectors[start:end].T >= threshold
        a, b = (is_similar & (side[home_rows, None] == -side[start:end])).nonzero()
        chunk.append((home_rows[a], b + start))
        num_pairs += len(a)
        if num_pairs >= _PAIRS_PER_CHUNK or end == len(tiles):
            yield np.concatenate(chunk, axis=1)
            chunk, num_pairs = [], 0
