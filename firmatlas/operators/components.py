"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize, materialize_with_metrics
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per non-isolated ``node``, with a representative node of its component as ``component``.

    ``edges`` must have the columns ``a`` and ``b``, either both strings or both integers.

    In each iteration, tasks contract the nodes that are connected within a bounded chunk of edges. A node
    that appears in several chunks links its representatives, and those links form the next, smaller graph.
    The graph shrinks by a constant factor per iteration even on long chains, and the edges of a high-degree
    node are spread over many chunks. Every iteration is materialized to shared storage.
    """
    parent_mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("a != b").select("a", "b").distinct(),
            "edges",
            edges=count("*"),
        )
        if metrics["edges"] <= edges_per_chunk:
            break
        symmetric_edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        chunk_labels = _merge_chunks(
            symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a"),
            len(parent_mappings),
            edges_per_chunk,
        )
        parents = materialize(
            chunk_labels.groupBy("node").agg(F.min("component").alias("parent")),
            "parents",
        )
        parent_mappings.append(parents)
        edges = skew_safe_join(chunk_labels, parents, ["node"], "inner").selectExpr(
            "least(component, parent) AS a", "greatest(component, parent) AS b"
        )

    # coalesce(1) is safe: the remaining edges have been counted and fit in one chunk.
    labels = _merge_chunks(edges.coalesce(1), len(parent_mappings), edges_per_chunk)
    for parents in reversed(parent_mappings):
        labelled = skew_safe_join(
            parents, labels.withColumnRenamed("node", "parent"), ["parent"]
        )
        labels = labelled.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return materialize(labels, "components") if parent_mappings else labels


def build_edges_from_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Build edges connecting all ``node`` values that share a ``key``, using a star per key instead of all pairs."""
    node_keys = (
        node_keys.select("key", "node")
        .filter("key IS NOT NULL AND node IS NOT NULL")
        .distinct()
    )
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("b"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return skew_safe_join(node_keys, hubs, ["key"], "inner").select(
        col("node").alias("a"), "b"
    )


def with_component_aggregates(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's connected component to ``nodes``, whose unique key is ``node_col``."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = nodes.join(labels, node_col, "left")
    connected = labelled.filter("component IS NOT NULL")
    aggregated = skew_safe_join(
        connected,
        connected.groupBy("component").agg(*aggregates),
        ["component"],
        "inner",
    ).drop("component")
    # Most nodes are isolated. They need no join, and excluding them keeps the aggregate table small.
    return (
        labelled.filter("component IS NULL")
        .groupBy(*nodes.columns)
        .agg(*aggregates)
        .unionByName(aggregated)
    )


def _merge_chunks(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{endpoint}_lot": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    chunk_labels = hashed_edges.mapInArrow(
        partial(_label_batches, edges_per_chunk),
        f"node {node_type}, component {node_type}",
    )
    return materialize(chunk_labels, "merged-nodes")


def _label_batches(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) > edges_per_chunk:
            yield _label_chunk(buffer.slice(0, edges_per_chunk))
            buffer = buffer.slice(edges_per_chunk)
    if buffer:
        yield _label_chunk(buffer)


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-hash node of its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[indices] = np.concatenate(
        [edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[indices].reshape(2, -1)

    labels = np.arange(len(hashes))
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
        labels_differ = labels[a] != labels[b]
        a = labels[a[labels_differ]]
        b = labels[b[labels_differ]]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch([nodes, nodes.take(labels)], names=["node", "component"])
