"""SimHash near-duplicate detection (Charikar, 2002) using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance k match in at least 8 - k of their 8 byte positions. The index maps each
(position, byte) to a posting list of fingerprints. Pairs in the same list become candidates if at least 8 - k bytes
match, and candidates are verified by exact Hamming distance. There are no false negatives.

The n-th matching byte of such a pair is within the first k + n positions, so only k + 1 positions are indexed.
A posting list that is too large for one task is split on the next matching byte, which avoids quadratic growth with
corpus size. Lists that remain oversized, caused by large clusters of near-duplicates, are split into tiles.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from firmatlas.llm.batches import rebatch_by_key
from firmatlas.llm.frames import broadcast_if_small, row_key, materialize_lookup_table
from firmatlas.llm.links import SpanningForest, assign_tiles
from firmatlas.operators.components import connected_components
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize, materialize_with_metrics
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

HASH_SEED = 42
POSTING_LIST_SIZE = 4096

_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer, or 0 if the text is null or has no words.

    Words are delimited by ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is treated as a
    single shingle. A bit is set if it is set in the XXH64 of more than half of the shingles, counting duplicates.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        simhashes = (
            _compute_simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(b"".join(simhashes), "<i8"))

    return fingerprints(text)


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked normally.
    Duplicate rows are preserved. A row with a null id can connect other rows, but is ignored when choosing the
    component id. Extra columns are ignored, and empty input yields no rows.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    return skew_safe_join(
        fingerprints_df,
        _find_component_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
        "inner",
    ).select(
        "key.doc_id", "fingerprint", col("first_row.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`cluster_by_simhash`.

    The row with the smallest id is kept (nulls last). If that row has exact duplicates, only one copy is kept.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    clustered_df = skew_safe_join(
        fingerprints_df,
        _find_component_representatives(fingerprints_df, max_distance),
        ["fingerprint"],
        "inner",
    )
    key_counts_df = clustered_df.groupBy(
        "key", expr("key = first_row.key AS is_first")
    ).count()
    # Most rows are their cluster's representative and occur once. They pass through, so materialize only the rest.
    duplicates_df, metrics = materialize_with_metrics(
        key_counts_df.filter("NOT is_first OR count > 1"),
        "duplicates",
        rows=count("*"),
        repeated=count_if("is_first"),
    )
    keyed_df = documents.select(
        row_key(documents).alias("key"), struct("*").alias("document")
    )
    deduplicated_df = skew_safe_join(
        keyed_df,
        broadcast_if_small(duplicates_df, metrics["rows"]),
        ["key"],
        "left_anti",
    )
    if metrics["repeated"]:
        exact_duplicates_df = skew_safe_join(
            keyed_df,
            broadcast_if_small(duplicates_df.filter("is_first"), metrics["repeated"]),
            ["key"],
            "left_semi",
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates_df.withColumn("copy", row_number)
            .filter("copy = 1")
            .drop("copy")
        )
    return deduplicated_df.select("document.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_list_size: int = POSTING_LIST_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within ``max_distance`` would.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "Close fingerprints are certain to share a byte only up to a distance of 7"
        )
    postings_df = fingerprints.select(
        "fingerprint", lit(0).alias("list"), lit(-1).alias("position")
    )
    tile_dfs = []
    for num_shared_bytes in range(1, 9 - max_distance):
        next_position = explode(
            sequence(col("position") + 1, lit(max_distance + num_shared_bytes - 1))
        )
        byte_value = expr("shiftrightunsigned(fingerprint, 8 * position) & 255")
        postings_df = postings_df.select(
            "fingerprint",
            "list",
            next_position.alias("position"),
            lit(num_shared_bytes).alias("shared"),
        )
        postings_df = postings_df.withColumn(
            "list", xxhash64("list", "position", byte_value)
        )
        list_sizes_df = postings_df.groupBy("list").agg(count("*").alias("size"))
        oversized_lists_df, num_oversized = materialize_lookup_table(
            list_sizes_df.filter(col("size") > max_list_size), "long-lists"
        )
        small_lists_df = (
            skew_safe_join(postings_df, oversized_lists_df, ["list"], "left_anti")
            if num_oversized
            else postings_df
        )
        tile_dfs.append(
            small_lists_df.withColumns(
                {"tile": col("list"), "side": lit(0).cast("byte")}
            )
        )
        if not num_oversized:
            break
        postings_df = materialize(
            skew_safe_join(postings_df, oversized_lists_df, ["list"], "inner"),
            "long-list-postings",
        )
    else:
        tile_dfs.append(
            assign_tiles(postings_df, "list", "fingerprint", max_list_size // 2)
        )
    partitioned_df = (
        reduce(DataFrame.unionByName, tile_dfs)
        .drop("list")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return partitioned_df.mapInArrow(
        partial(_search_posting_lists, max_distance), "a long, b long"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(documents["text"], shingle_words)
    return materialize(
        documents.select(
            row_key(documents).alias("key"), fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )


def _find_component_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the representative (``first_row``) of its connected component.

    Fingerprints are deduplicated before the similarity search.
    """
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key", "fingerprint")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first_row")),
        "distinct-fingerprints",
    )
    components_df = connected_components(
        link_similar_fingerprints(distinct_df, max_distance)
    )
    members_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    linked_df = members_df.filter("component IS NOT NULL")
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first_row").alias("first_row")
    )
    clustered_df = skew_safe_join(
        linked_df.drop("first_row"), representatives_df, ["component"], "inner"
    )
    return (
        members_df.filter("component IS NULL")
        .unionByName(clustered_df)
        .drop("component")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _search_posting_lists(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for postings in rebatch_by_key(batches, "tile"):
        fingerprints = postings["fingerprint"].to_numpy()
        forest = SpanningForest(len(fingerprints))
        for a, b in _generate_candidate_pairs(postings, max_distance):
            differing_bits = (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
            num_shared_bytes = np.bitwise_count(
                (differing_bits.view(np.uint8) == 0).view(np.uint64)
            )
            candidates = np.flatnonzero(num_shared_bytes >= 8 - max_distance)
            verified = candidates[
                np.bitwise_count(differing_bits[candidates]) <= max_distance
            ]
            forest.link(a[verified], b[verified])
        roots = fingerprints[forest.roots()]
        yield pa.record_batch(
            {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }
        )


def _generate_candidate_pairs(
    postings: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs within each tile.

    Pairs must also match on a later (position, byte), unless they already share enough bytes.
    """
    fingerprints, tile, side, position, num_shared_bytes = (
        postings[name].to_numpy()
        for name in ("fingerprint", "tile", "side", "position", "shared")
    )
    tile_index = np.cumsum(np.append(False, tile[1:] != tile[:-1]))
    has_enough_matches = num_shared_bytes == 8 - max_distance
    for a, b in _pairs_by_key(np.flatnonzero(has_enough_matches), tile_index):
        is_valid_pair = side[a] + side[b] == 0
        yield a[is_valid_pair], b[is_valid_pair]
    for next_position in range(1, 8):
        rows = np.flatnonzero(
            ~has_enough_matches
            & (position < next_position)
            & (next_position <= max_distance + num_shared_bytes)
        )
        yield from _pairs_by_key(
            rows, tile_index << 8 | fingerprints >> 8 * next_position & 255
        )


def _pairs_by_key(
    rows: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of ``rows`` with equal keys, in batches of at most ``len(rows)`` pairs."""
    rows = rows[np.argsort(keys[rows], kind="stable")]
    indices = np.arange(len(rows))
    remaining_in_group = (
        np.searchsorted(keys[rows], keys[rows], side="right") - indices - 1
    )
    for offset in range(1, remaining_in_group.max(initial=0) + 1):
        indices = indices[remaining_in_group[indices] >= offset]
        yield rows[indices], rows[indices + offset]
