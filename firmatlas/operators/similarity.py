"""Exact Jaccard self-join on character trigrams.

This is prefix filtering (Bayardo et al., 2007; Xiao et al., 2008) with adaptive prefix lengths.
Each text's trigrams are sorted in a common order, rarest first. Similar texts differ in only a few
trigrams, so their first shared trigram appears early in both, the bound for the second is one
position later, and so on. A signature hashes one possible sequence of first shared trigrams, and
only texts with a common signature are compared. Skewed signatures are extended by another trigram,
which splits the bucket without losing any pair. Buckets that are still skewed at the maximum
signature length are partitioned into tiles.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize, materialize_with_metrics

# Trigram order does not affect the result. Sorting by frequency is only worth its cost in groups larger than this.
_SMALL_GROUP_SIZE = 100

_MAX_SIGNATURE_LENGTH = 5
_TOLERANCE = 1e-9


class SignatureTuning(NamedTuple):
    """Thresholds for extending and tiling signatures. They affect the cost of the join, never its result."""

    # A signature is skewed if it needs more than this many comparisons per row that extending it would produce.
    comparisons_per_row: float = 32
    # Stop extending once all skewed signatures total at most this many comparisons, as another pass would cost more.
    negligible_comparisons: float = 50e6
    # Texts per tile side, for signatures that are still skewed at the maximum length.
    tile_side: int = 1000


def find_similar_text_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    threshold: float,
    tuning: SignatureTuning = SignatureTuning(),
) -> DataFrame:
    """Return all pairs of distinct texts with equal ``keys`` and a trigram Jaccard similarity of at least ``threshold``.

    ``texts`` must have non-null keys and ``text``; duplicates and texts under three characters are ignored.
    The result has the keys, ``text_a`` (the one that sorts first), ``text_b`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    profiles = _build_trigram_profiles(texts, keys)

    def alias_profiles(side: str) -> DataFrame:
        return profiles.select(
            col("id").alias(f"{side}_id"), struct(*keys, "text", "trigrams").alias(side)
        )

    candidates = _find_candidate_pairs(
        _build_signatures(profiles, keys, threshold, tuning), threshold
    )
    pairs = skew_safe_join(
        skew_safe_join(candidates, alias_profiles("small"), ["small_id"], "inner"),
        alias_profiles("large"),
        ["large_id"],
        "inner",
    )
    overlap = size(array_intersect("small.trigrams", "large.trigrams"))
    return pairs.select(
        *(f"small.{key}" for key in keys),
        least("small.text", "large.text").alias("text_a"),
        greatest("small.text", "large.text").alias("text_b"),
        (overlap / (size("small.trigrams") + size("large.trigrams") - overlap)).alias(
            "similarity"
        ),
    ).filter(col("similarity") >= threshold)


def _build_trigram_profiles(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct text with an ``id``, its ``trigrams`` in its group's sort order, and their 64-bit ``mask``."""
    distinct_texts = materialize(
        texts.select(*keys, "text").distinct(), "texts"
    ).filter(F.length("text") >= 3)
    tokenized = distinct_texts.withColumn(
        "trigrams", array_distinct(regexp_extract_all("text", lit("(?s)(?=(...)).")))
    )
    large_groups = (
        distinct_texts.groupBy(*keys).count().filter(col("count") > _SMALL_GROUP_SIZE)
    )
    large_groups = materialize(large_groups.select(*keys), "large-groups")

    sorted_alphabetically = skew_safe_join(
        tokenized, large_groups, keys, "left_anti"
    ).withColumn("trigrams", sort_array("trigrams"))
    exploded = skew_safe_join(tokenized, large_groups, keys, "left_semi").withColumn(
        "trigram", explode_outer("trigrams")
    )
    frequencies = materialize(
        exploded.groupBy("trigram").count(), "trigram-frequencies"
    )
    sorted_by_frequency = (
        skew_safe_join(exploded, frequencies, ["trigram"], "inner")
        .groupBy(*keys, "text")
        .agg(
            sort_array(collect_list(struct("count", "trigram")))["trigram"].alias(
                "trigrams"
            )
        )
    )
    mask = expr(
        "aggregate(trigrams, 0L, (mask, trigram) -> mask ^ shiftleft(1L, hash(trigram) & 63))"
    )
    profiles = sorted_alphabetically.unionByName(sorted_by_frequency).withColumns(
        {"mask": mask, "id": monotonically_increasing_id()}
    )
    return materialize(profiles, "trigram-profiles")


def _build_signatures(
    profiles: DataFrame, keys: Sequence[str], threshold: float, tuning: SignatureTuning
) -> DataFrame:
    """Build each text's prefix signatures, with the number of salt buckets for each signature in ``strips``.

    ``skipped`` counts the trigrams that the signature assumes are not shared.
    """
    to_extend = profiles.select(
        "id",
        "mask",
        "trigrams",
        size("trigrams").alias("size"),
        xxhash64(*keys).alias("signature"),
        lit(0).alias("skipped"),
        lit(1).alias("strips"),
    )
    max_skipped = _max_unshared_trigrams(threshold)
    finalized = []
    for length in range(1, _MAX_SIGNATURE_LENGTH + 1):
        # An index past the last trigram yields null, which acts as padding common to all texts.
        next_trigram = get("trigrams", col("skipped") + (length - 1))
        signatures = (
            to_extend.withColumn("skipped", explode(sequence("skipped", max_skipped)))
            .withColumn("signature", xxhash64("signature", next_trigram))
            .drop("trigrams")
        )
        costs = signatures.groupBy("signature").agg(
            (
                count_if(_can_be_smaller_in_pair(threshold)).cast("double")
                * (count("*") - 1)
            ).alias("comparisons"),
            F.sum(max_skipped - col("skipped") + 1).alias("longer_rows"),
            ceil(count("*") / tuning.tile_side).cast("int").alias("strips"),
        )
        skewed_signatures, metrics = materialize_with_metrics(
            costs.filter(
                col("comparisons") > col("longer_rows") * tuning.comparisons_per_row
            ),
            "crowded-signatures",
            comparisons=F.sum("comparisons"),
        )
        if metrics["comparisons"] <= tuning.negligible_comparisons:
            break
        finalized.append(
            skew_safe_join(signatures, skewed_signatures, ["signature"], "left_anti")
        )
        if length == _MAX_SIGNATURE_LENGTH:
            salt_counts = skewed_signatures.select("signature", "strips")
            signatures = skew_safe_join(
                signatures.drop("strips"), salt_counts, ["signature"], "inner"
            )
            break
        skewed_rows = skew_safe_join(
            signatures, skewed_signatures, ["signature"], "left_semi"
        )
        to_extend = materialize(
            skewed_rows.join(profiles.select("id", "trigrams"), "id"),
            "growing-signatures",
        )
    return reduce(DataFrame.unionByName, finalized, signatures)


def _find_candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ID pairs that share a signature and pass the cheap positional and bitmap filters."""

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        own_salt = pmod(F.hash("id"), "strips")
        other_salt = col("facing")
        tile = xxhash64(
            "signature",
            *((own_salt, other_salt) if side == "small" else (other_salt, own_salt)),
        ).alias("tile")
        return df.withColumn(
            "facing", explode(sequence(lit(0), col("strips") - 1))
        ).select(
            tile,
            *(
                col(column).alias(f"{side}_{column}")
                for column in ("id", "size", "skipped", "mask")
            ),
        )

    small_size = col("small_size")
    large_size = col("large_size")
    min_overlap = (small_size + large_size) * (threshold / (1 + threshold)) - _TOLERANCE
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small_id") < col("large_id"))
    )
    passes_positional_filter = (
        least(small_size - col("small_skipped"), large_size - col("large_skipped"))
        >= min_overlap
    )
    passes_bitmap_filter = (
        expr("bit_count(small_mask ^ large_mask)")
        <= small_size + large_size - 2 * min_overlap
    )
    return (
        build_join_side(signatures.filter(_can_be_smaller_in_pair(threshold)), "small")
        # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
        .hint("merge")
        .join(build_join_side(signatures, "large"), "tile")
        .filter(passes_bitmap_filter & is_ordered & passes_positional_filter)
        .select("small_id", "large_id")
        .distinct()
    )


def _max_unshared_trigrams(min_overlap_ratio: float) -> Column:
    """Return how many of a text's trigrams can be unshared while still meeting ``min_overlap_ratio``."""
    return floor(col("size") * (1 - min_overlap_ratio) + _TOLERANCE).cast("int")


def _can_be_smaller_in_pair(threshold: float) -> Column:
    """Check whether a signature applies to a pair's smaller text, whose higher overlap ratio allows fewer skips."""
    return col("skipped") <= _max_unshared_trigrams(2 * threshold / (1 + threshold))
