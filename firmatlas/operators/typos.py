"""Fuzzy name matching within a Levenshtein distance of one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

# Comparing a name with this many others is cheaper than shuffling its deletion variants (two per character).
COMPARISONS_PER_HALF = 32


def match_closest_names(
    queries: DataFrame, reference: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Match each query name to an identical reference name or, failing that, to all those one edit away.

    Both DataFrames must have non-null ``keys`` and a non-empty name, in ``typed`` for ``queries`` and
    ``known`` for ``reference``; duplicates are ignored. An edit inserts, deletes or replaces one
    character. The result has one row per match with the keys, ``typed``, ``known`` and ``edits``.

    ``reference`` may be far larger than ``queries``, and is scanned twice. Exact matches are resolved
    first. Each remaining name is compared with the reference names that share a blocking key (the first
    or second half of the name). Where a blocking key is skewed, names are joined on deletion variants
    instead, each shared by at most one name per letter of the alphabet. Either way, the work per
    reference name is bounded.
    """
    queries = queries.select(*keys, "typed").distinct()
    reference = reference.select(*keys, "known")
    exact_matches = skew_safe_join(
        reference.withColumnRenamed("known", "typed"),
        queries,
        [*keys, "typed"],
        "left_semi",
    )
    exact_matches = materialize(exact_matches.distinct(), "equal-names")
    query_blocks = materialize(
        _explode_blocking_keys(
            queries.join(exact_matches, [*keys, "typed"], "left_anti"), keys
        ),
        "wanted-halves",
    )
    skewed_blocks = (
        query_blocks.groupBy("half", *keys)
        .count()
        .filter(col("count") > COMPARISONS_PER_HALF)
    )
    skewed_blocks = materialize(skewed_blocks.drop("count"), "crowded-halves")
    block_matches = materialize(
        _join_on_blocking_keys(reference, query_blocks, skewed_blocks, keys),
        "similar-names",
    )
    skewed_queries = (
        query_blocks.join(skewed_blocks, ["half", *keys], "left_semi")
        .drop("half")
        .distinct()
    )
    fuzzy_matches = (
        with_deletion_variants(skewed_queries, "typed")
        # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
        .hint("merge")
        .join(
            with_deletion_variants(
                block_matches.filter("typed IS NULL").drop("typed"), "known"
            ),
            ["gapped", *keys],
        )
        .filter(_is_one_edit_apart())
        .select(*keys, "typed", "known")
        .unionByName(block_matches.filter("typed IS NOT NULL"))
        .distinct()
    )
    exact_matches = exact_matches.withColumns({"known": col("typed"), "edits": lit(0)})
    return exact_matches.unionByName(fuzzy_matches.withColumn("edits", lit(1)))


def with_deletion_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into variants that delete zero or one character at each position, hashed into ``gapped``.

    The hash includes the position, so two names share a variant if and only if they are at most one edit apart.
    """
    start = col("gap_start")
    width = col("gap_width")
    return (
        df.withColumn("gap_width", explode(array(lit(0), lit(1))))
        .withColumn("gap_start", explode(sequence(lit(0), F.length(name_col) - width)))
        .withColumn(
            "gapped",
            xxhash64(start, left(name_col, start), substr(name_col, start + width + 1)),
        )
        .drop("gap_start", "gap_width")
    )


def _explode_blocking_keys(queries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per query name and blocking key (``half``) that a name one edit away could share with it."""
    length = F.length("typed")
    return queries.withColumn(
        "known_length", explode(sequence(length - 1, length + 1))
    ).select(
        *keys,
        "typed",
        explode(_blocking_keys("typed", col("known_length"), keys)).alias("half")
    )


def _join_on_blocking_keys(
    reference: DataFrame,
    query_blocks: DataFrame,
    skewed_blocks: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Find the pairs that are one edit apart by joining on the half of the reference name that the edit leaves intact.

    Keys in ``skewed_blocks`` produce no pairs. Their reference names are returned once each, with a null ``typed``.
    """
    lookup_blocks = query_blocks.join(
        skewed_blocks, ["half", *keys], "left_anti"
    ).unionByName(skewed_blocks, allowMissingColumns=True)
    reference_blocks = reference.withColumn(
        "half", explode(_blocking_keys("known", F.length("known"), keys))
    )
    return (
        reference_blocks.join(lookup_blocks, ["half", *keys])
        .filter(isnull("typed") | _is_one_edit_apart())
        .drop("half")
        .distinct()
    )


def _is_one_edit_apart() -> Column:
    return levenshtein("typed", "known", 1) == 1


def _blocking_keys(
    name_col: str, reference_length: Column, keys: Sequence[str]
) -> Column:
    prefix_length = shiftright(reference_length, 1)
    return array(
        xxhash64(*keys, reference_length, lit("front"), left(name_col, prefix_length)),
        xxhash64(
            *keys,
            reference_length,
            lit("back"),
            right(name_col, reference_length - prefix_length)
        ),
    )
