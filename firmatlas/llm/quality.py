"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source.

Uses only native DataFrame operations; no Python runs on executors.
"""

from collections.abc import Callable
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from firmatlas.llm.frames import let, row_key, materialize_lookup_table
from firmatlas.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features, transformed to be roughly normal for prose, mapped to their minimum standard deviation within a group.
# Proportions use the arcsine square root transform. Most are 0 in most texts, so the minimum sets their scale.
MIN_FEATURE_STDDEVS = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.12,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>`` and ``n_capitals``
    those in A-Z. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit("[A-Z]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = array_remove(split(text, r"\s"), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_quality(
    documents: DataFrame, support_fraction: float = 0.75, tail_probability: float = 1e-4
) -> DataFrame:
    """Return statistics and quality flags for each row of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` flags texts that are too short or too repetitive. The distinct feature vectors of the remaining
    texts are used to fit a minimum covariance determinant estimate per language and source, on ``support_fraction``
    of the vectors. Such a text is ``kept`` unless its Mahalanobis ``distance`` is above the threshold that normally
    distributed data exceed with probability ``tail_probability``.

    Null and empty texts fail the base rules and have a null distance. A null language or source forms its own group,
    and the only text in a group is never an outlier. Duplicates count once in the fit, so they cannot dominate the
    estimate, but duplicate rows are preserved in the output. Extra columns are ignored, and empty input yields no rows.
    """
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return _compute_verdicts(documents, support_fraction, tail_probability).select(
        "key.doc_id", *base_columns, "kept", "distance", "n_lines", "n_capitals"
    )


def drop_low_quality(
    documents: DataFrame, support_fraction: float = 0.75, tail_probability: float = 1e-4
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all their columns."""
    verdicts_df = _compute_verdicts(documents, support_fraction, tail_probability)
    rejected_df, _ = materialize_lookup_table(
        verdicts_df.filter("NOT kept").select("key").distinct(), "rejected-documents"
    )
    keyed_df = documents.select(
        row_key(documents, "lang", "source").alias("key"), struct("*").alias("document")
    )
    return skew_safe_join(keyed_df, rejected_df, ["key"], "left_anti").select(
        "document.*"
    )


def _compute_verdicts(
    documents: DataFrame, support_fraction: float, tail_probability: float
) -> DataFrame:
    key = row_key(documents, "lang", "source").alias("key")
    stats_df = materialize(
        documents.select(key, inline(array(text_statistics(col("text"))))),
        "text-statistics",
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = when(~base_failed, array(*map(expr, MIN_FEATURE_STDDEVS)))
    features_df = stats_df.withColumns(
        {"group": struct("key.lang", "key.source"), "x": features}
    )

    distinct_features_df = materialize(
        features_df.filter(~base_failed).select("group", "x").distinct(),
        "statistic-vectors",
    )
    estimates_df = fit_robust_covariance(
        distinct_features_df, list(MIN_FEATURE_STDDEVS.values()), support_fraction
    )
    squared_distance = squared_mahalanobis_distance(len(MIN_FEATURE_STDDEVS))
    return skew_safe_join(features_df, estimates_df, ["group"]).select(
        *stats_df.columns,
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (
                squared_distance
                <= chi_square_quantile(1 - tail_probability, len(MIN_FEATURE_STDDEVS))
            )
        ).alias("kept"),
        sqrt(F.abs(squared_distance)).alias("distance"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, prefiltering by a cheap hash before comparing exactly."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def build_trigram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    # Pack each trigram's hash (high 32 bits) and start index (low 32 bits) into one long.
    packed_hashes = transform(
        sequence(lit(0), size(words) - 3),
        lambda i: shiftleft(xxhash64(*get_trigram(i)), 32) + i,
    )
    candidate_starts = _duplicate_positions(
        packed_hashes,
        lambda item: shiftright(item, 32),
        lambda item: item.bitwiseAND(2**31 - 1).cast("int"),
    )
    repeated_starts = _duplicate_positions(
        transform(candidate_starts, build_trigram_struct),
        itemgetter("run"),
        itemgetter("start"),
    )
    return size(
        array_distinct(
            flatten(transform(repeated_starts, lambda i: array(i, i + 1, i + 2)))
        )
    )


def _duplicate_positions(
    items: Column,
    get_key: Callable[[Column], Column],
    get_start: Callable[[Column], Column],
) -> Column:
    """Return the start position of each item with a duplicate key. Sorting ``items`` must order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = sequence(lit(0), size(sorted_items))
        match_indices = F.filter(
            indices,
            lambda i: get_key(get(sorted_items, i))
            == get_key(get(sorted_items, i + 1)),
        )
        return flatten(
            transform(
                match_indices,
                lambda i: array(
                    get_start(sorted_items[i]), get_start(sorted_items[i + 1])
                ),
            )
        )

    return array_distinct(let(sort_array(items), find_adjacent_duplicates))
