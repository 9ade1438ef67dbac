"""Licence detection with a positional inverted index of rare words, using only DataFrame operations.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the corpus. Joining
a file's words to the index gives postings, and postings with the same offset (file position minus template
position) form a candidate alignment. An alignment is accepted if it also contains all required key phrases.
Document text is read once and never shuffled.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
)

from firmatlas.llm.frames import let, create_literal_table
from firmatlas.llm.licence_templates import TEMPLATES
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize_with_metrics

# Phrases that assign their label wherever they occur, without a template match.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEXED_WEIGHT_FRACTION = 0.9


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_score: float = 0.5,
    slack: int = 8,
) -> DataFrame:
    """Detect the licences mentioned in each row of ``documents`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Returns ``doc_id``,
    ``n_words``, ``n_base`` (the number of base phrase occurrences), ``first_word`` and ``last_word`` (the start
    positions of the first and last occurrence) and their ``base_labels``. ``labels`` also includes the labels of
    matching (label, text) ``templates``. A template matches if all its key phrases and at least ``min_score`` of its
    indexed IDF weight align, allowing for ``slack`` inserted or missing words. ``score`` is the highest matched
    weight fraction, or 0 if no template matches. A file may match any number of templates.

    Null or empty text gives zero words, null positions and empty labels. Duplicate rows and rows with null ids are
    scanned independently, extra columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    template_words = [_tokenize(template_text) for _, template_text in templates]
    key_phrases = [
        list(_extract_key_phrases(template_text)) for _, template_text in templates
    ]
    if not templates or not all(key_phrases):
        raise ValueError("Every template needs a key phrase in double braces")
    vocabulary = {word for words in template_words for word in words}
    phrases = {
        *BASE_PHRASES,
        *(phrase for required_phrases in key_phrases for phrase, _ in required_phrases),
    }

    occurrences = inline(
        array(_find_term_occurrences(col("text"), vocabulary, phrases))
    )
    scanned_documents = documents.select("doc_id", occurrences).withColumn(
        "file", monotonically_increasing_id()
    )
    files, metrics = materialize_with_metrics(
        scanned_documents, "licence-words", files=count("*")
    )
    # Safe to collect: at most one row per template word.
    document_frequency = dict(
        files.select(explode(array_distinct("words.term")))
        .groupBy("col")
        .count()
        .collect()
    )
    idf = {
        word: math.log((metrics["files"] + 2) / (document_frequency.get(word, 0) + 1))
        for word in vocabulary
    }

    word_index, phrase_index = _build_inverted_indexes(
        spark, [label for label, _ in templates], template_words, key_phrases, idf
    )
    # Files without a key phrase cannot match, so filter them out before the index joins.
    candidates = files.filter("size(phrases) > 0")
    postings = skew_safe_join(
        candidates.select("file", inline("words")), word_index, ["term"], "inner"
    ).unionByName(
        skew_safe_join(
            candidates.select("file", inline("phrases")),
            phrase_index,
            ["term"],
            "inner",
        )
    )
    matches = _score_alignments(postings, slack).filter(col("score") >= min_score)
    matches_by_file = matches.groupBy("file").agg(
        collect_set("label").alias("labels"), F.max("score").alias("score")
    )
    return _build_report(files.join(matches_by_file, "file", "left"))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _extract_key_phrases(template_text: str) -> Iterator[tuple[str, int]]:
    """Yield each key phrase with its word offset in the template."""
    for match in re.finditer("{{(.+?)}}", template_text):
        yield " ".join(_tokenize(match[1])), len(
            _tokenize(template_text[: match.start()])
        )


def _find_term_occurrences(
    text: Column, vocabulary: set[str], phrases: set[str]
) -> Column:
    """Return a struct of ``n_words`` and the matching ``words`` and ``phrases`` as arrays of (``place``, ``term``)."""
    first_words = {phrase.split()[0] for phrase in phrases}

    def match_phrases(words: Column, starts: Column, length: int) -> Column:
        def build_ngram(start: Column) -> Column:
            return start.withField(
                "term", array_join(F.slice(words, start["place"] + 1, length), " ")
            )

        target_phrases = sorted(
            phrase for phrase in phrases if len(phrase.split()) == length
        )
        return F.filter(
            transform(starts, build_ngram),
            lambda ngram: ngram["term"].isin(target_phrases),
        )

    def build_summary(words: Column, matched_words: Column) -> Column:
        lengths = sorted({len(phrase.split()) for phrase in phrases})
        starts = F.filter(
            matched_words, lambda word: word["term"].isin(sorted(first_words))
        )
        matched_phrases = let(
            starts,
            lambda starts: concat(
                *(match_phrases(words, starts, length) for length in lengths)
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            matched_words.alias("words"),
            matched_phrases.alias("phrases"),
        )

    def scan_words(words: Column) -> Column:
        positioned_words = arrays_zip(
            sequence(lit(0), size(words)).alias("place"), words.alias("term")
        )
        matched_words = F.filter(
            positioned_words,
            lambda word: word["term"].isin(sorted(vocabulary | first_words)),
        )
        return let(matched_words, partial(build_summary, words))

    lowercase_text = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return let(regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0), scan_words)


def _build_inverted_indexes(
    spark: SparkSession,
    labels: Sequence[str],
    template_words: Sequence[list[str]],
    key_phrases: Sequence[list[tuple[str, int]]],
    idf: Mapping[str, float],
) -> tuple[DataFrame, DataFrame]:
    """Build the word and key phrase indexes. Word weights sum to 1 per template; key phrase weights are null."""
    word_postings, phrase_postings = [], []
    for template_id, (label, words, required_phrases) in enumerate(
        zip(labels, template_words, key_phrases)
    ):
        metadata = (template_id, label, len(required_phrases))
        rare_positions = _rarest_positions([idf[word] for word in words])
        total_weight = sum(idf[words[position]] for position in rare_positions)
        word_postings += [
            (words[position], position, idf[words[position]] / total_weight, *metadata)
            for position in rare_positions
        ]
        phrase_postings += [
            (phrase, position, None, *metadata) for phrase, position in required_phrases
        ]
    schema = "term string, position int, weight double, template int, label string, key_phrases int"
    return create_literal_table(spark, word_postings, schema), create_literal_table(
        spark, phrase_postings, schema
    )


def _rarest_positions(weights: Sequence[float]) -> list[int]:
    """Return the fewest positions that cover the indexed weight fraction. This drops common words such as "the"."""
    remaining_weight = _INDEXED_WEIGHT_FRACTION * sum(weights)
    rare_positions = []
    for position in sorted(
        range(len(weights)), key=lambda position: -weights[position]
    ):
        if remaining_weight > 0:
            rare_positions.append(position)
        remaining_weight -= weights[position]
    return rare_positions


def _score_alignments(postings: DataFrame, slack: int) -> DataFrame:
    """Compute the ``score`` of each template-to-file alignment that contains all of the template's key phrases."""
    offset = col("place") - col("position")
    band_window = (
        Window.partitionBy("file", "template").orderBy(offset).rangeBetween(0, slack)
    )
    alignments = postings.withColumn(
        "band", collect_set(struct("position", "weight")).over(band_window)
    )
    valid_alignments = alignments.filter(
        "size(filter(band, posting -> posting.weight IS NULL)) = key_phrases"
    )
    matched_weight = expr(
        "aggregate(sort_array(band), 0D, (total, posting) -> total + coalesce(posting.weight, 0))"
    )
    return valid_alignments.select(
        "file", "label", F.round(matched_weight, 6).alias("score")
    )


def _build_report(files: DataFrame) -> DataFrame:
    label_by_phrase = create_map(
        *(lit(part) for entry in BASE_PHRASES.items() for part in entry)
    )
    base_matches = F.filter(
        "phrases", lambda occurrence: occurrence["term"].isin(list(BASE_PHRASES))
    )
    base_labels = array_distinct(
        transform("base.term", lambda term: label_by_phrase[term])
    )
    labels = array_union(base_labels, coalesce("labels", base_labels))
    return files.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.place").cast("long").alias("first_word"),
        array_max("base.place").cast("long").alias("last_word"),
        array_join(sort_array(base_labels), ",").alias("base_labels"),
        array_join(sort_array(labels), ",").alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )
