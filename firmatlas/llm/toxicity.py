"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained in a single task on a bounded sample. Scoring runs on full texts without repartitioning.
"""

import pickle
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from firmatlas.llm.batches import map_slices, cache_per_worker
from firmatlas.llm.frames import broadcast_if_small
from firmatlas.llm.tagging import UNTRAINED_TAGGER, Tagger, TokenChain, fit_tagger
from firmatlas.llm.weak_labels import infer_token_labels
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 10 * 2**20

_SPAN_MARGINAL_THRESHOLD = 0.5
_SLICE_BYTES = 3 * 2**20


def fit_on_spans(
    annotated_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Tagger:
    """Fit the CRF on texts annotated with ``spans``, an array of (``start``, ``end``) code point offsets.

    A token is labelled toxic if it overlaps a span; null spans are ignored. The texts with the lowest hashes are
    sampled, capped at ``sample_documents`` and ``sample_bytes``.
    """
    sample_df = (
        annotated_df.select("text", "spans", xxhash64("text").alias("lot"))
        .orderBy("lot")
        .limit(sample_documents)
    )
    return _fit_tagger(
        _limit_sample_bytes(sample_df, Window.partitionBy(lit(0)), sample_bytes),
        _labels_from_spans,
    )


def fit_on_documents(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Tagger:
    """Fit the CRF on documents (``doc_id``, ``text``) that have only document-level labels (``doc_id``, ``toxic``).

    Documents are sampled by id hash, with classes 0 and 1 each capped at half of ``sample_documents`` and
    ``sample_bytes``. Token labels come from :func:`infer_token_labels`. Null labels and labels without a document
    are skipped, and texts are deduplicated within each class. Without toxic examples, the model tags nothing.
    """
    hashed_df = labels_df.select("doc_id", "toxic", xxhash64("doc_id").alias("lot"))
    clean_df, toxic_df = (
        hashed_df.filter(hashed_df.toxic == label)
        .orderBy("lot")
        .limit(sample_documents // 2)
        for label in (0, 1)
    )
    sampled_labels_df = broadcast_if_small(
        clean_df.unionByName(toxic_df), sample_documents
    )
    sample_df = documents_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    deduplicated_df = sample_df.groupBy("toxic", "text").agg(F.min("lot").alias("lot"))
    return _fit_tagger(
        _limit_sample_bytes(
            deduplicated_df, Window.partitionBy("toxic"), sample_bytes // 2
        ),
        _labels_from_documents,
    )


def toxicity(text: Column, tagger: Tagger, lone_word_reach: float = 100) -> Column:
    """Return a struct of the full text's ``score`` and its toxic ``spans`` (``start``, ``end``, ``probability``).

    A span is a run of tokens with marginals of at least 0.5, given as end-exclusive code point offsets. The score lies
    between the two highest marginals, so length alone never increases it. Two toxic tokens anywhere, or one unambiguous
    token, flag a text of any length. A single ambiguous word (one that training shows can be benign, such as a homonym
    or a quotation) is enough in texts of up to ``lone_word_reach`` words, and its weight decays in longer texts.

    Null texts and texts without words score 0 and have no spans. Rows are scored independently, so duplicates, extra
    columns and empty tables need no special handling.
    """
    get_tagger = cache_per_worker(lambda: tagger)

    @arrow_udf(
        "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_score_and_tag_texts, get_tagger(), lone_word_reach),
            texts,
            _SLICE_BYTES,
        )

    return score_texts(make_valid_utf8(text))


def drop_toxic(
    documents_df: DataFrame, tagger: Tagger, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns."""
    return documents_df.filter(
        toxicity(documents_df["text"], tagger)["score"] < threshold
    )


def _limit_sample_bytes(
    sample_df: DataFrame, stratum_window: WindowSpec, max_bytes: int
) -> DataFrame:
    """Cap each stratum of a bounded sample at ``max_bytes`` of text, dropping the longest texts first."""
    sanitized_df = sample_df.withColumn(
        "text", make_valid_utf8(coalesce("text", lit("")))
    )
    cumulative_window = stratum_window.orderBy(octet_length("text"), "lot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sanitized_df.withColumn(
        "total", F.sum(octet_length("text")).over(cumulative_window)
    ).filter(col("total") <= max_bytes)


def _fit_tagger(
    sample_df: DataFrame, label_tokens: Callable[[TokenChain, pa.Table], np.ndarray]
) -> Tagger:
    """Fit the CRF in a single task and collect only the model parameters to the driver."""

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lot", "ascending"), ("text", "ascending")])
        chain = TokenChain(rows["text"].combine_chunks())
        return pa.table(
            {
                "fields": [
                    pickle.dumps(vars(fit_tagger(chain, label_tokens(chain, rows))))
                ]
            }
        )

    model_rows = sample_df.groupBy().applyInArrow(fit, "fields binary").collect()
    return (
        Tagger(**pickle.loads(model_rows[0].fields)) if model_rows else UNTRAINED_TAGGER
    )


def _labels_from_documents(chain: TokenChain, rows: pa.Table) -> np.ndarray:
    return infer_token_labels(chain, rows["toxic"].to_numpy() == 1)


def _labels_from_spans(chain: TokenChain, rows: pa.Table) -> np.ndarray:
    token_indices = np.arange(len(chain.word))
    starts, ends = chain.offsets(token_indices, token_indices)
    labels = np.zeros(len(chain.word), np.int8)
    for text_id, spans in enumerate(rows["spans"].to_pylist()):
        text_start, next_text_start = np.searchsorted(
            chain.text, [text_id, text_id + 1]
        )
        token_slice = slice(text_start, next_text_start - 1)
        for span in spans or ():
            if span and None not in (span["start"], span["end"]):
                labels[token_slice] |= (starts[token_slice] < span["end"]) & (
                    ends[token_slice] > span["start"]
                )
    return labels


def _score_and_tag_texts(
    tagger: Tagger, lone_word_reach: float, texts: pa.Array
) -> pa.Array:
    chain = TokenChain(texts)
    marginals = np.where(chain.word < len(chain.words), tagger.marginals(chain), 0)
    scores = _compute_text_scores(
        marginals, tagger.ambiguous(chain), chain.text, lone_word_reach
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(marginals >= _SPAN_MARGINAL_THRESHOLD, prepend=False))
        .reshape(-1, 2)
        .T
    )
    span_fields = (
        *chain.offsets(span_starts, span_ends - 1),
        np.maximum.reduceat(marginals, span_starts),
    )
    spans = pa.StructArray.from_arrays(
        [pa.array(values) for values in span_fields], ["start", "end", "probability"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(chain.text[span_starts], np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), spans_by_text], ["score", "spans"]
    )


def _compute_text_scores(
    marginals: np.ndarray,
    is_ambiguous: np.ndarray,
    text_ids: np.ndarray,
    lone_word_reach: float,
) -> np.ndarray:
    text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    highest = np.maximum.reduceat(marginals, text_starts)
    max_indices = np.flatnonzero(marginals == highest[text_ids])
    masked_marginals = marginals.copy()
    masked_marginals[max_indices[np.searchsorted(max_indices, text_starts)]] = 0
    second_highest = np.maximum.reduceat(masked_marginals, text_starts)
    word_counts = np.diff(text_starts, append=len(text_ids)) - 1
    highest_unambiguous = np.maximum.reduceat(
        np.where(is_ambiguous, 0, marginals), text_starts
    )
    return np.maximum(
        highest_unambiguous,
        second_highest
        + (highest - second_highest) / (1 + word_counts / lone_word_reach),
    )
