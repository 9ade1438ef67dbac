"""Weak supervision: infer token-level training labels for a tagger from document-level labels."""

import numpy as np

from firmatlas.llm.crf import UNLABELLED
from firmatlas.llm.tagging import TokenChain, extract_prefix_features
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A feature is a candidate if it is at least this many times as frequent in positive texts as in negative texts.
_CANDIDATE_FEATURE_RATIO = 8
_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def infer_token_labels(chain: TokenChain, marked: np.ndarray) -> np.ndarray:
    """Infer a label for each token from ``marked``, a boolean mask of the positive texts.

    A candidate feature (word or prefix) is selected if its association with positive texts is statistically
    significant, or if it is the top-scoring feature in at least two positive texts. In a positive text, a word is
    labelled 1 if it has a selected feature and no more specific non-candidate feature. Other candidate words in
    positive texts are left unlabelled for the CRF to infer, and all remaining tokens are labelled 0.
    Near-duplicate texts count once, since they would otherwise inflate the score of every rare word they share.
    """
    dedup_mask = _deduplication_mask(chain, marked)
    token_indices = np.flatnonzero(
        (chain.word < len(chain.words)) & dedup_mask[chain.text]
    )
    text_ids, word_ids = _distinct_pairs(
        chain.text[token_indices], chain.word[token_indices]
    )
    feature_ids, scores = [], []
    for prefixes in extract_prefix_features(chain.words):
        encoded = prefixes.dictionary_encode()
        prefix_ids = encoded.indices.to_numpy()
        feature_ids.append(prefix_ids + sum(map(len, scores)))
        scores.append(
            _log_likelihood_ratios(
                text_ids, prefix_ids[word_ids], marked, len(encoded.dictionary)
            )
        )
    feature_ids = np.stack(feature_ids, axis=1)
    scores = np.concatenate(scores)

    best_feature_ids = feature_ids[
        np.arange(len(feature_ids)), scores[feature_ids].argmax(axis=1)
    ]
    positive_text_ids = text_ids[marked[text_ids]]
    positive_feature_ids = best_feature_ids[word_ids[marked[text_ids]]]
    sort_order = np.lexsort(
        (positive_feature_ids, -scores[positive_feature_ids], positive_text_ids)
    )
    top_feature_counts = np.bincount(
        positive_feature_ids[
            sort_order[np.unique(positive_text_ids[sort_order], return_index=True)[1]]
        ],
        minlength=len(scores),
    )
    is_selected = (
        (scores > np.log1p(len(scores))) | (scores > 0) & (top_feature_counts >= 2)
    )[feature_ids]
    is_candidate = (scores >= 0)[feature_ids]
    is_positive_word = (
        is_selected & np.logical_and.accumulate(is_candidate, axis=1)
    ).any(axis=1)
    word_labels = np.append(
        np.select([is_positive_word, is_candidate[:, 0]], [1, UNLABELLED], 0), 0
    ).astype(np.int8)
    return word_labels[chain.word] * marked[chain.text]


def _deduplication_mask(chain: TokenChain, marked: np.ndarray) -> np.ndarray:
    """Return a mask that keeps the first text for each combination of label and MinHash of four-word shingles."""
    shingle_hashes = np.zeros(len(chain.word), np.uint64)
    for lag in range(4):
        shingle_hashes = (
            shingle_hashes + np.roll(chain.word, lag).astype(np.uint64) + 1
        ) * _SHINGLE_HASH_MULTIPLIER
    min_hashes = np.minimum.reduceat(
        shingle_hashes, np.searchsorted(chain.text, np.arange(len(marked)))
    )
    return np.isin(
        np.arange(len(marked)), np.unique(min_hashes ^ marked, return_index=True)[1]
    )


def _distinct_pairs(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.sort(text_ids.astype(np.int64) << 32 | values)
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], 2**32)


def _log_likelihood_ratios(
    text_ids: np.ndarray, feature_ids: np.ndarray, marked: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log-likelihood ratio of each candidate feature's positive rate against the base rate.

    Non-candidate features score -1, and features absent from the deduplicated texts score 0.
    """
    prior = (marked[text_ids].sum() + 0.5) / (len(text_ids) + 1)
    positive_counts, negative_counts = _counts_by_label(
        text_ids, feature_ids, marked, num_features
    )
    is_candidate = (
        positive_counts / prior
        >= _CANDIDATE_FEATURE_RATIO * negative_counts / (1 - prior)
    )
    positive_doc_freq, negative_doc_freq = _counts_by_label(
        *_distinct_pairs(text_ids, feature_ids), marked, num_features
    )
    positive_rate = (positive_doc_freq + 0.01) / (
        positive_doc_freq + negative_doc_freq + 0.02
    )
    log_ratio = positive_doc_freq * np.log(
        positive_rate / prior
    ) + negative_doc_freq * np.log((1 - positive_rate) / (1 - prior))
    return np.where(
        is_candidate, np.maximum(log_ratio, 0) * (positive_rate > prior), -1
    )


def _counts_by_label(
    text_ids: np.ndarray, feature_ids: np.ndarray, marked: np.ndarray, num_features: int
) -> list[np.ndarray]:
    return [
        np.bincount(feature_ids[marked[text_ids] == label], minlength=num_features)
        for label in (True, False)
    ]
