"""Word tokenization of a text batch into one sequence, and a conditional random field (CRF) tagger for it."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.batches import from_byte_buffer, to_byte_buffer
from firmatlas.llm.crf import SATURATION_LOGIT, fit, forward_backward
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Features are the full word and progressively shorter prefixes, so weights generalize to other forms of a stem.
_PREFIX_LENGTHS = (None, 7, 6, 5, 4, 3)
_UPDATES_PER_EPOCH = 16
# Rule of three: if this many benign occurrences of a word are expected, the probability of observing none is about 5%.
_ABSENCE_EVIDENCE_THRESHOLD = 3


class TokenChain:
    """The word tokens of a batch of texts, concatenated in order with a separator token after each text.

    A word is a run of ASCII alphanumerics and non-ASCII characters, excluding Latin-1 and general punctuation.
    For each token, ``word`` is its index in the lowercased vocabulary ``words`` (``len(words)`` for a separator),
    and ``text`` is the index of its source text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = to_byte_buffer(texts)
        self._data = np.insert(data, bounds[1:], ord(" "))
        self._bounds = bounds + np.arange(len(bounds))
        word_mask = _word_byte_mask(self._data)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        raw_words = from_byte_buffer(
            self._data[word_mask], np.append(0, np.cumsum(ends - starts))
        ).dictionary_encode()
        lowercased = pc.utf8_lower(
            raw_words.dictionary.cast(pa.large_string())
        ).dictionary_encode()
        self.words = lowercased.dictionary

        separators = np.searchsorted(starts, self._bounds[1:])
        self.word = np.insert(
            lowercased.indices.to_numpy()[raw_words.indices.to_numpy()],
            separators,
            len(self.words),
        )
        self.text = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(separators, prepend=0) + 1
        )
        self._starts, self._ends = (
            np.insert(offsets, separators, self._bounds[1:] - 1)
            for offsets in (starts, ends)
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of token spans, in code points relative to their source text."""
        continuation_bytes = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = (
            self._bounds[self.text[first]],
            self._starts[first],
            self._ends[last],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_bytes, offset)
            for offset in byte_offsets
        )
        return start - text_start, end - text_start


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: the known feature ``values`` and their ``weights`` per prefix length, plus the ``transitions``.

    ``doubtful`` flags each value as ambiguous (possibly benign) for words that match no more specific feature.
    """

    values: tuple[pa.Array, ...]
    weights: tuple[np.ndarray, ...]
    transitions: np.ndarray
    doubtful: tuple[np.ndarray, ...] = ()

    def marginals(self, chain: TokenChain) -> np.ndarray:
        """Return the marginal probability that each token is tagged."""
        scores = np.zeros(len(chain.words))
        for prefixes, values, weights in zip(
            extract_prefix_features(chain.words), self.values, self.weights
        ):
            scores += np.append(weights, 0)[
                pc.index_in(prefixes, values).fill_null(len(values)).to_numpy()
            ]
        return forward_backward(
            np.append(scores, -SATURATION_LOGIT)[chain.word], self.transitions
        ).tagged

    def ambiguous(self, chain: TokenChain) -> np.ndarray:
        """Return a mask of tokens whose word may be benign. Unseen words fall back to their longest known prefix."""
        is_ambiguous = np.ones(len(chain.words), bool)
        for prefixes, values, flags in reversed(
            list(zip(extract_prefix_features(chain.words), self.values, self.doubtful))
        ):
            indices = pc.index_in(prefixes, values).fill_null(-1).to_numpy()
            is_ambiguous[indices >= 0] = flags[indices[indices >= 0]]
        return np.append(is_ambiguous, True)[chain.word]


# Fallback for an empty training set; tags nothing.
UNTRAINED_TAGGER = Tagger(
    (), (), np.array([[0, -SATURATION_LOGIT], [0, -SATURATION_LOGIT]])
)


def fit_tagger(chain: TokenChain, labels: np.ndarray) -> Tagger:
    """Fit the CRF on per-token labels: 1, 0 or ``UNLABELLED``.

    Weights are learned only for the features of positive tokens and for all features of words that share one of them.
    Other features would only confirm that ordinary words are untagged, which the transitions already capture.
    """
    features = extract_prefix_features(chain.words)
    positive_ids = np.unique(chain.word[labels == 1])
    related_mask = np.any(
        [
            pc.is_in(prefixes, prefixes.take(positive_ids)).to_numpy(
                zero_copy_only=False
            )
            for prefixes in features
        ],
        axis=0,
    )
    values = tuple(prefixes.filter(related_mask).unique() for prefixes in features)
    id_offsets = np.cumsum([0, *map(len, values)])
    # Out-of-vocabulary values share the first id after the known ones; separator tokens use the next id.
    unknown_id = int(id_offsets[-1])
    feature_ids = np.full(
        (len(chain.words) + 1, len(features)), unknown_id + 1, np.int32
    )
    for column, (prefixes, known_values, id_offset) in enumerate(
        zip(features, values, id_offsets)
    ):
        feature_ids[:-1, column] = pc.add(
            pc.index_in(prefixes, known_values), id_offset
        ).fill_null(unknown_id)

    separators = np.flatnonzero(chain.word == len(chain.words))
    batch_splits = separators[
        len(separators) // _UPDATES_PER_EPOCH :: len(separators) // _UPDATES_PER_EPOCH
        + 1
    ]
    weights, transitions = fit(
        list(
            zip(
                np.split(feature_ids[chain.word], batch_splits),
                np.split(labels, batch_splits),
            )
        ),
        unknown_id,
    )
    tagger = Tagger(values, tuple(np.split(weights, id_offsets[1:-1])), transitions)
    word_flags, stem_flags = _flag_ambiguous_words(
        chain, labels == 0, tagger.marginals(chain) >= 0.5, features[-1]
    )
    is_ambiguous = np.zeros(unknown_id + 1, bool)
    is_ambiguous[feature_ids[:-1, 0]], is_ambiguous[feature_ids[:-1, 1:]] = (
        word_flags,
        stem_flags[:, None],
    )
    return replace(
        tagger, doubtful=tuple(np.split(is_ambiguous[:unknown_id], id_offsets[1:-1]))
    )


def extract_prefix_features(words: pa.Array) -> list[pa.Array]:
    """Return the features of ``words`` as one array per prefix length, most specific first."""
    return [pc.utf8_slice_codeunits(words, 0, length) for length in _PREFIX_LENGTHS]


def _flag_ambiguous_words(
    chain: TokenChain, is_benign: np.ndarray, is_tagged: np.ndarray, stems: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return two per-word masks: whether the word is ambiguous, and whether its stem is.

    A stem is ambiguous if the CRF tags any of its benign tokens. A word is ambiguous if it has a benign token itself,
    or if its stem is ambiguous and the word is too rare for the absence of benign tokens to be significant.
    """

    def count_by_word(token_mask: np.ndarray) -> np.ndarray:
        return np.bincount(chain.word[token_mask], minlength=len(chain.words) + 1)[:-1]

    stem_ids = stems.dictionary_encode().indices.to_numpy()
    tagged_counts = count_by_word(is_tagged)
    benign_rate = (
        np.bincount(stem_ids, count_by_word(is_tagged & is_benign))
        / np.maximum(np.bincount(stem_ids, tagged_counts), 1)
    )[stem_ids]
    return (count_by_word(is_benign) > 0) | (benign_rate > 0) & (
        tagged_counts * benign_rate < _ABSENCE_EVIDENCE_THRESHOLD
    ), benign_rate > 0


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to words. The input must be valid UTF-8."""
    word_mask = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])[
        data
    ]
    latin1_symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    word_mask[latin1_symbols[:, None] + np.arange(2)] = False
    word_mask[punctuation[data[punctuation + 1] <= 0x81, None] + np.arange(3)] = False
    return word_mask
