"""Tokenize full texts into a binary column of token ids, packed as little-endian unsigned integers.

Most words in a corpus are repeats, so texts are split into spans at boundaries that no token crosses,
and each worker runs the tokenizer only on spans missing from its cache.
"""

import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firmatlas.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_slices,
    cache_per_worker,
)
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Encode = Callable[[list[str]], Sequence[Sequence[int]]]

_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SLICE_BYTES = 8 * 2**20
_SPAN_CACHE_SIZE = 800_000
_TEXTS_PER_CALL = 4096


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer configuration sent to tasks. ``load`` runs once per worker and returns the encoding function.

    ``word_local`` declares that token ids are unchanged when a text is split where whitespace follows a word,
    or where a period or comma follows a letter. Span caching is enabled only when it is set.
    """

    load: Callable[[], Encode]
    vocabulary_size: int
    word_local: bool


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_json_tokenizer(path: str, word_local: bool = False) -> Tokenizer:
    """Load a ``tokenizers`` JSON file. No special tokens are added, and executors do not need access to the file.

    Here ``word_local`` also requires that a run of Latin letters is a single pre-token, normalized per character.
    This holds for the GPT-2 and CLIP families.
    """
    definition = Path(path).read_text(encoding="utf-8")
    vocabulary_size = tokenizers.Tokenizer.from_str(definition).get_vocab_size()
    return Tokenizer(
        partial(_load_json_encoder, definition, word_local), vocabulary_size, word_local
    )


def token_ids(text: Column, tokenizer: Tokenizer, id_bytes: int = 4) -> Column:
    """Return the packed token ids of the full text, ``id_bytes`` bytes each. Null or empty text yields no ids."""
    if tokenizer.vocabulary_size > 256**id_bytes:
        raise ValueError(
            f"{tokenizer.vocabulary_size} ids do not fit in {id_bytes} bytes"
        )
    get_encoder = cache_per_worker(partial(array_encoder, tokenizer, id_bytes))

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return map_slices(get_encoder(), texts, _SLICE_BYTES).cast(pa.binary())

    return encode(text)


def array_encoder(
    tokenizer: Tokenizer, id_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    """Load the tokenizer in the current process and return a function that maps an array of texts to packed ids."""
    encode = partial(_encode_and_pack, tokenizer.load(), id_bytes)
    return CachedSpanEncoder(encode) if tokenizer.word_local else encode


class CachedSpanEncoder:
    """Encodes texts span by span, caching the token ids of up to ``capacity`` spans across calls."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = _SPAN_CACHE_SIZE
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._spans = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = to_byte_buffer(texts)
        span_bounds = _span_bounds(data, text_bounds)
        num_cached = len(self._spans)
        # Put cached spans first so they keep their dictionary indices and new spans are appended after them.
        indexed_spans = pa.concat_arrays(
            [self._spans, from_byte_buffer(data, span_bounds)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(indexed_spans.dictionary[num_cached:])]
        )
        # Frequent spans tend to appear early, so on overflow keep the oldest entries, up to half the capacity.
        num_retained = len(ids) if len(ids) <= self._capacity else self._capacity // 2
        self._spans, self._ids = (
            indexed_spans.dictionary[:num_retained],
            ids[:num_retained],
        )
        packed_ids, id_bounds = to_byte_buffer(
            ids.take(indexed_spans.indices[num_cached:])
        )
        return from_byte_buffer(
            packed_ids, id_bounds[np.searchsorted(span_bounds, text_bounds)]
        )


def _load_json_encoder(definition: str, word_local: bool) -> Encode:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize
    translation_table = (
        {code: _preprocess_character(tokenizer, chr(code)) for code in range(256)}
        if word_local
        else None
    )

    def encode(text: str) -> list[int]:
        # Fast path: plain words can skip offset tracking, which dominates the library's runtime.
        if translation_table and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id for token in tokenize_word(text.translate(translation_table))
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: [encode(text) for text in texts]


def _preprocess_character(tokenizer: tokenizers.Tokenizer, character: str) -> str:
    """Apply normalization and pre-tokenization to a single character."""
    normalized = (
        tokenizer.normalizer.normalize_str(character)
        if tokenizer.normalizer
        else character
    )
    return "".join(
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    )


def _encode_and_pack(encode: Encode, id_bytes: int, texts: pa.Array) -> pa.Array:
    texts = from_byte_buffer(*to_byte_buffer(texts))
    chunks = [texts[:0]]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_numpy(zero_copy_only=False)
        ids = encode([text.decode(errors="replace") for text in batch])
        bounds = np.cumsum([0, *map(len, ids)]) * id_bytes
        chunks.append(
            from_byte_buffer(
                np.fromiter(chain.from_iterable(ids), f"<u{id_bytes}"), bounds
            )
        )
    return pa.concat_arrays(chunks)


def _span_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each span in the UTF-8 texts, followed by the end offset of the last span."""
    # Visible ASCII characters and two-byte characters from U+00C0 onward are never whitespace.
    can_end_word = (data > 0x20) & (data < 0x7F)
    can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_span_start = np.zeros(len(data) + 1, bool)
    is_span_start[1:-1] = can_end_word[:-1] & is_space[1:]
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_span_start[punctuation_offsets] = np.isin(
        data[punctuation_offsets - 1], list(string.ascii_letters.encode())
    )
    is_span_start[text_bounds] = True
    return np.flatnonzero(is_span_start)
