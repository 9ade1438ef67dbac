"""Byte-level BPE encoding and decoding using a SentencePiece model generated from the token ranks.

SentencePiece merges the adjacent pair whose concatenation has the highest score, while byte-level BPE merges the
pair with the lowest rank; both break ties leftmost first. Mapping each byte to one character, using the negated
rank as the score and disabling normalisation makes the two algorithms equivalent. No training is involved.
"""

import base64
import codecs
import struct
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from firmatlas.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_slices,
    cache_per_worker,
)
from firmatlas.llm.tokens import Encode, Tokenizer, array_encoder, token_ids
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b, a range with no special meaning in SentencePiece.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_SLICE_BYTES = 4 * 2**20


class ByteBpe:
    """Byte-level BPE encoder and decoder. ``ranks`` must be contiguous from 0 and include all 256 single bytes.

    Both are row-wise column expressions, so duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = GPT2_PATTERN) -> None:
        self.model = serialise_model(ranks)
        self.tokenizer = Tokenizer(
            partial(_load_encoder, self.model, pattern),
            len(ranks),
            pattern == GPT2_PATTERN,
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = GPT2_PATTERN) -> "ByteBpe":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column, id_bytes: int = 4) -> Column:
        """Encode text of any length as packed token ids, without truncation. Null or empty text yields no ids.

        Each match of the pattern is encoded independently. Special tokens are treated as ordinary text, and
        invalid UTF-8 bytes are treated as U+FFFD.
        """
        return token_ids(text, self.tokenizer, id_bytes)

    def decode(self, ids: Column, id_bytes: int = 4) -> Column:
        """Decode packed token ids to bytes. Null yields empty bytes, and an out-of-vocabulary id raises an error."""
        vocabulary = cache_per_worker(partial(_build_decode_table, self.model))

        @arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            return map_slices(
                partial(_decode, vocabulary(), id_bytes), packed, _SLICE_BYTES
            ).cast(pa.binary())

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of packed 32-bit ``ids`` and ``decoded`` bytes."""
        encoder = cache_per_worker(partial(array_encoder, self.tokenizer, 4))
        vocabulary = cache_per_worker(partial(_build_decode_table, self.model))

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder()(texts)
            fields = [
                values.cast(pa.binary())
                for values in (ids, _decode(vocabulary(), 4, ids))
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        @arrow_udf("struct<ids: binary, decoded: binary>")
        def round_trip(texts: pa.Array) -> pa.Array:
            return map_slices(encode_and_decode, texts, _SLICE_BYTES)

        return round_trip(text)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise ``ranks`` as a SentencePiece model in which each token's id is its rank."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "The ranks must run from 0 without gaps and cover every single byte"
        )
    # Field numbers and enum values come from sentencepiece_model.proto.
    normal_type = 1
    unknown_type = 2
    bpe_model_type = 2
    pieces = [
        (_bytes_to_alphabet(token), -float(ranks[token]), normal_type)
        for token in sorted(ranks, key=ranks.get)
    ]
    pieces.append(("<unk>", 0.0, unknown_type))
    trainer_spec = (
        _encode_protobuf_field(3, bpe_model_type)
        + _encode_protobuf_field(4, len(pieces))
        + _encode_protobuf_field(40, len(ranks))
    )
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    entries = (
        _encode_protobuf_field(1, text.encode())
        + _encode_protobuf_field(2, score)
        + _encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    return (
        b"".join(_encode_protobuf_field(1, entry) for entry in entries)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_alphabet(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _ALPHABET)[0]


def _load_encoder(model: bytes, pattern: str) -> Encode:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # This regex engine uses the same Unicode version as tiktoken; the regex module uses a newer one.
    pre_tokenize = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    ).pre_tokenize_str
    # A pre-token that is in the vocabulary encodes as a single token, even if no sequence of merges produces it.
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    merged_ids = processor.encode(pieces, num_threads=1)
    unreachable_tokens = {
        piece: [rank] for rank, piece in enumerate(pieces) if merged_ids[rank] != [rank]
    }

    def encode(texts: list[str]) -> list[list[int]]:
        pre_tokenized = [
            [_bytes_to_alphabet(match.encode()) for match, _ in pre_tokenize(text)]
            for text in texts
        ]
        ids = iter(
            processor.encode(
                [piece for text in pre_tokenized for piece in text], num_threads=1
            )
        )
        return [
            [
                rank
                for piece in text
                for rank in unreachable_tokens.get(piece, next(ids))
            ]
            for text in pre_tokenized
        ]

    return encode


def _build_decode_table(model: bytes) -> pa.Array:
    """Build a lookup table from token id to bytes by mapping each piece's characters back to byte values."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return pa.array(
        [bytes(map(_ALPHABET.index, piece)) for piece in pieces], pa.large_binary()
    )


def _decode(vocabulary: pa.Array, id_bytes: int, packed: pa.Array) -> pa.Array:
    ids, row_offsets = to_byte_buffer(packed)
    data, token_offsets = to_byte_buffer(vocabulary.take(ids.view(f"<u{id_bytes}")))
    return from_byte_buffer(data, token_offsets[row_offsets // id_bytes])
