"""Tests that encoding matches the reference tokenizer libraries and that decoding round-trips exactly."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from firmatlas.llm import jobs
from firmatlas.llm.byte_bpe import ByteBpe
from firmatlas.llm.tokens import (
    CachedSpanEncoder,
    array_encoder,
    load_json_tokenizer,
    vocabulary_path,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_rows

FRAGMENTS = st.sampled_from([*" \n\t.,'sA1é×ßÿ  \x85́", "'ll", " The", "<|endoftext|>"])
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join),
    max_size=8,
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ]


def test_encoding_matches_tiktoken(codec, library_encoding):
    encoder = array_encoder(codec.tokenizer, 4)

    @given(TEXTS)
    @settings(max_examples=200, deadline=None)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            library_encoding.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("word_local", [True, False])
@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_span_encoding_matches_full_text_encoding(name, word_local):
    reference_tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    encoder = array_encoder(load_json_tokenizer(vocabulary_path(name), word_local), 4)

    @given(TEXTS)
    @settings(max_examples=100, deadline=None)
    def assert_matches_reference(texts):
        texts += EDGE_CASE_TEXTS
        assert encode_texts(encoder, texts) == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


def test_span_cache_overflow_does_not_change_results():
    encoder = CachedSpanEncoder(lambda spans: spans, capacity=4)
    for texts in (["a b c d e f"], ["f e d", "", "g h a"], ["a b c d e f g h"]):
        assert encoder(pa.array(texts)).to_pylist() == [text.encode() for text in texts]


def test_sentencepiece_scores_are_negative_ranks(codec):
    processor = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
    assert [processor.get_score(rank) for rank in (0, 256, 50_255)] == [
        0,
        -256,
        -50_255,
    ]


def test_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merges():
    encoder = array_encoder(
        ByteBpe({**SINGLE_BYTES, b"aa": 256, b"xyz": 257}).tokenizer, 4
    )
    assert encode_texts(encoder, ["aaa", "xyz", "xyzz"]) == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


def test_rejects_ranks_missing_single_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe({b"a": 0})


def test_column_encode_decode_round_trip(spark, codec):
    decoded_col = codec.decode(codec.encode(col("text"), id_bytes=2), id_bytes=2).cast(
        "string"
    )
    for text, decoded in (
        documents(spark, make_edge_case_rows()).select("text", decoded_col).collect()
    ):
        assert decoded == (text or "")


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_job_hashes_token_ids_and_decoded_bytes(
    spark, tmp_path, library_encoding, rows
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(library_encoding.encode_ordinary(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert_same_rows(jobs.bpe_round_trip(spark, str(tmp_path)).collect(), expected)
