"""Test the keyed permutation and the write/read round trip of training shards."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from firmatlas.llm.__main__ import main
from firmatlas.llm.feistel import permute
from firmatlas.llm.training_order import (
    read_layout,
    read_training_order,
    shard_path,
    write_training_order,
)
from tests.llm.corpus import documents, make_edge_case_rows

EOS_TOKEN_ID = 50_256


def write(df, codec, shard_dir, key="test", waves=3):
    return (
        write_training_order(
            df, codec.tokenizer, EOS_TOKEN_ID, str(shard_dir), key, 512, 16, waves
        )
        .orderBy("slot")
        .collect()
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, codec, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    return str(shard_dir), write(
        documents(spark, make_edge_case_rows()), codec, shard_dir
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 256, 257, 10_001])
def test_permute_is_bijective_for_any_size(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_slot_depends_only_on_sequence_id_and_key():
    sequence_ids = np.arange(10**15, 10**15 + 2000)
    slots = permute(sequence_ids, 3 * 10**15, "key")
    assert slots[7] == permute(sequence_ids[7:8], 3 * 10**15, "key")[0]
    assert not (slots == permute(sequence_ids, 3 * 10**15, "other")).any()
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.1


def test_shards_contain_every_document_exactly_once(written, library_encoding):
    shard_dir, index = written
    sequences = list(read_training_order(shard_dir))
    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence_id for row in index]
    )
    unshuffled = sorted(index, key=lambda row: row.sequence_id)
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled]
    )
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == EOS_TOKEN_ID) + 1
    )[:-1]
    texts = sorted(
        library_encoding.decode(token_ids[:-1].tolist()) for token_ids in encoded_docs
    )
    assert texts == sorted(row[1] or "" for row in make_edge_case_rows())
    assert {row.n_tokens for row in unshuffled[:-1]} == {512}


def test_index_offsets_have_a_fixed_stride(written):
    shard_dir, index = written
    for row in index:
        assert (row.shard, row.byte_offset) == (row.slot // 16, row.slot % 16 * 1024)
        shard_bytes = Path(shard_path(shard_dir, row.shard)).read_bytes()
        assert (
            zlib.crc32(shard_bytes[row.byte_offset : row.byte_offset + 1024])
            == row.crc32
        )
    assert sum(map(len, read_shard_bytes(shard_dir))) == 1024 * len(index)


@pytest.mark.parametrize("slot", [1, 16, 37, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    shard_dir, index = written
    assert [zlib.crc32(ids) for ids in read_training_order(shard_dir, slot)] == [
        row.crc32 for row in index[slot:]
    ]


def test_shard_bytes_are_deterministic_per_key(spark, codec, written, tmp_path):
    df = documents(spark, make_edge_case_rows()[::-1]).repartition(3)
    write(df, codec, tmp_path / "same", waves=1)
    write(df, codec, tmp_path / "other", key="other", waves=1)
    assert (
        read_shard_bytes(tmp_path / "same")
        == read_shard_bytes(written[0])
        != read_shard_bytes(tmp_path / "other")
    )


def test_existing_shards_are_never_overwritten(spark, codec, written):
    with pytest.raises(FileExistsError):
        write(documents(spark, []), codec, written[0])


def test_empty_input_writes_no_shards(spark, codec, tmp_path):
    assert write(documents(spark, []), codec, tmp_path) == []
    assert (
        read_layout(str(tmp_path)).shards == 0
        and list(read_training_order(str(tmp_path))) == []
    )


def test_cli_writes_shards(spark, library_encoding, tmp_path):
    documents(spark, [(1, "just one")]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        ["training_shards", "--data-dir", str(tmp_path), "--output-dir", str(tmp_path)]
    )
    (sequence,) = read_training_order(f"{tmp_path}/training_shards/shards-epoch-0")
    assert (
        sequence.tolist()
        == library_encoding.encode_ordinary("just one") + [EOS_TOKEN_ID] * 2046
    )
