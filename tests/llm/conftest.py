"""Fixtures for the byte-level BPE codec and its tiktoken reference encoding."""

import base64
from pathlib import Path

import pytest
import tiktoken

from firmatlas.llm.byte_bpe import GPT2_PATTERN, ByteBpe
from firmatlas.llm.jobs import BYTE_BPE_RANKS_FILE
from firmatlas.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def codec() -> ByteBpe:
    return ByteBpe.from_file(vocabulary_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    entries = map(
        bytes.split,
        Path(vocabulary_path(BYTE_BPE_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "expected", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
