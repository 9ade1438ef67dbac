"""Tests for deficit round-robin scheduling and sequence packing into context windows."""

import re
import zlib
from collections import Counter, defaultdict, deque
from itertools import chain

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm import jobs
from firmatlas.llm.packing import pack_mixture, assemble_packed_sequences
from firmatlas.llm.queues import build_token_queues
from firmatlas.llm.round_robin import (
    DeficitRoundRobin,
    NestedRoundRobin,
    compute_send_times,
    build_queue_schedule,
)
from firmatlas.llm.tokens import vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, prose

EOS_TOKEN_ID = 50_256
AMOUNTS = st.integers(1, 9) | st.integers(1, 10**15)
SOURCES = [
    (doc_id, prose(doc_id, 40 + doc_id), "en", "aaabbc"[doc_id % 6])
    for doc_id in range(60)
]


def group_into_windows(pieces):
    windows = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.length > 0 and piece.offset == sum(
            previous.length for previous in windows[piece.sequence_id]
        )
        windows[piece.sequence_id].append(piece)
    assert list(windows) == list(range(len(windows)))
    return list(windows.values())


def count_tokens_by_source(window):
    return sum((Counter({piece.source: piece.length}) for piece in window), Counter())


@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.integers(0, 10**13)), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_scheduler_resumed_at_offset_matches_sequential_state(queue_specs, window_size):
    queues = build_queue_schedule(
        [(str(i), *spec) for i, spec in enumerate(queue_specs)]
    )
    total_tokens = sum(queue.tokens for queue in queues)
    sequential = DeficitRoundRobin(queues)
    for offset in range(0, total_tokens, window_size):
        resumed = DeficitRoundRobin(queues, offset)
        assert (resumed.sent, resumed.deficits) == (
            sequential.sent,
            sequential.deficits,
        )
        assert sum(sequential.fill(window_size)) == min(
            window_size, total_tokens - offset
        )
        for queue_index, (start, end) in enumerate(zip(resumed.sent, sequential.sent)):
            send_times = compute_send_times(
                queues, np.full(end - start, queue_index), np.arange(start, end)
            )
            assert ((offset < send_times) & (send_times <= offset + window_size)).all()


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 10**15), min_size=1, max_size=20),
    st.data(),
)
@settings(deadline=None)
def test_each_shared_queue_position_is_assigned_to_exactly_one_source(
    token_counts, data
):
    token_counts, leaves, depth = (
        np.array(token_counts),
        np.arange(len(token_counts)),
        (len(token_counts) - 1).bit_length(),
    )
    paths = [
        [
            token_counts[leaves >> height == leaf >> height].sum()
            for height in range(depth, -1, -1)
        ]
        for leaf in leaves
    ]
    scheduler = NestedRoundRobin(leaves, np.array(paths))
    position = data.draw(st.integers(0, int(token_counts.sum()) - 1))
    before, after = (
        scheduler.sent(leaves, np.full(len(leaves), offset))
        for offset in (position, position + 1)
    )
    assert (before.sum(), after.sum()) == (position, position + 1) and (
        after <= token_counts
    ).all()
    assert (after - before == (scheduler.places(leaves, before) == position)).all()


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 10**15), min_size=1, max_size=20),
    st.data(),
)
@settings(deadline=None)
def test_sent_ahead_is_exclusive_prefix_sum_of_sent_counts(token_counts, data):
    token_counts, leaves, depth = (
        np.array(token_counts),
        np.arange(len(token_counts)),
        (len(token_counts) - 1).bit_length(),
    )
    paths = [
        [
            token_counts[leaves >> height == leaf >> height].sum()
            for height in range(depth, -1, -1)
        ]
        for leaf in leaves
    ]
    scheduler = NestedRoundRobin(leaves, np.array(paths))
    offsets = np.full(len(leaves), data.draw(st.integers(0, int(token_counts.sum()))))
    sent = scheduler.sent(leaves, offsets)
    assert (scheduler.sent_ahead(leaves, offsets) == np.cumsum(sent) - sent).all()


@given(
    st.lists(st.tuples(AMOUNTS, st.just(0) | AMOUNTS), min_size=1, max_size=6),
    st.data(),
)
@settings(deadline=None, max_examples=500)
def test_vectorized_fill_is_exact_when_products_overflow_int64(queue_specs, data):
    queues = build_queue_schedule(
        [(str(i), *spec) for i, spec in enumerate(queue_specs)]
    )

    def reference_sent_counts(offset):
        sent = []
        for queue in queues:
            sent.append(
                min((offset - sum(sent)) * queue.weight // queue.price, queue.tokens)
            )
        return sent

    starts = data.draw(
        st.lists(
            st.integers(0, sum(queue.tokens for queue in queues) - 1),
            min_size=1,
            max_size=5,
        )
    )
    scheduler = DeficitRoundRobin(queues, np.array(starts))
    scheduler.fill(2**20)
    assert np.transpose(scheduler.sent).tolist() == [
        reference_sent_counts(start + 2**20) for start in starts
    ]
    for start in starts:
        queue_index = np.flatnonzero(
            np.subtract(reference_sent_counts(start + 1), reference_sent_counts(start))
        )
        assert compute_send_times(
            queues, queue_index, np.array(reference_sent_counts(start))[queue_index]
        ).tolist() == [start + 1]


def test_packing_queued_tokens_needs_no_extra_shuffle(spark, codec, capsys):
    pack_mixture(
        documents(spark, SOURCES), codec.tokenizer, EOS_TOKEN_ID, 64, own_queues=1
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and not re.search(r"\b(Exchange|Sort)\b", plan)


def test_packing_null_empty_and_duplicate_rows_matches_sequential_reference(
    spark, codec
):
    df = documents(spark, make_edge_case_rows())
    weights = {"source-0": 4094, "source-1": 1, None: 1}
    store = build_token_queues(
        df.selectExpr("doc_id", "text", "struct(source) AS queue"),
        codec.tokenizer,
        EOS_TOKEN_ID,
    )
    pending_tokens = defaultdict(deque)
    for row in store.documents.orderBy("position").collect():
        pending_tokens[row.queue.source] += [
            (row.doc_id, *token) for token in enumerate(np.frombuffer(row.ids, "<u2"))
        ]
    queues = build_queue_schedule(
        [
            (source, len(tokens), weights[source])
            for source, tokens in pending_tokens.items()
        ]
    )
    scheduler = DeficitRoundRobin(queues)
    expected = []
    while any(pending_tokens.values()):
        for queue, num_tokens in zip(queues, scheduler.fill(7)):
            expected += [
                pending_tokens[queue.name].popleft() for _ in range(num_tokens)
            ]

    windows = group_into_windows(
        pack_mixture(df, codec.tokenizer, EOS_TOKEN_ID, 7, weights).collect()
    )
    assert expected == [
        (piece.doc_id, *token)
        for piece in chain.from_iterable(windows)
        for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    ]


def test_every_token_is_packed_exactly_once(spark):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(jobs.WORD_TOKENIZER_FILE)
    )
    encoded = [
        (
            row[0],
            reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids
            + [2],
        )
        for row in make_edge_case_rows()
    ]
    ids_by_doc = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}
    pieces = jobs.build_packing_plan(documents(spark, make_edge_case_rows())).collect()
    coverage = Counter()
    for piece in pieces:
        doc_key = piece.doc_id, piece.doc_tokens
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[doc_key][piece.start : piece.start + piece.length]
        )
        coverage.update(
            (*doc_key, position)
            for position in range(piece.start, piece.start + piece.length)
        )
    assert coverage == Counter(
        (doc_id, len(ids), position)
        for doc_id, ids in encoded
        for position in range(len(ids))
    )
    assert {
        count_tokens_by_source(window).total()
        for window in group_into_windows(pieces)[:-1]
    } == {4096}


def test_windows_follow_mixture_weights_until_a_source_is_exhausted(spark, codec):
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    packed_df = pack_mixture(
        documents(spark, SOURCES),
        codec.tokenizer,
        EOS_TOKEN_ID,
        97,
        weights,
        windows_per_partition=3,
    )
    mixtures = [
        count_tokens_by_source(window)
        for window in group_into_windows(packed_df.collect())
    ]
    with_all_sources = [mixture for mixture in mixtures if "c" in mixture][:-1]
    assert len(with_all_sources) > 20
    for source, weight in weights.items():
        cumulative_error = np.cumsum(
            [mixture[source] - 97 * weight for mixture in with_all_sources]
        )
        assert np.abs(cumulative_error).max() < 2
    without_c = [mixture for mixture in mixtures if set(mixture) == {"a", "b"}][:-1]
    assert without_c and all(abs(mixture["b"] - 97 * 0.6) < 2 for mixture in without_c)


def test_packing_is_independent_of_partitioning(spark, codec):
    df = documents(spark, SOURCES)
    pieces = pack_mixture(df, codec.tokenizer, EOS_TOKEN_ID, 64, own_queues=1).collect()
    repartitioned_df = pack_mixture(
        df.repartition(5),
        codec.tokenizer,
        EOS_TOKEN_ID,
        64,
        own_queues=1,
        windows_per_partition=1,
    )
    assert_same_rows(repartitioned_df.collect(), pieces)
    share = count_tokens_by_source(pieces)["a"] / count_tokens_by_source(pieces).total()
    assert all(
        abs(count_tokens_by_source(window)["a"] - 64 * share) < 2
        for window in group_into_windows(pieces)[:-1]
    )


def test_windows_preserve_proportions_with_hundreds_of_sources(
    spark, codec, library_encoding
):
    sources = [None, *(f"site-{i}" for i in range(299))]
    rows = [
        (doc_id, prose(doc_id, 20 + doc_id % 50), "en", sources[doc_id % 300])
        for doc_id in range(900)
    ]
    rows += [(doc_id, prose(doc_id, 6000), "en", "books") for doc_id in (900, 901)]
    df = documents(spark, rows)
    pieces = pack_mixture(df, codec.tokenizer, EOS_TOKEN_ID).collect()
    repartitioned_df = pack_mixture(
        df.repartition(5), codec.tokenizer, EOS_TOKEN_ID, windows_per_partition=3
    )
    assert_same_rows(repartitioned_df.collect(), pieces)

    totals = count_tokens_by_source(pieces)
    mixtures = [
        count_tokens_by_source(window) for window in group_into_windows(pieces)[:-1]
    ]
    assert len(mixtures) > 20 and {mixture.total() for mixture in mixtures} == {4096}
    for source, num_tokens in totals.items():
        errors = [
            mixture[source] - 4096 * num_tokens / totals.total() for mixture in mixtures
        ]
        assert np.abs([errors, np.cumsum(errors)]).max() < (
            10 if source == "books" else 2
        ), source

    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.sequence_id):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {
        row[0]: [*library_encoding.encode_ordinary(row[1]), EOS_TOKEN_ID]
        for row in rows
    }


def test_unweighted_sources_are_packed_last_and_sequences_are_padded(
    spark, codec, library_encoding
):
    df = documents(
        spark, [(1, "left over", "en", None), (2, "the first of all", "en", "a")]
    )
    pieces_df = pack_mixture(
        df, codec.tokenizer, EOS_TOKEN_ID, 5, {"a": 1, "absent": 2}
    )
    rows = (
        assemble_packed_sequences(pieces_df, pad_id=7, window=5)
        .orderBy("sequence_id")
        .collect()
    )
    first_ids, last_ids = (
        library_encoding.encode_ordinary(text)
        for text in ("the first of all", "left over")
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [*first_ids, EOS_TOKEN_ID],
        [*last_ids, EOS_TOKEN_ID, 7, 7],
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []


def test_rejects_non_positive_weights(spark, codec):
    with pytest.raises(ValueError, match="positive"):
        pack_mixture(
            documents(spark, []), codec.tokenizer, EOS_TOKEN_ID, weights={"a": 0}
        )
