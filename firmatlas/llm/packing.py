"""Sequence packing with mixture control: every context window contains the sources in their target proportions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    zeroifnull,
)

from firmatlas.llm.batches import from_byte_buffer, to_byte_buffer, rebatch_by_key
from firmatlas.llm.queues import TokenQueues, build_token_queues, queue_tree
from firmatlas.llm.round_robin import (
    DeficitRoundRobin,
    NestedRoundRobin,
    Queue,
    compute_send_times,
    build_queue_schedule,
)
from firmatlas.llm.tokens import Tokenizer
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_WEIGHT_RESOLUTION = 2**40
_PIECES_PER_BATCH = 2**13
_PASSTHROUGH_COLUMNS = ("doc_id", "source", "doc_tokens")


def pack_mixture(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    own_queues: int = 63,
    windows_per_partition: int = 512,
) -> DataFrame:
    """Split ``documents`` (``doc_id``, ``text``, ``source``) into pieces that fill windows of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the document,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Every token
    belongs to exactly one piece, and every window except the last is full. The result is independent of partitioning.

    Every source, including null, has its own target proportion and deficit, regardless of the number of sources.
    Without ``weights``, the target is the source's fraction of all tokens, the only mixture that can be sustained
    through the final window. The ``own_queues`` largest sources by token count then get dedicated queues. The rest
    share the queue ``None``, whose capacity a nested round-robin allocates in proportion to their token counts.
    With ``weights``, the listed sources get dedicated queues, and the queue ``None`` is scheduled after them unless
    it also has a weight. Once a queue is exhausted, its capacity is redistributed among the others.

    A token's window and offset are derived from its queue position, so no shuffle by window is needed. Each task
    splits the documents it reads, in chunks of roughly ``windows_per_partition * window`` tokens. The pieces of a
    window therefore come from many tasks; use :func:`assemble_packed_sequences` to combine them.

    ``eos_id`` is appended to every document, so null or empty text yields one token. Long texts span multiple windows.
    Duplicate rows and null ids are packed normally, extra columns are ignored, and empty input yields no pieces.
    """
    if weights is not None and not (
        weights and all(weight > 0 for weight in weights.values())
    ):
        raise ValueError("Mixture weights must be positive")
    # Wrap the source in a struct to make the join key null-safe.
    token_queues = build_token_queues(
        documents.select("doc_id", "text", struct("source").alias("queue")),
        tokenizer,
        eos_id,
    )
    dedicated_sources = (
        _largest_sources(token_queues.totals, own_queues)
        if weights is None
        else sorted(weights.keys() - {None})
    )
    queues, queued_df = _assign_queues(token_queues, dedicated_sources, weights)

    passthrough_ddl = queued_df.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()
    return queued_df.mapInArrow(
        partial(
            _fill_windows, queues, window, windows_per_partition, token_queues.id_bytes
        ),
        f"{passthrough_ddl}, start long, length long, sequence_id long, offset long, ids binary",
    )


def assemble_packed_sequences(
    pieces: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Combine the pieces from :func:`pack_mixture` into one row per ``sequence_id``.

    Each row has ``n_tokens``, ``piece_offsets`` and ``ids``, padded to ``window`` tokens with ``pad_id``.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        padded_ids.alias("ids"),
    )


def _largest_sources(totals: DataFrame, limit: int) -> list[str]:
    source_sizes_df = totals.select("queue.source", "tokens").filter(
        "source IS NOT NULL"
    )
    return [
        row.source
        for row in source_sizes_df.orderBy(desc("tokens"), "source").take(limit)
    ]


def _assign_queues(
    token_queues: TokenQueues,
    dedicated_sources: list[str],
    weights: Mapping[str | None, float] | None,
) -> tuple[tuple[Queue, ...], DataFrame]:
    """Create a queue for each of ``dedicated_sources`` and one shared queue for all other sources.

    Returns the queues and the documents with their ``queue`` index. Documents in the shared queue also have their
    source's ``leaf`` and ``subtotals``; see :func:`queue_tree`.
    """
    # Queue number 0 is the shared queue.
    queue_number = zeroifnull(_position_in(dedicated_sources, "queue.source", "string"))
    queue_sizes = (
        token_queues.totals.groupBy(queue_number.alias("number"))
        .agg(F.sum("tokens"), count("*"))
        .collect()
    )
    queue_names = [None, *dedicated_sources]
    queues = _plan_queues(
        {queue_names[number]: tokens for number, tokens, _ in queue_sizes}, weights
    )
    if num_shared_sources := sum(
        num_sources for number, _, num_sources in queue_sizes if number == 0
    ):
        assigned_df = skew_safe_join(
            token_queues.documents,
            queue_tree(
                token_queues.totals.filter(queue_number == 0), num_shared_sources
            ),
            ["queue"],
        )
    else:
        assigned_df = token_queues.documents.selectExpr(
            "*", "bigint(NULL) AS leaf", "CAST(NULL AS array<long>) AS subtotals"
        )
    assigned_df = assigned_df.withColumns(
        {"source": col("queue.source"), "number": queue_number}
    )
    schedule_index = (
        _position_in(
            [queue_names.index(queue.name) for queue in queues], "number", "long"
        )
        - 1
    )
    return queues, assigned_df.withColumn("queue", schedule_index).drop("number")


def _position_in(values: list, column: str, value_type: str) -> Column:
    """Return the 1-based index of the column's value in ``values``, or 0 if it is not found."""
    return array_position(lit(values).cast(f"array<{value_type}>"), col(column))


def _plan_queues(
    token_counts: Mapping[str | None, int], weights: Mapping[str | None, float] | None
) -> tuple[Queue, ...]:
    if weights is None:
        return build_queue_schedule(
            [(name, tokens, tokens) for name, tokens in token_counts.items()]
        )
    weight_unit = sum(weights.values()) / _WEIGHT_RESOLUTION
    return build_queue_schedule(
        [
            (name, tokens, math.ceil(weights.get(name, 0) / weight_unit))
            for name, tokens in token_counts.items()
        ]
    )


def _assign_parts(
    tokens_per_part: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a task's documents to chunks (``part``) of about ``tokens_per_part`` tokens, whatever their lengths."""
    tokens_read = 0
    for batch in filter(len, batches):
        end_offsets = tokens_read + np.cumsum(batch["doc_tokens"].to_numpy())
        tokens_read = end_offsets[-1]
        part_ids = (end_offsets - 1) // tokens_per_part
        keyed_batch = batch.append_column("part", pa.array(part_ids))
        _, start_rows, row_counts = np.unique(
            part_ids, return_index=True, return_counts=True
        )
        yield from map(keyed_batch.slice, start_rows, row_counts)


def _fill_windows(
    queues: Sequence[Queue],
    window: int,
    windows: int,
    id_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces for a task's documents, processing one chunk at a time to bound memory usage."""
    for documents in rebatch_by_key(_assign_parts(window * windows, batches), "part"):
        yield from _fill_part(queues, window, id_bytes, documents)


def _fill_part(
    queues: Sequence[Queue], window: int, id_bytes: int, documents: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces for one chunk of ``documents``, with their token ids, in document order."""
    data, doc_offsets = to_byte_buffer(documents["ids"])
    token_buffer = data.view(f"<u{id_bytes}")
    doc_offsets = doc_offsets // id_bytes
    for rows, starts, lengths, sequence_ids, offsets in _split_at_window_boundaries(
        queues, window, documents
    ):
        buffer_start = doc_offsets[rows[0]] + starts[0]
        piece_offsets = np.append(0, np.cumsum(lengths))
        ids = from_byte_buffer(
            token_buffer[buffer_start : buffer_start + piece_offsets[-1]].astype("<u4"),
            4 * piece_offsets,
        )
        yield _rows(
            documents,
            _PASSTHROUGH_COLUMNS,
            rows,
            ids,
            start=starts,
            length=lengths,
            sequence_id=sequence_ids,
            offset=offsets,
        )


def _split_at_window_boundaries(
    queues: Sequence[Queue], window: int, documents: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Split ``documents`` by window, yielding batches of (row, start, length, sequence id, offset) in input order."""
    queue_indices, positions, token_counts = (
        documents[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    source_scheduler = _build_source_scheduler(documents)

    def get_window_index(rows: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
        return (
            compute_send_times(
                queues,
                queue_indices[rows],
                source_scheduler.places(rows, positions[rows] + starts),
            )
            - 1
        ) // window

    first_window, last_window = (
        get_window_index(np.arange(len(documents)), start)
        for start in (0, token_counts - 1)
    )
    # Iterate over a document by window, or by token if it has fewer tokens than the number of windows it spans.
    iterate_by_token = token_counts <= last_window - first_window
    for rows, steps in _steps(np.minimum(token_counts, last_window - first_window + 1)):
        sequence_ids = first_window[rows] + steps
        is_token_step = iterate_by_token[rows]
        sequence_ids[is_token_step] = get_window_index(
            rows[is_token_step], steps[is_token_step]
        )
        sent_before, sent_after, queue_offsets = _compute_queue_offsets(
            queues, window, queue_indices[rows], sequence_ids
        )
        # The source's token span in this window, relative to the document start. It may extend into other documents.
        span_starts, span_ends = (
            source_scheduler.sent(rows, total_sent) - positions[rows]
            for total_sent in (sent_before, sent_after)
        )
        span_offsets = (
            queue_offsets
            + source_scheduler.sent_ahead(rows, sent_after)
            - source_scheduler.sent_ahead(rows, sent_before)
        )
        starts, ends = np.maximum(span_starts, 0), np.minimum(
            span_ends, token_counts[rows]
        )
        is_piece_start = np.where(is_token_step, starts == steps, starts < ends)
        if is_piece_start.any():
            pieces = np.stack(
                [
                    rows,
                    starts,
                    ends - starts,
                    sequence_ids,
                    span_offsets + starts - span_starts,
                ]
            )
            yield pieces[:, is_piece_start]


def _steps(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, step) pairs for every step in ``range(counts[row])``, in batches of bounded size."""
    row_offsets = np.append(0, np.cumsum(counts))
    for batch_start in range(0, row_offsets[-1], _PIECES_PER_BATCH):
        flat_indices = np.arange(
            batch_start, min(batch_start + _PIECES_PER_BATCH, row_offsets[-1])
        )
        rows = np.searchsorted(row_offsets, flat_indices, side="right") - 1
        yield rows, flat_indices - row_offsets[rows]


def _compute_queue_offsets(
    queues: Sequence[Queue],
    window: int,
    queue_indices: np.ndarray,
    sequence_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each (queue, window) pair, return the queue's head before and after the window, and its offset within it."""
    unique_ids, inverse_indices = np.unique(sequence_ids, return_inverse=True)
    # A queue's allocation does not depend on the queues scheduled after it, so those can be skipped.
    scheduler = DeficitRoundRobin(
        queues[: queue_indices.max() + 1], unique_ids * window
    )
    sent_before = np.array(scheduler.sent)[queue_indices, inverse_indices]
    end_offsets = np.cumsum(scheduler.fill(window), axis=0)[
        queue_indices, inverse_indices
    ]
    sent_after = np.array(scheduler.sent)[queue_indices, inverse_indices]
    return sent_before, sent_after, end_offsets - (sent_after - sent_before)


def _build_source_scheduler(documents: pa.RecordBatch) -> NestedRoundRobin:
    shared_rows = np.flatnonzero(
        documents["subtotals"].is_valid().to_numpy(zero_copy_only=False)
    )
    flat_subtotals = documents["subtotals"].flatten().to_numpy()
    path_length = len(flat_subtotals) // len(shared_rows) if len(shared_rows) else 1
    subtotals = np.ones((len(documents), path_length), np.int64)
    subtotals[shared_rows] = flat_subtotals.reshape(-1, path_length)
    return NestedRoundRobin(documents["leaf"].fill_null(0).to_numpy(), subtotals)


def _rows(
    documents: pa.RecordBatch,
    columns: Sequence[str],
    rows: np.ndarray,
    ids: pa.Array,
    **int_columns: np.ndarray,
) -> pa.RecordBatch:
    passthrough_columns = {name: documents[name].take(rows) for name in columns}
    int_columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    return pa.record_batch(
        {**passthrough_columns, **int_columns, "ids": ids.cast(pa.binary())}
    )
