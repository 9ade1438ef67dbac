"""Arrow helpers that keep the memory of a Python task bounded."""

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

Built = TypeVar("Built")


def cache_per_worker(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory`` once per Python worker and caches the result."""
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = pickle.loads(state["build"])()
        return state["result"]

    return get_or_create


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and its byte ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: pa.Array, slice_bytes: int
) -> pa.Array:
    """Apply ``func`` to slices of about ``slice_bytes``, never splitting a value, and concatenate the results."""
    _, offsets = to_byte_buffer(values)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    results = []
    for start, end in zip([0, *split_points], [*split_points, len(values)]):
        results.append(func(values[start:end]))
        # Arrow's allocator would otherwise retain the slice's working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(results)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that rows with the same key are in the same batch."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        if last_key_start := np.searchsorted(keys, keys[-1]):
            yield buffered.slice(0, last_key_start)
            buffered = buffered.slice(last_key_start)
    if buffered is not None:
        yield buffered
