"""A keyed permutation of an integer range of any size, computed independently for each index."""

import hashlib

import numpy as np

from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    An eight-round Feistel network permutes a domain whose size is the smallest power of four that covers ``size``.
    Out-of-range results are re-encrypted until they fall in range (cycle-walking; Black and Rogaway, 2002), which
    takes fewer than four passes on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Numbers must lie in range({size})")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        values[pending] = _feistel_encrypt(values[pending], half_bits, subkeys)
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _feistel_encrypt(
    values: np.ndarray, half_bits: int, subkeys: np.ndarray
) -> np.ndarray:
    mask = np.uint64(2**half_bits - 1)
    left, right = values >> half_bits, values & mask
    for subkey in subkeys:
        left, right = right, left ^ (_mix(right + subkey) & mask)
    return left << half_bits | right


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
