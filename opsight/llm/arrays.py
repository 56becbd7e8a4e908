"""Small numpy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    mixed = hashes * _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SECOND_MULTIPLIER
    return mixed


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The starts of the runs of equal values, followed by the end of the last run."""
    return np.append(run_starts(values), len(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, followed by their total."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers `start .. start + length - 1` of every range, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row `i` holds `values[bounds[i]:bounds[i + 1]]`."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary or text column without nulls; the reverse of `pack`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Consecutive ranges of rows; none exceeds `max_bytes` by more than its last row."""
    _, bounds = unpack(column, np.uint8)
    return (
        slice(*ends) for ends in pairwise(run_bounds(bounds[:-1] // max_bytes).tolist())
    )


def bucket_bounds(
    sorted_keys: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted, evenly spread 64-bit keys by range: the buckets in use and their bounds."""
    half = np.uint64(32)
    numbers = ((sorted_keys >> half) * np.uint64(buckets) >> half).astype(np.int64)
    bounds = run_bounds(numbers)
    return numbers[bounds[:-1]], bounds


def doubling_steps(covered: int, wanted: int) -> Iterator[int]:
    """The offsets at which ranges of `covered` items are joined until they span `wanted`."""
    while covered < wanted:
        yield min(covered, wanted - covered)
        covered *= 2
