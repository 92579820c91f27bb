"""Hashes, ranges and intervals on NumPy arrays, for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LOW_32, ALL_64 = 2**32 - 1, 2**64 - 1


def mix64(values):
    """A well-spread, one-to-one 64-bit hash of an array of whole numbers or of one Python int."""
    if isinstance(values, np.ndarray):
        values = values.astype(np.uint64, copy=False)
    values = (values + GOLDEN_RATIO) & ALL_64
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
        values &= ALL_64
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of consecutive parts starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The first index of every run of equal ``keys``."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_first)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of every run of equal ``keys``."""
    starts = run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring hashes, the first index of the least upper half."""
    best = hashes & (ALL_64 - LOW_32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    return (best & LOW_32).view(np.int64)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal intervals, in order, that the given half-open ones cover."""
    starts, ends = np.sort(starts), np.sort(ends)
    after_gap = np.ones(len(starts), bool)
    after_gap[1:] = starts[1:] > ends[:-1]
    return starts[after_gap], ends[np.roll(after_gap, -1)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, without a copy, and the bounds of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values, bounds: np.ndarray) -> pa.Array:
    """``values`` cut into lists at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def chunk_slices(bounds: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive parts grouped so that each group is within ``budget``, or is a single part."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
